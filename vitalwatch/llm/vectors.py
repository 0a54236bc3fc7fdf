"""Vector columns: which rows can take part, and their entries as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """(key, vector) of the rows with a key and finite entries only, and the number of entries.

    Vectors must be of one length to be compared: the most frequent one counts
    (of equally frequent ones the longest), others are left out. 0 stands for no such row.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    rows = rows.where(F.col("key").isNotNull() & (F.size("vector") > 0) & F.forall("vector", sound))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return rows.where(F.size("vector") == length), length


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of an Arrow column, all of ``width`` entries, as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
