"""Tables that cut lineage: written once to the shared work folder and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet below the session's shared checkpoint folder, so later reads survive lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few columns that travel to every task of a join; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has BROADCAST_ROWS at most."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
