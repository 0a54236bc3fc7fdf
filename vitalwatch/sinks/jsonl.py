"""JSON Lines archives and keyless bus messages of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from vitalwatch.schema import READING_FIELDS, READING_SCHEMA, READINGS_TABLE_SCHEMA


def append_jsonl(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Appends rows to a JSON Lines folder; null fields are written as null, not dropped.

    Earlier files are never rewritten, so a second append doubles the rows.
    """
    writer = df.write.mode("append").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_archive(spark: SparkSession, path: str, schema: StructType = READINGS_TABLE_SCHEMA) -> DataFrame:
    """Reads a JSON Lines archive back with a fixed schema (NaN and Infinity allowed)."""
    return spark.read.schema(schema).option("allowNonNumericNumbers", "true").json(path)


def read_batch_archive(spark: SparkSession, path: str, schema: StructType = READINGS_TABLE_SCHEMA) -> DataFrame:
    """Reads an archive written as one ``batch=<id>`` folder per micro-batch, without a batch column."""
    return (
        spark.read.schema(schema)
        .option("allowNonNumericNumbers", "true")
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def encode_messages(readings: DataFrame, id_col: str = "seq") -> DataFrame:
    """One keyless JSON message per reading: the nine fields in wire order, nulls kept.

    The ``value`` column has the shape message-bus sinks such as Kafka take.
    NaN and infinite vitals are written as the bare words that JSON parsers
    read as numbers; quotes inside text values are escaped, so none can match.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in READING_FIELDS]), {"ignoreNullFields": "false"})
    numbers = "|".join(f.name for f in READING_SCHEMA.fields if f.dataType == DoubleType())
    value = F.regexp_replace(value, f'"({numbers})":"(NaN|-?Infinity)"', '"$1":$2')
    return readings.select(id_col, value.alias("value"))
