"""Readers for the stored Parquet tables.

Readings are always read with the fixed schema rather than the file's own,
so a producer that adds or reorders columns cannot change what downstream
operators see; Parquet still prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.schema import READINGS_TABLE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str, name: str = "readings") -> DataFrame:
    """The readings table (seq plus the nine reading fields) under the fixed schema."""
    return spark.read.schema(READINGS_TABLE_SCHEMA).parquet(table_path(base_dir, name))
