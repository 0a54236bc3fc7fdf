"""vitalwatch: vital-sign monitoring as Spark DataFrame operators.

Readings (one row per bedside measurement) flow through column-level rules,
grading, reports, window aggregates, an isolation-forest detector and
streaming jobs. Every operator takes and returns DataFrames, so the same
code runs in a notebook on a sample and on a cluster over the full archive.
"""

from vitalwatch.config import DEFAULT_RANGES, VitalRange, VitalRanges, ranges_from_table
from vitalwatch.schema import (
    FINDING,
    FINDINGS,
    READING_FIELDS,
    READING_SCHEMA,
    READINGS_TABLE_SCHEMA,
    SNAPSHOT,
)

__all__ = [
    "DEFAULT_RANGES",
    "FINDING",
    "FINDINGS",
    "READING_FIELDS",
    "READING_SCHEMA",
    "READINGS_TABLE_SCHEMA",
    "SNAPSHOT",
    "VitalRange",
    "VitalRanges",
    "ranges_from_table",
]
