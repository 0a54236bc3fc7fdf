"""Alert grading: one alert per detection result, at its highest severity.

Grading is a projection over the findings array (no shuffle): each finding's
severity is upper-cased and ranked LOW 1, MEDIUM 2, HIGH 3, CRITICAL 4, with
unknown or missing severities ranking 1; the alert takes the highest rank,
and its level routes to a log level. There is no deduplication or cool-down:
a re-delivered reading alerts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import DEFAULT_RANGES, VitalRanges
from vitalwatch.functions.levels import (
    highest_rank,
    level_name,
    log_level_for,
    log_level_rank,
    log_level_rank_col,
)
from vitalwatch.operators.rules import anomalous_readings


def grade(results: DataFrame, findings: str = "anomalies", nonempty: bool = False) -> DataFrame:
    """Adds ``rank``, ``level`` and ``log_level``; rows with no findings are dropped.

    ``nonempty=True`` skips that filter for results known to have findings.
    """
    if not nonempty:
        results = results.where(F.size(findings) > 0)
    rank = highest_rank(F.col(findings)).cast("int")
    return (
        results.withColumn("rank", rank)
        .withColumn("level", level_name(F.col("rank")))
        .withColumn("log_level", log_level_for(F.col("level")))
    )


def threshold_alerts(
    readings: DataFrame,
    ranges: VitalRanges = DEFAULT_RANGES,
    zero_is_missing: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Graded threshold alerts with their snapshot and findings."""
    return grade(anomalous_readings(readings, ranges, zero_is_missing, keep=keep), nonempty=True)


def alert_levels(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """seq, patient_id, level, rank and log_level of every threshold alert."""
    return threshold_alerts(readings, ranges).select("seq", "patient_id", "level", "rank", "log_level")


def filter_log_level(alerts: DataFrame, minimum: str | None = "INFO") -> DataFrame:
    """Alerts whose log level is at or above ``minimum`` (case-insensitive; unknown means INFO)."""
    return alerts.where(log_level_rank_col(F.col("log_level")) >= F.lit(log_level_rank(minimum)))


def route_log_level(alerts: DataFrame) -> DataFrame:
    """Adds the log level an alert's level is written at."""
    return alerts.withColumn("log_level", log_level_for(F.col("level")))
