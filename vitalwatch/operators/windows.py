"""Event-time window aggregates per patient (batch or streaming).

Tumbling windows are aligned to the epoch, so one-minute windows start on
whole minutes and one-day windows on UTC midnight. The aggregations have
partial (map-side) aggregates, so a patient with many readings per window
does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.parsing import parse_event_time

AVERAGES = [
    ("heart_rate", "avg_heart_rate"),
    ("temperature", "avg_temperature"),
    ("oxygen_saturation", "avg_oxygen"),
    ("respiratory_rate", "avg_respiratory"),
]


def with_event_time(readings: DataFrame, source: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Adds the parsed event time (UTC); null for invalid text."""
    if name in readings.columns:
        return readings
    return readings.withColumn(name, parse_event_time(source))


def _flatten(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols
    )


def window_averages(readings: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per patient and tumbling window: means of the four numeric vitals (NaN propagates)."""
    timed = with_event_time(readings).where(F.col("event_time").isNotNull())
    agg = timed.groupBy(F.window("event_time", duration), "patient_id").agg(
        *[F.avg(src).alias(dst) for src, dst in AVERAGES]
    )
    return _flatten(agg, "patient_id", *[dst for _, dst in AVERAGES])


def window_labelled_counts(readings: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per patient, producer-named vital and tumbling window: the count of labelled readings."""
    timed = with_event_time(readings).where(F.col("contains_anomaly") & F.col("event_time").isNotNull())
    agg = timed.groupBy(F.window("event_time", duration), "patient_id", "anomaly_vital").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _flatten(agg, "patient_id", "anomaly_vital", "count")


def parse_event_times(readings: DataFrame) -> DataFrame:
    """seq and the parsed event time of every reading."""
    return readings.select("seq", parse_event_time("timestamp").alias("event_time"))
