"""Shaping raw measurements into readings.

A monitor measures unrounded values; a reading carries the vitals rounded to
one decimal, the blood pressure as ``systolic/diastolic`` whole numbers
(each truncated toward zero), and the event time as ISO 8601 text with no
fraction on a whole second and six fraction digits otherwise. A projection:
no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw measurement columns this operator reads.
RAW_COLUMNS = [
    "patient_id",
    "event_time",
    "heart_rate",
    "temperature",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "oxygen_saturation",
    "respiratory_rate",
    "contains_anomaly",
    "anomaly_vital",
]


def iso_time_text(ts: Column) -> Column:
    """ISO 8601 text of a timestamp in UTC, whatever the session's time zone: fraction only when not a whole second."""
    ts = F.to_utc_timestamp(ts, F.current_timezone())
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(F.concat(whole, F.lit("."), fraction))


def pressure_text(systolic: Column, diastolic: Column) -> Column:
    """``systolic/diastolic`` with both halves truncated to whole numbers; null if either is missing or no finite number."""
    return F.concat(systolic.try_cast("long").cast("string"), F.lit("/"), diastolic.try_cast("long").cast("string"))


def normalize_readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings (the nine fields, plus ``keep``) from raw measurements."""
    one = {c: F.bround(F.col(c), 1).alias(c) for c in ("heart_rate", "temperature", "oxygen_saturation", "respiratory_rate")}
    return raw.select(
        *keep,
        "patient_id",
        iso_time_text(F.col("event_time")).alias("timestamp"),
        one["heart_rate"],
        one["temperature"],
        pressure_text(F.col("blood_pressure_systolic"), F.col("blood_pressure_diastolic")).alias("blood_pressure"),
        one["oxygen_saturation"],
        one["respiratory_rate"],
        "contains_anomaly",
        "anomaly_vital",
    )
