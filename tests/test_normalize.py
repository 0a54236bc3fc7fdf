"""Raw measurements become readings: rounding, truncation, time text in any session time zone."""

import pytest
from pyspark.sql import functions as F

from vitalwatch.operators.normalize import normalize_readings


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_normalize_edges(spark, zone):
    # Made-up raw rows: whole second, fraction, negative pressure, missing values.
    rows = [
        ("p", "2026-01-01 00:00:00", 80.04, 36.55, 120.9, 80.2, 97.0, 16.0),
        ("p", "2026-01-01 00:00:00.5", 80.06, None, -1.5, 80.0, float("nan"), 16.0),
        ("p", None, None, 36.0, None, 70.0, 97.0, None),
    ]
    df = spark.createDataFrame(
        rows, "patient_id string, t string, heart_rate double, temperature double, blood_pressure_systolic double, "
        "blood_pressure_diastolic double, oxygen_saturation double, respiratory_rate double"
    ).select(
        "*", F.to_timestamp(F.concat("t", F.lit("Z"))).alias("event_time"), F.lit(False).alias("contains_anomaly"),
        F.lit(None).cast("string").alias("anomaly_vital"),
    )
    out = normalize_readings(df).collect()
    assert out[0].timestamp == "2026-01-01T00:00:00"
    assert out[0].blood_pressure == "120/80"
    assert out[0].heart_rate == 80.0
    assert out[1].timestamp == "2026-01-01T00:00:00.500000"
    assert out[1].blood_pressure == "-1/80"
    assert out[1].heart_rate == 80.1
    assert out[2].timestamp is None and out[2].blood_pressure is None and out[2].heart_rate is None
