"""Fixed schemas of the data model.

A reading is one measurement row; a finding is one rule violation; a
snapshot packs the five vital signs of a reading; a detection result is a
reading's id columns plus its snapshot and findings.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine fields a monitor sends, in wire order.
READING_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("heart_rate", DoubleType()),
        StructField("temperature", DoubleType()),
        StructField("blood_pressure", StringType()),
        StructField("oxygen_saturation", DoubleType()),
        StructField("respiratory_rate", DoubleType()),
        StructField("contains_anomaly", BooleanType()),
        StructField("anomaly_vital", StringType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

# A stored reading: the collector's arrival ordinal, then the nine fields.
READINGS_TABLE_SCHEMA = StructType([StructField("seq", LongType())] + READING_SCHEMA.fields)
READINGS_COLUMNS = [f.name for f in READINGS_TABLE_SCHEMA.fields]

FINDING = StructType(
    [
        StructField("vital", StringType()),
        StructField("value", DoubleType()),
        StructField("reason", StringType()),
        StructField("threshold", DoubleType()),
        StructField("severity", StringType()),
    ]
)
FINDINGS = ArrayType(FINDING)

SNAPSHOT = StructType(
    [
        StructField("heart_rate", DoubleType()),
        StructField("temperature", DoubleType()),
        StructField("blood_pressure", StringType()),
        StructField("oxygen_saturation", DoubleType()),
        StructField("respiratory_rate", DoubleType()),
    ]
)
SNAPSHOT_FIELDS = [f.name for f in SNAPSHOT.fields]

# The four vitals stored as numbers, in profile order.
NUMERIC_VITALS = ["heart_rate", "temperature", "oxygen_saturation", "respiratory_rate"]

# Feature order of the statistical detector.
FEATURES = [
    "heart_rate",
    "temperature",
    "respiratory_rate",
    "oxygen_saturation",
    "systolic",
    "diastolic",
]
