"""The work list of patients whose alerts no clinician has followed up, kept from two streams.

An observation settles its patient's alerts up to its own time, so all that has
to be known of a patient's observations is the latest time. Two tables are kept
beside the stream: that time with the patient's entry in the list, and the
alerts that were open when they were last looked at. Settled ones leave the
second table when it is merged, so it grows with the open alerts, not with the
age of the stream. A micro-batch counts again for the patients that it brings.

One patient may hold a large share of all alerts. They are counted by time
first and dealt over tasks by that time, never by the patient alone.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from vitalwatch.config import DEFAULT_RANGES, VitalRanges
from vitalwatch.functions.levels import level_name
from vitalwatch.operators.alerts import threshold_alerts
from vitalwatch.operators.patients import patient_key
from vitalwatch.operators.windows import with_event_time
from vitalwatch.streaming.changes import ChangeTable
from vitalwatch.streaming.jobs import reading_stream

OBSERVATION_SCHEMA = StructType([StructField("patient_id", StringType()), StructField("timestamp", StringType())])

_PATIENT = StructField("patient_id", StringType())
#: Alerts of a patient at one time: how many, and the highest rank.
_ALERTS = StructType([_PATIENT, StructField("event_time", TimestampType()), StructField("n", LongType()), StructField("rank", IntegerType())])
_ENTRIES = StructType(
    [
        _PATIENT,
        StructField("observed_at", TimestampType()),
        StructField("n_open", LongType()),
        StructField("open_since", TimestampType()),
        StructField("rank", IntegerType()),
    ]
)

#: Parts that a patient's alerts are dealt into.
PARTS = 32


def observation_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Patient and time of clinicians' observations arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(OBSERVATION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _events(readings: DataFrame, observations: DataFrame, ranges: VitalRanges) -> DataFrame:
    """Alerts with their rank and observations without one; those without a patient or a valid time are left out."""
    columns = [patient_key("patient_id").alias("patient_id"), "event_time"]
    alerts = with_event_time(threshold_alerts(readings, ranges)).select(*columns, "rank")
    seen = with_event_time(observations).select(*columns, F.lit(None).cast("int").alias("rank"))
    return alerts.unionByName(seen).where("patient_id is not null and event_time is not null")


def _still_open(patients: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each row of ``patients`` (patient_id, observed_at) beside its alerts after that time, or beside nulls."""
    dealt = alerts.select(F.col("patient_id").alias("alerted"), F.pmod(F.xxhash64("event_time"), F.lit(PARTS)).alias("of"), "event_time", "n", "rank")
    parts = patients.select("patient_id", "observed_at", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    later = F.col("observed_at").isNull() | (F.col("event_time") > F.col("observed_at"))
    return parts.join(dealt, (F.col("patient_id") == F.col("alerted")) & (F.col("part") == F.col("of")) & later, "left")


class OpenAlerts:
    """The work list below ``out_dir``; called with a micro-batch of events, it brings the list up to date."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.entries = ChangeTable(spark, os.path.join(out_dir, "entries"), _ENTRIES, ["patient_id"])
        self.alerts = ChangeTable(spark, os.path.join(out_dir, "alerts"), _ALERTS, [], keep=self._unsettled)

    def _unsettled(self, alerts: DataFrame) -> DataFrame:
        rows = _still_open(self.entries.read().select("patient_id", "observed_at"), alerts).where("event_time is not null")
        return rows.groupBy("patient_id", "event_time").agg(F.sum("n").alias("n"), F.max("rank").alias("rank"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.persist(StorageLevel.DISK_ONLY)
        new = events.where("rank is not null").groupBy("patient_id", "event_time").agg(F.count("*").alias("n"), F.max("rank").alias("rank"))
        known = self.entries.read(before=batch_id).select("patient_id", F.col("observed_at").alias("earlier"))
        present = events.groupBy("patient_id").agg(F.max(F.when(F.col("rank").isNull(), F.col("event_time"))).alias("latest"))
        present = present.join(known, "patient_id", "left").select("patient_id", F.greatest("latest", "earlier").alias("observed_at"))
        counted = _still_open(present, self.alerts.read(before=batch_id).unionByName(new)).groupBy("patient_id").agg(
            F.max("observed_at").alias("observed_at"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_open"),
            F.min("event_time").alias("open_since"),
            F.max("rank").alias("rank"),
        )
        self.entries.write(counted, batch_id)
        self.alerts.write(new, batch_id)  # after the entries, which tell a merge what is settled
        events.unpersist()

    def read(self) -> DataFrame:
        """One row per patient with an open alert: patient_id, n_open, open_since, and the highest level."""
        return self.entries.read().where("n_open > 0").select("patient_id", "n_open", "open_since", level_name(F.col("rank")).alias("level"))


def open_alert_monitor(
    spark: SparkSession,
    readings: str,
    observations: str,
    out_dir: str,
    ranges: VitalRanges = DEFAULT_RANGES,
    available_now: bool = True,
    files: int = 1,
) -> StreamingQuery:
    """Keeps the ``OpenAlerts`` below ``out_dir`` from readings and observations arriving in two folders.

    An alert is open if its patient has no observation at its time or later.
    Patients are told apart by ``patient_key``. Late rows count however late they
    are, so the list does not depend on the order of arrival. ``files`` is the
    number of files that a micro-batch takes from each folder.
    """
    events = _events(reading_stream(spark, readings, files), observation_stream(spark, observations, files), ranges)
    writer = events.writeStream.foreachBatch(OpenAlerts(spark, out_dir))
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "open_alerts"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
