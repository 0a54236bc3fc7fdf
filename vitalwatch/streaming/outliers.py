"""The isolation-forest detector on a reading stream.

Each patient's first readings, the warm-up, are stored beside the stream as
they arrive. They are all that a micro-batch needs to know of earlier ones: its
readings are scored by the batch operators, dealt over tasks whoever they belong
to, so a busy patient is no more work for one task than any other. The shared
forest is fitted once the first patient has a full warm-up.

A micro-batch writes to folders of its own and replaces them if it is retried.
Scores equal the batch ones as long as each patient's readings arrive in seq
order; an earlier one that comes after the warm-up is not scored.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from vitalwatch.operators import alerts as A
from vitalwatch.operators import outliers as O
from vitalwatch.operators.windows import with_event_time
from vitalwatch.schema import FEATURES
from vitalwatch.streaming.changes import ChangeTable
from vitalwatch.streaming.jobs import reading_stream

WARMUP_SCHEMA = StructType([StructField("seq", LongType()), StructField("patient_id", StringType()), *[StructField(f, DoubleType()) for f in FEATURES]])


def outlier_alert_rows(scores: DataFrame) -> DataFrame:
    """Graded outlier alerts (all MEDIUM) from scores with the readings' columns: the alert sink's rows."""
    graded = with_event_time(A.grade(O.outlier_results(scores), nonempty=True))
    return graded.select("seq", "patient_id", "timestamp", "event_time", "level", "log_level", F.size("anomalies").cast("int").alias("n_findings"))


def _numbered(warm: DataFrame, *order: str) -> DataFrame:
    """``n``: the position of each warm-up row among its patient's, which are few."""
    return warm.withColumn("n", F.row_number().over(Window.partitionBy("patient_id").orderBy(*order)).cast("long"))


class _Detector:
    """Scores micro-batches and keeps what later ones need below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, scope: str, warmup: int, n_trees: int, seed: int, contamination: float) -> None:
        self.out_dir, self.scope, self.warmup, self.fit = out_dir, scope, warmup, (n_trees, seed, contamination)
        self.warm = ChangeTable(spark, os.path.join(out_dir, "warmup"), WARMUP_SCHEMA, [])
        self.forest = ChangeTable(spark, os.path.join(out_dir, "forest"), O.SHARED_MODEL_SCHEMA, ["tree", "node"])
        self.nodes: pd.DataFrame | None = None

    def _warm_rows(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Takes this micro-batch's warm-up rows in, and returns all those of its patients with their position ``n``."""
        present = readings.select(F.col("patient_id").alias("present")).distinct()
        theirs = lambda rows: rows.join(present, F.col("patient_id").eqNullSafe(F.col("present")), "left_semi")
        known = theirs(self.warm.read(before=batch_id)).withColumn("late", F.lit(0))
        new = O.warmup_history(readings, self.warmup).drop("n").withColumn("late", F.lit(1))
        both = _numbered(known.unionByName(new), "late", "seq").where(F.col("n") <= self.warmup)
        self.warm.write(both.where("late = 1"), batch_id)
        return _numbered(theirs(self.warm.read(before=batch_id + 1)), "seq")

    def _shared_nodes(self, batch_id: int) -> pd.DataFrame:
        """The shared forest, fitted now if a patient's warm-up is full for the first time; without nodes until then."""
        if self.nodes is None or not len(self.nodes):
            self.nodes = O.collect_model(self.forest.read(before=batch_id), self.fit[0])
        if not len(self.nodes):
            training = O.training_set(_numbered(self.warm.read(before=batch_id + 1), "seq"), self.warmup)
            self.forest.write(O.fit_shared_forest(training, *self.fit), batch_id)
            self.nodes = O.collect_model(self.forest.read(before=batch_id + 1), self.fit[0])
        return self.nodes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch.persist(StorageLevel.DISK_ONLY)
        warm = self._warm_rows(readings, batch_id)
        if self.scope == "shared":
            scores = O.score_shared(readings, self._shared_nodes(batch_id), self.warmup, O.RESULT_COLUMNS, warm)
        else:
            scores = O.score_per_patient(readings, self.warmup, *self.fit, warm=warm).join(readings.select("seq", *O.RESULT_COLUMNS), "seq")
        path = os.path.join(self.out_dir, "scores", f"batch={batch_id}")
        scores.write.mode("overwrite").parquet(path)
        alerts = outlier_alert_rows(batch.sparkSession.read.schema(scores.schema).parquet(path))
        alerts.write.mode("overwrite").parquet(os.path.join(self.out_dir, "alerts", f"batch={batch_id}"))
        readings.unpersist()


def outlier_monitor(
    spark: SparkSession,
    source: str,
    out_dir: str,
    scope: str = "shared",
    warmup: int = O.DEFAULT_WARMUP,
    n_trees: int = O.DEFAULT_TREES,
    seed: int = O.DEFAULT_SEED,
    contamination: float = O.DEFAULT_CONTAMINATION,
    available_now: bool = True,
    files: int = 1,
) -> StreamingQuery:
    """Scores arriving readings past their patient's warm-up into ``out_dir/scores``, and alerts into ``out_dir/alerts``.

    ``scope`` is ``shared`` (one forest, of the first patient to reach
    ``warmup`` readings) or ``patient`` (each patient's own forest). Read the
    folders with ``read_outliers``.
    """
    if scope not in ("shared", "patient"):
        raise ValueError(f"unknown scope {scope!r}; use 'shared' or 'patient'")
    detector = _Detector(spark, out_dir, scope, warmup, n_trees, seed, contamination)
    writer = reading_stream(spark, source, files).writeStream.foreachBatch(detector)
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "outliers"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outliers(spark: SparkSession, out_dir: str, name: str = "scores") -> DataFrame:
    """The ``scores`` (every reading, with its columns) or ``alerts`` that ``outlier_monitor`` stored."""
    return spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out_dir, name))
