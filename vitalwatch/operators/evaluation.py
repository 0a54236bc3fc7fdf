"""Both detectors judged against the producer's labels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import DEFAULT_RANGES, VitalRanges
from vitalwatch.operators.outliers import DEFAULT_WARMUP, score_shared
from vitalwatch.operators.rules import HIGH, with_findings


def evaluate_detectors(
    readings: DataFrame, forest: pd.DataFrame, ranges: VitalRanges = DEFAULT_RANGES, warmup: int = DEFAULT_WARMUP
) -> DataFrame:
    """Per label and labelled vital: readings, and those that the rules, their high findings and the forest flag.

    Only labelled readings past their patient's warm-up count, so that both
    detectors face the same ones. The vital of unlabelled readings is null.
    """
    found = with_findings(readings, ranges)
    found = found.withColumn("fires", F.size("findings") > 0).withColumn("high", F.exists("findings", lambda f: f["severity"] == HIGH))
    scored = score_shared(found, forest, warmup, keep=("contains_anomaly", "anomaly_vital", "fires", "high"))
    judged = scored.where("score is not null and contains_anomaly is not null")
    return judged.groupBy(
        F.col("contains_anomaly").alias("labelled"), F.when(F.col("contains_anomaly"), F.col("anomaly_vital")).alias("vital")
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if("fires").alias("n_threshold"),
        F.count_if("high").alias("n_high"),
        F.count_if("is_outlier").alias("n_outlier"),
    )
