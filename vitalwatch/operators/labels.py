"""What the producer's labels teach: better normal ranges, and a model that recognises anomalous readings.

Both come from counts of labelled and unlabelled readings, which add up the same
in whatever order tasks finish, so a second run gives the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.config import RANGE_VITALS
from vitalwatch.operators.patients import patient_key
from vitalwatch.operators.rules import vital_values, with_vital_values

#: Groups of patients; each is scored with what the others teach.
FOLDS = 10
#: Width of a step of each vital, and the lowest and highest value told apart.
STEPS = {
    "heart_rate": (4.0, 0.0, 300.0),
    "temperature": (0.2, 30.0, 45.0),
    "oxygen_saturation": (1.0, 60.0, 101.0),
    "respiratory_rate": (1.0, 0.0, 60.0),
    "blood_pressure_systolic": (4.0, 0.0, 300.0),
    "blood_pressure_diastolic": (4.0, 0.0, 200.0),
}


def calibrate_ranges(readings: DataFrame) -> DataFrame:
    """Per vital, the normal range whose flags best tell labelled readings of that vital from unlabelled ones.

    Best is the greatest difference between the flagged shares of both, among
    equals the smallest lower and then the largest upper bound. Oxygen is
    flagged on its low side only. Readings that the rules can't check count for
    neither; without both kinds there is no range.
    """
    values = vital_values(readings, keep=("contains_anomaly", "anomaly_vital"))
    labelled = F.coalesce(F.col("contains_anomaly") & (F.lower("anomaly_vital") == F.col("vital")), F.lit(False))
    unlabelled = F.coalesce(~F.col("contains_anomaly"), F.lit(False))
    # From here on there is a row for each distinct value of a vital only.
    steps = values.where(labelled | unlabelled).groupBy("vital", "value").agg(F.count_if(labelled).alias("yes"), F.count_if(unlabelled).alias("no"))
    every, upto = Window.partitionBy("vital"), Window.partitionBy("vital").orderBy("value")
    exact = lambda column: column.cast("decimal(19,0)")
    for name in ("yes", "no"):
        steps = steps.withColumns({f"all_{name}": F.sum(name).over(every), f"upto_{name}": F.sum(name).over(upto)})
        above = F.when(F.col("vital") == "oxygen_saturation", 0).otherwise(F.col(f"all_{name}") - F.col(f"upto_{name}"))
        steps = steps.withColumns({f"below_{name}": F.col(f"upto_{name}") - F.col(name), f"above_{name}": above})
    gain = lambda side: exact(F.col(f"{side}_yes")) * exact(F.col("all_no")) - exact(F.col(f"{side}_no")) * exact(F.col("all_yes"))
    upper = F.struct(gain("above").alias("gain"), "value", "above_yes", "above_no")
    steps = steps.withColumn("upper", F.max(upper).over(upto.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    pair = F.struct((gain("below") + F.col("upper.gain")).alias("gain"), (-F.col("value")).alias("low"), "upper", "below_yes", "below_no")
    best = steps.groupBy("vital").agg(F.max(pair).alias("best"), F.max("all_yes").alias("yes"), F.max("all_no").alias("no"))
    names = readings.sparkSession.createDataFrame([(v,) for v in RANGE_VITALS], "vital string")
    known = lambda value, name: F.when((F.col("yes") > 0) & (F.col("no") > 0), value).alias(name)
    return names.join(best, "vital", "left").select(
        "vital",
        known(-F.col("best.low"), "new_min"),
        known(F.col("best.upper.value"), "new_max"),
        F.coalesce("yes", F.lit(0)).alias("n_labelled"),
        known(F.col("best.below_yes") + F.col("best.upper.above_yes"), "hits"),
        F.coalesce("no", F.lit(0)).alias("n_unlabelled"),
        known(F.col("best.below_no") + F.col("best.upper.above_no"), "false_alarms"),
    )


def _step(vital: str, values: Column) -> Column:
    """The number of the step that a vital's value lies in; -1 if it can't be checked."""
    width, low, high = STEPS[vital]
    return F.coalesce(F.floor((F.least(F.greatest(values, F.lit(low)), F.lit(high)) - low) / width), F.lit(-1)).cast("int")


def _stepped(readings: DataFrame) -> DataFrame:
    """``readings`` with the step of each vital, and the fold of the patient; rows without a patient count as one."""
    values = with_vital_values(readings)
    fold = F.pmod(F.xxhash64(F.coalesce(patient_key("patient_id"), F.lit(""))), F.lit(FOLDS)).cast("int")
    return values.select("seq", "contains_anomaly", fold.alias("fold"), *[_step(v, F.col(f"value_{v}")).alias(v) for v in STEPS])


def fit_labels(readings: DataFrame) -> DataFrame:
    """(fold, vital, step, weight): how much a vital's step speaks for an anomaly, by the patients outside ``fold``.

    Fold -1 has what all patients teach, for new readings. The vital ``any`` has
    the weight that holds for every reading. Weights are logarithms of the odds,
    with one more reading of each label counted in each step.
    """
    rows = _stepped(readings).where("contains_anomaly is not null")
    told = F.array(F.struct(F.lit("any").alias("vital"), F.lit(0).alias("step")), *[F.struct(F.lit(v).alias("vital"), F.col(v).alias("step")) for v in STEPS])
    counts = rows.select("contains_anomaly", "fold", F.inline(told)).groupBy("vital", "step", "fold")
    counts = counts.agg(F.count_if("contains_anomaly").alias("yes"), F.count_if(~F.col("contains_anomaly")).alias("no"))
    sums = lambda frame: frame.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    every = sums(counts.groupBy("vital", "step"))
    every = every.withColumn("fold", F.explode(F.sequence(F.lit(-1), F.lit(FOLDS - 1))))
    others = every.join(counts.select("vital", "step", "fold", F.col("yes").alias("own_yes"), F.col("no").alias("own_no")), ["vital", "step", "fold"], "left")
    others = others.select("fold", "vital", "step", *[(F.col(n) - F.coalesce(f"own_{n}", F.lit(0)) + 1).alias(n) for n in ("yes", "no")])
    totals = others.where("vital = 'any'").select("fold", F.log(F.col("yes") / F.col("no")).alias("odds"))
    weight = F.log(F.col("yes") / F.col("no")) - F.when(F.col("vital") == "any", 0.0).otherwise(F.col("odds"))
    return others.join(totals, "fold").select("fold", "vital", "step", weight.alias("weight"))


def score_labels(readings: DataFrame, model: DataFrame, new: bool = False) -> DataFrame:
    """(seq, contains_anomaly, probability) of every reading under a model of ``fit_labels``.

    Each reading is scored by what patients outside its own fold teach, or, if
    the readings are ``new``, by all. A step that the model never saw says nothing.
    """
    rows = _stepped(readings)
    if new:
        rows = rows.withColumn("fold", F.lit(-1))
    total = F.coalesce("weight_any", F.lit(0.0))
    rows = rows.join(F.broadcast(model.where("vital = 'any'").select("fold", F.col("weight").alias("weight_any"))), "fold", "left")
    for vital in STEPS:  # a few hundred steps of each vital and fold
        weights = model.where(F.col("vital") == vital).select("fold", F.col("step").alias(vital), F.col("weight").alias(f"weight_{vital}"))
        rows = rows.join(F.broadcast(weights), ["fold", vital], "left")
        total = total + F.coalesce(f"weight_{vital}", F.lit(0.0))
    return rows.select("seq", "contains_anomaly", (1 / (1 + F.exp(-total))).alias("probability"))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """(n_true, n_false, auc): how often a reading labelled true has a higher probability than one labelled false, ties half."""
    levels = scores.where("contains_anomaly is not null").groupBy(F.round("probability", 4).alias("level"))
    levels = levels.agg(F.count_if("contains_anomaly").alias("yes"), F.count_if(~F.col("contains_anomaly")).alias("no"))
    below = F.coalesce(F.sum("no").over(Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.withColumn("won", F.col("yes").cast("double") * (below + F.col("no") / 2))  # 10,001 levels at most
    totals = levels.agg(F.sum("yes").alias("n_true"), F.sum("no").alias("n_false"), F.sum("won").alias("won"))
    return totals.select("n_true", "n_false", F.try_divide("won", F.col("n_true").cast("double") * F.col("n_false")).alias("auc"))


def learn_anomaly_labels(readings: DataFrame, out_dir: str) -> DataFrame:
    """Fits, stores and applies the model of the producer's labels; gives ``score_labels`` of all ``readings``.

    Below ``out_dir``: ``model``, ``scores`` and ``quality``, the latter measured
    on patients whose labels the model had not seen.
    """
    spark = readings.sparkSession
    path = lambda name: os.path.join(out_dir, name)
    fit_labels(readings).write.mode("overwrite").parquet(path("model"))
    score_labels(readings, spark.read.parquet(path("model"))).write.mode("overwrite").parquet(path("scores"))
    scores = spark.read.parquet(path("scores"))
    ranking_quality(scores).write.mode("overwrite").parquet(path("quality"))
    return scores
