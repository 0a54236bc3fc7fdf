"""Alert reports: counts, per-patient highlights, top issues and recent alerts.

Per-patient figures are aggregations (partial aggregates before the
shuffle), so a patient with a third of all readings costs no more than a
partial row per task. Rankings run over already-aggregated tables with a
handful of rows per patient, and per-patient top-k uses a rank filter that
Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.config import DEFAULT_RANGES, VitalRanges
from vitalwatch.functions.text import last_hyphen_part
from vitalwatch.operators.alerts import threshold_alerts
from vitalwatch.operators.ordinal import key_ordinal
from vitalwatch.operators.rules import any_finding_expr, explode_findings, with_pressure
from vitalwatch.schema import SNAPSHOT_FIELDS


def alerts_by_patient(alerts: DataFrame) -> DataFrame:
    """Alert count per patient; patients without alerts are absent."""
    return alerts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_alerts"))


def run_summary(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """One row of totals: readings, readings with findings, alerts, distinct alerted patients.

    One pass over the readings; the patient id is wrapped in a struct so a
    null id still counts as one patient.
    """
    hit = F.col("_hit")
    flagged = with_pressure(readings).select("patient_id", any_finding_expr(ranges).alias("_hit"))
    return flagged.agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(hit).alias("n_with_findings"),
        F.count_if(hit).alias("n_alerts"),
        F.count_distinct(F.when(hit, F.struct("patient_id"))).alias("n_alerted_patients"),
    )


def findings_by_vital(findings: DataFrame) -> DataFrame:
    """Finding count per vital and severity, from exploded findings."""
    return findings.groupBy("vital", "severity").agg(F.count(F.lit(1)).alias("n_findings"))


def alert_level_counts(alerts: DataFrame, findings: str = "anomalies") -> DataFrame:
    """Alerts and their findings per level."""
    return alerts.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.sum(F.size(findings)).cast("bigint").alias("n_findings")
    )


def _field_counts(snapshot: Column) -> Column:
    """Names of the snapshot fields that hold a value (non-null, non-zero, non-empty)."""
    names = []
    for field in SNAPSHOT_FIELDS:
        v = snapshot[field]
        present = (v != "") if field == "blood_pressure" else (v != 0)
        names.append(F.when(present, F.lit(field)))
    return F.array_compact(F.array(*names))


def issue_fields(alerts: DataFrame) -> DataFrame:
    """One row per alert and snapshot field that holds a value: patient_id, seq, vital."""
    return alerts.select(
        "patient_id", "seq", F.explode(_field_counts(F.col("vitals"))).alias("vital")
    )


def issue_counts(alerts: DataFrame) -> DataFrame:
    """Per patient and snapshot field, the alerts whose snapshot holds a value in that field.

    Counts fields, not findings: on complete data every present vital counts
    once per alert. Also returns ``first_seq``, the earliest such alert.
    """
    return issue_fields(alerts).groupBy("patient_id", "vital").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )


def issue_counts_by_finding(findings: DataFrame) -> DataFrame:
    """Per patient and finding vital, the number of findings (critical values count twice).

    Also returns ``first``, the earliest (seq, pos) of a finding of that vital.
    """
    return findings.groupBy("patient_id", "vital").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "pos")).alias("first")
    )


def _highest(alerts: DataFrame) -> DataFrame:
    """Per patient, the alert above LOW with the highest rank, earliest seq on ties."""
    best = F.min(
        F.when(
            F.col("rank") > 1,
            F.struct((-F.col("rank")).alias("neg_rank"), "seq", "timestamp", "level"),
        )
    )
    return alerts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_alerts"), best.alias("best"))


def highest_alert(alerts: DataFrame) -> DataFrame:
    """Each patient's highest alert above LOW: seq, timestamp and level; earliest wins a tie."""
    return (
        _highest(alerts)
        .where(F.col("best").isNotNull())
        .select("patient_id", "best.seq", "best.timestamp", "best.level")
    )


def _field_order(vital: Column) -> Column:
    """Position of a snapshot field name in snapshot order."""
    order = F.create_map(*[x for i, f in enumerate(SNAPSHOT_FIELDS) for x in (F.lit(f), F.lit(i))])
    return F.element_at(order, vital)


def _top3(counts: DataFrame, tie: list[Column]) -> DataFrame:
    w = Window.partitionBy("patient_id").orderBy(F.desc("n"), *tie)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 3)


def _with_highest(counts: DataFrame, alerts: DataFrame) -> DataFrame:
    patients = highest_alert(alerts).select(F.col("patient_id").alias("_hp"))
    return counts.join(patients, counts["patient_id"].eqNullSafe(patients["_hp"]), "left_semi")


def top_issues(alerts: DataFrame) -> DataFrame:
    """Three most common snapshot-field issues per patient with a highest alert.

    Ties go to the earliest alert where the field counts, then to field order.
    """
    counts = _with_highest(issue_counts(alerts), alerts)
    ranked = _top3(counts, [F.col("first_seq"), _field_order(F.col("vital"))])
    return ranked.select("patient_id", "rank", "vital", "n")


def top_issues_by_finding(alerts: DataFrame, findings: DataFrame) -> DataFrame:
    """Three most common finding vitals per patient with a highest alert; ties to first occurrence."""
    counts = _with_highest(issue_counts_by_finding(findings), alerts)
    ranked = _top3(counts, [F.col("first")])
    return ranked.select("patient_id", "rank", "vital", "n")


def alert_report(alerts: DataFrame) -> DataFrame:
    """Per alerted patient: short id, alert count, highest alert and its time, top three issues."""
    head = _highest(alerts).select(
        "patient_id",
        last_hyphen_part("patient_id").alias("short_id"),
        "n_alerts",
        F.col("best.level").alias("highest_level"),
        F.col("best.timestamp").alias("highest_timestamp"),
    )
    counts = issue_counts(alerts)
    ranked = _top3(counts, [F.col("first_seq"), _field_order(F.col("vital"))])
    tops = ranked.groupBy(F.col("patient_id").alias("_tp")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "vital"))), lambda x: x["vital"]
        ).alias("_top")
    )
    joined = head.join(tops, head["patient_id"].eqNullSafe(tops["_tp"]), "left")
    return joined.select(
        "patient_id",
        "short_id",
        "n_alerts",
        "highest_level",
        "highest_timestamp",
        F.when(
            F.col("highest_level").isNotNull(),
            F.coalesce(F.col("_top"), F.array().cast("array<string>")),
        ).alias("top_issues"),
    )


def recent_alerts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Every patient's ``limit`` most recent alerts, numbered oldest first (pos 1)."""
    newest = Window.partitionBy("patient_id").orderBy(F.desc("seq"))
    top = alerts.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= limit)
    kept = Window.partitionBy("patient_id")
    return top.select(
        "patient_id",
        "seq",
        "timestamp",
        "level",
        (F.count(F.lit(1)).over(kept) - F.col("_rn") + 1).cast("int").alias("pos"),
    )


def recent_alerts_for_patient(alerts: DataFrame, patient: Column | str, limit: int = 10) -> DataFrame:
    """One patient's most recent alerts, oldest first; empty for an unknown patient.

    ``limit > 0`` keeps the newest ``limit``; ``0`` keeps all; ``-k`` keeps
    all but the k oldest. Keeping all of a very busy patient's alerts uses
    the skew-safe ordinal instead of a single-task window.
    """
    target = F.lit(patient) if isinstance(patient, str) else patient
    mine = alerts.where(F.col("patient_id") == target).select("seq", "timestamp", "level")
    if limit > 0:
        newest = Window.orderBy(F.desc("seq"))
        top = mine.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= limit)
        kept = F.count(F.lit(1)).over(Window.partitionBy())
        return top.select(
            "seq", "timestamp", "level", (kept - F.col("_rn") + 1).cast("int").alias("pos")
        )
    skip = -limit
    numbered = key_ordinal(mine, [], ["seq"], name="_n")
    return numbered.where(F.col("_n") > skip).select(
        "seq", "timestamp", "level", (F.col("_n") - skip).cast("int").alias("pos")
    )


def report_alerts(readings: DataFrame, ranges: VitalRanges = DEFAULT_RANGES) -> DataFrame:
    """Graded threshold alerts with the columns the reports need."""
    return threshold_alerts(readings, ranges).select(
        "seq", "patient_id", "timestamp", "vitals", "anomalies", "rank", "level", "log_level"
    )
