"""Queries over a folder of stored tables: ``<base_dir>/<table>.parquet``.

Each function takes a session and the folder, reads what it needs with the
fixed schemas, and returns a DataFrame without running it. Range bounds come
from the ``vital_ranges`` table.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.config import VitalRanges, ranges_from_table
from vitalwatch.operators import alerts as A
from vitalwatch.operators import histories as H
from vitalwatch.operators import labels as L
from vitalwatch.operators import outliers as O
from vitalwatch.operators import patients as I
from vitalwatch.operators import profiling as P
from vitalwatch.operators import render as T
from vitalwatch.operators import reports as R
from vitalwatch.operators import rules as D
from vitalwatch.operators import windows as W
from vitalwatch.operators.evaluation import evaluate_detectors as evaluate
from vitalwatch.operators.feeds import audit_message_feed as audit_feed
from vitalwatch.operators.normalize import normalize_readings as shape_readings
from vitalwatch.operators.ordinal import key_ordinal
from vitalwatch.plans import batch as B
from vitalwatch.session import new_work_dir
from vitalwatch.sinks.alert_log import alert_log_entries, append_alert_log
from vitalwatch.sinks import export as E
from vitalwatch.sinks.archive import curate_readings as curate
from vitalwatch.sinks.jsonl import append_jsonl, read_archive
from vitalwatch.sinks.jsonl import encode_messages as _encode
from vitalwatch.sources import jsonl as J
from vitalwatch.sources.tables import read_readings, read_table


log = logging.getLogger(__name__)


def load_ranges(spark: SparkSession, base_dir: str) -> VitalRanges:
    return ranges_from_table(read_table(spark, base_dir, "vital_ranges"))


def _readings(spark, base_dir):
    return read_readings(spark, base_dir)


def _alerts(spark, base_dir):
    return R.report_alerts(_readings(spark, base_dir), load_ranges(spark, base_dir))


def _findings(spark, base_dir):
    return D.explode_findings(_readings(spark, base_dir), load_ranges(spark, base_dir))


# --- profile ---------------------------------------------------------------

def describe_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.describe_vitals(_readings(spark, base_dir))


def labelled_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.labelled_rate(_readings(spark, base_dir))


def labelled_by_vital(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.labelled_by_vital(_readings(spark, base_dir))


def readings_by_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.readings_by_patient(_readings(spark, base_dir))


def project_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.project_vitals(_readings(spark, base_dir))


def filter_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.filter_labelled(_readings(spark, base_dir))


def preview_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.preview_readings(_readings(spark, base_dir))


# --- threshold rules --------------------------------------------------------

def detect_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.detect_thresholds(_readings(spark, base_dir), load_ranges(spark, base_dir))


def detect_thresholds_zero_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.detect_thresholds(_readings(spark, base_dir), load_ranges(spark, base_dir), zero_is_missing=False)


def check_heart_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_heart_rate(_readings(spark, base_dir), load_ranges(spark, base_dir))


def check_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_temperature(_readings(spark, base_dir), load_ranges(spark, base_dir))


def check_oxygen(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_oxygen(_readings(spark, base_dir), load_ranges(spark, base_dir))


def check_respiratory_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_respiratory_rate(_readings(spark, base_dir), load_ranges(spark, base_dir))


def check_systolic(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_systolic(_readings(spark, base_dir), load_ranges(spark, base_dir))


def check_diastolic(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_diastolic(_readings(spark, base_dir), load_ranges(spark, base_dir))


def check_pulse_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.check_pulse_pressure(_readings(spark, base_dir), load_ranges(spark, base_dir))


def parse_blood_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.parse_blood_pressure(_readings(spark, base_dir))


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.parse_event_times(_readings(spark, base_dir))


def anomalous_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.anomalous_readings(_readings(spark, base_dir), load_ranges(spark, base_dir))


def explode_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _findings(spark, base_dir)


# --- alerts and reports ------------------------------------------------------

def alert_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.alert_levels(_readings(spark, base_dir), load_ranges(spark, base_dir))


def alerts_by_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.alerts_by_patient(_alerts(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_summary(_readings(spark, base_dir), load_ranges(spark, base_dir))


def findings_by_vital(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.findings_by_vital(_findings(spark, base_dir))


def alert_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.alert_level_counts(_alerts(spark, base_dir))


def issue_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.issue_counts(_alerts(spark, base_dir)).select("patient_id", "vital", "n")


def issue_counts_by_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.issue_counts_by_finding(_findings(spark, base_dir)).select("patient_id", "vital", "n")


def highest_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.highest_alert(_alerts(spark, base_dir))


def top_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_issues(_alerts(spark, base_dir))


def top_issues_by_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_issues_by_finding(_alerts(spark, base_dir), _findings(spark, base_dir))


def _log_totals(spark: SparkSession, base_dir: str) -> None:
    """Log what a report rests on: readings, readings with findings, alerts and alerted patients."""
    totals = R.run_summary(_readings(spark, base_dir), load_ranges(spark, base_dir)).first()
    log.info(
        "%d readings, %d with findings, %d alerts for %d patients",
        totals.n_readings, totals.n_with_findings, totals.n_alerts, totals.n_alerted_patients,
    )


def alert_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _log_totals(spark, base_dir)
    return R.alert_report(_alerts(spark, base_dir))


def recent_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recent_alerts(_alerts(spark, base_dir), limit=10)


def recent_alerts_for_patient(
    spark: SparkSession, base_dir: str, patient: str | None = None, limit: int = 10
) -> DataFrame:
    """One patient's recent alerts; by default the patient of the first reading to arrive."""
    readings = _readings(spark, base_dir)
    if patient is None:
        first = readings.orderBy("seq").limit(1).select(F.col("patient_id").alias("_first_patient"))
        alerts = R.report_alerts(readings, load_ranges(spark, base_dir))
        chosen = alerts.join(first, alerts["patient_id"] == first["_first_patient"], "left_semi")
        return R.recent_alerts_for_patient(chosen, F.col("patient_id"), limit)
    return R.recent_alerts_for_patient(_alerts(spark, base_dir), patient, limit)


def history_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    numbered = key_ordinal(_readings(spark, base_dir).select("seq", "patient_id"), ["patient_id"], ["seq"])
    return numbered.select("seq", "patient_id", "n", (F.col("n") >= 10).alias("scored"))


# --- statistical outliers --------------------------------------------------------

def extract_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.extract_features(_readings(spark, base_dir))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.training_set(O.warmup_history(_readings(spark, base_dir)))


def fit_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared forest's node table (tree, node, feature, split, size, psi, cutoff)."""
    return O.fit_shared_forest(training_set(spark, base_dir))


def score_outliers(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    model = O.collect_model(fit_isolation_forest(spark, base_dir))
    return O.score_shared(_readings(spark, base_dir), model, keep=keep)


def outlier_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.outlier_results(score_outliers(spark, base_dir, keep=O.RESULT_COLUMNS))


def fit_forest_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.fit_patient_forests(O.warmup_history(_readings(spark, base_dir)))


def score_outliers_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.score_per_patient(_readings(spark, base_dir))


def evaluate_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many labelled and unlabelled readings past the warm-up each detector flags, per labelled vital."""
    readings = _readings(spark, base_dir)
    model = O.collect_model(fit_isolation_forest(spark, base_dir))
    return evaluate(readings, model, load_ranges(spark, base_dir))


# --- text ------------------------------------------------------------------

def short_patient_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.short_patient_ids(_readings(spark, base_dir))


def format_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.format_findings(_alerts(spark, base_dir))


def format_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.format_vitals(_readings(spark, base_dir).select("seq", D.snapshot_expr().alias("vitals")))


def format_alert_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.format_alert_message(_alerts(spark, base_dir))


def finding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _log_totals(spark, base_dir)
    return T.finding_report(_alerts(spark, base_dir))


def filter_log_level(spark: SparkSession, base_dir: str, minimum: str = "INFO") -> DataFrame:
    return A.filter_log_level(A.alert_levels(_readings(spark, base_dir), load_ranges(spark, base_dir)), minimum).select(
        "seq", "log_level"
    )


def normalize_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw measurement in the shape of a reading, with its id."""
    return shape_readings(read_table(spark, base_dir, "raw_measurements"), keep=("measurement_id",))


# --- patient histories and feeds ---------------------------------------------

def vital_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.vital_episodes(_readings(spark, base_dir), load_ranges(spark, base_dir))


def review_clinician_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.review_observations(read_table(spark, base_dir, "clinician_findings"), _readings(spark, base_dir), load_ranges(spark, base_dir))


def audit_message_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_feed(read_table(spark, base_dir, "vital_messages"))


def curate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "curated")
    return curate(_readings(spark, base_dir), os.path.join(out, "readings"), os.path.join(out, "undated"))


# --- patients and labels ------------------------------------------------------

def build_patient_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every patient of the four feeds once; the patient of each stored spelling is written beside the register."""
    out = os.path.join(new_work_dir(spark, "patients"), "spellings")
    messages = J.scan_jsonl(read_table(spark, base_dir, "vital_messages"))
    others = [read_table(spark, base_dir, name) for name in ("clinician_findings", "raw_measurements")]
    spellings = I.patient_spellings(_readings(spark, base_dir), messages, *others)
    spellings.write.parquet(out)
    return I.patient_register(spark.read.schema(spellings.schema).parquet(out))


def find_monitoring_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.monitoring_gaps(_readings(spark, base_dir))


def release_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings under fresh pseudonyms, whose table stays in the session's work folder."""
    return I.release_readings(_readings(spark, base_dir), os.path.join(new_work_dir(spark, "release"), "pseudonyms"))


def calibrate_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.calibrate_ranges(_readings(spark, base_dir))


def learn_anomaly_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.learn_anomaly_labels(_readings(spark, base_dir), new_work_dir(spark, "labels"))


# --- windows ----------------------------------------------------------------

def window_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.window_averages(_readings(spark, base_dir), "1 minute")


def window_averages_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.window_averages(_readings(spark, base_dir), "1 day")


def window_labelled_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.window_labelled_counts(_readings(spark, base_dir), "1 minute")


# --- messages ----------------------------------------------------------------

def scan_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.scan_jsonl(read_table(spark, base_dir, "vital_messages"))


def detect_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.detect_json(read_table(spark, base_dir, "vital_messages"), load_ranges(spark, base_dir))


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _encode(_readings(spark, base_dir))


# --- clinician findings --------------------------------------------------------

def clinician_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded alerts from recorded clinician findings: one per non-empty findings array."""
    obs = read_table(spark, base_dir, "clinician_findings")
    graded = A.grade(obs.withColumnRenamed("obs_id", "seq"))
    return graded.withColumnRenamed("seq", "obs_id")


def route_log_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinician_alerts(spark, base_dir).select("obs_id", "level", "log_level")


# --- jobs with sinks ------------------------------------------------------------
# Outputs go to a fresh folder under the session's shared checkpoint folder.

# Log time used when a query is run without one, so repeated runs agree.
DEFAULT_LOG_TIME = datetime(2026, 3, 30, 0, 0, 0, tzinfo=timezone.utc)


def batch_threshold_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "threshold-monitor")
    run = B.batch_threshold_monitor(_readings(spark, base_dir), out, load_ranges(spark, base_dir), DEFAULT_LOG_TIME)
    return run.alerts


def clinician_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "clinician-alerts")
    run = B.clinician_alert_job(read_table(spark, base_dir, "clinician_findings"), out, DEFAULT_LOG_TIME)
    return run.alerts


def outlier_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "outlier-alerts")
    results = outlier_results(spark, base_dir)
    return B.outlier_alert_job(results, out, DEFAULT_LOG_TIME).alerts


def batch_outlier_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "outlier-monitor")
    return B.batch_outlier_monitor(_readings(spark, base_dir), out, log_time=DEFAULT_LOG_TIME).alerts


def sink_jsonl_append(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "archive")
    append_jsonl(_readings(spark, base_dir), out)
    return read_archive(spark, out)


def export_alerts_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every threshold alert as exported to JSON and read back; the number exported is logged."""
    out = new_work_dir(spark, "alert-export")
    n = E.export_alerts_json(A.threshold_alerts(_readings(spark, base_dir), load_ranges(spark, base_dir)), out)
    log.info("exported %d alerts", n)
    return E.read_alert_export(spark, out)


def sink_alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "alert-log")
    alerts = _alerts(spark, base_dir)
    entries = alert_log_entries(alerts, DEFAULT_LOG_TIME, "INFO")
    append_alert_log(entries, out)
    return entries
