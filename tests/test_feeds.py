"""The gateway audit against plain Python, the curated archive across runs, and the detectors' evaluation."""

import datetime as dt
import json
import os
from vitalwatch.plans import on_tables as Q


def _time(second):
    return dt.datetime(2026, 3, 2, 10, 0, second, tzinfo=dt.timezone.utc)


def test_evaluation_counts_agree_with_the_single_queries(spark, sf_small):
    readings, findings, outliers = Q._readings(spark, sf_small), Q.detect_thresholds(spark, sf_small), Q.score_outliers(spark, sf_small)
    scored = {r.seq for r in Q.history_ordinal(spark, sf_small).where("scored").collect()}
    fired = {r.seq: {f.severity for f in r.findings} for r in findings.collect()}
    flagged = {r.seq for r in outliers.where("is_outlier").collect()}
    want = {}
    for r in readings.collect():
        if r.seq in scored and r.contains_anomaly is not None:
            n = want.setdefault((r.contains_anomaly, r.anomaly_vital if r.contains_anomaly else None), [0, 0, 0, 0])
            for k, hit in enumerate((True, bool(fired[r.seq]), "high" in fired[r.seq], r.seq in flagged)):
                n[k] += hit
    assert {tuple(r[:2]): list(r[2:]) for r in Q.evaluate_detectors(spark, sf_small).collect()} == want
