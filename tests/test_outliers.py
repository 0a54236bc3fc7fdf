"""Isolation-forest detector: brute-force agreement, partitioning independence and forest properties."""

import os

import numpy as np
import pandas as pd
import pytest

from vitalwatch.operators import outliers as O
from vitalwatch.plans import on_tables as Q
from vitalwatch.schema import FEATURES


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _by_seq(df):
    return df.toPandas().sort_values("seq").reset_index(drop=True)


def _history_pd(spark, base):
    return _by_seq(O.with_history(Q._readings(spark, base)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_scores_match_brute_force(spark, folder):
    base = _base(folder)
    got = _by_seq(Q.score_outliers(spark, base))
    hist = _history_pd(spark, base)
    tenth = hist[hist["n"] == 10].sort_values("seq")
    assert len(tenth), "fixture has a patient with ten readings"
    chosen = tenth["patient_id"].iloc[0]
    same = hist["patient_id"].isna() if pd.isna(chosen) else hist["patient_id"] == chosen
    train = hist[same & (hist["n"] <= 10)]
    nodes = O.fit_forest_frame(train)
    scores = O.score_matrix(hist[FEATURES].to_numpy(dtype=float), nodes)
    eligible = (hist["n"] >= 10).to_numpy()
    expect_flag = eligible & (scores > nodes["cutoff"].iloc[0])
    assert got["seq"].tolist() == hist["seq"].tolist()
    assert got["is_outlier"].tolist() == expect_flag.tolist()
    assert got["score"].isna().tolist() == (~eligible).tolist()
    np.testing.assert_allclose(got["score"][eligible].to_numpy(), scores[eligible], rtol=1e-12)
    assert not got.loc[~eligible, "is_outlier"].any()


def test_scores_ignore_partitioning(spark):
    base = _base("sf0.001")
    readings = Q._readings(spark, base)
    model = O.collect_model(O.fit_shared_forest(O.training_set(O.with_history(readings))))
    a = _by_seq(O.score_shared(readings, model))
    b = _by_seq(O.score_shared(readings.repartition(7), model))
    pd.testing.assert_frame_equal(a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_per_patient_scores_match_brute_force(spark, folder):
    base = _base(folder)
    readings = Q._readings(spark, base)
    got = _by_seq(O.score_per_patient(readings))
    small_blocks = _by_seq(O.score_per_patient(readings, block_rows=30))
    pd.testing.assert_frame_equal(got, small_blocks)

    hist = _history_pd(spark, base)
    expect_score = np.full(len(hist), np.nan)
    expect_flag = np.zeros(len(hist), dtype=bool)
    for _, rows in hist.groupby(hist["patient_id"].fillna("\0null"), sort=False):
        if rows["n"].max() < 10:
            continue
        nodes = O.fit_forest_frame(rows[rows["n"] <= 10])
        later = rows[rows["n"] >= 10]
        s = O.score_matrix(later[FEATURES].to_numpy(dtype=float), nodes)
        expect_score[later.index] = s
        expect_flag[later.index] = s > nodes["cutoff"].iloc[0]
    assert got["seq"].tolist() == hist["seq"].tolist()
    assert got["is_outlier"].tolist() == expect_flag.tolist()
    np.testing.assert_allclose(got["score"].to_numpy(), expect_score, rtol=1e-12)


def test_forest_properties():
    # Made-up readings: ten central points and one far away.
    rng = np.random.default_rng(0)
    central = 75.0 + rng.normal(0, 1, size=(10, 6))
    train = pd.DataFrame(central, columns=FEATURES)
    train["seq"] = np.arange(10)
    nodes = O.fit_forest_frame(train)
    again = O.fit_forest_frame(train.sample(frac=1.0, random_state=3))
    pd.testing.assert_frame_equal(nodes.reset_index(drop=True), again.reset_index(drop=True))
    assert nodes["tree"].nunique() == O.DEFAULT_TREES
    assert (nodes["psi"] == 10).all()
    probe = np.vstack([central.mean(axis=0), np.full(6, 500.0)])
    scores = O.score_matrix(probe, nodes)
    assert ((scores > 0) & (scores <= 1)).all()
    assert scores[1] > scores[0]
    assert scores[1] > nodes["cutoff"].iloc[0]


def test_outlier_results_shape(spark):
    base = _base("sf0.001")
    results = Q.outlier_results(spark, base)
    anomalous = Q.anomalous_readings(spark, base)
    assert results.schema == anomalous.schema
    flagged = Q.score_outliers(spark, base).where("is_outlier").count()
    rows = results.collect()
    assert len(rows) == flagged
    for r in rows:
        assert len(r.anomalies) == 1
        f = r.anomalies[0]
        assert (f.vital, f.reason, f.severity, f.value, f.threshold) == (
            "statistical_anomaly", "statistical outlier", "medium", None, None)


def test_outlier_alerts_all_medium(spark):
    alerts = Q.outlier_alerts(spark, _base("sf0.001")).collect()
    assert alerts
    assert {(a.level, a.log_level) for a in alerts} == {("MEDIUM", "WARNING")}


def test_warmup_rows_equal_the_numbered_history(spark):
    readings = Q._readings(spark, _base("sf0.001"))
    full = O.with_history(readings).where("n <= 10")
    warm = O.warmup_history(readings.repartition(5))
    assert warm.schema["n"].dataType == full.schema["n"].dataType
    pd.testing.assert_frame_equal(_by_seq(warm), _by_seq(full))


def test_forests_of_many_patients_equal_single_ones(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(80, 10, (700, 6)).round(1), columns=FEATURES)
    rows["seq"], rows["patient_id"], rows["n"] = range(700), [f"p{k // 10}" for k in range(700)], [k % 10 + 1 for k in range(700)]
    forests = O.fit_patient_forests(spark.createDataFrame(rows))
    assert "FlatMapGroups" not in forests._jdf.queryExecution().toString(), "patients are not sent to Python one by one"
    forests = forests.toPandas()
    for name, train in rows.groupby("patient_id"):
        got = forests[forests["patient_id"] == name].drop(columns="patient_id").sort_values(["tree", "node"], ignore_index=True)
        pd.testing.assert_frame_equal(got, O.fit_forest_frame(train), check_exact=True)


@pytest.mark.parametrize("n_rows", [2, 10, 40])
def test_looked_up_paths_equal_walked_ones(n_rows):
    rng = np.random.default_rng(4)
    x = rng.normal(80, 10, (1, n_rows, 6)).round(0)
    feat, split, size, _, _ = O._fit_forests(x, np.arange(n_rows)[None], 50, 42, 0.05)
    rows = np.vstack([rng.normal(80, 20, (2000, 6)).round(0), x[0], np.full((1, 6), np.inf), np.full((1, 6), -np.inf)])
    trees = feat[0], split[0], size[0]
    np.testing.assert_array_equal(O._path_lengths(*trees)(rows), O._walked_lengths(*trees)(rows))
