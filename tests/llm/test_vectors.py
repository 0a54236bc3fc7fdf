"""Neighbour search and whitening against numpy over all rows, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalwatch.llm.neighbours import nearest_neighbours
from vitalwatch.llm.whitening import count_above, largest_eigenpairs, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, name string, score double, ids string, list int"
ODD = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1.0, 2.0]]


def table(spark, vectors, odd=ODD):
    rows = [None if v is None else [None if x is None else float(x) for x in v] for v in [*vectors, *odd]]
    return spark.createDataFrame([(k, v, "x", 1.0, "y", 2) for k, v in enumerate(rows)] + [(None, rows[0] if rows else None, "x", 1.0, "y", 2)], SCHEMA)


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def truth(vectors, k):
    x = np.array(vectors, np.float32).astype(float)
    for q in range(0, len(x), 5):
        if x[q].any():
            score = x @ x[q]
            order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q and x[i].any()]
            yield q, [(i, score[i]) for i in order[:k]]


def test_neighbours_of_small_tables_are_exact(spark):
    draw = np.random.default_rng(1)
    x = draw.integers(-3, 4, size=(200, 4)).astype(float)  # many copies and equal scores
    x[150:] = x[7]
    rows = table(spark, x)
    got = found(nearest_neighbours(rows.where("vec_id % 5 = 0"), rows, 12))
    assert got == dict(truth(x, 12))
    few = table(spark, x[[0, 1, 2]])
    assert {q: len(n) for q, n in found(nearest_neighbours(few, few, 12)).items()} == {0: 2, 1: 2, 2: 2}


def test_neighbours_of_larger_tables_are_nearly_all_found(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(6000, 24)) + 2 * draw.normal(size=(40, 24))[draw.integers(0, 40, 6000)]
    x[4000:] = x[11] + draw.normal(size=(2000, 24)) / 50  # near copies
    x[5500:] = x[12]
    rows = table(spark, x, [None, [float("nan")] * 24])
    got = found(nearest_neighbours(rows.where("vec_id % 5 = 0"), rows, 10))
    hits = total = 0
    for q, best in truth(x, 10):
        assert len(got[q]) == 10
        hits += len({i for i, _ in best} & {i for i, _ in got[q]})
        total += 10
        np.testing.assert_allclose([s for _, s in got[q]], [np.float32(x[q]).astype(float) @ np.float32(x[i]) for i, _ in got[q]], rtol=1e-12)
    assert hits >= 0.9 * total


@pytest.mark.parametrize("vectors", [[], [[0.0, 0.0, 0.0, 0.0]]])
def test_no_vectors_have_no_neighbours_and_no_components(spark, vectors):
    rows = table(spark, vectors, [None])
    assert nearest_neighbours(rows, rows, 3).collect() == []
    assert whitened_vectors(rows).collect() == []


@pytest.mark.parametrize("kind", ["random", "equal", "flat", "pairs"])
def test_eigenpairs(kind):
    draw = np.random.default_rng(3)
    a = draw.normal(size=(40, 40 if kind == "random" else 3))
    symmetric = {"random": a @ a.T, "flat": a @ a.T, "equal": 2 * np.eye(40), "pairs": np.diag(np.repeat(np.arange(20.0), 2))}[kind]
    all_values = np.linalg.eigvalsh(symmetric)[::-1]
    values, vectors = largest_eigenpairs(symmetric, 15)
    np.testing.assert_allclose(values, all_values[:15], atol=1e-12 * all_values[0])
    np.testing.assert_allclose(symmetric @ vectors, vectors * values, atol=1e-11 * all_values[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(15), atol=1e-9)
    for shift in (0.7, 3.3, 12.1):
        assert count_above(symmetric, shift) == (all_values > shift).sum()


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    x = np.float32(draw.normal(size=(500, 6)) @ np.diag([5, 4, 3, 2, 1, 0]) + 9).astype(float)
    rows = table(spark, x, [None, [1.0] * 5 + [None], [float("inf")] * 6, [1.0]])
    got = whitened_vectors(rows, 32, entry=lambda c: F.floor(8 * c.cast("double"))).toPandas()
    assert got["component"].max() == 5  # the last entry never changes
    x = np.floor(8 * x)
    table_ = got.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    expected = (x - x.mean(0)) @ vectors / np.sqrt(values)
    np.testing.assert_allclose(table_ * np.sign((table_ * expected).sum(0)), expected, atol=1e-9)
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), values / values.sum(), rtol=1e-9)
    deviation = ((500 * x - x.sum(0)) ** 2).sum(1).astype("int64")
    assert got.groupby("vec_id")["deviation"].first().tolist() == deviation.tolist()
    assert got["identity_error"].max() < 1e-9
    assert set(got["n"]) == {500}
