"""Statistical outlier detection with an isolation forest.

Each reading becomes six numeric features. A forest (Liu, Ting and Zhou,
"Isolation Forest", ICDM 2008) is fitted on a patient's first ``warmup``
readings; every reading from the ``warmup``-th on is scored, and scores
above the forest's cut-off are outliers. Two scopes:

* ``shared``: one forest, fitted on the first patient to reach ``warmup``
  readings, scores every patient. The forest is a small bounded table
  (``n_trees`` trees of at most ``2^(depth+1) - 1`` nodes), so it is shipped
  to every task and scoring is a projection.
* ``patient``: one forest per patient, fitted on that patient's own warm-up
  rows. These travel to the readings on ``(patient_id, block)``, where
  ``block`` splits a busy patient's readings, so that many tasks score them.

Every random choice (row sample, split feature, split point) is a hash of
the seed, the tree and the node, so the fitted forest does not depend on
partitioning, task order or retries.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vitalwatch.functions.parsing import blood_pressure_parts
from vitalwatch.operators.ordinal import key_ordinal
from vitalwatch.schema import FEATURES, FINDINGS, SNAPSHOT_FIELDS

# The functions below run inside Python workers. Shipping them by value lets
# executors run them without the package installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_WARMUP = 10
DEFAULT_TREES = 100
DEFAULT_SEED = 42
DEFAULT_CONTAMINATION = 0.05
# Largest sub-sample a tree is grown on.
MAX_SAMPLES = 256
# Readings one scoring task holds for one patient at a time.
DEFAULT_BLOCK_ROWS = 200_000
# Patients whose forests are grown at once.
FORESTS = 64

NODE_FIELDS = [
    StructField("tree", IntegerType()),
    StructField("node", IntegerType()),
    StructField("feature", IntegerType()),
    StructField("split", DoubleType()),
    StructField("size", LongType()),
    StructField("psi", LongType()),
    StructField("cutoff", DoubleType()),
]
SHARED_MODEL_SCHEMA = StructType(NODE_FIELDS)
PATIENT_MODEL_SCHEMA = StructType([StructField("patient_id", StringType())] + NODE_FIELDS)
SCORE_FIELDS = [
    StructField("seq", LongType()),
    StructField("patient_id", StringType()),
    StructField("n", LongType()),
    StructField("score", DoubleType()),
    StructField("is_outlier", BooleanType()),
]
SCORES_SCHEMA = StructType(SCORE_FIELDS)


# --- features -----------------------------------------------------------------

def feature_columns() -> list:
    """The six features in model order: missing or NaN numbers and unparsable pressures become 0.0."""
    sys_, dia = blood_pressure_parts("blood_pressure")
    zero = F.lit(0.0)
    stored = {
        v: F.coalesce(F.nanvl(F.col(v), zero), zero).alias(v)
        for v in ("heart_rate", "temperature", "respiratory_rate", "oxygen_saturation")
    }
    parsed = {
        "systolic": F.coalesce(sys_.cast("double"), zero).alias("systolic"),
        "diastolic": F.coalesce(dia.cast("double"), zero).alias("diastolic"),
    }
    return [{**stored, **parsed}[f] for f in FEATURES]


def extract_features(readings: DataFrame) -> DataFrame:
    """seq and the six features of every reading."""
    return readings.select("seq", *feature_columns())


def with_history(readings: DataFrame) -> DataFrame:
    """seq, patient_id, n (position in the patient's history by seq) and the features."""
    feats = readings.select("seq", "patient_id", *feature_columns())
    return key_ordinal(feats, ["patient_id"], ["seq"])


def warmup_history(readings: DataFrame, warmup: int = DEFAULT_WARMUP) -> DataFrame:
    """The rows of ``with_history`` with ``n`` up to ``warmup``, without numbering the rest.

    Spark keeps the first ``warmup`` rows per patient of every partition before it shuffles,
    so a busy patient sends no more than that from each.
    """
    feats = readings.select("seq", "patient_id", *feature_columns())
    first = feats.withColumn("n", F.row_number().over(Window.partitionBy("patient_id").orderBy("seq")))
    return first.where(F.col("n") <= warmup).withColumn("n", F.col("n").cast("long"))


def training_set(history: DataFrame, warmup: int = DEFAULT_WARMUP) -> DataFrame:
    """The first ``warmup`` rows of the first patient to reach ``warmup`` readings.

    That patient is the one whose ``warmup``-th reading has the smallest
    seq: a one-row choice, joined back null-safely (null ids are one patient).
    """
    first = (
        history.where(F.col("n") == warmup)
        .orderBy("seq")
        .limit(1)
        .select(F.col("patient_id").alias("_chosen"))
    )
    rows = history.where(F.col("n") <= warmup)
    return rows.join(
        F.broadcast(first), rows["patient_id"].eqNullSafe(first["_chosen"]), "left_semi"
    ).select("seq", "patient_id", "n", *FEATURES)


# --- the forest on one group of rows ----------------------------------------------

_EULER = 0.5772156649


def average_path(n):
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _mix_array(*parts) -> np.ndarray:
    """A 64-bit hash of broadcast integer arrays: the splitmix64 finaliser applied per part."""
    arrays = [np.asarray(p, dtype=np.int64).astype(np.uint64) for p in parts]
    h = np.full(np.broadcast_shapes(*[a.shape for a in arrays]), 0x9E3779B97F4A7C15, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for p in arrays:
            h = h ^ p
            h = h + np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            h = h ^ (h >> np.uint64(31))
    return h


def _bounds(xs: np.ndarray, cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of rows, and lowest and highest value of each feature, in each of ``cells`` cells."""
    order = np.argsort(cell, kind="stable")
    size = np.bincount(cell, minlength=cells)
    filled = np.flatnonzero(size)
    starts = (np.cumsum(size) - size)[filled]
    columns = np.ascontiguousarray(xs[order].T)
    lows, highs = np.full((cells, xs.shape[1]), np.inf), np.full((cells, xs.shape[1]), -np.inf)
    if len(filled):
        lows[filled] = np.minimum.reduceat(columns, starts, axis=1).T
        highs[filled] = np.maximum.reduceat(columns, starts, axis=1).T
    return size, lows, highs


def _grow_trees(xs: np.ndarray, number: np.ndarray, seed: int, depth_limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, split and size of every node, indexed [tree, node], grown level by level for all trees at once.

    ``xs`` holds each tree's sampled rows, shape (trees, psi, features), and
    ``number`` each tree's number in its forest. Heap numbering; the feature is
    -1 at leaves and -2 where there is no node. A node is a leaf at the depth
    limit, with at most one row, or when no feature varies in it; otherwise it
    splits a varying feature chosen by hash at a hashed point between the
    feature's min and max.
    """
    n_trees, psi, n_feat = xs.shape
    nodes = (n_trees, (2 << depth_limit) - 1)
    feature, split, sizes = np.full(nodes, -2, dtype=np.int64), np.full(nodes, np.nan), np.zeros(nodes, dtype=np.int64)
    rows, tree = xs.reshape(-1, n_feat), np.repeat(np.arange(n_trees), psi)
    local = np.zeros(len(rows), dtype=np.int64)  # node of each row within its level
    alive = np.ones((n_trees, 1), dtype=bool)
    for depth in range(depth_limit + 1):
        width = 1 << depth
        size, lows, highs = _bounds(rows, tree * width + local, n_trees * width)
        varying = lows < highs
        n_var = varying.sum(axis=1)
        inner = alive.ravel() & (depth < depth_limit) & (size > 1) & (n_var > 0)
        level = slice(width - 1, 2 * width - 1)
        sizes[:, level] = size.reshape(n_trees, width)
        feature[:, level][alive] = -1
        at = np.flatnonzero(inner)
        if not len(at):
            break
        t, j = at // width, at % width
        node = width - 1 + j
        pick = (_mix_array(seed, number[t], node, 1) % n_var[at].astype(np.uint64)).astype(np.int64)
        feat = np.argmax(np.cumsum(varying[at], axis=1) > pick[:, None], axis=1)
        lo, hi = lows[at, feat], highs[at, feat]
        u = (_mix_array(seed, number[t], node, 2) >> np.uint64(11)).astype(np.float64) / float(1 << 53)
        feature[t, node], split[t, node] = feat, lo + u * (hi - lo)

        goes_on = inner[tree * width + local]
        rows, tree, local = rows[goes_on], tree[goes_on], local[goes_on]
        node = width - 1 + local
        left = rows[np.arange(len(rows)), feature[tree, node]] < split[tree, node]
        local = np.where(left, 2 * local, 2 * local + 1)
        alive = np.repeat(inner.reshape(n_trees, width), 2, axis=1)
    return feature, split, sizes


def _dense(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Tree arrays indexed [tree, node]: feature (-1 leaf, -2 absent), split, leaf size."""
    n_trees = int(nodes["tree"].max()) + 1
    width = int(nodes["node"].max()) + 1
    feat = np.full((n_trees, width), -2, dtype=np.int64)
    split = np.zeros((n_trees, width))
    size = np.zeros((n_trees, width))
    t = nodes["tree"].to_numpy(dtype=np.int64)
    k = nodes["node"].to_numpy(dtype=np.int64)
    feat[t, k] = nodes["feature"].to_numpy(dtype=np.int64)
    split[t, k] = nodes["split"].to_numpy(dtype=float)
    size[t, k] = nodes["size"].to_numpy(dtype=float)
    return feat, split, size, int(nodes["psi"].iloc[0])


#: Depth up to which the ends of all paths of a tree fit the bits of one number.
_BIT_DEPTH = 6


def _path_lengths(feat: np.ndarray, split: np.ndarray, size: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from rows to their path length in every tree, shape (rows, trees), for trees of depth _BIT_DEPTH at most.

    Each place at the bottom of a tree is a bit. A split that sends a row to the
    right rules out the places on its left, and the first place left over is
    where the row ends. What the splits of one feature rule out depends only on
    how many of them lie at or below the row's value, so it is looked up.
    """
    n_trees, width = feat.shape
    depth = np.floor(np.log2(np.arange(width) + 1)).astype(np.int64)
    deepest = int(depth[-1])
    reach = 1 << (deepest - depth)  # places below a node, the first of them being
    first = (np.arange(width) + 1 - (1 << depth)) * reach
    kind = np.uint16 if deepest <= 4 else np.uint64
    bits = np.iinfo(kind).max
    rules_out = np.array([bits ^ (((1 << (int(r) // 2)) - 1) << int(f)) for r, f in zip(reach, first, strict=True)], dtype=kind)
    ends = np.zeros((n_trees, 1 << deepest))
    t, k = np.nonzero(feat == -1)
    ends[t, first[k]] = depth[k] + average_path(size[t, k])
    tables = []
    for f in np.unique(feat[feat >= 0]):
        t, k = np.nonzero(feat == f)
        order = np.argsort(split[t, k], kind="stable")
        t, k = t[order], k[order]
        left_over = np.full((len(t) + 1, n_trees), bits, dtype=kind)
        left_over[np.arange(1, len(t) + 1), t] = rules_out[k]
        tables.append((f, split[t, k], np.bitwise_and.accumulate(left_over, axis=0)))
    tree = np.arange(n_trees) << deepest

    def lengths(rows: np.ndarray) -> np.ndarray:
        places = np.full((len(rows), n_trees), bits, dtype=kind)
        for f, splits, left_over in tables:
            places &= left_over[np.searchsorted(splits, rows[:, f], side="right")]
        lowest = places & (~places + kind(1))
        return ends.ravel()[tree + np.bitwise_count(lowest - kind(1))]

    return lengths


def _walked_lengths(feat: np.ndarray, split: np.ndarray, size: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """``_path_lengths`` for trees of any depth, walking all of them together."""
    trees = np.arange(len(feat))[None, :]

    def lengths(rows: np.ndarray) -> np.ndarray:
        at = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(feat)), dtype=np.int64)
        depth = np.zeros((len(rows), len(feat)))
        while (inner := (f := feat[trees, node]) >= 0).any():
            left = rows[at, np.maximum(f, 0)] < split[trees, node]
            node = np.where(inner, np.where(left, 2 * node + 1, 2 * node + 2), node)
            depth += inner
        return depth + average_path(size[trees, node])

    return lengths


def _scores(x: np.ndarray, feat: np.ndarray, split: np.ndarray, size: np.ndarray, psi: int, chunk: int = 4096) -> np.ndarray:
    """Anomaly scores of the rows of x under the trees of ``_grow_trees``, ``chunk`` rows at a time."""
    if psi <= 1:
        return np.ones(len(x))
    split = np.where(np.isnan(split), 0.0, split)
    lengths = (_path_lengths if feat.shape[1] < 2 << _BIT_DEPTH else _walked_lengths)(feat, split, size)
    mean_path = np.empty(len(x))
    for start in range(0, len(x), chunk):
        mean_path[start : start + chunk] = lengths(x[start : start + chunk]).sum(axis=1) / len(feat)
    return np.power(2.0, -mean_path / average_path(np.array([psi]))[0])


def score_matrix(x: np.ndarray, nodes: pd.DataFrame, chunk: int = 4096) -> np.ndarray:
    """Anomaly scores 2^(-E[h(x)] / c(psi)) of the rows of x under a forest's node table."""
    return _scores(x, *_dense(nodes), chunk)


def _fit_forests(
    x: np.ndarray, seqs: np.ndarray, n_trees: int, seed: int, contamination: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]:
    """Feature, split and size of all nodes, indexed [forest, tree, node], psi, and the cut-off of each forest.

    ``x`` has the training rows of each forest by seq, shape (forests, rows, features).

    Each tree takes ``psi = min(256, rows)`` rows without replacement, ranked
    by a hash of (seed, tree, seq), and grows to depth ceil(log2 psi). The
    cut-off is the (1 - contamination) quantile, linearly interpolated, of the
    training rows' own scores.
    """
    forests, n_rows, n_feat = x.shape
    psi = min(MAX_SAMPLES, n_rows)
    depth_limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
    ranks = np.argsort(_mix_array(seed, np.arange(n_trees)[None, :, None], seqs[:, None, :]), axis=2, kind="stable")[:, :, :psi]
    sampled = x[np.arange(forests)[:, None, None], ranks].reshape(forests * n_trees, psi, n_feat)
    grown = _grow_trees(sampled, np.tile(np.arange(n_trees), forests), seed, depth_limit)
    feat, split, size = (a.reshape(forests, n_trees, -1) for a in grown)
    scores = np.array([_scores(x[k], feat[k], split[k], size[k], psi) for k in range(forests)])
    cutoff = np.quantile(scores, 1.0 - contamination, axis=1) if n_rows else np.full(forests, np.nan)
    return feat, split, size, psi, cutoff


def fit_forest_frame(
    train: pd.DataFrame,
    n_trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    contamination: float = DEFAULT_CONTAMINATION,
) -> pd.DataFrame:
    """Node table of a forest grown on the rows of ``train``, with its cut-off (see ``_fit_forests``)."""
    train = train.sort_values("seq")
    x, seqs = train[FEATURES].to_numpy(dtype=float), train["seq"].to_numpy(dtype=np.int64)
    feat, split, size, psi, cutoff = _fit_forests(x[None], seqs[None], n_trees, seed, contamination)
    _, tree, node = np.nonzero(feat > -2)
    nodes = pd.DataFrame({"tree": tree, "node": node, "feature": feat[0, tree, node], "split": split[0, tree, node], "size": size[0, tree, node]})
    nodes["psi"], nodes["cutoff"] = psi, float(cutoff[0])
    return nodes.astype({"tree": "int32", "node": "int32", "feature": "int32", "size": "int64", "psi": "int64"})


# --- Spark operators ----------------------------------------------------------

def _python_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partitions on ``keys`` into a fixed number of partitions.

    The grouped Python stages are small in bytes but heavy in CPU. Adaptive
    execution would coalesce their small shuffle output into a few tasks;
    an explicit partition count keeps them spread, and the grouping reuses
    this partitioning without another exchange.
    """
    return df.repartition(_python_partitions(df), *keys)

def fit_shared_forest(
    training: DataFrame,
    n_trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """One forest's node table, fitted on all rows of ``training`` (one group)."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_forest_frame(pdf, n_trees, seed, contamination)[[f.name for f in NODE_FIELDS]]

    return (
        training.select("seq", *FEATURES)
        .withColumn("_model", F.lit(0))
        .groupBy("_model")
        .applyInPandas(lambda pdf: fit(pdf.drop(columns="_model")), SHARED_MODEL_SCHEMA)
    )


def fit_patient_forests(
    history: DataFrame,
    warmup: int = DEFAULT_WARMUP,
    n_trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """One forest per patient with ``warmup`` readings, fitted on exactly those first rows.

    Only rows with ``n <= warmup`` are gathered, so no patient has more than ``warmup``.
    The forests of many patients are grown at once.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FORESTS):
                part = batch.slice(start, FORESTS)
                rows = part.column(1).flatten()
                columns = [rows.field(k).to_numpy(zero_copy_only=False).reshape(-1, warmup) for k in range(len(FEATURES) + 1)]
                feat, split, size, psi, cutoff = _fit_forests(np.stack(columns[1:], axis=2), columns[0], n_trees, seed, contamination)
                forest, tree, node = at = np.nonzero(feat > -2)
                same = np.full(len(forest), psi)
                split = pa.array(split[at], from_pandas=True)  # null at leaves
                values = [part.column(0).take(pa.array(forest)), tree, node, feat[at], split, size[at], same, cutoff[forest]]
                yield pa.RecordBatch.from_arrays([pa.array(v).cast(t) for v, t in zip(values, types, strict=True)], names)

    names = PATIENT_MODEL_SCHEMA.names
    types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.float64()]
    rows = history.where(F.col("n") <= warmup).select("patient_id", F.struct("seq", *FEATURES).alias("row"))
    patients = _spread(rows, "patient_id").groupBy("patient_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return patients.where(F.size("rows") == warmup).mapInArrow(fit, PATIENT_MODEL_SCHEMA)


def scored_frame(pdf: pd.DataFrame, nodes: pd.DataFrame | None, warmup: int) -> pd.DataFrame:
    """seq, patient_id, n, score and flag of history rows under a forest (None: no forest yet)."""
    score = np.full(len(pdf), np.nan)
    eligible = (pdf["n"] >= warmup).to_numpy()
    if nodes is not None and len(nodes) and eligible.any():
        score[eligible] = score_matrix(pdf.loc[eligible, FEATURES].to_numpy(dtype=float), nodes)
        cutoff = float(nodes["cutoff"].iloc[0])
        flagged = eligible & (score > cutoff)
    else:
        flagged = np.zeros(len(pdf), dtype=bool)
    return pd.DataFrame(
        {
            "seq": pdf["seq"].astype("int64"),
            "patient_id": pdf["patient_id"],
            "n": pdf["n"].astype("int64"),
            "score": np.where(eligible & ~np.isnan(score), score, np.nan),
            "is_outlier": flagged,
        }
    )


def collect_model(model: DataFrame, trees: int = DEFAULT_TREES) -> pd.DataFrame:
    """Brings a shared forest to the driver, which raises an error beyond its size bound.

    A forest of ``trees`` trees has at most ``trees * (2 * MAX_SAMPLES - 1)`` nodes; no more
    than one beyond that is collected.
    """
    bound = trees * (2 * MAX_SAMPLES - 1)
    nodes = model.limit(bound + 1).toPandas()
    if len(nodes) > bound:
        raise ValueError(f"forest has more than the {bound} nodes a shared model may have")
    return nodes


def with_eligibility(readings: DataFrame, warmup: int = DEFAULT_WARMUP, warm: DataFrame | None = None) -> DataFrame:
    """Adds ``scored``: whether a reading is its patient's ``warmup``-th or a later one, by seq.

    ``warm`` has the warm-up rows if they were taken before, as by a stream.
    """
    warm = warmup_history(readings, warmup) if warm is None else warm
    last = warm.where(F.col("n") == warmup)
    last = last.select(F.col("patient_id").alias("_patient"), F.col("seq").alias("_from"))
    joined = readings.join(last, F.col("patient_id").eqNullSafe(F.col("_patient")), "left")
    return joined.withColumn("scored", F.coalesce(F.col("seq") >= F.col("_from"), F.lit(False))).drop("_patient", "_from")


def score_shared(
    readings: DataFrame, nodes: pd.DataFrame, warmup: int = DEFAULT_WARMUP, keep: tuple[str, ...] = (), warm: DataFrame | None = None
) -> DataFrame:
    """seq, patient_id, ``keep``, score and is_outlier of every reading under one shared forest.

    The forest travels with the task closure. Readings before the end of
    their patient's warm-up have a null score and are never outliers. Rows are
    dealt by seq before they are scored: walking all trees costs far more than
    moving a row, and a busy patient would else be scored by few tasks.
    """
    x = F.struct(*feature_columns())
    if len(nodes):
        score = F.pandas_udf(lambda rows: pd.Series(score_matrix(rows[FEATURES].to_numpy(dtype=float), nodes)), "double")(x)
        cutoff = float(nodes["cutoff"].iloc[0])
    else:
        score, cutoff = F.lit(None).cast("double"), 0.0
    rows = _spread(with_eligibility(readings, warmup, warm), "seq").select("seq", "patient_id", *keep, "scored", score.alias("score"))
    rows = rows.withColumn("score", F.when(F.col("scored"), F.col("score")))
    return rows.select("seq", "patient_id", *keep, "score", F.coalesce(F.col("score") > cutoff, F.lit(False)).alias("is_outlier"))


def score_per_patient(
    readings: DataFrame,
    warmup: int = DEFAULT_WARMUP,
    n_trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    contamination: float = DEFAULT_CONTAMINATION,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    warm: DataFrame | None = None,
) -> DataFrame:
    """seq, patient_id, score and is_outlier of every reading under its own patient's forest.

    The patient's warm-up rows travel to the readings and the forest is grown
    there; it is the same wherever it is grown. Busy patients are dealt over
    blocks of about ``block_rows`` readings by a hash of seq, each with its own
    copy of the warm-up rows. Patients without a full warm-up have null scores.
    ``warm`` has the warm-up rows if they were taken before, as by a stream.
    """
    warm = warmup_history(readings, warmup) if warm is None else warm
    patients = readings.groupBy("patient_id").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    busy = patients.where("blocks > 1").select(F.col("patient_id").alias("_patient"), "blocks")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.join(busy, F.col("patient_id").eqNullSafe(F.col("_patient")), "left").withColumn(
            "blocks", F.coalesce("blocks", F.lit(1))
        )

    rows = dealt(readings.select("seq", "patient_id", *feature_columns()))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("seq"), F.col("blocks")).cast("int")).drop("_patient", "blocks")
    copies = dealt(warm).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    copies = copies.select("patient_id", "block", "seq", *FEATURES).toDF("owner", "part", "at", *FEATURES)

    def run(rows: pa.Table, train: pa.Table) -> pa.Table:
        score, cutoff = np.full(len(rows), np.nan), np.inf
        if len(train) == warmup and len(rows):
            matrix = lambda table: np.stack([table[f].to_numpy() for f in FEATURES], axis=1)
            train = train.sort_by("at")
            at = train["at"].to_numpy()
            *trees, psi, cutoffs = _fit_forests(matrix(train)[None], at[None], n_trees, seed, contamination)
            eligible, cutoff = rows["seq"].to_numpy() >= at[-1], cutoffs[0]
            score[eligible] = _scores(matrix(rows)[eligible], *[a[0] for a in trees], psi)
        values = [rows["seq"], rows["patient_id"], pa.array(score, from_pandas=True), pa.array(score > cutoff)]
        return pa.table(values, ["seq", "patient_id", "score", "is_outlier"])

    return (
        _spread(rows, "patient_id", "block")
        .groupBy("patient_id", "block")
        .cogroup(_spread(copies, "owner", "part").groupBy("owner", "part"))
        .applyInArrow(run, "seq long, patient_id string, score double, is_outlier boolean")
    )


# --- results and alerts -----------------------------------------------------------

def statistical_finding() -> F.Column:
    """The single finding an outlier carries: medium severity, no value or threshold."""
    return F.array(
        F.struct(
            F.lit("statistical_anomaly").alias("vital"),
            F.lit(None).cast("double").alias("value"),
            F.lit("statistical outlier").alias("reason"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit("medium").alias("severity"),
        )
    ).cast(FINDINGS)


#: Columns that results need besides a reading's score.
RESULT_COLUMNS = ("timestamp", *SNAPSHOT_FIELDS)


def outlier_results(scores: DataFrame) -> DataFrame:
    """Detection results (seq, patient_id, timestamp, vitals, anomalies) for flagged readings scored with RESULT_COLUMNS."""
    return scores.where("is_outlier").select(
        "seq", "patient_id", "timestamp", F.struct(*SNAPSHOT_FIELDS).alias("vitals"), statistical_finding().alias("anomalies")
    )
