"""Toxicity of texts: averaged subword embeddings in a linear softmax.

Every run of GRAMS characters inside a word and its two borders has an
embedding, found by hash. Their average over a text feeds a linear softmax;
both are trained together, so a misspelling that was never seen shares most
of its runs with the word it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.words import LOWER, SPACE, SpanHasher, text_slices

GRAMS = (3, 4, 5)
BUCKETS = 1 << 15
#: The average runs over thousands of grams, so embeddings are read at this scale; the step of training; the pull towards zero.
SCALE, RATE, DECAY = 100.0, 0.003, 3e-4
#: Batches that even a small table is trained for.
LEAST_STEPS = 600
#: Labelled documents of each label that the model is fitted on, at most; every document is scored.
SAMPLE = 3000


def _word_grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(word of each text's word in turn, number of words up to each text, word of each gram, bucket of each gram), words distinct."""
    begins = offsets[:-1]
    padded = np.insert(np.where(SPACE[data], 32, LOWER[data]).astype(np.uint8), begins, 32)  # every text starts after a blank
    padded = np.append(padded, np.uint8(32))
    offsets = offsets + np.arange(len(offsets))
    blank = padded == 32
    start = np.flatnonzero(blank[:-1] & ~blank[1:])
    end = np.flatnonzero(~blank[:-1] & blank[1:]) + 2
    hasher = SpanHasher(padded)
    _, kinds, word = np.unique(hasher(start, end), return_index=True, return_inverse=True)
    letters = np.flatnonzero((padded & 0xC0) != 0x80)
    letters = np.append(letters, len(padded))
    low, high = np.searchsorted(letters, start[kinds]), np.searchsorted(letters, end[kinds])
    owners, buckets = [], []
    for size in GRAMS:
        count = np.maximum(high - low - size + 1, 0)
        owner = np.repeat(np.arange(len(kinds)), count)
        first = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        owners.append(owner)
        buckets.append(hasher(letters[first], letters[first + size]) & np.uint64(BUCKETS - 1))
    return word, np.searchsorted(start, offsets), np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text, as 16-bit numbers, and the share of its grams in each."""
    for _, offsets, data in text_slices(pa.array([text], pa.string())):
        word, _, owner, bucket = _word_grams(offsets, data)
        counts = np.bincount(bucket, np.bincount(word, minlength=1)[owner] if len(owner) else None, BUCKETS)
        there = np.flatnonzero(counts)
        return there.astype(np.uint16), (counts[there] / max(counts.sum(), 1)).astype(np.float32)


class SubwordModel:
    """One weight for each bucket, the product of its embedding with the softmax, an offset, and the share of label 1."""

    def __init__(self, weights: np.ndarray, offset: float, share: float) -> None:
        self.weights, self.offset, self.share = weights, offset, share

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 of every whole text; one without words has the share of label 1."""
        out, blank = np.zeros(len(texts)), np.ones(len(texts), bool)
        for row, offsets, data in text_slices(texts):
            word, upto, owner, bucket = _word_grams(offsets, data)
            kinds = int(word.max(initial=-1)) + 1
            total = np.bincount(owner, self.weights[bucket], kinds)[word]
            grams = np.bincount(owner, minlength=kinds)[word]
            total, grams = np.append(0, np.cumsum(total))[upto], np.append(0, np.cumsum(grams))[upto]
            out[row : row + len(offsets) - 1] = np.diff(total) / np.maximum(np.diff(grams), 1)
            blank[row : row + len(offsets) - 1] = np.diff(grams) == 0
        return np.where(blank, self.share, 1 / (1 + np.exp(-np.clip(out + self.offset, -50, 50))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, weights: np.ndarray, share: float, size: int = 4, epochs: int = 16, batch: int = 64) -> SubwordModel:
    """Fit embeddings of ``size`` numbers and the softmax over them jointly, with Adam and weighted rows."""
    random = np.random.default_rng(7)
    params = [random.normal(0, 0.1, (BUCKETS, size)), random.normal(0, 0.5, (size, 2)), np.zeros(2)]
    params = [p.astype(np.float32) for p in params]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    target = np.eye(2, dtype=np.float32)[toxic]
    step = 0
    for _ in range(max(epochs, LEAST_STEPS * batch // len(bags))):
        order = random.permutation(len(bags))
        for k in range(0, len(order), batch):
            rows = order[k : k + batch]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for at, r in enumerate(rows):
                x[at, bags[r][0]] = bags[r][1]
            hidden = SCALE * (x @ params[0])
            logits = hidden @ params[1] + params[2]
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - target[rows]) * weights[rows, None] / len(rows)
            step += 1
            slopes = [SCALE * (x.T @ (error @ params[1].T)) + DECAY * params[0], hidden.T @ error + DECAY * params[1], error.sum(0)]
            for p, m, s, g in zip(params, means, squares, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    gain = params[1][:, 1] - params[1][:, 0]
    return SubwordModel(SCALE * (params[0] @ gain).astype(np.float64), float(params[2][1] - params[2][0]), share)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SubwordModel:
    """Fit on at most ``sample`` labelled documents of each label, picked by a hash of doc_id, weighted back to their shares.

    ``labels`` has doc_id and toxic; null labels are left out. With no labelled
    document, or one label only, every text scores near that label's 0 or 1, and 0 without any.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    part = lambda k: known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = part(0).unionByName(part(1))  # at most 2 * sample ids
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_bag(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([b.tobytes() for b, _ in found], pa.binary()), pa.array([s.tobytes() for _, s in found], pa.binary())],
                ["doc_id", "toxic", "buckets", "shares"],
            )

    share = shares.get(1, 0) / max(sum(shares.values()), 1)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
        toxic = rows["toxic"].to_numpy().astype(np.int64)[order]
        if len(np.unique(toxic)) < 2:
            return
        view = lambda cell, kind: np.frombuffer(cell.as_buffer(), kind)  # rows are read in place, not copied
        found = [(view(b, np.uint16), view(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"], strict=True)]
        weights = np.array([shares[t] for t in (0, 1)]) / np.bincount(toxic)
        weights = (weights / weights[toxic].mean())[toxic].astype(np.float32)
        model = train([found[k] for k in order], toxic, weights, share)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.offset])], ["weights", "offset"])

    # The bounded sample meets in one task, which trains and returns the model alone.
    rows = texts.mapInArrow(bags, "doc_id long, toxic int, buckets binary, shares binary").repartition(1)
    model = rows.mapInArrow(fit, "weights binary, offset double").first()
    if model is None:
        return SubwordModel(np.zeros(BUCKETS), 50.0 * (2 * share - 1), share)
    return SubwordModel(np.frombuffer(bytes(model.weights)), model.offset, share)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text, any others); null counts as empty.

    Rows that repeat a doc_id are scored each for itself, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: SubwordModel, least: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda texts: pa.array(shared.value.scores(texts)), "double")
    return docs.where(score(F.col("text").cast("string")) < least)

