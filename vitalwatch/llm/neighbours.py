"""Nearest neighbours by inner product, from inverted lists scanned a few dimensions at a time.

Vectors are dealt over lists by their nearest centre. A query probes the lists
with the nearest centres; how many is measured on trial queries, whose true
neighbours are searched over all rows. Within a list vectors are rotated at
random and cut into blocks of columns. After each block the distance so far
is tested: a random direction spreads a vector's length evenly, so a candidate
whose part is too large for any distance that still counts is abandoned.

The centres come from a sample, whose size grows with the square root of the
table. Every query is compared with the whole sample first. That gives the
least score worth looking for before any list is opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.llm.tables import written
from vitalwatch.llm.vectors import matrix, usable_vectors

#: Vectors sampled for each list; queries tried out; share of their neighbours that the probed lists hold.
SAMPLED, TRIALS, FOUND = 16, 128, 0.97
#: Vectors that a task holds at once, and queries that it compares with them at once.
CELL_ROWS, AT_ONCE = 100_000, 256
#: Columns of a block; standard deviations above its mean at which a partial distance is given up.
BLOCK, DEVIATIONS = 16, 2.33


def _name() -> Column:
    """128 bits that stand for a vector."""
    return F.struct(F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high"))


def _distinct(rows: DataFrame, keep: int) -> DataFrame:
    """(name, vector, ids) of each distinct vector; ``ids`` are its ``keep`` smallest keys, as no more can be among the nearest."""
    rank = F.dense_rank().over(Window.partitionBy("name").orderBy("key"))
    rows = rows.select(_name().alias("name"), F.col("key").cast("long").alias("key"), "vector").withColumn("rank", rank).where(F.col("rank") <= keep)
    return rows.groupBy("name").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("key")).alias("ids"))


def _sampled(wanted: int, rows: int, salt: int) -> Column:
    """Whether a vector belongs to a sample of about ``wanted`` of ``rows``, by a hash of its name; all do if there are fewer."""
    return F.pmod(F.xxhash64(F.lit(salt), "name"), F.lit(1 << 40)) < int(min(1.0, wanted / max(rows, 1)) * (1 << 40))


def _centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` cluster centres of the sampled vectors, by Lloyd's method."""
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:count]]
    for _ in range(rounds):
        own = _closeness(sample, centres).argmax(1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _closeness(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Larger for nearer centres: the squared distance, halved and turned, without the vector's own length."""
    return vectors @ centres.T - (centres**2).sum(1) / 2


def _best(owner: np.ndarray, score: np.ndarray, first_id: np.ndarray, keep: int) -> np.ndarray:
    """Positions of each owner's ``keep`` largest scores, grouped by owner; of equal scores the smallest id counts first."""
    order = np.lexsort((first_id, -score, owner))
    sorted_owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < keep]


def _top(scores: np.ndarray, first_id: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``keep`` largest entries of each row, as in ``_best``."""
    least = np.partition(scores, -keep, 1)[:, [-keep]] if scores.shape[1] > keep else -np.inf
    row, column = np.nonzero(scores >= least)
    best = _best(row, scores[row, column], first_id[column], keep)
    return row[best], column[best]


class _Cell:
    """The vectors of some lists, rotated and cut into blocks of columns."""

    def __init__(self, lists: np.ndarray, vectors: np.ndarray, ids: pa.Array, rotation: np.ndarray, centres: np.ndarray) -> None:
        order = np.argsort(lists, kind="stable")
        self.vectors, self.ids, self.rotation = vectors[order], ids.take(pa.array(order)), rotation
        self.first_id = self.ids.flatten().to_numpy().take(self.ids.offsets.to_numpy()[:-1] - self.ids.offsets[0].as_py())
        held, starts = np.unique(lists[order], return_index=True)
        self.centres, self.ends = centres[held], np.append(starts, len(order))
        self.rotated, self.squares = self.vectors @ rotation, (self.vectors**2).sum(1)

    def _close(self, queries: np.ndarray, rotated: np.ndarray, span: slice, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector of the list) that no test gave up."""
        width, items = queries.shape[1], self.rotated[span]
        # An inner product above the bound means a squared distance below this one.
        limit = (queries**2).sum(1)[:, None] + self.squares[span]
        limit = limit * (1 + 1e-9) - 2 * bound[:, None]
        q, x = np.nonzero(limit >= 0)
        part = np.zeros(limit.shape)
        for start in range(0, width, BLOCK):
            block = slice(start, start + BLOCK)
            if 4 * len(q) > limit.size:  # most are still in: one product of matrices serves them all
                ours, theirs = rotated[:, block], items[:, block]
                part += (ours**2).sum(1)[:, None] + (theirs**2).sum(1) - 2 * ours @ theirs.T
            else:
                part[q, x] += ((rotated[q, block] - items[x, block]) ** 2).sum(1)
            share = min(1.0, (start + BLOCK) / width)
            most = share + DEVIATIONS * math.sqrt(2 * share * (1 - share) / (width + 2))
            stay = part[q, x] <= limit[q, x] * most
            q, x = q[stay], x[stay]
        return q, x

    def nearest(self, queries: np.ndarray, bound: np.ndarray, reach: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
        """(query, vector, score) of each query's ``keep`` best in the lists that it reaches."""
        rotated, bound = queries @ self.rotation, bound.copy()
        probed = _closeness(queries, self.centres) >= reach[:, None]
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for k in range(len(self.centres)):
            asks, span = np.flatnonzero(probed[:, k]), slice(self.ends[k], self.ends[k + 1])
            q, x = self._close(queries[asks], rotated[asks], span, bound[asks])
            q, x = asks[q], x + span.start
            score = np.einsum("ij,ij->i", queries[q], self.vectors[x])
            owner, vector, score = (np.concatenate(both) for both in zip(best, (q, x, score), strict=True))
            top = _best(owner, score, self.first_id[vector], keep)
            best = owner, vector, score = owner[top], vector[top], score[top]
            full = np.flatnonzero(np.bincount(owner, minlength=len(queries)) == keep)
            bound[full] = np.maximum(bound[full], score[np.searchsorted(owner, full, "right") - 1])
        return best


FOUND_FIELDS = "name struct<low:bigint,high:bigint>, score double, ids array<bigint>"


def _found(names: pa.Array, scores: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([names, pa.array(scores), ids], ["name", "score", "ids"])


def _search(rotation: np.ndarray, centres: np.ndarray, keep: int):
    """A task's rows, sorted by cell with the vectors before the queries: each query's best in its cells."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, cell = -1, [], None
        for batch in batches:
            kind = 2 * batch.column("cell").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(kind, prepend=-1, append=-1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                part, asks = batch.slice(start, end - start), kind[start] % 2
                if kind[start] // 2 != number:
                    number, held, cell = kind[start] // 2, [], None
                if not asks:
                    held.append(part)
                elif held or cell:
                    if cell is None:
                        rows, held = pa.Table.from_batches(held).combine_chunks(), []
                        column = lambda name: rows.column(name).chunk(0)
                        cell = _Cell(column("list").to_numpy(), matrix(column("vector"), len(rotation)), column("ids"), rotation, centres)
                    for at in range(0, len(part), AT_ONCE):
                        some = part.slice(at, AT_ONCE)
                        bound, reach = some.column("bound").to_numpy(), some.column("reach").to_numpy()
                        q, x, score = cell.nearest(matrix(some.column("vector"), len(rotation)), bound, reach, keep)
                        yield _found(some.column("name").take(pa.array(q)), score, cell.ids.take(pa.array(x)))

    return search


def _trial_depth(placed: DataFrame, trials: np.ndarray, sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many lists a query must probe for FOUND of the ``k`` true neighbours that the trial queries have in ``placed``."""
    width = trials.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trials @ matrix(batch.column("vector"), width).T
            q, x = _top(scores, np.arange(batch.num_rows), k + 1)
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(scores[q, x]), batch.column("list").take(pa.array(x))], ["trial", "score", "list"])

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    truth = placed.select("list", "vector").mapInArrow(nearest, "trial long, score double, list int")
    truth = truth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).toPandas()
    seen = np.sort(np.concatenate([trials @ sample.T, np.full((len(trials), k + 1), -np.inf)], 1), 1)[:, -(k + 1)]
    truth = truth[truth["score"].to_numpy() >= seen[truth["trial"].to_numpy()]]  # others have more than k sampled vectors before them
    if not len(truth):
        return 1
    depth = np.argsort(np.argsort(-_closeness(trials, centres), 1), 1)[truth["trial"], truth["list"]]
    return int(np.quantile(depth, FOUND, method="higher")) + 1


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int, query_key: str = "vec_id", key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product found for each query, itself left out.

    Scores are exact, in double precision, and ties go to the smaller vec_id;
    that a neighbour is among those found is likely, not certain (about 19 in
    20 are). Null vectors and keys, vectors of zeros, and those with null or
    non-finite entries or another length than most take no part, as query or
    as neighbour. A row that repeats a key and its vector counts once, and rows
    of the query's own key are never its neighbours. Copies of a vector are
    searched once, however many there are. With ``k`` other rows or fewer, all
    are returned; an empty table gives an empty result. Other columns are not read.
    """
    spark = rows.sparkSession
    pointing = lambda frame: frame.where(F.exists("vector", lambda x: x != 0))
    rows, width = usable_vectors(rows, key, vector)
    asked, asked_width = usable_vectors(queries, query_key, vector)
    asked = pointing(asked.where(F.lit(width == asked_width)))
    items = written(_distinct(pointing(rows), k + 1), "vectors")
    total = items.count()
    lists, keep = math.ceil(math.sqrt(total)), k + 1
    sampled = _sampled(SAMPLED * lists, total, 1)
    sample_rows = items.where(sampled).orderBy("name").select("vector", "ids").toArrow().combine_chunks()
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample_rows):
        return spark.createDataFrame([], result)
    sample, sample_ids = matrix(sample_rows.column("vector").chunk(0), width), sample_rows.column("ids").chunk(0)
    sample_first = np.array([ids[0] for ids in sample_ids.to_pylist()])
    centres = _centres(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(width, width)))[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _closeness(matrix(batch.column("vector"), width), centres).argmax(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(own), *batch.columns], ["list", "vector", "ids"])

    vector_type = items.schema["vector"].dataType.simpleString()
    placed = items.where(~sampled).select("vector", "ids").mapInArrow(place, f"list int, vector {vector_type}, ids array<bigint>")
    placed = written(placed, "lists")

    distinct = written(_distinct(asked, 1).select("name", "vector"), "queries")
    trials = distinct.where(_sampled(TRIALS, distinct.count(), 2)).select("vector").toArrow().combine_chunks()
    probes = 1
    if len(trials):
        probes = _trial_depth(placed, matrix(trials.column("vector").chunk(0), width), sample, centres, k)

    # Lists fill cells of a bounded size, a large list several; one task holds a cell at a time.
    sizes = np.zeros(lists, np.int64)
    for row in placed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cell_rows = max(1, min(CELL_ROWS, math.ceil(sizes.sum() / tasks)))
    parts = np.maximum(1, np.ceil(sizes / cell_rows)).astype(np.int64)
    ends, first, cell, room = np.zeros(lists, np.int64), np.zeros(lists, np.int64), 0, cell_rows
    for n in range(lists):
        if room < min(sizes[n], cell_rows):
            cell, room = cell + 1, cell_rows
        first[n], ends[n] = cell, cell + parts[n]
        cell, room = (cell, room - sizes[n]) if parts[n] == 1 else (cell + parts[n], cell_rows)
    cells = int(ends.max())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(at, AT_ONCE)
                vectors = matrix(batch.column("vector"), width)
                q, x = _top(vectors @ sample.T, sample_first, keep)
                each = min(keep, len(sample))
                score = np.einsum("ij,ij->i", vectors[q], sample[x])
                bound = score.reshape(-1, each).min(1) if each == keep else np.full(len(vectors), -np.inf)
                near = _closeness(vectors, centres)
                reach = -np.partition(-near, min(probes, lists) - 1, 1)[:, min(probes, lists) - 1]
                wanted = [np.unique(np.concatenate([np.arange(first[n], ends[n]) for n in np.flatnonzero(row)])) for row in near >= reach[:, None]]
                offsets = np.arange(0, len(q) + 1, each, dtype=np.int32)
                seeds = pa.StructArray.from_arrays([pa.array(score), sample_ids.take(pa.array(x))], ["score", "ids"])
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns,
                        pa.array(bound),
                        pa.array(reach),
                        pa.array(wanted, pa.list_(pa.int32())),
                        pa.ListArray.from_arrays(pa.array(offsets), seeds),
                    ],
                    ["name", "vector", "bound", "reach", "cells", "seeds"],
                )

    fields = f"name struct<low:bigint,high:bigint>, vector {vector_type}, bound double, reach double, cells array<int>, seeds array<struct<score:double,ids:array<bigint>>>"
    asking = written(distinct.mapInArrow(ask, fields), "asking")
    cell_of = spark.createDataFrame([(n, int(first[n]), int(parts[n])) for n in range(lists)], "list int, first int, parts int")
    stored = placed.join(F.broadcast(cell_of), "list").select(
        (F.col("first") + F.pmod(F.xxhash64("ids"), F.col("parts"))).cast("int").alias("cell"), F.lit(0).alias("asks"), "list", "vector", "ids"
    )
    probing = asking.select(F.explode("cells").alias("cell"), F.lit(1).alias("asks"), "name", "vector", "bound", "reach")
    together = stored.unionByName(probing, allowMissingColumns=True).repartitionById(cells, F.col("cell")).sortWithinPartitions("cell", "asks")
    found = together.mapInArrow(_search(rotation, centres, keep), FOUND_FIELDS)
    found = found.unionByName(asking.select("name", F.inline("seeds")))

    found = found.select("name", "score", F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= keep)
    best = found.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    names = asked.select(_name().alias("name"), F.col("key").alias("query_id"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    answers = names.distinct().join(best, "name").select("query_id", F.posexplode(others).alias("at", "one"))
    return answers.select(
        F.col("query_id").cast("long"), (F.col("at") + 1).alias("rank"), F.col("one.vec_id").cast("long").alias("vec_id"), F.col("one.score").alias("score")
    )
