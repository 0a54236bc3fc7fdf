"""Passages that recur across documents, found with a sparse suffix array.

Of all word suffixes only those are retained that start where the text itself
says so: each window of PASSAGE words chooses, by the smallest hash of three
words, one position near its start. Windows that are equal choose the same one,
so they meet among the suffixes that begin alike. These are sorted over the
cluster and neighbours compared. A suffix whose neighbour agrees over all words
around it too needs no more. Others are extended to the left and right window
by window, in the texts of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.tables import written
from vitalwatch.llm.words import SpanHasher, WordSlice, mix, window_hashes, word_slices

#: Words that a repeated passage has at least; positions at its start of which one is retained; words that its suffix surely shares.
PASSAGE, SPREAD = 50, 16
CORE = PASSAGE - SPREAD + 1
#: A place is the first window's position times PLACES, plus how many windows follow it.
PLACES = 2 * SPREAD


def _suffixes(part: WordSlice) -> tuple[np.ndarray, ...]:
    """(row, place, hash of the first CORE words, hash of all words of its windows) of each retained suffix."""
    words = part.hashes()
    order = mix(window_hashes(words, 3) + np.uint64(1))
    start = np.arange(max(0, len(words) - PASSAGE + 1))
    rows = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
    start = start[rows[start] == rows[start + PASSAGE - 1]]
    if not len(start):
        return (np.zeros(0, np.int64),) * 4
    chosen = start + np.lib.stride_tricks.sliding_window_view(order, SPREAD)[start].argmin(1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    begin, end, at, spans = start[first], start[last], chosen[first], SpanHasher(words)
    around = mix(spans(begin, end + PASSAGE) + (at - begin).astype(np.uint64))
    place = (begin - part.first[rows[begin]]) * PLACES + end - begin
    return rows[begin], place, spans(at, at + CORE).view(np.int64), around.view(np.int64)


SUFFIX = "core long, around long, doc_id long, place long"


def _sorted_rows(core: np.ndarray, around: np.ndarray, doc_id: pa.Array, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(core), pa.array(around), doc_id, pa.array(place)], ["core", "around", "doc_id", "place"])


def passage_suffixes(docs: DataFrame) -> DataFrame:
    """(core, around, doc_id, place) of every retained suffix of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                rows, place, core, around = _suffixes(part)
                yield _sorted_rows(core, around, batch.column(0).take(pa.array(rows + part.row)), place)

    columns = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, SUFFIX)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those that a neighbour equals in core and around (``found``), or in core only (``more``).

    The first and last row of a task may have such a neighbour in another one, so ``more`` holds for them.
    """
    rows, judged = np.zeros((4, 0), np.int64), 0
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], 1)
        count = rows.shape[1]
        if not count:
            continue
        core = np.concatenate([[True], rows[0, 1:] == rows[0, :-1], [True]])
        both = np.concatenate([[False], core[1:-1] & (rows[1, 1:] == rows[1, :-1]), [False]])
        found, more = both[:-1] | both[1:], (core & ~both)[:-1] | (core & ~both)[1:]
        end = count if batch is None else count - 1  # the last row waits for the next batch
        kept = judged + np.flatnonzero((found | more)[judged:end])
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(c) for c in rows[[0, 2, 3]][:, kept]], pa.array(found[kept]), pa.array(more[kept])], ["core", "doc_id", "place", "found", "more"]
        )
        rows, judged = rows[:, max(0, end - 1) :], min(end, 1)


def _compared(rows: DataFrame, name: str) -> DataFrame:
    """``_neighbours`` over all ``rows``; one with many equals spreads over tasks."""
    order, tasks = ["core", "around", "doc_id", "place"], int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = rows.repartitionByRange(max(1, tasks), *order).sortWithinPartitions(*order)
    return written(near.mapInArrow(_neighbours, "core long, doc_id long, place long, found boolean, more boolean"), name)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of PASSAGE words at the places of a text, named by its words."""
    for batch in batches:
        places = batch.column("places")
        for part in word_slices(batch.column("text")):
            some = places.slice(part.row, len(part.first) - 1)
            place, rows = some.flatten().to_numpy(), np.repeat(np.arange(len(some)), np.diff(some.offsets.to_numpy()))
            each = place % PLACES + 1
            rows = np.repeat(rows, each)
            at = np.repeat(place // PLACES, each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            start = part.first[rows] + at
            inside = start + PASSAGE <= part.first[rows + 1]
            rows, at, start = rows[inside], at[inside], start[inside]
            name = SpanHasher(part.hashes())(start, start + PASSAGE).view(np.int64)
            yield _sorted_rows(name, np.zeros(len(name), np.int64), batch.column("doc_id").take(pa.array(rows + part.row)), at * PLACES)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start_word, end_word) of every stretch of ``docs`` (doc_id, text, any others) that occurs elsewhere too.

    A stretch is a union of runs of at least PASSAGE words that occur at least
    twice over all texts; end_word is exclusive. Words are compared by hashes of
    64 bits. Null and short texts, and rows without a doc_id, have none, nor has
    an empty table. Rows that repeat a doc_id repeat its passages.
    """
    near = _compared(passage_suffixes(docs), "suffixes")
    # Places where a neighbour differs somewhere around: look at each of their windows for itself.
    places = near.where("more").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(places, "doc_id")
    windows = _compared(texts.select("doc_id", "text", "places").mapInArrow(_windows, SUFFIX), "windows")
    # Equal windows at the borders of tasks, where neither saw the other.
    border = windows.where("more").select("core", "doc_id", "place").distinct()
    met = border.join(border.groupBy("core").count().where("count > 1").select("core"), "core", "left_semi")
    found = near.where("found").unionByName(windows.where("found")).select("doc_id", "place").unionByName(met.select("doc_id", "place"))
    start = F.floor(F.col("place") / PLACES)
    return _merged(found.select("doc_id", start.alias("start"), (start + F.col("place") % PLACES + PASSAGE).alias("end")))


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of a document as one."""
    ordered = spans.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    grouped = ordered.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, rows = batch.column(1), np.repeat(np.arange(batch.num_rows), np.diff(batch.column(1).offsets.to_numpy()))
            flat = spans.flatten()
            start, end = flat.field("start").to_numpy(), flat.field("end").to_numpy()
            if not len(start):
                continue
            shift = rows * (int(end.max()) + 2)  # documents one after another on one axis
            reach = np.maximum.accumulate(end + shift)
            first = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reach[:-1]]))
            last = np.append(first[1:], len(start)) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[first])), pa.array(start[first]), pa.array(reach[last] - shift[last])], ["doc_id", "start_word", "end_word"]
            )

    return grouped.mapInArrow(merge, "doc_id long, start_word long, end_word long")
