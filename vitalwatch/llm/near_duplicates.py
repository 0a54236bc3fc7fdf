"""Near-duplicate documents by one-permutation MinHash.

Each document is one hash per shingle, dealt over bins by its leading bits;
the smallest hash of a bin is its entry. An empty bin borrows the entry of
the filled bin that comes first in its own fixed random order of bins, which
keeps the collision rate of two sets at their Jaccard similarity. Bands of
bins name buckets. In a bucket every member is paired with the smallest
document only, and pairs are confirmed on the full shingle sets. Where that
leaves a bucket with several components, its members are compared in blocks,
so no link that shares a bucket is lost and buckets of one group stay linear.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.llm.components import components
from vitalwatch.llm.tables import sent_if_small, written
from vitalwatch.llm.words import mix, shingle_sets, word_slices

#: Two sets at a similarity of 0.8 miss each other in all bands once in about 30,000 pairs.
BANDS, ROWS = 44, 7
#: Members of a bucket that are compared at once.
BLOCK = 1024


@functools.cache
def _bin_order(bins: int) -> np.ndarray:
    """For each bin, a rank of every other bin in its random order."""
    grid = np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins)
    return (mix(grid + np.uint64(77)) >> np.uint64(32)).astype(np.uint32)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set of hashes."""
    at = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(at, prepend=np.uint64(bins)) != 0)
    filled = at[first].astype(np.int64)
    entries = np.zeros(bins, np.uint64)
    entries[filled] = shingles[first]
    empty = np.ones(bins, bool)
    empty[filled] = False
    empty = np.flatnonzero(empty)
    if len(empty):
        entries[empty] = entries[filled[_bin_order(bins)[np.ix_(empty, filled)].argmin(1)]]
    return entries


def _bucket_keys(entries: np.ndarray, bands: int) -> np.ndarray:
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in entries.reshape(bands, -1).T:
        total = total * np.uint64(0xD6E8FEB86659FD93) + column
    return mix(total)


def shingle_sketches(docs: DataFrame, words: int = 2, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, set_hash, buckets) of every row; no hash and no buckets without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, keys = [], [], []
            for part in word_slices(batch.column(1)):
                for found in shingle_sets(part, words):
                    counts.append(len(found))
                    names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    keys.append(_bucket_keys(signature(found, bands * rows), bands) if len(found) else np.zeros(0, np.uint64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            values = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(values))],
                ["doc_id", "n_shingles", "set_hash", "buckets"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sketch, "doc_id long, n_shingles long, set_hash binary, buckets array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            right = (s for part in word_slices(batch.column(3)) for s in shingle_sets(part, words))
            left = (s for part in word_slices(batch.column(2)) for s in shingle_sets(part, words))
            for k, (x, y) in enumerate(zip(left, right, strict=True)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[k] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _meetings(placed: DataFrame) -> DataFrame:
    """(bucket, one, two, asks, b, component): blocks in which the members of a bucket meet that lie in different components.

    ``placed`` has bucket, b, component, the bucket's size n, and of its largest
    component the name and size. Members outside that one (``asks``) meet all
    members, so a bucket of one large group and few others costs no more than its size.
    """
    blocks = lambda size: F.greatest(F.ceil(size / BLOCK), F.lit(1)).cast("int")
    minor_blocks, all_blocks = blocks(F.col("n") - F.col("largest.size")), blocks(F.col("n"))
    block = lambda count: F.pmod(F.xxhash64("b"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    minors = placed.where(F.col("component") != F.col("largest.component"))
    met = minors.withColumns({"one": block(minor_blocks), "asks": F.lit(True)}).withColumn("two", every(all_blocks)).unionByName(
        placed.withColumns({"two": block(all_blocks), "asks": F.lit(False)}).withColumn("one", every(minor_blocks))
    )
    return met.select("bucket", "one", "two", "asks", "b", "component")


def _links_between(placed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between members of one bucket in different components, one at least for each two linked ones.

    In each block one product of matrices counts the shingles that any two members share.
    """

    def compare(group: pa.Table) -> pa.Table:
        sets = [s for part in word_slices(group.column("text")) for s in shingle_sets(part, words)]
        sizes, asks = np.array([len(s) for s in sets]), group.column("asks").to_numpy()
        _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[at]  # what only one member has is never shared
        both = np.zeros((asks.sum(), (~asks).sum()), np.float32)
        for low in range(0, int(column.max(initial=-1)) + 1, BLOCK):
            some = (column >= low) & (column < low + BLOCK)
            has = np.zeros((len(sets), BLOCK), np.float32)
            has[owner[some], column[some] - low] = 1
            both += has[asks] @ has[~asks].T
        component, names = group.column("component").to_numpy(), group.column("b").to_numpy()
        joint = sizes[asks][:, None] + sizes[~asks] - both
        x, y = np.nonzero((both > 0) & (100 * both >= percent * joint) & (component[asks][:, None] != component[~asks]))
        _, first = np.unique(np.stack([component[asks][x], component[~asks][y]]), axis=1, return_index=True)
        return pa.table({"a": names[asks][x[first]], "b": names[~asks][y[first]]})

    met = _meetings(placed).withColumnRenamed("b", "id").join(texts, "id").withColumnRenamed("id", "b")
    return met.groupBy("bucket", "one", "two").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text, any others).

    Documents are linked when ``percent`` of their joint distinct shingles of
    ``words`` words (A-Z folded) are shared. component_id is the smallest
    doc_id reachable over links, and that document is kept.

    Null and blank texts have no shingles and link with nothing. Rows that
    repeat a doc_id count as one document. A row without a doc_id can't be
    named by a link: its component_id is null and it is kept. Other columns
    are not read. An empty table gives an empty result.
    """
    sketches = written(shingle_sketches(docs, words, bands, rows), "sketches")
    named = sketches.where("doc_id is not null")
    groups = named.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("a"))
    groups = written(groups, "groups")
    copies = named.join(groups, "set_hash").where("doc_id != a").select("a", F.col("doc_id").alias("b"))
    heads = named.join(groups, [named["set_hash"] == groups["set_hash"], named["doc_id"] == groups["a"]], "left_semi")
    members = heads.dropDuplicates(["doc_id", "set_hash"]).select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = written(members.join(shared, "bucket").select("bucket", "a", F.col("doc_id").alias("b")), "buckets")

    # Only documents that share a bucket are compared; the texts of others are not moved.
    sharing = sent_if_small(written(members.select(F.col("b").alias("id")).distinct(), "sharing"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    texts = written(texts.join(sharing, "id", "left_semi"), "texts")
    firsts = written(_confirmed(members.where("a != b").select("a", "b").distinct(), texts, words, percent), "links")
    found = written(components(firsts), "components")
    # Buckets whose members the first pairs did not bring together: compare what still lies apart.
    placed = members.join(found, members["b"] == found["node"], "left").select("bucket", "b", F.coalesce("component_id", "b").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    apart = sizes.groupBy("bucket").agg(F.sum("size").alias("n"), F.count("*").alias("parts"), F.max(F.struct("size", "component")).alias("largest"))
    placed = written(placed.join(apart.where("parts > 1 and n > 2").drop("parts"), "bucket"), "apart")
    links = firsts.unionByName(_links_between(placed, texts, words, percent)).unionByName(copies)
    found = components(links)
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found, sketches["doc_id"] == found["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without near-duplicates: the kept document of each group, and rows without a doc_id.

    Of rows that repeat both doc_id and text one stays. Different texts of one
    doc_id are documents of their own.
    """
    names = []
    for name in ("document_of_row", "turn_of_row", "shared_id"):
        while name in docs.columns:
            name += "_"
        names.append(name)
    document, turn, shared = names
    named, text_hash = docs.where("doc_id is not null"), F.xxhash64("text")
    several = named.groupBy("doc_id").agg(F.min(text_hash).alias("low"), F.max(text_hash).alias("high")).where("low != high")
    several = written(several.select(F.col("doc_id").alias(shared)), "shared_ids")
    # Above all usual ids, so that a group still keeps its smallest doc_id.
    apart = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = named.join(several, F.col("doc_id") == F.col(shared), "left")
    rows = rows.withColumn(document, F.when(F.col(shared).isNull(), F.col("doc_id").cast("long")).otherwise(apart))
    kept = near_duplicates(rows.select(F.col(document).alias("doc_id"), "text"), **settings).where("kept")
    rows = rows.join(kept.select(F.col("doc_id").alias(document)).distinct(), document, "left_semi")
    rows = rows.withColumn(turn, F.row_number().over(Window.partitionBy(document).orderBy("text"))).where(F.col(turn) == 1)
    return rows.select(docs.columns).unionByName(docs.where("doc_id is null"))
