"""Benchmark passages in documents, found by SimHash over windows as long as the item.

A window can only resemble an item if they share a shingle, so windows are
laid where a shared one puts some item's start. Which items a window resembles
is then looked up by its fingerprint among all items of its length. Both
fingerprints are cut into blocks; by the pigeonhole principle those within the
radius nearly agree in one of them, so each item is listed under every value
near its own in each block, and blocks are matched by equality. Candidates
within the radius are confirmed on their weighted shingles: the smaller over
the larger counts of each, summed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.native import fold_ascii, let, window_hashes, words_of
from vitalwatch.llm.tables import sent_if_small, written

SHINGLE = 5
#: Bits that may differ. Sets at a similarity of 0.8 differ in 10 of 64 on average, in 3 standard deviations more once in 700 pairs, in this many hardly ever.
RADIUS = 23
#: Blocks of a fingerprint. RADIUS bits spread over them leave one with NEAR differing bits at most.
BLOCKS = 8
NEAR = RADIUS // BLOCKS
_LANES = 0x0000000100000001


def _shingles(text: str) -> Column:
    return window_hashes(words_of(fold_ascii(F.col(text).cast("string"))), SHINGLE)


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """The 64-bit SimHash of each group's shingles (column h): bit k is set if it is in most of them.

    One sum counts two bits at once, in lanes of 32 bits, so groups of up to 2**31 - 1 shingles fit.
    """
    lanes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(_LANES))).alias(f"lane{k}") for k in range(32)]
    sums = shingles.groupBy(*keys).agg(F.count("*").alias("n"), *lanes)
    bits = F.lit(0).cast("long")
    for k in range(32):
        for lane in range(2):
            count = F.shiftrightunsigned(f"lane{k}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF))
            bits = bits.bitwiseOR(F.shiftleft(F.when(2 * count > F.col("n"), 1).otherwise(0).cast("long"), k + 32 * lane))
    return sums.select(*keys, "n", bits.alias("fingerprint"))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint in BLOCKS pieces, each with its number in front."""
    width = 64 // BLOCKS
    piece = lambda k: F.shiftrightunsigned(fingerprint, k * width).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(k << width)
    return F.array(*map(piece, range(BLOCKS)))


def resembled_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``windows`` with each row of ``items`` of the same length and a fingerprint within RADIUS bits.

    Both have length and fingerprint and share no other column; the fingerprint of ``items`` is left out.
    """
    masks = [sum(1 << bit for bit in bits) for n in range(NEAR + 1) for bits in combinations(range(64 // BLOCKS), n)]
    near = F.array(*map(F.lit, masks))
    listed = items.withColumnRenamed("fingerprint", "item_print").withColumn("block", F.explode(_blocks("item_print")))
    listed = listed.withColumn("mask", F.explode(near)).withColumn("block", F.col("block").bitwiseXOR(F.col("mask"))).drop("mask")
    found = windows.withColumn("block", F.explode(_blocks("fingerprint"))).join(sent_if_small(written(listed, "listed")), ["length", "block"])
    return found.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS).drop("block", "item_print").distinct()


def benchmark_passages(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): the best window of each document for each item it contains.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    not read. A-Z is folded. Null texts, rows without an id, and items of fewer
    than five words, which have no shingle, match nothing. Rows that repeat an id
    with another text are searched each for itself and share an answer.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), _shingles("text").alias("hashes"))
    items = items.groupBy("item_id", "hashes").count().where(F.size("hashes") > 0)
    items = items.select(F.xxhash64("item_id", "hashes").alias("item"), "item_id", "hashes")
    wanted = written(items.select("item", "item_id", F.posexplode("hashes").alias("offset", "h"), F.size("hashes").alias("length")), "items")

    texts = docs.where("doc_id is not null and text is not null")
    texts = texts.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    places = texts.select("doc_id", "version", F.posexplode(_shingles("text")).alias("at", "h"))
    windows = places.join(sent_if_small(wanted), "h").select("doc_id", "version", "length", (F.col("at") - F.col("offset")).alias("start"))
    windows = written(windows.distinct(), "windows")

    shared = windows.groupBy("doc_id", "version").agg(F.collect_set(F.struct("length", "start")).alias("windows"))
    shared = sent_if_small(written(shared, "shared"))  # so that texts without a hit stay where they are
    inside = lambda h, w: F.slice(h, F.greatest(w["start"], F.lit(0)) + 1, w["length"] + F.least(w["start"], F.lit(0)))
    cut = texts.join(shared, ["doc_id", "version"]).select(
        "doc_id", "version", F.explode(let(_shingles("text"), lambda h: F.transform("windows", lambda w: F.struct(w["length"], w["start"], inside(h, w))))).alias("w")
    )
    keys = ["doc_id", "version", "length", "start"]
    cut = written(cut.toDF("doc_id", "version", "w").select("doc_id", "version", "w.*").toDF(*keys, "hashes").distinct(), "cut")
    prints = _fingerprints(cut.select(*keys, F.explode("hashes").alias("h")), keys)
    close = resembled_items(prints.drop("n"), _fingerprints(wanted, ["item", "item_id", "length"]).drop("n"))

    pairs = close.join(cut, keys).join(items.select("item", F.col("hashes").alias("item_hashes")), "item")
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    both = F.aggregate(
        F.array_intersect("hashes", "item_hashes"), F.lit(0), lambda n, h: n + F.least(times(F.col("hashes"), h), times(F.col("item_hashes"), h))
    )
    scored = pairs.select("doc_id", "item_id", "start", F.size("hashes").alias("size"), F.size("item_hashes").alias("wanted"), both.alias("both"))
    similarity = F.col("both") / (F.col("size") + F.col("wanted") - F.col("both"))
    scored = scored.withColumn("similarity", similarity).where(F.col("similarity") >= least)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "size")).alias("best"))
    start = F.greatest(-F.col("best.col2"), F.lit(0))
    return best.select("doc_id", "item_id", start.alias("start_word"), (F.col("best.size") + SHINGLE - 1).alias("n_words"), "best.similarity")


def without_benchmark(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without a doc_id stay."""
    return docs.join(benchmark_passages(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
