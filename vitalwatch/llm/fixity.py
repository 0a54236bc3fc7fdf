"""WARC files and their fixity: which records of two replicas differ, found through hash trees.

Records are hashed one by one. Ranges of offsets form the tree: a node is the
hash of its children in order, a leaf that of the records that begin in its
range, so a record that is missing or longer disturbs only its neighbours.
Replicas are compared from the roots; only branches that differ are followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.llm.tables import written

#: Bytes of offsets in a leaf, and children of a node.
LEAF_BYTES, FANOUT = 1 << 16, 16


def warc_records(pages: DataFrame, pages_a_file: int = 1000, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """(file, offset, record) of every row of ``pages`` (page_id, url, html) as a WARC 1.1 resource record.

    Files hold runs of page_id; rows without one are dealt over files of their
    own by a hash. Null url and html count as empty. Offsets are those in the
    uncompressed file. ``captured`` is the time in UTC at which the pages were
    fetched; every record must state one, so an unknown time is that of the epoch.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    page = F.col("page_id").cast("long")
    name = F.coalesce(F.floor(page / pages_a_file), -1 - F.pmod(F.xxhash64(url, html), F.lit(1 << 20)))
    digest = F.md5(F.concat_ws("\n", page, url, html))
    key = F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), key, F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), F.regexp_replace(url, "[\r\n]", "%0A"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    rows = pages.select(F.format_string("pages-%d.warc", name).alias("file"), page.alias("page"), F.concat(head, html, F.lit("\r\n\r\n")).alias("record"))
    before = Window.partitionBy("file").orderBy("page", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long").alias("offset"), "record")


def _parent(node: Column | str) -> Column:
    return F.floor(F.col(node) / FANOUT).cast("long")


def _nodes(children: DataFrame, node: Column, order: str) -> DataFrame:
    """Each node as the hash of its children's positions and hashes in order; a node has a bounded range of children."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "hash")))
    joined = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["at"], p["hash"])), ",")
    return children.groupBy("file", node.alias("node")).agg(F.sha2(joined.cast("binary"), 256).alias("hash"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of every file's tree over ``records`` (file, offset, record), record hashes first and roots last."""
    hashes = records.where("file is not null and offset is not null").select(
        "file", F.col("offset").cast("long").alias("node"), F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash")
    )
    levels = [written(hashes, "hashes")]
    last = (levels[0].agg(F.max("node")).first()[0] or 0) // LEAF_BYTES
    levels.append(_nodes(levels[0], F.floor(F.col("node") / LEAF_BYTES).cast("long"), "node"))
    while last:
        levels[-1] = written(levels[-1], "nodes")
        levels.append(_nodes(levels[-1], _parent("node"), "node"))
        last //= FANOUT
    return levels


def _grown(levels: list[DataFrame], count: int) -> list[DataFrame]:
    """The same trees with further single nodes on top, up to ``count`` levels."""
    while len(levels) < count:
        levels = [*levels, _nodes(levels[-1], _parent("node"), "node")]
    return levels


def damaged_records(records: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, status, hash, replica_hash) of every record in which ``replica`` differs from ``records``.

    Both have file, offset and record; others are not read. Status is changed,
    missing (from the replica) or extra. Rows without file or offset are left
    out, and records that share both count as one, by the smallest hash. Equal
    replicas, two empty ones included, give no rows.
    """
    one, other = hash_tree(records), hash_tree(replica)
    count = max(len(one), len(other))
    one, other = _grown(one, count), _grown(other, count)
    suspects = None
    for level in range(count - 1, -1, -1):
        sides = []
        for name, levels in (("hash", one), ("replica_hash", other)):
            nodes = levels[level]
            if suspects is not None:
                above = F.floor(F.col("node") / LEAF_BYTES).cast("long") if level == 0 else _parent("node")
                nodes = nodes.withColumn("above", above).join(suspects, ["file", "above"], "left_semi")
            sides.append(nodes.groupBy("file", "node").agg(F.min("hash").alias(name)))
        differ = sides[0].join(sides[1], ["file", "node"], "full_outer").where(~F.col("hash").eqNullSafe(F.col("replica_hash")))
        differ = written(differ, "differing")
        suspects = differ.select("file", F.col("node").alias("above"))
    status = F.when(F.col("hash").isNull(), "extra").when(F.col("replica_hash").isNull(), "missing").otherwise("changed")
    return differ.select("file", F.col("node").alias("offset"), status.alias("status"), "hash", "replica_hash")
