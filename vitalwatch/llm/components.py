"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """(u, v, low): every link beside the smallest node that u is linked with, itself included."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u"), F.least("u", "low").alias("low"))
    return links.join(lowest, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``links`` (a, b); component_id is the smallest node reachable.

    Each round points larger neighbours at a node's smallest one, then smaller
    neighbours too, so components turn into stars in a number of rounds that
    grows with the logarithm of their size. No group of neighbours is gathered:
    rounds are joins and minima. Links to null or to the node itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = written(links, "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = larger.where("u != v").distinct()
        smaller = _to_smallest(larger)
        smaller = smaller.select("u", F.col("low").alias("v")).unionByName(smaller.select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = written(smaller.where("u != v").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    )
