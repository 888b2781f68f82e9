"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``), where the
    component is its smallest node.

    Edges are rewired towards the smallest neighbour, first from the larger
    and then from the smaller side of each node, until every node hangs on the
    smallest one of its component; the number of rounds grows with the
    logarithm of the longest path. Neighbours are never gathered in one place:
    a node's smallest neighbour is an aggregate that is joined back.
    """

    def rewired(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if larger else links
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)

    def downward(links: DataFrame) -> DataFrame:
        return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, before = stored(downward(edges.select("a", "b")), "links"), None
    while True:
        links = stored(downward(rewired(downward(rewired(links, True)), False)), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
