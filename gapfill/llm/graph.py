"""Connected components of a distributed edge list.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every
component into a star around its smallest vertex. Every step is a minimum per
vertex, combined before its shuffle, and a join; nothing reaches the driver
but two numbers that tell whether a round changed anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfill.llm.scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect the neighbours of each vertex with its smallest neighbour: the
    larger ones in the large star, the smaller ones in the small star."""
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = both.join(low, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    to = F.explode(F.array("a", "b"))
    return moved.select(to.alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every vertex that has an edge.

    ``edges`` has the columns ``a`` and ``b``. Repeated edges, loops and
    nulls do no harm; an empty list gives an empty result.
    """
    edges = scratch.save(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        edges = scratch.save(_star(_star(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
