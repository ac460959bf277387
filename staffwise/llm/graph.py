"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it, then
    every node's smaller neighbours on their smallest.  Both steps keep the
    components and shorten the paths; sums per node are combined before the shuffle."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("low"))
    large = (both.filter("lo > hi").join(least, "hi")
             .select(F.col("lo").alias("hi"), F.least("hi", "low").alias("lo"))
             .distinct())
    least = large.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = (large.join(least, "hi").filter("lo > low")
             .select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
    return moved.unionByName(least.withColumnRenamed("low", "lo")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node; ``component`` is the smallest node
    that links lead to.

    ``links`` has two columns of node ids in any order and may repeat pairs; links
    with a null end or to the node itself are left out, so a node without others
    has no row.  Each round is cut with ``checkpoint()`` and its number grows with
    the logarithm of the longest path.  No links are collected.
    """
    a, b = (F.col(c) for c in links.columns)
    links = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            break
        seen, links = state, _star(links).checkpoint()
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(links.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
                         .distinct()))
