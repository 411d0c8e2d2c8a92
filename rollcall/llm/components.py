"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rollcall.sources.staging import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest node linked to it or itself, as ``low``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node in ``links``.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeated rows and links of a node to itself don't matter. Every round hangs each
    node's neighbours on the smallest of them, first the larger ones, then the
    smaller (alternating large-star and small-star steps), until all nodes hang on
    their component's smallest. Rounds grow with the logarithm of the graph's
    diameter and a node's neighbours are never gathered: they are only joined to a
    minimum, which Spark splits for a node with very many.
    """
    state = None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = stored(links.distinct(), "component-links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
                    .groupBy("node").agg(F.min("component").alias("component")))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_nearest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(links.filter("a = b")).distinct())
        lows = _nearest(large)
        links = (large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lows.select("a", F.col("low").alias("b"))))
