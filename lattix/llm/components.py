"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattix.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that it reaches) of every linked node.

    ``links`` has two id columns ``a`` and ``b``.  In each round every node
    points its larger neighbours, then its smaller ones, to the smallest of
    them, until all links are stars around their component's smallest id; the
    number of rounds grows with the logarithm of the graph's size.  Minima
    are merged before the shuffle, so a node may have any number of links.
    """
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = store(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        links = store(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("id"), "component").distinct())
