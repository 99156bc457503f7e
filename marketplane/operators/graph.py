"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketplane.session import staged


def _least(links: DataFrame, node: str, neighbour: str) -> DataFrame:
    return links.groupBy(node).agg(F.min(neighbour).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns ``a`` and ``b``).

    Links are rewired toward the smallest known neighbour, first from larger and then from smaller nodes, until they
    form stars.  A round moves at most one row per link, and the number of rounds grows with the logarithm of the
    longest path.  Links with a null end are ignored.
    """
    links = staged(links.select("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_least(both, "a", "b"), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        large = staged(large, "links")
        small = large.join(_least(large, "a", "b"), "a")
        links = staged(
            small.select("a", F.col("least").alias("b")).union(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(),
            "links")
        now = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
