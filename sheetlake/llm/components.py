"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest node it knows."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("least").alias("a"), "b").filter("a < b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b")).filter("a < b")
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node that has a link.

    Links are rewired in turns until every component is a star around its
    smallest node, which takes a number of turns that grows with the logarithm of the
    graph.  Only minima are aggregated, so a node with very many links is no hot group.
    """
    current = staged(links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
                     .filter("a < b").distinct(), "links")
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = current.agg(*digest).first()
    while True:
        current = staged(_small_star(_large_star(current)), "links")
        after = current.agg(*digest).first()
        if after == before:
            break
        before = after
    centres = current.select(F.col("a").alias("node")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        centres.select("node", F.col("node").alias("component")))
