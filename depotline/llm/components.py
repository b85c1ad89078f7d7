"""Connected components of a graph given as a table of links, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def _tidy(links: DataFrame) -> DataFrame:
    return (
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    ).checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node it can reach.

    ``links`` has long columns a and b; direction, repeats and self-links do not
    matter. Each round ties the neighbours of a node to the smallest among them,
    first over all neighbours and then over the smaller ones, until every
    component is a star around its smallest node. The number of rounds grows with
    the logarithm of the longest chain. Nothing but a row count and a checksum
    reaches the driver.
    """
    links = _tidy(links)
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(links.select("low", "high"))
        least = both.groupBy("node").agg(F.min(F.least("node", "next")).alias("least"))
        links = _tidy(both.where("next > node").join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(least, "high")
        links = _tidy(
            joined.select(F.col("low").alias("a"), F.col("least").alias("b")).union(least.select("high", "least"))
        )
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(links.select("low", "low").distinct())
