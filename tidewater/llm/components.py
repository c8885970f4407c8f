"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each linked id: the smallest id it reaches, itself included, as (id, component).

    `links` has columns a and b. Alternating star contractions: every node
    hands its larger, then its smaller neighbours to the smallest one it knows,
    until nothing changes. Each step is a grouped minimum and a join, so no node's
    neighbours are gathered in one place.
    """
    edges = stored(_pairs(links.where("a != b")), "components")
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        edges = _pairs(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_pairs(smaller.union(least)), "components")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id a to the smaller b."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
