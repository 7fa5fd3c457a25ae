"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import Scratch


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the lowest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest_neighbour(both).withColumn("low", F.least("u", "low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node, and its neighbours below it, to the lowest of them."""
    low = _lowest_neighbour(edges)
    lower = edges.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return lower.unionByName(low.withColumnRenamed("low", "v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node it can reach) for every node that is not its own root.

    ``edges`` has the long columns ``u`` and ``v``.  The two star operations take turns until
    every component is a star around its lowest node; neither makes more edges than
    there were, and no node's neighbours are ever gathered in one place.
    """
    scratch = Scratch(edges.sparkSession, "components")
    ordered = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")))
    stars = scratch.keep(ordered)
    before, after = None, stars.agg(state).first()[0]
    while before != after:
        last, stars = stars, scratch.keep(_small_star(_large_star(stars)))
        before, after = after, stars.agg(state).first()[0]
        scratch.drop(last)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
