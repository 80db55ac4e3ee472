"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    links has the columns a and b. Links are rewired in rounds until every
    component is a star around its smallest node: first each node's larger
    neighbours, then its smaller ones, are tied to its smallest neighbour. A
    node's neighbours are only ever aggregated or joined, never gathered, so
    a node with very many links is no problem. Roots have no row of their own.
    """
    stars, before = stored(_pointing_down(links)), None
    while (state := _state(stars)) != before:
        before = state
        both = stars.select("a", "b").union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        stars = stored(_pointing_down(smaller.select("l.*")))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
