"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.sources.interim import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (columns a and b): root is the smallest node that a chain of links reaches.

    In each round, all nodes of one root move to the smallest root that any of
    them has as a neighbour, and then to that root's own root, so the rounds
    grow with the logarithm of the longest chain. A node's neighbours are only
    aggregated, never gathered. Rounds go on until no root changes.
    """
    known = links.where("a is not null and b is not null")
    both = kept(known.select("a", "b").union(known.select("b", "a")).distinct())
    found = kept(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        roots = found.select(F.col("node").alias("b"), F.col("root").alias("near"))
        near = both.join(roots, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        moves = found.join(near, "node").groupBy("root").agg(F.least("root", F.min("near")).alias("to"))
        moved = kept(found.join(moves, "root").select("node", F.col("root").alias("before"), F.col("to").alias("root")))
        above = moved.select(F.col("node").alias("root"), F.col("root").alias("to"))
        after = kept(moved.join(above, "root").select("node", "before", F.col("to").alias("root")))
        found = after.select("node", "root")
        if after.where("root != before").isEmpty():
            return found
