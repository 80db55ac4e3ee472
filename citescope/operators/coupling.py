"""Articles that build on the same literature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.operators.links import REFERENCES


def coupled_articles(links: DataFrame, min_overlap: float = 0.05) -> DataFrame:
    """(a_doi, b_doi, shared, overlap): pairs of articles whose reference lists overlap by min_overlap or more.

    links has mode, source_doi and related_doi, as from harvest_links. overlap
    is the Jaccard similarity of the sets of references, and a_doi < b_doi.

    Each list is sorted by how rarely a work is cited. Two lists of n and more
    references that overlap enough share at least min_overlap * n of them, so
    they also share one before the last min_overlap * n - 1 of either list.
    Only pairs that meet there are compared, and the most cited works rarely
    bring any together. Whole lists are joined only to pairs that met often
    enough; until then an article is a number.
    """
    cited = links.where((F.col("mode") == REFERENCES) & F.col("related_doi").isNotNull()).select(
        F.col("source_doi").alias("doi"), F.col("related_doi").alias("work")).distinct()
    times = cited.groupBy("work").agg(F.count("*").alias("times"))
    lists = (cited.join(times, "work").groupBy("doi").agg(F.array_sort(F.collect_list(F.struct("times", "work"))).alias("works"))
             .select(F.monotonically_increasing_id().alias("id"), "doi", F.col("works.work").alias("works"), F.size("works").alias("n")).checkpoint())
    pairs = close_pairs(lists, min_overlap)
    whole = lambda s: lists.select(F.col("id").alias(f"{s}_id"), F.col("doi").alias(f"{s}_doi"), F.col("works").alias(f"{s}_works"))
    both = pairs.join(whole("a"), "a_id").join(whole("b"), "b_id")
    shared = F.size(F.array_intersect("a_works", "b_works")).cast("long")
    return (both.select(F.least("a_doi", "b_doi").alias("a_doi"), F.greatest("a_doi", "b_doi").alias("b_doi"), shared.alias("shared"), "a_n", "b_n")
            .withColumn("overlap", F.col("shared") / (F.col("a_n") + F.col("b_n") - F.col("shared")))
            .where(F.col("overlap") >= min_overlap).select("a_doi", "b_doi", "shared", "overlap"))


def close_pairs(lists: DataFrame, min_overlap: float) -> DataFrame:
    """(a_id, b_id, a_n, b_n, met): all pairs of lists (id, works, n) that may overlap enough, and few others.

    As lists have the same order, the works that two of them share besides
    those where they met all lie in the end of one list. That bounds what they share.
    """
    end = lambda n: F.greatest(F.lit(0), F.ceil(n * min_overlap - 1e-9) - 1)
    heads = lists.select("id", "n", F.explode(F.slice("works", F.lit(1), (F.col("n") - end(F.col("n"))).cast("int"))).alias("work"))
    side = lambda s: heads.select("work", F.col("id").alias(f"{s}_id"), F.col("n").alias(f"{s}_n"))
    a_n, b_n = F.col("a_n"), F.col("b_n")
    near = (a_n >= b_n * min_overlap - 1e-9) & (b_n >= a_n * min_overlap - 1e-9)
    return (side("a").join(side("b"), "work").where((F.col("a_id") < F.col("b_id")) & near)
             .groupBy("a_id", "b_id", "a_n", "b_n").agg(F.count("*").alias("met"))
             .where(F.col("met") + F.greatest(end(a_n), end(b_n)) >= (a_n + b_n) * (min_overlap / (1 + min_overlap)) - 1e-9))
