"""Competitor discovery: score journals by shared links and pick the top ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions import strip_blanks
from citescope.operators.links import CITATIONS, REFERENCES, links_with_journal


def score_journals(links: DataFrame, journal_map: DataFrame) -> DataFrame:
    """(journal, issn, references, citations, total_score): link rows per
    resolved journal in each direction, in one aggregation (partial
    aggregation before the shuffle; both counts are always longs)."""
    return (links_with_journal(links, journal_map)
            .groupBy("journal", "issn")
            .agg(F.count_if(F.col("mode") == REFERENCES).alias("references"),
                 F.count_if(F.col("mode") == CITATIONS).alias("citations"))
            .withColumn("total_score", F.col("references") + F.col("citations")))


def rank_journals(scores: DataFrame) -> DataFrame:
    """Rank all journals, the base one included: highest total_score first,
    ties by journal then issn (code point order); ranks are consecutive."""
    return numbered(scores, [F.desc("total_score"), F.col("journal"), F.col("issn")], "rank")


def numbered(df: DataFrame, keys: list[Column], name: str) -> DataFrame:
    """df with the column `name`: each row's number, from 1, in the order of keys.

    The number is computed without a global window: rows are range-partitioned
    and sorted on the keys, each row gets its position inside its partition,
    and a small table of per-partition row counts (one row per partition)
    supplies each partition's offset. The sorted rows are checkpointed first,
    so the counts and the positions come from one and the same sort.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
               .withColumn("_p", F.spark_partition_id())
               .withColumn("_i", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_p").agg(F.count("*").alias("_n"), F.min("_i").alias("_i0"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    number = (F.col("_off") + F.col("_i") - F.col("_i0") + 1).cast("int")
    return (ordered.join(F.broadcast(offsets.select("_p", "_off", "_i0")), "_p")
            .select(*df.columns, number.alias(name)))


def competitor_ranking(links: DataFrame, journal_map: DataFrame) -> DataFrame:
    return rank_journals(score_journals(links, journal_map))


def top_competitors(ranking: DataFrame, base_issn: str, n: int = 10,
                    extra_excluded: tuple[str, ...] = ()) -> DataFrame:
    """The first n ranked journals whose issn does not contain the base ISSN
    (a literal, case-sensitive substring), numbered by position."""
    keep = ~F.coalesce(F.col("issn"), F.lit("")).contains(base_issn)
    for other in extra_excluded:
        keep = keep & ~F.coalesce(F.col("issn"), F.lit("")).contains(other)
    top = ranking.where(keep).orderBy("rank").limit(n)
    return top.select(F.row_number().over(Window.orderBy("rank")).alias("position"),
                      "journal", "issn", "references", "citations", "total_score")


def valid_competitor_issns(top: DataFrame) -> DataFrame:
    """Clean ISSNs the competitor harvest asks for, with their first position."""
    issn = strip_blanks(F.col("issn"))
    return (top.select(issn.alias("issn"), "position")
            .where(F.col("issn").isNotNull() & (F.col("issn") != "")
                   & (F.lower(F.col("issn")) != "unknown issn"))
            .groupBy("issn").agg(F.min("position").alias("first_position")))
