"""Journals recognised under all their ISSNs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.operators.components import connected_components
from citescope.operators.ranking import numbered


def plain_issn(issn: Column) -> Column:
    """An ISSN as it is compared: letters and digits in upper case, with a hyphen after the fourth of eight; null if none are left."""
    bare = F.nullif(F.upper(F.regexp_replace(issn, "[^0-9A-Za-z]", "")), F.lit(""))
    return F.when(F.length(bare) == 8, F.concat_ws("-", F.substring(bare, 1, 4), F.substring(bare, 5, 4))).otherwise(bare)


def journal_identities(journals: DataFrame, asked: DataFrame, ranking: DataFrame, base_issn: str) -> DataFrame:
    """(issn, journal_issn, is_base, total_score, rank): one row for each ISSN, with the journal that it belongs to.

    journals has the usable journal records: all ISSNs that one of them names
    are one journal, and so are those tied together by several records.
    asked (request_key) and ranking (issn, total_score) add ISSNs that stand
    alone. journal_issn is the journal's smallest ISSN. total_score adds up what its
    ISSNs score in the ranking. rank numbers the journals that score, the base journal left out.
    """
    named = journals.select(plain_issn(F.col("request_key")).alias("a"), F.explode_outer("record.message.ISSN").alias("b"))
    named = named.select("a", plain_issn(F.col("b")).alias("b"))
    # records asked for under a blank key still tie the ISSNs of their list
    lists = journals.where(plain_issn(F.col("request_key")).isNull()).select(
        F.array_compact(F.transform("record.message.ISSN", plain_issn)).alias("all"))
    links = named.union(lists.select(F.get("all", 0), F.explode("all")))
    roots = connected_components(links)
    scores = (ranking.select(plain_issn(F.col("issn")).alias("issn"), "total_score").where("issn is not null")
              .groupBy("issn").agg(F.sum("total_score").alias("score")))
    issns = (links.select("a").union(links.select("b")).union(asked.select(plain_issn(F.col("request_key")))).union(scores.select("issn"))
             .distinct().where("a is not null").withColumnRenamed("a", "issn"))
    placed = (issns.join(roots.withColumnRenamed("node", "issn"), "issn", "left").join(scores, "issn", "left")
              .select("issn", F.coalesce("root", "issn").alias("journal_issn"), "score").checkpoint())
    whole = placed.groupBy("journal_issn").agg(
        F.bool_or(F.col("issn").eqNullSafe(plain_issn(F.lit(base_issn)))).alias("is_base"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score"))
    ranked = numbered(whole.where("not is_base and total_score > 0").select("journal_issn", "total_score"),
                      [F.desc("total_score"), F.col("journal_issn")], "rank").select("journal_issn", "rank")
    return (placed.select("issn", "journal_issn").join(whole, "journal_issn").join(ranked, "journal_issn", "left")
            .select("issn", "journal_issn", "is_base", "total_score", "rank"))
