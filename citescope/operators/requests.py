"""What a refresh of the study still has to ask for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.operators.links import CITATIONS, REFERENCES


def _keys(df: DataFrame, source: str, key: Column, mode: Column | None = None, **flags: Column) -> DataFrame:
    flags = {name: flags.get(name, F.lit(False)).alias(name) for name in ("needed", "asked", "answered")}
    mode = (F.lit(None) if mode is None else mode).cast("string")
    return df.select(F.lit(source).alias("source"), key.alias("request_key"), mode.alias("mode"), *flags.values()) \
        .where(F.col("request_key").isNotNull())


def next_requests(needed: list[DataFrame], landed: dict[str, DataFrame], usable: dict[str, DataFrame]) -> DataFrame:
    """(source, request_key, mode, asked): needed keys without a usable response.

    needed: tables from `needs`. landed: the landed tables by name, usable: the
    usable responses of those that have a body. A journal's work list is
    answered once each of its landed pages is. A link response needs no body,
    so status 200 answers it. All keys meet in one aggregation, which combines
    the rows of a key before they are shuffled.
    """
    key, yes = F.col("request_key"), F.lit(True)
    pages = (landed["work_pages"].select("request_key", "page", F.lit(False).alias("ok"))
             .unionByName(usable["work_pages"].select("request_key", "page", yes.alias("ok")))
             .groupBy("request_key", "page").agg(F.bool_or("ok").alias("ok"))
             .groupBy("request_key").agg(F.bool_and("ok").alias("ok")))
    known = [_keys(pages, "work_pages", key, asked=yes, answered=F.col("ok")),
             _keys(landed["link_records"], "link_records", key, F.col("mode"), asked=yes,
                   answered=F.coalesce(F.col("status") == 200, F.lit(False)))]
    for source in ("work_records", "venue_lookups", "journal_lookups"):
        known += [_keys(landed[source], source, key, asked=yes), _keys(usable[source], source, key, answered=yes)]
    return (reduce(DataFrame.unionByName, needed + known)
            .groupBy("source", "request_key", "mode")
            .agg(*(F.bool_or(flag).alias(flag) for flag in ("needed", "asked", "answered")))
            .where("needed and not answered").select("source", "request_key", "mode", "asked"))


def needs(base_issn: str, competitors: DataFrame, articles: DataFrame, related: DataFrame,
          venues: DataFrame, final: DataFrame) -> list[DataFrame]:
    """What a study asks for: the work lists of the base journal and of
    `competitors` (issn), the work record of every article, the citation links
    of the base journal's (`articles`: doi, is_base), the venue of each related
    work (`related`: doi), its work record if the venue has no title, and the
    journal record of each ISSN of the final table."""
    yes, doi = F.lit(True), F.col("doi")
    titled = venues.where(F.array_size("record.message.container-title") > 0).select(F.col("request_key").alias("doi"))
    base = articles.where("is_base").withColumn("mode", F.explode(F.array(F.lit(CITATIONS), F.lit(REFERENCES))))
    journals = competitors.select("issn").union(competitors.sparkSession.createDataFrame([(base_issn,)], "issn string"))
    return [_keys(journals, "work_pages", F.col("issn"), needed=yes),
            _keys(articles, "work_records", doi, needed=yes),
            _keys(related.join(titled, "doi", "left_anti"), "work_records", doi, needed=yes),
            _keys(related, "venue_lookups", doi, needed=yes),
            _keys(base, "link_records", doi, F.col("mode"), needed=yes),
            _keys(final.where("issn != ''"), "journal_lookups", F.col("issn"), needed=yes)]
