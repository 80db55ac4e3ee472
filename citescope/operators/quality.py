"""Coverage and failure reporting of a study run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions import guarded_percent
from citescope.operators.ranking import valid_competitor_issns


def _rate(df: DataFrame, if_zero: float) -> DataFrame:
    return df.withColumn("error_percent", guarded_percent(F.col("failed"), F.col("total"), if_zero))


def base_error_rate(articles: DataFrame, failed: DataFrame) -> DataFrame:
    """Failed ledger rows over base article rows, as a percentage."""
    t = articles.agg(F.count("*").alias("total"))
    f = failed.agg(F.count("*").alias("failed"))
    return _rate(t.crossJoin(f), 0.0).select("total", "failed", "error_percent")


def competitor_article_coverage(valid_issns: DataFrame, manifest: DataFrame,
                                articles: DataFrame) -> DataFrame:
    """failed: chosen competitors never collected (no manifest row); total:
    competitor article rows plus failed."""
    missing = valid_issns.join(manifest.select("issn"), "issn", "left_anti") \
        .agg(F.count("*").alias("failed"))
    rows = articles.agg(F.count("*").alias("n"))
    return _rate(missing.crossJoin(rows).withColumn("total", F.col("n") + F.col("failed")), 0.0) \
        .select("total", "failed", "error_percent")


def competitor_error_rates(valid_issns: DataFrame, articles: DataFrame,
                           missing: DataFrame) -> DataFrame:
    """Per chosen competitor: article rows, DOIs without authorship rows and
    their share; 100 when the journal has no articles."""
    totals = articles.groupBy(F.col("source_issn").alias("issn")).agg(F.count("*").alias("total"))
    fails = missing.groupBy(F.col("source_issn").alias("issn")).agg(F.count("*").alias("failed"))
    df = (valid_issns.select("issn").join(totals, "issn", "left").join(fails, "issn", "left")
          .select("issn", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                  F.coalesce("failed", F.lit(0)).cast("long").alias("failed")))
    return _rate(df, 100.0)


def pooled_error_rate(rates: DataFrame) -> DataFrame:
    """Sum of failures over sum of articles, not a mean of rates."""
    df = rates.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
                   F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"))
    return _rate(df, 0.0)


def report_journal_names(top: DataFrame, final: DataFrame) -> DataFrame:
    """Name each top competitor ISSN: the final table's title for that ISSN
    piece if the table has the ISSN ('Unknown' when all its titles are
    null), else the ranking's journal, else 'Unknown'. Only rows of these
    few ISSNs are grouped."""
    in_final = (final.join(F.broadcast(top.select("issn").distinct()), "issn", "left_semi").groupBy("issn")
                .agg(F.first("journal", ignorenulls=True).alias("f_name"))
                .withColumn("in_final", F.lit(True)))
    firsts = top.groupBy("issn").agg(F.min_by("journal", "position").alias("t_name"))
    return (firsts.join(in_final, "issn", "left")
            .select("issn", F.when(F.col("in_final"), F.coalesce("f_name", F.lit("Unknown")))
                    .otherwise(F.coalesce("t_name", F.lit("Unknown"))).alias("name")))


def error_report(base_rate: DataFrame, coverage: DataFrame, pooled: DataFrame,
                 rates: DataFrame, top: DataFrame, names: DataFrame, base_issn: str) -> DataFrame:
    """Rows: 1 'base issn', 2 'competitor articles', 3 'competitor average',
    then one per chosen competitor in position order (4, 5, ...)."""
    cols = ["order", "object", "issn", "total", "failed", "error_percent"]
    r1 = base_rate.select(F.lit(1).alias("order"), F.lit("base issn").alias("object"),
                          F.lit(base_issn).alias("issn"), "total", "failed", "error_percent")
    r2 = coverage.select(F.lit(2).alias("order"), F.lit("competitor articles").alias("object"),
                         F.lit("all below").alias("issn"), "total", "failed", "error_percent")
    r3 = pooled.select(F.lit(3).alias("order"), F.lit("competitor average").alias("object"),
                       F.lit("all below").alias("issn"), "total", "failed", "error_percent")
    pos = valid_competitor_issns(top).select("issn", F.col("first_position").alias("pos"))
    per = (rates.join(pos, "issn", "left").join(names, "issn", "left")
           .select("pos", F.coalesce("name", F.lit("Unknown")).alias("object"),
                   "issn", "total", "failed", "error_percent"))
    order = Window.orderBy(F.col("pos").asc_nulls_last(), "issn")
    per = per.select((F.lit(3) + F.row_number().over(order)).cast("int").alias("order"),
                     "object", "issn", "total", "failed", "error_percent")
    return r1.unionByName(r2).unionByName(r3).unionByName(per).select(*cols)
