"""The enriched authorship table across the base journal and its competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions import classify_region, strip_blanks
from citescope.operators.harvest import AUTHOR_COLS
from citescope.operators.links import doi_link_counts


def journal_titles(journals: DataFrame, landed: DataFrame) -> DataFrame:
    """(issn, title, found) per distinct ISSN asked for. title is the usable
    record's message.title unchanged; null when missing or ''."""
    keys = landed.select(F.col("request_key").alias("issn")).distinct()
    rec = journals.select(F.col("request_key").alias("issn"),
                          F.nullif(F.col("record.message.title"), F.lit("")).alias("title"),
                          F.lit(True).alias("found"))
    return (keys.join(rec, "issn", "left")
            .select("issn", "title", F.coalesce("found", F.lit(False)).alias("found")))


def union_authorships(competitor_authors: DataFrame, base_authors: DataFrame) -> DataFrame:
    """Competitor rows, then base rows with a null source_issn; repeats kept."""
    base = base_authors.select(*AUTHOR_COLS).withColumn("source_issn", F.lit(None).cast("string"))
    return competitor_authors.select(*AUTHOR_COLS, "source_issn").unionByName(base)


def attach_link_counts(df: DataFrame, links: DataFrame) -> DataFrame:
    """cites and referenced per DOI (0 when the work has no link).

    Aggregated to one row per related DOI before the join."""
    counts = doi_link_counts(links).withColumnRenamed("related_doi", "doi")
    return (df.join(counts, "doi", "left")
            .withColumn("cites", F.coalesce("cites", F.lit(0)).cast("long"))
            .withColumn("referenced", F.coalesce("referenced", F.lit(0)).cast("long")))


def explode_issns(df: DataFrame) -> DataFrame:
    """One row per comma piece of issn, white space stripped; '' stays one
    row and null stays null."""
    pieces = F.transform(F.split("issn", ","), strip_blanks)
    return df.withColumn("issn", F.explode_outer(pieces))


def flag_journal_authors(df: DataFrame, base_issn: str, null_matches: bool = True) -> DataFrame:
    """journal_author = 'yes' on every row of an author who has a row whose
    ISSN piece is the base ISSN, else 'no'. With null_matches, a null
    author_id is one author of its own (so one id-less base row marks every
    id-less row).

    The base author ids are aggregated to distinct values before a left
    join; the null id, often the hottest key, meets a single right row.
    """
    return flag_authors(df, base_author_ids(df, base_issn), null_matches)


def base_author_ids(df: DataFrame, base_issn: str) -> DataFrame:
    """(author_id): the distinct authors, null being one, of rows whose ISSN piece is the base ISSN."""
    return df.where(F.col("issn") == base_issn).select("author_id").distinct()


def flag_authors(df: DataFrame, ids: DataFrame, null_matches: bool = True) -> DataFrame:
    """journal_author = 'yes' where author_id is among the distinct ones of `ids`, else 'no'."""
    base_ids = ids.select(F.col("author_id").alias("_base_id"), F.lit(True).alias("_is_base"))
    cond = (df["author_id"].eqNullSafe(base_ids["_base_id"]) if null_matches
            else df["author_id"] == base_ids["_base_id"])
    return (df.join(base_ids, cond, "left")
            .withColumn("journal_author",
                        F.when(F.col("_is_base"), F.lit("yes")).otherwise(F.lit("no")))
            .drop("_base_id", "_is_base"))


def attach_journal_title(df: DataFrame, titles: DataFrame) -> DataFrame:
    """journal for each row's ISSN piece; null when none or ''."""
    t = titles.where(F.col("title").isNotNull()).select("issn", F.col("title").alias("journal"))
    return df.join(t, "issn", "left")


FINAL_COLS = AUTHOR_COLS + ["source_issn", "region", "cites", "referenced",
                            "journal_author", "journal"]


def final_database(competitor_authors: DataFrame, base_authors: DataFrame, links: DataFrame,
                   titles: DataFrame, base_issn: str, null_author_matches: bool = True) -> DataFrame:
    """Union, region, link counts, ISSN fan-out, base-author flag, title.

    The fan-out comes before the flag and the title, which both look at the
    ISSN piece."""
    df = union_authorships(competitor_authors, base_authors)
    df = df.withColumn("region", classify_region(F.col("country")))
    df = attach_link_counts(df, links)
    df = explode_issns(df)
    df = flag_journal_authors(df, base_issn, null_author_matches)
    df = attach_journal_title(df, titles)
    return df.select(*FINAL_COLS)


def journal_author_flags(final: DataFrame, base_issn: str) -> DataFrame:
    """Per distinct author_id (null being one value): whether it has a base
    row, its rows and its base rows."""
    is_base = F.col("issn") == base_issn
    return (final.groupBy("author_id")
            .agg(F.coalesce(F.bool_or(is_base), F.lit(False)).alias("base_author"),
                 F.count("*").alias("rows"),
                 F.count_if(is_base).alias("base_rows")))


def journal_author_counts(final: DataFrame) -> DataFrame:
    return final.groupBy("journal_author").agg(F.count("*").alias("rows"))


def journal_null_audit(final: DataFrame) -> DataFrame:
    """Null journal titles per source journal (null = base rows) and overall."""
    null_j = F.count_if(F.col("journal").isNull()).alias("null_journal")
    per = final.groupBy("source_issn").agg(null_j, F.count("*").alias("rows")) \
        .select(F.lit("source").alias("level"), "source_issn", "null_journal", "rows")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    overall = per.agg(total("null_journal"), total("rows")) \
        .select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("source_issn"),
                "null_journal", "rows")
    return per.unionByName(overall)


def author_journal_overlap(final: DataFrame, base_issn: str) -> DataFrame:
    """(source_issn, author_id, author_name, competitor_works, base_works):
    per competitor, the authors who also published in the base journal, with
    their distinct works in each. One aggregation per side, joined on the
    author; rows without an author id have no part in it."""
    known = final.where(F.col("author_id").isNotNull())
    base = (known.where(F.col("issn") == base_issn).groupBy("author_id")
            .agg(F.count_distinct("doi").alias("base_works")))
    names = known.groupBy("author_id").agg(F.max("author_name").alias("author_name"))
    return (known.where(F.col("source_issn").isNotNull()).groupBy("source_issn", "author_id")
            .agg(F.count_distinct("doi").alias("competitor_works"))
            .join(base, "author_id").join(names, "author_id")
            .select("source_issn", "author_id", "author_name", "competitor_works", "base_works"))
