"""Harvest stage: work-list pages to articles, work records to authorships.

Inputs are usable responses (see `citescope.sources.landed`). Articles are
one row per work item of a journal's pages, inside the study window; authors
are one row per authorship of the article's work record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions import (date_key, first_date_part, format_partial_date,
                                 join_issns, pick_date_parts)

ARTICLE_COLS = ["doi", "published_date", "issn", "type"]
AUTHOR_COLS = ["doi", "published_date", "issn", "oa_status", "type", "author_name",
               "author_position", "orcid", "affiliation", "country", "author_id"]


def page_items(pages: DataFrame) -> DataFrame:
    """Work items of usable pages: request_key, page, item (0-based), w (struct)."""
    return pages.select("request_key", "page",
                        F.posexplode("record.message.items").alias("item", "w"))


def scan_work_pages(pages: DataFrame) -> DataFrame:
    """One row per item of each usable page, with its key and position."""
    w = F.col("w")
    return page_items(pages).select(
        "request_key", "page", "item",
        w["DOI"].alias("doi"), w["type"].alias("type"),
        F.coalesce(F.array_size(w["ISSN"]), F.lit(0)).alias("issn_count"),
        date_key(w).alias("date_key"),
        F.get(pick_date_parts(w), 0).alias("year"))


def work_item_dates(pages: DataFrame) -> DataFrame:
    """Each item's year and its date text, padded (base style) and plain
    (competitor style)."""
    parts = pick_date_parts(F.col("w"))
    return page_items(pages).select(
        "request_key", "page", "item",
        first_date_part(parts).alias("year"),
        format_partial_date(parts, pad=True).alias("padded"),
        format_partial_date(parts, pad=False).alias("plain"))


def in_window(item: Column, from_year: int, until_year: int, keep_undated: bool = True) -> Column:
    """Whether an item's year lies in the inclusive window; undated items
    (no date parts, or a null or 0 year) are kept unless keep_undated=False."""
    year = first_date_part(pick_date_parts(item))
    inside = year.between(from_year, until_year)
    return (year.isNull() | inside) if keep_undated else F.coalesce(inside, F.lit(False))


def normalize_articles(items: DataFrame, pad: bool, *keep: str) -> DataFrame:
    """Project items to the flat article columns (no dedup, no type filter)."""
    w = F.col("w")
    return items.select(
        *keep,
        w["DOI"].alias("doi"),
        format_partial_date(pick_date_parts(w), pad).alias("published_date"),
        join_issns(w["ISSN"]).alias("issn"),
        w["type"].alias("type"))


def base_articles(pages: DataFrame, base_issn: str, from_year: int, until_year: int,
                  keep_undated: bool = True) -> DataFrame:
    """The base journal's works inside the window, dates zero-padded."""
    items = page_items(pages.where(F.col("request_key") == base_issn))
    return normalize_articles(items.where(in_window(F.col("w"), from_year, until_year, keep_undated)), pad=True)


def competitor_articles(pages: DataFrame, issns: DataFrame, from_year: int, until_year: int,
                        keep_undated: bool = True) -> DataFrame:
    """Every chosen competitor's works inside the base window, tagged with
    source_issn; dates unpadded. `issns` (column issn) is the short list of
    chosen journals (at most top_n rows), so it is broadcast."""
    chosen = F.broadcast(issns.select(F.col("issn").alias("request_key")).distinct())
    items = page_items(pages.join(chosen, "request_key"))
    items = items.where(in_window(F.col("w"), from_year, until_year, keep_undated))
    return normalize_articles(items.withColumnRenamed("request_key", "source_issn"),
                              False, "source_issn")


def oa_status(open_access: Column) -> Column:
    """open_access.oa_status; 'unknown' when open_access or its status key is
    absent (or open_access is null); null when the status itself is null."""
    has = F.coalesce(F.map_contains_key(open_access, F.lit("oa_status")), F.lit(False))
    return F.when(has, open_access["oa_status"]).otherwise(F.lit("unknown"))


def records_by_doi(records: DataFrame) -> DataFrame:
    return records.select(F.col("request_key").alias("doi"), "record")


def flatten_authorships(articles: DataFrame, records: DataFrame, *keep: str) -> DataFrame:
    """One row per authorship of each article row's work record, in author
    order, carrying the article's columns. A record with no authorships
    gives no row; repeated articles repeat their rows."""
    joined = articles.join(records_by_doi(records), "doi")
    a = F.col("a")
    first_inst = F.get(a["institutions"], 0)
    return joined.select(
        *keep, "doi", "published_date", "issn", "type",
        oa_status(F.col("record.open_access")).alias("oa_status"),
        F.explode("record.authorships").alias("a")).select(
        *keep, "doi", "published_date", "issn", "oa_status", "type",
        a["author"]["display_name"].alias("author_name"),
        a["author_position"].alias("author_position"),
        a["author"]["orcid"].alias("orcid"),
        first_inst["display_name"].alias("affiliation"),
        first_inst["country_code"].alias("country"),
        a["author"]["id"].alias("author_id"))


def failed_lookups(articles: DataFrame, records: DataFrame) -> DataFrame:
    """Article rows whose DOI has no usable work record (repeats kept). A
    record with an empty authorship list is not a failure."""
    return articles.join(records_by_doi(records).select("doi"), "doi", "left_anti").select("doi")


def missing_author_dois(articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Per competitor that has some authorship rows, its distinct non-null
    article DOIs with no authorship row under that competitor."""
    dois = articles.where(F.col("doi").isNotNull()).select("source_issn", "doi").distinct()
    have = authors.select("source_issn", "doi").distinct()
    active = authors.select("source_issn").distinct()
    return (dois.join(active, "source_issn", "left_semi")
            .join(have, ["source_issn", "doi"], "left_anti"))


def harvest_manifest(landed_pages: DataFrame, base_issn: str, from_year: int,
                     until_year: int, retrieved_on: str) -> DataFrame:
    """One row per journal with at least one status-200 page: the study
    window (the same for all journals) and the retrieval date."""
    keys = landed_pages.where(F.col("status") == 200).select(
        F.col("request_key").alias("issn")).distinct()
    return keys.select(
        "issn", F.lit(from_year).alias("from_year"), F.lit(until_year).alias("until_year"),
        F.lit(retrieved_on).alias("retrieved_on"),
        (F.col("issn") == F.lit(base_issn)).alias("is_base"))


def journal_harvest_status(landed_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Per harvested journal: a page that never came back (failed), no items
    at all (empty), the item count and the number of usable pages."""
    got = (F.col("status") == 200) & F.col("body").isNotNull()
    per_page = (landed_pages.groupBy("request_key", "page")
                .agg(F.bool_or(got).alias("ok")))
    per_key = per_page.groupBy("request_key").agg(
        F.bool_or(~F.col("ok")).alias("failed"))
    usable = pages.groupBy("request_key").agg(
        F.sum(F.coalesce(F.array_size("record.message.items"), F.lit(0))).alias("items"),
        F.count("*").alias("pages"))
    return (per_key.join(usable, "request_key", "left")
            .select(F.col("request_key").alias("issn"), "failed",
                    (F.coalesce(F.col("items"), F.lit(0)) == 0).alias("empty"),
                    F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items"),
                    F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages")))


def harvest_summary(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per journal with a usable page: the total announced on its lowest
    usable page, non-empty pages, items, authorship rows of the items'
    work records and distinct item DOIs that have authors."""
    n_items = F.coalesce(F.array_size("record.message.items"), F.lit(0))
    page_stats = pages.groupBy("request_key").agg(
        F.min_by(F.col("record.message.total-results"), F.col("page")).alias("announced"),
        F.count_if(n_items > 0).alias("nonempty_pages"),
        F.sum(n_items).cast("long").alias("articles"))
    authors = records.select(F.col("request_key").alias("doi"),
                             F.coalesce(F.array_size("record.authorships"), F.lit(0)).alias("n_auth"))
    items = page_items(pages).select("request_key", F.col("w.DOI").alias("doi"))
    item_stats = (items.join(authors, "doi", "left")
                  .groupBy("request_key").agg(
                      F.sum(F.coalesce("n_auth", F.lit(0))).cast("long").alias("author_rows"),
                      F.count_distinct(F.when(F.col("n_auth") > 0, F.col("doi"))).alias("dois_with_authors")))
    return (page_stats.join(item_stats, "request_key", "left")
            .select(F.col("request_key").alias("issn"), "announced", "nonempty_pages", "articles",
                    F.coalesce("author_rows", F.lit(0)).cast("long").alias("author_rows"),
                    F.coalesce("dois_with_authors", F.lit(0)).cast("long").alias("dois_with_authors")))


def infer_base_issn(pages: DataFrame, link_keys: DataFrame) -> DataFrame:
    """The journal whose works the link responses were asked for: the page
    key whose item DOIs match the most distinct link request keys (ties to
    the lowest ISSN). Returns at most one row (issn)."""
    dois = page_items(pages).select("request_key", F.col("w.DOI").alias("doi")).distinct()
    keys = link_keys.select(F.col("request_key").alias("doi")).distinct()
    return (dois.join(keys, "doi").groupBy("request_key").count()
            .orderBy(F.desc("count"), "request_key").limit(1)
            .select(F.col("request_key").alias("issn")))
