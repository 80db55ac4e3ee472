"""Citation links of the base journal and the journals of related works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions import extract_doi, has_doi
from citescope.sources.landed import usable_link_rows

CITATIONS, REFERENCES = "citations", "references"


def related_value():
    """The identifier list on the far side of a link: citing for incoming
    (citations) responses, cited for outgoing (references) ones."""
    return F.when(F.col("mode") == CITATIONS, F.col("citing")) \
        .when(F.col("mode") == REFERENCES, F.col("cited"))


def extract_link_dois(links: DataFrame) -> DataFrame:
    """Every landed link row (distinct response_id, non-null item) with its
    citing and cited identifier lists reduced to a DOI where one is present."""
    rows = links.where(F.col("item").isNotNull()).distinct()
    return rows.select(
        "response_id",
        extract_doi(F.col("citing")).alias("citing_doi"),
        extract_doi(F.col("cited")).alias("cited_doi"),
        F.coalesce(has_doi(F.col("citing")), F.lit(False)).alias("citing_has_doi"),
        F.coalesce(has_doi(F.col("cited")), F.lit(False)).alias("cited_has_doi"))


def harvest_links(articles: DataFrame, links: DataFrame, *more: str) -> DataFrame:
    """Incoming and outgoing links of the articles' distinct DOIs: mode,
    source_doi (the article), related_doi (the work on the other side) and the
    columns of `links` named in `more`.

    Only the usable response of each (DOI, mode) counts; copies count once,
    two items of one response stay two rows; empty identifiers are dropped.
    """
    dois = articles.where(F.col("doi").isNotNull()).select(
        F.col("doi").alias("request_key")).distinct()
    value = related_value()
    related = F.when(value != "", extract_doi(value)).alias("related_doi")
    return (usable_link_rows(links, dois, related, *map(F.col, more)).where(F.col("related_doi").isNotNull())
            .select("mode", F.col("request_key").alias("source_doi"), "related_doi", *more))


def related_dois(links: DataFrame) -> DataFrame:
    """Distinct non-null related DOIs, with the directions they appear in."""
    return (links.where(F.col("related_doi").isNotNull())
            .groupBy(F.col("related_doi").alias("doi"))
            .agg(F.bool_or(F.col("mode") == CITATIONS).alias("in_citations"),
                 F.bool_or(F.col("mode") == REFERENCES).alias("in_references")))


def doi_link_counts(links: DataFrame) -> DataFrame:
    """Per related DOI: how often it cites the base journal (cites) and how
    often the base journal cites it (referenced). Repeats count each time."""
    return (links.groupBy("related_doi")
            .agg(F.count_if(F.col("mode") == CITATIONS).alias("cites"),
                 F.count_if(F.col("mode") == REFERENCES).alias("referenced")))


def resolve_journals(dois: DataFrame, venues: DataFrame, records: DataFrame) -> DataFrame:
    """(doi, journal, issn, source) for each DOI of `dois` (column doi).

    The venue record decides when its title list is non-empty: first title
    and first ISSN. Otherwise the work record's host venue with a non-empty
    name: that name and issn_l ('' becomes null). Otherwise two nulls. The
    choice is per record, never field by field.
    """
    v = venues.select(F.col("request_key").alias("doi"),
                      F.col("record.message.container-title").alias("titles"),
                      F.col("record.message.ISSN").alias("issns"))
    w = records.select(F.col("request_key").alias("doi"), F.col("record.host_venue").alias("hv"))
    from_venue = F.coalesce(F.array_size("titles"), F.lit(0)) > 0
    from_work = F.coalesce(F.length(F.col("hv.display_name")), F.lit(0)) > 0
    return (dois.join(v, "doi", "left").join(w, "doi", "left")
            .select("doi",
                    F.when(from_venue, F.get("titles", 0))
                     .when(from_work, F.col("hv.display_name")).alias("journal"),
                    F.when(from_venue, F.get("issns", 0))
                     .when(from_work, F.nullif(F.col("hv.issn_l"), F.lit(""))).alias("issn"),
                    F.when(from_venue, F.lit("venue")).when(from_work, F.lit("work"))
                     .otherwise(F.lit("none")).alias("source")))


def dois_without_venue(links: DataFrame, venues: DataFrame) -> DataFrame:
    """(doi) for the related works whose journal only their work record can tell."""
    named = venues.where(F.array_size("record.message.container-title") > 0).select(F.col("request_key").alias("doi"))
    return related_dois(links).select("doi").join(named, "doi", "left_anti")


def resolve_link_journals(links: DataFrame, venues: DataFrame, records: DataFrame) -> DataFrame:
    dois = links.where(F.col("related_doi").isNotNull()).select(
        F.col("related_doi").alias("doi")).distinct()
    return resolve_journals(dois, venues, records)


def venue_source_mix(journal_map: DataFrame) -> DataFrame:
    """How the related DOIs' journals were resolved, with null-ISSN counts."""
    return journal_map.groupBy("source").agg(
        F.count("*").alias("dois"), F.count_if(F.col("issn").isNull()).alias("null_issn"))


def links_with_journal(links: DataFrame, journal_map: DataFrame) -> DataFrame:
    """Links whose related work has a resolved journal and ISSN."""
    m = journal_map.where(F.col("journal").isNotNull() & F.col("issn").isNotNull()) \
        .select(F.col("doi").alias("related_doi"), "journal", "issn")
    return links.join(m, "related_doi")


def journal_link_counts(links: DataFrame, journal_map: DataFrame) -> DataFrame:
    """Links per (mode, journal, issn)."""
    return (links_with_journal(links, journal_map)
            .groupBy("mode", "journal", "issn").agg(F.count("*").alias("links")))


def citation_network(links: DataFrame, base_dois: DataFrame, base_issn: str,
                     journal_map: DataFrame) -> DataFrame:
    """Directed journal-to-journal edges: distinct (citing, cited) DOI pairs
    counted per (citing_issn, cited_issn). Base articles take the base ISSN,
    other works that of their resolved journal."""
    pairs = links.select(
        F.when(F.col("mode") == CITATIONS, F.col("related_doi")).otherwise(F.col("source_doi")).alias("citing_doi"),
        F.when(F.col("mode") == CITATIONS, F.col("source_doi")).otherwise(F.col("related_doi")).alias("cited_doi"),
    ).distinct()
    base = base_dois.select(F.col("doi"), F.lit(base_issn).alias("b_issn")).distinct()
    lookup = (journal_map.select("doi", F.col("issn").alias("m_issn"))
              .join(base, "doi", "full_outer")
              .select("doi", F.coalesce("b_issn", "m_issn").alias("j_issn")))
    lookup = lookup.where(F.col("j_issn").isNotNull())
    src = lookup.select(F.col("doi").alias("citing_doi"), F.col("j_issn").alias("citing_issn"))
    dst = lookup.select(F.col("doi").alias("cited_doi"), F.col("j_issn").alias("cited_issn"))
    return (pairs.join(src, "citing_doi").join(dst, "cited_doi")
            .groupBy("citing_issn", "cited_issn").agg(F.count("*").alias("pairs")))
