"""One flat record for each work, from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.operators import enrich, harvest
from citescope.operators.links import resolve_journals


def work_catalog(records: DataFrame, venues: DataFrame, links: DataFrame) -> DataFrame:
    """(doi, title, publication_year, oa_status, journal, issn, authors, institutions, countries, cites, referenced) of every usable work record.

    institutions counts distinct pairs of name and country over all authorships
    and countries those institutions' distinct countries; missing lists count
    as empty. cites and referenced are links with the base journal.
    """
    lists = F.transform("record.authorships", lambda a: F.coalesce(a["institutions"], F.array().cast("array<struct<display_name: string, country_code: string>>")))
    named = F.array_distinct(F.filter(F.flatten(lists), lambda i: i["display_name"].isNotNull()))
    size = lambda items: F.coalesce(F.array_size(items), F.lit(0)).cast("long")
    works = harvest.records_by_doi(records).select(
        "doi", "record.title", "record.publication_year", harvest.oa_status(F.col("record.open_access")).alias("oa_status"),
        size(F.col("record.authorships")).alias("authors"), size(named).alias("institutions"),
        size(F.array_distinct(F.array_compact(F.transform(named, lambda i: i["country_code"])))).alias("countries"))
    journals = resolve_journals(records.select(F.col("request_key").alias("doi")), venues, records).select("doi", "journal", "issn")
    return enrich.attach_link_counts(works.join(journals, "doi"), links).select(
        "doi", "title", "publication_year", "oa_status", "journal", "issn", "authors", "institutions", "countries", "cites", "referenced")
