"""Institution profiles: output, open-access share, lead authorship, base works.

An institution is (affiliation, country), compared exactly. Rows with either
part null are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions import classify_region, rounded_share

INST = ["affiliation", "country"]
CLOSED = ("hybrid", "closed")


def institution_rows(final: DataFrame) -> DataFrame:
    return final.where(F.col("affiliation").isNotNull() & F.col("country").isNotNull())


def institution_counts(final: DataFrame, base_issn: str) -> DataFrame:
    """All institution counts in two aggregations instead of five.

    First per (institution, doi), which spreads a hot institution over many
    tasks and folds its fan-out rows; then per institution. Distinct DOI
    counts become plain counts of the first level's rows, so no Expand.
    """
    is_open = ~F.coalesce(F.col("oa_status").isin(*CLOSED), F.lit(False))
    is_lead = F.col("author_position").isin("first", "last")
    per_doi = institution_rows(final).groupBy(*INST, "doi").agg(
        F.count("*").alias("rows"),
        F.count_if(is_lead).alias("lead_rows"),
        F.bool_or(is_open).alias("is_open"),
        F.bool_or(F.col("issn") == base_issn).alias("in_base"))
    has_doi = F.col("doi").isNotNull()
    return per_doi.groupBy(*INST).agg(
        F.count_if(has_doi).alias("publications"),
        F.count_if(has_doi & F.col("is_open")).alias("oa_works"),
        F.count_if(has_doi & (F.col("lead_rows") > 0)).alias("lead_works"),
        F.sum("lead_rows").cast("long").alias("lead_rows"),
        F.sum("rows").cast("long").alias("rows"),
        F.count_if(has_doi & F.coalesce(F.col("in_base"), F.lit(False))).alias("journal_publications"))


def leadership_share(count_works: bool = False) -> Column:
    """Lead authorships among an institution's rows or, with count_works, works
    with a lead author of its own among its works."""
    part, whole = ("lead_works", "publications") if count_works else ("lead_rows", "rows")
    return rounded_share(F.col(part), F.col(whole)).alias("leadership_percentage")


def institution_features(final: DataFrame, base_issn: str, count_lead_works: bool = False) -> DataFrame:
    """(institution, country, publications, region, oa_percentage,
    leadership_percentage, journal_publications); both shares lie in 0-1."""
    c = institution_counts(final, base_issn)
    return c.select(
        F.col("affiliation").alias("institution"), "country", "publications",
        classify_region(F.col("country")).alias("region"),
        rounded_share(F.col("oa_works"), F.col("publications")).alias("oa_percentage"),
        leadership_share(count_lead_works),
        "journal_publications")


def institution_publications(final: DataFrame, base_issn: str) -> DataFrame:
    return institution_counts(final, base_issn).select(
        F.col("affiliation").alias("institution"), "country", "publications")


def institution_oa_share(final: DataFrame, base_issn: str) -> DataFrame:
    c = institution_counts(final, base_issn)
    return c.select(F.col("affiliation").alias("institution"), "country", "oa_works",
                    rounded_share(F.col("oa_works"), F.col("publications")).alias("oa_percentage"))


def institution_leadership_share(final: DataFrame, base_issn: str) -> DataFrame:
    c = institution_counts(final, base_issn)
    return c.select(F.col("affiliation").alias("institution"), "country", "lead_rows", "rows",
                    leadership_share())


def institution_journal_publications(final: DataFrame, base_issn: str) -> DataFrame:
    return institution_counts(final, base_issn).select(
        F.col("affiliation").alias("institution"), "country", "journal_publications")
