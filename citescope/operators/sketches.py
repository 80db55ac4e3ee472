"""Distinct counts that can be added up: a stored summary for each journal and year.

A summary holds sketches of the works, institutions and authors that occur.
Sketches of several years or journals merge into that of all together, in
which what occurs more than once counts once. So any span of years is answered
from the summaries alone, and new rows need only be summed up themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches have 2**SIZE registers: a standard error under 1%, and counts of some hundreds are exact.
SIZE = 14
COUNTS = ("works", "institutions", "authors")


def summaries(final: DataFrame) -> DataFrame:
    """(journal, year, works, institutions, authors): the sketches of each journal and year in final.

    year is what published_date begins with; rows without one play no part. Institutions are pairs of affiliation and country.
    """
    both = F.col("affiliation").isNotNull() & F.col("country").isNotNull()
    keys = {"works": F.col("doi"), "institutions": F.when(both, F.to_json(F.struct("affiliation", "country"))), "authors": F.col("author_id")}
    dated = final.withColumn("year", F.nullif(F.regexp_extract("published_date", r"^\d{4}", 0), F.lit("")).cast("int")).where("year is not null")
    return dated.groupBy("journal", "year").agg(*(F.hll_sketch_agg(keys[c], F.lit(SIZE)).alias(c) for c in COUNTS))


def _united(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.hll_union_agg(c).alias(c) for c in COUNTS))


def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of new rows added."""
    return _united(stored.unionByName(new), "journal", "year")


def publication_spans(stored: DataFrame) -> DataFrame:
    """(all_journals, journal, from_year, to_year, works, institutions, authors) from summaries, for every span of years.

    There is a row for each journal, null being one, and for all journals together, if the span has any rows.
    """
    first, last = stored.agg(F.min("year"), F.max("year")).first()
    each = stored.select(F.lit(False).alias("all_journals"), "journal", "year", *COUNTS)
    total = _united(stored, "year").select(F.lit(True).alias("all_journals"), F.lit(None).cast("string").alias("journal"), "year", *COUNTS)
    starts = F.explode(F.sequence(F.lit(first), F.col("year"))) if first is not None else F.col("year")
    ends = F.explode(F.sequence(F.col("year"), F.lit(last))) if first is not None else F.col("year")
    spans = each.unionByName(total).withColumn("from_year", starts).withColumn("to_year", ends)
    return _united(spans, "all_journals", "journal", "from_year", "to_year").select(
        "all_journals", "journal", "from_year", "to_year", *(F.hll_sketch_estimate(c).alias(c) for c in COUNTS))
