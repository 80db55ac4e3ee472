"""Institutions by how likely they are to publish in the base journal next year."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.operators.institutions import INST, institution_rows
from citescope.operators.ranking import numbered

#: What is known of an institution before a year: works and base-journal works, of all earlier years and of the last one.
KNOWN = ("works", "last_works", "base_works", "last_base_works")


def yearly_profiles(final: DataFrame, base_issn: str, years: list[int]) -> DataFrame:
    """One row per (affiliation, country): works, for each year y what was
    KNOWN before it (works_y, ...), whether there were any rows (seen_y), and
    whether it published in the base journal in y (published_y).

    Works are folded to one row each before institutions are summed up, so a
    very productive institution is spread over many tasks.
    """
    year = F.expr(r"try_cast(regexp_extract(published_date, '^\\d{4}', 0) as int)")
    in_base = F.coalesce(F.col("issn") == base_issn, F.lit(False))
    rows = institution_rows(final).select(*INST, "doi", year.alias("year"), in_base.alias("in_base")).where("year is not null")
    when: dict[str, Column] = {}
    for y in years:
        before, last = F.col("year") < y, F.col("year") == y - 1
        when |= {f"works_{y}": before, f"last_works_{y}": last, f"base_works_{y}": before & F.col("in_base"),
                 f"last_base_works_{y}": last & F.col("in_base"), f"published_{y}": (F.col("year") == y) & F.col("in_base")}
    works = rows.groupBy(*INST, "doi").agg(*(F.bool_or(c).alias(name) for name, c in when.items()))
    counted = [F.count_if(F.col(name) & F.col("doi").isNotNull()).alias(name) for name in when if not name.startswith("published")]
    return works.groupBy(*INST).agg(
        F.count("doi").alias("works"), *counted,
        *(F.bool_or(f"works_{y}").alias(f"seen_{y}") for y in years),
        *(F.bool_or(f"published_{y}").alias(f"published_{y}") for y in years))


def with_likelihood(profiles: DataFrame, name: str, learned: int, asked: int) -> DataFrame:
    """Adds `name`: the likelihood of publishing in the base journal in the year
    `asked`, from a logistic regression on who did so in the year `learned`.

    If no institution was known before `learned`, it is the share of base
    works among an institution's works.
    """
    known = lambda y: [F.log1p(F.col(f"{k}_{y}").cast("double")).alias(k) for k in KNOWN]
    examples = profiles.where(f"seen_{learned}").select(*known(learned), F.col(f"published_{learned}").cast("double").alias("label"))
    if examples.isEmpty():
        return profiles.withColumn(name, F.col(f"base_works_{asked}") / F.greatest(f"works_{asked}", F.lit(1)))
    model = LogisticRegression(regParam=0.001).fit(VectorAssembler(inputCols=list(KNOWN), outputCol="features").transform(examples))
    total = reduce(Column.__add__, (c * float(w) for c, w in zip(known(asked), model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return profiles.withColumn(name, 1 / (1 + F.exp(-total)))


def institution_leads(final: DataFrame, base_issn: str, last_year: int) -> DataFrame:
    """(institution, country, works, recent_works, score, lead_rank, test_score,
    published) of every institution with a dated row.

    score is the likelihood of publishing in the base journal in the year after
    last_year. test_score is that for last_year itself, from earlier years
    only, to be held against published; null for institutions new in last_year.
    """
    years = [last_year - 1, last_year, last_year + 1]
    profiles = yearly_profiles(final, base_issn, years).checkpoint()
    scored = with_likelihood(profiles, "score", last_year, last_year + 1)
    scored = with_likelihood(scored, "test_score", last_year - 1, last_year)
    leads = scored.select(
        F.col("affiliation").alias("institution"), "country", "works", F.col(f"last_works_{last_year + 1}").alias("recent_works"),
        "score", F.when(F.col(f"seen_{last_year}"), F.col("test_score")).alias("test_score"), F.col(f"published_{last_year}").alias("published"))
    ranked = numbered(leads, [F.desc("score"), F.col("institution"), F.col("country")], "lead_rank")
    return ranked.select("institution", "country", "works", "recent_works", "score", "lead_rank", "test_score", "published")
