"""Spellings of institutions brought together under one name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citescope.functions import strip_blanks

MARKS = re.compile("[\u0300-\u036f]")
#: Characters with the Unicode property White_Space.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """A name without accents, capitals and repeated or outer white space."""
    bare = MARKS.sub("", unicodedata.normalize("NFD", name))
    return BLANKS.sub(" ", bare.lower()).strip(" ")


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def merge_institution_variants(final: DataFrame) -> DataFrame:
    """(affiliation, country, institution, institution_country, publications)
    of every distinct (affiliation, country) with an affiliation.

    Spellings with the same plain name and country are one institution, named
    by its spelling with the most works (ties: the first by code point). A
    missing country is filled in if all others of that name agree on one.
    publications counts the works of the whole institution once each.
    """
    works = final.where(F.col("affiliation").isNotNull()).select("affiliation", "country", "doi").distinct()
    spelled = (works.select("affiliation", "country").distinct()
               .withColumn("name", plain_names("affiliation"))
               .withColumn("code", F.upper(strip_blanks(F.col("country")))))
    only = spelled.groupBy("name").agg(F.min("code").alias("low"), F.max("code").alias("high"))
    spelled = spelled.join(only, "name").select(
        "affiliation", "country", "name",
        F.coalesce("code", F.when(F.col("low") == F.col("high"), F.col("low"))).alias("institution_country"))
    of_spelling = [F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("affiliation", "country")]
    named = works.alias("w").join(spelled.alias("s"), of_spelling).select("s.name", "s.institution_country", "s.affiliation", "w.doi")
    whole = named.select("name", "institution_country", "doi").distinct().groupBy("name", "institution_country").agg(
        F.count("doi").alias("publications"))
    best = (named.distinct().groupBy("name", "institution_country", "affiliation").agg(F.count("doi").alias("n"))
            .groupBy("name", "institution_country").agg(F.min(F.struct(-F.col("n"), "affiliation"))["affiliation"].alias("institution")))
    same = lambda a, b: [F.col(f"{a}.name") == F.col(f"{b}.name"),
                         F.col(f"{a}.institution_country").eqNullSafe(F.col(f"{b}.institution_country"))]
    return (spelled.alias("s").join(best.alias("b"), same("s", "b")).join(whole.alias("t"), same("s", "t"))
            .select("s.affiliation", "s.country", "b.institution", "s.institution_country", "t.publications"))
