"""Authors told apart, also where the sources give them no id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTHOR = ["doi", "author_name", "orcid", "affiliation", "country", "author_id"]


def folded(text: Column) -> Column:
    """Text without capitals and outer white space; null if nothing is left."""
    return F.nullif(F.lower(F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))), F.lit(""))


def author_identities(final: DataFrame) -> DataFrame:
    """The distinct authorships of final (columns AUTHOR) with person and test_person.

    test_person tells authors apart without ids. Only authorships of one name
    are compared. Within a name, an ORCID iD stands for a person. An authorship
    without one belongs to the ORCID iD that its affiliation has under that
    name; if there is none or several, the affiliation stands for a person. It is null without a name.

    person goes by author_id where there is one. Other authorships take the
    only id that their test_person has elsewhere; if it has none or several,
    they are a person of their own. It is null with neither id nor name.

    Names are only ever aggregated by their evidence, so a very common name costs no pairs.
    """
    rows = final.select(*AUTHOR).distinct().withColumn("_name", folded(F.col("author_name"))).withColumn("_place", folded(F.col("affiliation")))
    named = rows.where("_name is not null and _place is not null")
    places = named.groupBy("_name", "_place").agg(F.min("orcid").alias("_low"), F.max("orcid").alias("_high"))
    only = F.when(F.col("_low") == F.col("_high"), F.col("_low"))
    label = F.to_json(F.struct(F.col("_name").alias("name"), F.coalesce("orcid", only).alias("orcid"),
                               F.when(F.coalesce("orcid", only).isNull(), F.col("_place")).alias("affiliation")))
    told = (rows.join(places, ["_name", "_place"], "left").withColumn("test_person", F.when(F.col("_name").isNotNull(), label))
            .select(*AUTHOR, "test_person"))
    ids = (told.where("author_id is not null and test_person is not null").groupBy("test_person")
           .agg(F.min("author_id").alias("_first"), F.max("author_id").alias("_last")).where("_first = _last").select("test_person", "_first"))
    owner = F.coalesce("author_id", "_first")
    person = F.when(owner.isNotNull(), F.concat(F.lit("id "), owner)).otherwise(F.concat(F.lit("name "), F.col("test_person")))
    return told.join(ids, "test_person", "left").select(*AUTHOR, person.alias("person"), "test_person")
