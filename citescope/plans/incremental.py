"""Keeping a stored final table up to date as responses land.

Beside the table stands a signature of each work: a digest of its article
rows, the work record in use, its link counts and its journals' titles. These
are narrow tables. Only works whose signature changed have their authorships
read and their rows made anew. Then the authors who came to or went from the
base journal are compared, and where one did, the flag of their other rows
follows. The parts of the table in which some row differs are rewritten.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.config import checkpoint_dir
from citescope.operators import enrich, harvest, links
from citescope.plans.study import Study
from citescope.sources.interim import kept
from citescope.sources.parts import PartedTable

WORK = ["source_issn", "doi"]
SIGNATURES = schemas._struct([("source_issn", schemas.S), ("doi", schemas.S), ("signature", schemas.S)])
CHANGES = "source_issn string, doi string, change string, rows_before long, rows_after long"


def signatures(s: Study) -> DataFrame:
    """(source_issn, doi, signature) of every work with a usable record; equal as long as all that its rows are made from is."""
    base = s.base_articles.select(F.lit(None).cast("string").alias("source_issn"), *harvest.ARTICLE_COLS)
    works = s.competitor_articles.select("source_issn", *harvest.ARTICLE_COLS).unionByName(base)
    works = works.join(s.records.select(F.col("request_key").alias("doi"), "response_id"), "doi")
    whole = F.struct(*harvest.ARTICLE_COLS, "response_id")
    made = enrich.attach_link_counts(works.withColumn("_whole", whole), s.links)
    made = enrich.attach_journal_title(enrich.explode_issns(made), s.titles)
    row = F.xxhash64(F.to_json(F.struct("_whole", "cites", "referenced", "issn", "journal"), {"ignoreNullFields": "false"}))
    return made.groupBy(*WORK).agg(F.concat_ws(" ", F.count("*"), F.sum(row.cast("decimal(38, 0)"))).alias("signature"))


def _of(works: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The rows of the given works (left_semi) or of all others (left_anti)."""
    w = works.select(*(F.col(c).alias(f"_{c}") for c in WORK)).distinct()
    return rows.join(w, F.col("source_issn").eqNullSafe(F.col("_source_issn")) & F.col("doi").eqNullSafe(F.col("_doi")), how)


def final_rows(s: Study, works: DataFrame) -> DataFrame:
    """The final table's rows of the given works; the author flag is open.

    Only the records of these works go into the joins: where few works changed, few records are shuffled."""
    records = s.records.join(works.select(F.col("doi").alias("request_key")).distinct(), "request_key", "left_semi")
    base = s.base_articles.withColumn("source_issn", F.lit(None).cast("string"))
    competitors = harvest.flatten_authorships(_of(works, s.competitor_articles, "left_semi"), records, "source_issn")
    base = harvest.flatten_authorships(_of(works, base, "left_semi"), records)
    return enrich.final_database(competitors, base, s.links, s.titles, s.base_issn)


def _differing(old: DataFrame, new: DataFrame, by: list[str]) -> DataFrame:
    """The distinct works of rows that occur in old and new a different number of times."""
    both = old.select(*by, F.lit(-1).alias("_n")).unionByName(new.select(*by, F.lit(1).alias("_n")))
    return both.groupBy(*by).agg(F.sum("_n").alias("_n")).where("_n != 0").select(*WORK).distinct()


def refresh_final(s: Study, path: str, parts: int = 64) -> DataFrame:
    """Brings the final table stored under `path` up to date with the study s.

    Returns (source_issn, doi, change, rows_before, rows_after) for each work whose rows differ from those
    stored before. The first call stores the whole table. Later studies must have the same parameters, and
    `parts`, the number of parts, stays the same as well. After a stop, the next call completes the work.
    """
    spark = s.spark
    table = PartedTable(spark, f"{path}/final", schemas.FINAL, WORK, parts)
    signed = PartedTable(spark, f"{path}/works", SIGNATURES, WORK, parts)
    signs, stored = kept(signatures(s)), table.read()
    changed = kept(_differing(signed.read(), signs, SIGNATURES.names))
    if changed.isEmpty():
        return spark.createDataFrame([], CHANGES)
    fresh, rest = kept(final_rows(s, changed)), _of(changed, stored, "left_anti")
    ids = kept(enrich.base_author_ids(fresh.select("issn", "author_id").union(rest.select("issn", "author_id")), s.base_issn))
    was = enrich.base_author_ids(stored, s.base_issn)
    moved = (was.withColumn("_n", F.lit(-1)).union(ids.withColumn("_n", F.lit(1))).groupBy("author_id").agg(F.sum("_n").alias("_n"))
             .where("_n != 0").select(F.col("author_id").alias("_moved")))
    flipped = rest.join(moved, F.col("author_id").eqNullSafe(F.col("_moved")), "left_semi").select(*WORK)
    affected = kept(changed.union(flipped).distinct())
    new = enrich.flag_authors(fresh.unionByName(_of(affected, rest, "left_semi")), ids, s.params.null_author_matches)
    new, old = kept(new.select(*schemas.FINAL.names)), _of(affected, stored, "left_semi")
    works = _differing(old, new, schemas.FINAL.names)
    count = lambda rows, name: _of(works, rows, "left_semi").groupBy(*WORK).agg(F.count("*").alias(name))
    counts = count(old, "rows_before").withColumn("rows_after", F.lit(0).cast("long")).unionByName(
        count(new, "rows_after").withColumn("rows_before", F.lit(0).cast("long")))
    before, after = F.sum("rows_before"), F.sum("rows_after")
    change = F.when(before == 0, "added").when(after == 0, "removed").otherwise("changed")
    changes = kept(counts.groupBy(*WORK).agg(change.alias("change"), before.alias("rows_before"), after.alias("rows_after")))

    touched = _parts(changes, table.part())
    others = _of(affected, table.read(touched), "left_anti")
    table.replace(others.unionByName(new.where(table.part().isin(touched))), touched)
    resigned = _parts(changed, signed.part())
    signed.replace(signs.where(signed.part().isin(resigned)), resigned)
    return changes


def _parts(works: DataFrame, part: Column) -> set[int]:
    return {r.part for r in works.select(part.alias("part")).distinct().collect()}


def incremental_final_database(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The works whose rows in the final table changed with the responses fetched from `since` on.

    Stores the table as it was before and refreshes it."""
    now = Study(spark, root, persist=False)
    path = f"{checkpoint_dir(spark)}/citescope/refreshed/{uuid4().hex}"
    refresh_final(Study(spark, root, now.params, persist=False, before=since), path)
    return refresh_final(now, path)
