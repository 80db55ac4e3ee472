"""One competitor study over a folder of landed tables.

`Study` names every intermediate table of the study as a lazily built
DataFrame; nothing runs until an output is asked for. Shared inputs (the
usable responses of each landed table) are declared once, so a plan that
uses them twice shows identical subtrees that Spark reuses.

The `write_*` methods perform the stored outputs of each stage into the
study's run folder, a subfolder of the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citescope import schemas
from citescope.config import StudyParams, checkpoint_dir
from citescope.operators import (clustering, enrich, harvest, institutions, links, quality,
                                 ranking, views)
from citescope.sources import jsonio, ledgers
from citescope.sources.interim import kept
from citescope.sources.landed import (is_stored, landed_signature, read_landed, stored_usable_responses, usable_before,
                                      usable_responses)

LANDED = ("work_pages", "work_records", "venue_lookups", "link_records", "journal_lookups")
_BASE_CACHE: dict[tuple[str, ...], str] = {}


def default_run_dir(spark: SparkSession, root: str, params: StudyParams) -> str:
    """Named by the landed files and all parameters, so that a run never takes
    up the outputs of other data or of another study."""
    key = "|".join([root, repr(params), *(landed_signature(spark, root, name) for name in LANDED)])
    return f"{checkpoint_dir(spark)}/citescope/runs/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


class Study:
    """The tables of one study: landed inputs, stages and outputs."""

    def __init__(self, spark: SparkSession, root: str, params: StudyParams | None = None,
                 run_dir: str | None = None, persist: bool = True, before: dt.datetime | None = None):
        """before: only responses fetched earlier count, as if the others had not landed yet."""
        self.spark = spark
        self.before = before
        self._persist = persist
        self._kept: list[DataFrame] = []
        self.root = root.rstrip("/")
        params = params or StudyParams()
        if params.base_issn is None:
            params = params.with_base(self._infer_base())
        self.params = params
        self._run_dir = run_dir

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = default_run_dir(self.spark, self.root, self.params)
            if self.before is not None:
                self._run_dir += f"-before-{self.before:%Y%m%dT%H%M%S%f}"
        return self._run_dir

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a stage that several outputs read (memory, spilling to
        disk); a lost executor recomputes its blocks from lineage."""
        if not self._persist:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(df)
        return df

    def shared(self, df: DataFrame) -> DataFrame:
        """Keep a narrow stage that a single output reads more than once: without
        persisting it is stored once, as each use would compute it anew."""
        return self.keep(df) if self._persist else kept(df)

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def out(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def _infer_base(self) -> str:
        key = (self.spark.sparkContext.applicationId, self.root,
               *(landed_signature(self.spark, self.root, name) for name in ("work_pages", "link_records")))
        if key not in _BASE_CACHE:
            rows = harvest.infer_base_issn(self.pages, self.landed("link_records")).collect()
            if not rows:
                raise ValueError("no journal's works were asked for in link_records; pass base_issn")
            _BASE_CACHE[key] = rows[0]["issn"]
        return _BASE_CACHE[key]

    # Landed inputs ---------------------------------------------------------

    def landed(self, name: str) -> DataFrame:
        df = read_landed(self.spark, self.root, name)
        return df if self.before is None else df.where(F.col("fetched_at") < F.lit(self.before))

    def usable(self, name: str, schema: StructType, keys: Sequence[str] = ("request_key",)) -> DataFrame:
        """The usable response of each key."""
        usable = stored_usable_responses(self.spark, self.root, name, schema, keys)
        return usable if self.before is None else usable_before(usable, self.landed(name), schema, keys, self.before)

    @cached_property
    def pages(self) -> DataFrame:
        """Usable response per (journal ISSN, page)."""
        return self.usable("work_pages", schemas.WORK_PAGE_BODY, ("request_key", "page"))

    @cached_property
    def records(self) -> DataFrame:
        """Usable work record per DOI."""
        return self.usable("work_records", schemas.WORK_RECORD_BODY)

    def records_of(self, dois: DataFrame) -> DataFrame:
        """Usable work records that include those of `dois`. Only theirs are parsed
        unless the whole table has been before."""
        if "records" in vars(self) or is_stored(self.spark, self.root, "work_records", schemas.WORK_RECORD_BODY):
            return self.records
        asked = kept(dois.select(F.col("doi").alias("request_key")))  # stored, as a short list needs no shuffle of the bodies
        return kept(usable_responses(self.landed("work_records").join(asked, "request_key", "left_semi"), schemas.WORK_RECORD_BODY))

    @cached_property
    def venues(self) -> DataFrame:
        return self.usable("venue_lookups", schemas.VENUE_BODY)

    @cached_property
    def journals(self) -> DataFrame:
        return self.usable("journal_lookups", schemas.JOURNAL_BODY)

    # Window ------------------------------------------------------------------

    @property
    def base_issn(self) -> str:
        return self.params.base_issn

    @property
    def window(self) -> tuple[int, int]:
        return self.params.from_year, self.params.until_year

    # Stages ----------------------------------------------------------------

    @cached_property
    def base_articles(self) -> DataFrame:
        return self.keep(harvest.base_articles(self.pages, self.base_issn, *self.window, self.params.keep_undated))

    @cached_property
    def manifest(self) -> DataFrame:
        return harvest.harvest_manifest(self.landed("work_pages"), self.base_issn, *self.window,
                                        self.params.as_of.isoformat())

    @cached_property
    def base_authors(self) -> DataFrame:
        return harvest.flatten_authorships(self.base_articles, self.records)

    @cached_property
    def base_failed(self) -> DataFrame:
        return harvest.failed_lookups(self.base_articles, self.records)

    @cached_property
    def links(self) -> DataFrame:
        return self.shared(links.harvest_links(self.base_articles, self.landed("link_records")))

    @cached_property
    def journal_map(self) -> DataFrame:
        records = self.records_of(links.dois_without_venue(self.links, self.venues))
        return self.keep(links.resolve_link_journals(self.links, self.venues, records))

    @cached_property
    def ranking(self) -> DataFrame:
        return ranking.competitor_ranking(self.links, self.journal_map)

    @cached_property
    def top(self) -> DataFrame:
        """The chosen competitors, collected once into a local table: at most
        top_n rows, and every later stage broadcasts them."""
        top = ranking.top_competitors(self.ranking, self.base_issn, self.params.top_n,
                                      self.params.extra_excluded_issns)
        return self.spark.createDataFrame(top.collect(), top.schema)

    @cached_property
    def valid_issns(self) -> DataFrame:
        return ranking.valid_competitor_issns(self.top)

    @cached_property
    def competitor_articles(self) -> DataFrame:
        return self.keep(harvest.competitor_articles(self.pages, self.valid_issns, *self.window,
                                                     self.params.keep_undated))

    @cached_property
    def competitor_manifest(self) -> DataFrame:
        return self.manifest.join(F.broadcast(self.valid_issns.select("issn")), "issn", "left_semi")

    @cached_property
    def harvest_status(self) -> DataFrame:
        return harvest.journal_harvest_status(self.landed("work_pages"), self.pages)

    @cached_property
    def competitor_authors(self) -> DataFrame:
        return self.keep(harvest.flatten_authorships(self.competitor_articles, self.records, "source_issn"))

    @cached_property
    def missing_author_dois(self) -> DataFrame:
        return harvest.missing_author_dois(self.competitor_articles, self.competitor_authors)

    @cached_property
    def titles(self) -> DataFrame:
        return enrich.journal_titles(self.journals, self.landed("journal_lookups"))

    @cached_property
    def final(self) -> DataFrame:
        return self.keep(enrich.final_database(self.competitor_authors, self.base_authors, self.links,
                                     self.titles, self.base_issn, self.params.null_author_matches))

    @cached_property
    def competitor_rates(self) -> DataFrame:
        return quality.competitor_error_rates(self.valid_issns, self.competitor_articles,
                                              self.missing_author_dois)

    @cached_property
    def report_names(self) -> DataFrame:
        return quality.report_journal_names(self.top, self.final)

    @cached_property
    def error_report(self) -> DataFrame:
        base = quality.base_error_rate(self.base_articles, self.base_failed)
        cov = quality.competitor_article_coverage(self.valid_issns, self.manifest,
                                                  self.competitor_articles)
        pooled = quality.pooled_error_rate(self.competitor_rates)
        return quality.error_report(base, cov, pooled, self.competitor_rates, self.top,
                                    self.report_names, self.base_issn)

    @cached_property
    def features(self) -> DataFrame:
        return institutions.institution_features(self.final, self.base_issn, self.params.count_lead_works)

    def region_clusters(self, features: DataFrame | None = None) -> DataFrame:
        return clustering.region_clusters(features if features is not None else self.features,
                                          self.params)

    @cached_property
    def citation_network(self) -> DataFrame:
        return links.citation_network(self.links, self.base_articles.select("doi"),
                                      self.base_issn, self.journal_map)

    @cached_property
    def coauthorship_edges(self) -> DataFrame:
        return views.coauthorship_edges(self.final)

    @cached_property
    def coauthorship_links(self) -> tuple[DataFrame, DataFrame]:
        """The edges between numbers, and the institutions with these numbers."""
        return views.coauthorship_links(self.final)

    # Stored outputs ----------------------------------------------------------

    def write_base_articles(self) -> None:
        df = self.base_articles.withColumn("source_issn", F.lit(self.base_issn))
        jsonio.write_jsonl(df, self.out("base_articles"), ["source_issn"])
        man = self.manifest.where(F.col("is_base")).select(
            "issn", "from_year", "until_year", "retrieved_on",
            F.col("issn").alias("source_issn"))
        jsonio.write_jsonl(man, self.out("base_metadata"), ["source_issn"])

    def read_base_articles(self) -> DataFrame:
        return jsonio.read_jsonl(self.spark, self.out("base_articles"), schemas.SOURCED_ARTICLES)

    def read_competitor_articles(self) -> DataFrame:
        df = jsonio.read_jsonl(self.spark, self.out("competitor_articles"), schemas.SOURCED_ARTICLES)
        return df.select(*schemas.SOURCED_ARTICLES.fieldNames())  # a partition column is read last

    def write_manifest(self) -> None:
        jsonio.write_jsonl(self.manifest, self.out("manifest"))

    def read_manifest(self) -> DataFrame:
        return jsonio.read_jsonl(self.spark, self.out("manifest"), self.manifest.schema)

    def write_base_authors(self) -> None:
        df = self.base_authors.withColumn("source_issn", F.lit(self.base_issn))
        jsonio.write_jsonl(df, self.out("base_authors"), ["source_issn"])
        ledgers.write_text_ledger(self.base_failed, self.out("ledgers/base_dois"))

    def read_base_authors(self) -> DataFrame:
        df = jsonio.read_jsonl(self.spark, self.out("base_authors"), schemas.SOURCED_AUTHORS)
        return df.select(*harvest.AUTHOR_COLS)

    def read_competitor_authors(self) -> DataFrame:
        df = jsonio.read_jsonl(self.spark, self.out("competitor_authors"), schemas.SOURCED_AUTHORS)
        return df.select("source_issn", *harvest.AUTHOR_COLS)

    def write_links(self) -> None:
        jsonio.write_jsonl(self.links, self.out("links"), ["mode"])

    def read_links(self) -> DataFrame:
        return jsonio.read_jsonl(self.spark, self.out("links"), self.links.schema)

    def write_ranking(self) -> None:
        jsonio.write_json_array(self.ranking, self.out("competitors_citations"), ["rank"],
                                rows_per_array=50000)

    def write_top(self) -> None:
        # Bounded by top_n rows: one array.
        jsonio.write_json_array(self.top, self.out("top_competitors"), ["position"])

    def write_competitor_articles(self) -> None:
        jsonio.write_jsonl(self.competitor_articles, self.out("competitor_articles"), ["source_issn"])
        man = self.competitor_manifest.select(
            "issn", "from_year", "until_year", "retrieved_on", F.col("issn").alias("source_issn"))
        jsonio.write_jsonl(man, self.out("competitor_metadata"), ["source_issn"])
        status = self.harvest_status.join(self.valid_issns.select("issn"), "issn", "left_semi")
        ledgers.write_text_ledger(status.where("failed").select("issn"), self.out("ledgers/failed_issns"))
        ledgers.write_text_ledger(status.where("empty").select("issn"), self.out("ledgers/empty_issns"))

    def write_competitor_authors(self) -> None:
        jsonio.write_jsonl(self.competitor_authors, self.out("competitor_authors"), ["source_issn"])
        ledgers.write_array_ledger(self.missing_author_dois, self.out("ledgers/competitor_dois"))

    def write_final(self) -> None:
        jsonio.write_jsonl(self.final, self.out("final_database"))
        jsonio.write_jsonl(enrich.journal_null_audit(self.read_final()), self.out("null_audit"))

    def read_final(self) -> DataFrame:
        return jsonio.read_jsonl(self.spark, self.out("final_database"), schemas.FINAL) \
            .select(*enrich.FINAL_COLS)

    def write_error_report(self) -> None:
        # At most top_n + 3 rows: one array in one file.
        jsonio.write_json_array(self.error_report, self.out("error_report"), ["order"])

    def read_error_report(self) -> DataFrame:
        return jsonio.read_json_array(self.spark, self.out("error_report"), schemas.ERROR_REPORT)

    def failure_ledgers(self) -> DataFrame:
        """All ledgers of the run folder as (ledger, source, key, occurrence)."""
        spark = self.spark
        base = (ledgers.read_text_ledger(spark, self.out("ledgers/base_dois"))
                .groupBy("key").agg(F.count("*").alias("occurrence"))
                .select(F.lit("base_dois").alias("ledger"), F.lit(None).cast("string").alias("source"),
                        "key", "occurrence"))
        comp = (ledgers.read_array_ledger(spark, self.out("ledgers/competitor_dois"))
                .select(F.lit("competitor_dois").alias("ledger"), F.col("source_issn").alias("source"),
                        "key", F.lit(1).cast("long").alias("occurrence")).distinct())
        out = base.unionByName(comp)
        for name in ("failed_issns", "empty_issns"):
            out = out.unionByName(
                ledgers.read_text_ledger(spark, self.out(f"ledgers/{name}")).distinct()
                .select(F.lit(name).alias("ledger"), F.lit(None).cast("string").alias("source"),
                        "key", F.lit(1).cast("long").alias("occurrence")))
        return out
