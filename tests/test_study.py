"""Whole-study behaviour: every job runs on the odd tables with its
declared columns, the refresh resumes after a stop, and the hot plans stay
free of Python UDFs and cartesian products."""

from __future__ import annotations

import dataclasses
import os
import shutil

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from citescope.operators import enrich
from citescope.plans import catalog, refresh
from citescope.plans.study import Study
from citescope.sources import jsonio, ledgers
from tests.conftest import LANDED, ODD, TINY

JOBS = [
    "harvest_base_articles", "harvest_base_authors", "harvest_links", "resolve_link_journals",
    "competitor_ranking", "top_competitors", "harvest_competitor_articles",
    "harvest_competitor_authors", "final_database", "error_report", "institution_features",
    "scan_work_pages", "malformed_responses", "latest_usable_response", "harvest_manifest", "journal_harvest_status",
    "harvest_summary", "extract_link_dois", "related_dois", "doi_link_counts",
    "journal_link_counts", "venue_source_mix", "valid_competitor_issns", "journal_titles",
    "journal_author_flags", "report_journal_names", "citation_network",
    "classify_country_region", "work_item_dates", "failed_author_lookups",
    "missing_author_dois", "base_error_rate", "competitor_article_coverage",
    "competitor_error_rates", "pooled_error_rate", "journal_author_counts",
    "journal_null_audit", "institution_publications", "institution_oa_share",
    "institution_leadership_share", "institution_journal_publications",
    "minmax_scale_by_region", "small_region_fallback", "top_institutions_by_year",
    "coauthorship_edges", "publication_cube", "journal_trend_by_year", "republish_journal_partitions",
    "failure_ledgers", "author_journal_overlap", "institution_collaboration_by_region",
    "journal_impact_by_year", "next_harvest_requests",
]

KEYS = {
    "top_competitors": ["position"], "competitor_ranking": ["journal", "issn"],
    "resolve_link_journals": ["doi"], "institution_features": ["institution", "country"],
    "latest_usable_response": ["request_key"], "journal_titles": ["issn"],
    "error_report": ["order"], "doi_link_counts": ["related_doi"],
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables_with_stable_schema(spark, name):
    odd = getattr(catalog, name)(spark, ODD)
    tiny = getattr(catalog, name)(spark, TINY)
    assert odd.schema == tiny.schema
    odd.count()
    if name in KEYS:
        assert odd.groupBy(*KEYS[name]).count().where("count > 1").count() == 0


def test_final_table_counts_fan_out(spark):
    final = catalog.final_database(spark, TINY)
    counts = {r["journal_author"]: r[1] for r in
              catalog.journal_author_counts(spark, TINY).collect()}
    assert sum(counts.values()) == final.count()
    assert set(counts) <= {"yes", "no"}


def test_error_report_shape(spark):
    rep = catalog.error_report(spark, TINY).orderBy("order").collect()
    assert [r["object"] for r in rep[:3]] == ["base issn", "competitor articles",
                                              "competitor average"]
    assert all(0 <= r["error_percent"] <= 100 for r in rep)
    comp = rep[3:]
    assert rep[2]["total"] == sum(r["total"] for r in comp)
    assert rep[2]["failed"] == sum(r["failed"] for r in comp)


def test_refresh_resumes_after_a_stop(spark, scratch):
    first = refresh.run_study(spark, TINY, run_dir=f"{scratch}/run", stop_after="links")
    assert [r["stage"] for r in first.collect()] == ["base_articles", "base_authors", "links"]
    full = refresh.run_study(spark, TINY, run_dir=f"{scratch}/run").collect()
    assert [r["stage"] for r in full][-1] == "region_clusters"
    assert [r["resumed"] for r in full] == [True] * 3 + [False] * (len(full) - 3)
    final = spark.read.json(f"{scratch}/run/final_database")
    assert final.count() == catalog.final_database(spark, TINY).count()


@pytest.mark.parametrize("stage", ["ranking", "final", "features"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, stage):
    s = Study(spark, TINY, persist=False)
    df = {"ranking": lambda: s.ranking, "final": lambda: s.final,
          "features": lambda: s.features}[stage]()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stored_results_follow_the_landed_tables(spark, scratch):
    """A competitor whose pages are gone has no rows left, and another run folder is used."""
    folder = f"{scratch}/landed"
    os.mkdir(folder)
    for name in LANDED:  # the tables may be read-only, and so would a copy of their folder be
        shutil.copy(f"{TINY}/{name}.parquet", folder)
    before = catalog.harvest_competitor_articles(spark, folder).groupBy("source_issn").count().collect()
    gone, first = before[0]["source_issn"], Study(spark, folder)
    other = dataclasses.replace(first.params, extra_excluded_issns=(gone,))
    assert Study(spark, folder, other).run_dir != first.run_dir
    spark.read.parquet(f"{TINY}/work_pages.parquet").where(f"request_key != '{gone}'").write.parquet(f"{scratch}/pages")
    os.remove(f"{folder}/work_pages.parquet")
    shutil.copytree(f"{scratch}/pages", f"{folder}/work_pages.parquet")
    assert Study(spark, folder).run_dir != first.run_dir
    after = catalog.harvest_competitor_articles(spark, folder)
    assert after.where(f"source_issn = '{gone}'").count() == 0


def test_stored_tables_read_back_as_written(spark, scratch):
    keys = spark.createDataFrame([("01234567", "10.1/a"), ("11234567", "10.1/b")], "source_issn string, doi string")
    ledgers.write_array_ledger(keys, f"{scratch}/ledger")
    assert sorted(map(tuple, ledgers.read_array_ledger(spark, f"{scratch}/ledger").collect())) == [("01234567", "10.1/a"), ("11234567", "10.1/b")]
    lines = [("10.1/a",), ("10.1/a",), (None,), ("",), ("two\nlines\r",), ("%0A",), ("%00",), ("100%",)]
    ledgers.write_text_ledger(spark.createDataFrame(lines, "doi string"), f"{scratch}/lines")
    assert sorted(map(tuple, ledgers.read_text_ledger(spark, f"{scratch}/lines").collect()), key=repr) == sorted(lines, key=repr)
    spark.createDataFrame([('[{"name": "x", "n": 3.0}, {"name": "y", "n": 4}]',)], "value string").write.text(f"{scratch}/array")
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    assert sorted(map(tuple, jsonio.read_json_array(spark, f"{scratch}/array", schema).collect())) == [("x", 3), ("y", 4)]
    for part in (keys, keys.where("source_issn = '01234567'"), keys.limit(0)):
        jsonio.write_jsonl(part, f"{scratch}/table", ["source_issn"])
        assert jsonio.read_jsonl(spark, f"{scratch}/table", keys.schema).count() == part.count()


def test_authors_shared_with_a_competitor(spark):
    rows = [("c1", "a", "Ann", "d1", "1"), ("c1", "a", "Ann", "d1", "2"), ("c1", "a", None, "d2", "1"),
            (None, "a", "Ann", "d3", "base"), ("c2", "b", "Bo", "d4", "1"), ("c2", None, "No", "d5", "base"),
            ("c2", "c", None, "d6", "base")]
    final = spark.createDataFrame(rows, "source_issn string, author_id string, author_name string, doi string, issn string")
    got = sorted(map(tuple, enrich.author_journal_overlap(final, "base").collect()))
    assert got == [("c1", "a", "Ann", 2, 1), ("c2", "c", None, 1, 1)]
