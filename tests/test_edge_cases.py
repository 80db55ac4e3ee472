"""Odd cases of the study's steps, on made-up rows with known results."""

from __future__ import annotations

from pyspark.sql import functions as F

from citescope.config import StudyParams
from citescope.functions import classify_region, guarded_percent, join_issns, rounded_share
from citescope.functions.dates import pick_date_parts
from citescope.operators import clustering, enrich, harvest, links, quality, ranking

ITEM = "struct<`published-print`: struct<`date-parts`: array<array<int>>>, `published-online`: struct<`date-parts`: array<array<int>>>>"
FEATURES = ("institution string, country string, publications long, region string, oa_percentage double, "
            "leadership_percentage double, journal_publications long")


def item(print_parts=None, online_parts=None):
    return tuple(None if p is None else (p or None,) for p in (print_parts, online_parts))


def test_values(spark):
    one = spark.range(1)
    value = lambda column: one.select(column).first()[0]
    assert value(join_issns(F.lit(None).cast("array<string>"))) == ""
    assert [value(classify_region(F.lit(c))) for c in ("HK", "TW", "cn")] == ["Emerging/Transition Countries", "Other", "Other"]
    assert [value(rounded_share(F.lit(a), F.lit(b))) for a, b in ((1, 16), (203, 400))] == [0.062, 0.507]
    assert value(guarded_percent(F.lit(1), F.lit(4000), 0.0)) == 0.03
    assert [r.issn for r in enrich.explode_issns(spark.createDataFrame([("",)], "issn string")).collect()] == [""]


def test_dates_and_window(spark):
    items = spark.createDataFrame([(n, item([[y]]) if y else item()) for n, y in enumerate([1995, 1996, 2000, 2001, None])], f"n int, w {ITEM}")
    kept = lambda **how: [r.n for r in items.where(harvest.in_window(F.col("w"), 1996, 2000, **how)).orderBy("n").collect()]
    assert kept() == [1, 2, 4] and kept(keep_undated=False) == [1, 2]
    unusable = spark.createDataFrame([(item([], [[2021, 3, 5]]),)], f"w {ITEM}")  # a print date without parts hides the online one
    assert unusable.select(pick_date_parts(F.col("w"))).first()[0] is None


def test_competitors(spark):
    scores = [(f"J{n:02}", f"{n:04}-0000", 0, 5, 5) for n in range(12)] + [("Base", "1111-1111", 9, 9, 18), ("Base", "1111-2222", 8, 8, 16)]
    ranked = ranking.rank_journals(spark.createDataFrame(scores, "journal string, issn string, references long, citations long, total_score long"))
    top = [r.issn for r in ranking.top_competitors(ranked, "1111-1111").orderBy("position").collect()]
    assert top == ["1111-2222", *(f"{n:04}-0000" for n in range(9))]  # its second ISSN is not recognised; ties go by name


def test_first_title_decides_the_journal(spark):
    venues = spark.createDataFrame([("d", ((["First"], []),))], "request_key string, record struct<message: struct<`container-title`: array<string>, ISSN: array<string>>>")
    records = spark.createDataFrame([("d", (("Second", "2222-2222"),))], "request_key string, record struct<host_venue: struct<display_name: string, issn_l: string>>")
    found = links.resolve_journals(spark.createDataFrame([("d",)], "doi string"), venues, records)
    assert [(r.journal, r.issn) for r in found.collect()] == [("First", None)]
    linked = spark.createDataFrame([("citations", "b", "d")], "mode string, source_doi string, related_doi string")
    assert links.journal_link_counts(linked, found).count() == 0


def test_report(spark):
    top = spark.createDataFrame([(1, "Ranked", "1-1"), (2, "Other", "2-2")], "position int, journal string, issn string")
    names = quality.report_journal_names(top, spark.createDataFrame([("1-1", None)], "issn string, journal string"))
    assert {r.issn: r.name for r in names.collect()} == {"1-1": "Unknown", "2-2": "Other"}
    articles = spark.createDataFrame([("2-2", "a"), ("2-2", "b")], "source_issn string, doi string")
    rates = quality.competitor_error_rates(top, articles, articles.limit(0))
    assert {r.issn: r.error_percent for r in rates.collect()} == {"1-1": 100.0, "2-2": 0.0}


def test_small_regions(spark):
    rows = [(f"{region}{n}", "XX", n if region != "same" else 7, region, 0.5, 0.5, 0) for region, size in (("two", 2), ("three", 3), ("same", 3)) for n in range(size)]
    found = clustering.region_clusters(spark.createDataFrame(rows, FEATURES), StudyParams(base_issn="1-1")).collect()
    of = lambda region: sorted((r for r in found if r.region == region), key=lambda r: r.institution)
    assert [(r.publications, r.region_cluster, r.region_cluster_k) for r in of("two")] == [(0.0, 0, 1), (1.0, 0, 1)]
    assert [(r.publications, r.region_cluster_k) for r in of("three")] == [(0.0, 2), (0.5, 2), (1.0, 2)]
    assert [(r.region_cluster, r.region_cluster_k) for r in of("same")] == [(0, 1)] * 3
