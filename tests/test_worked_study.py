"""A small made-up study, worked out by hand: eight works in three journals."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from citescope.config import StudyParams
from citescope.operators import views
from citescope.plans import catalog
from citescope.plans.study import Study
from citescope.schemas import LANDED
from tests.conftest import rows

BASE, COMP_C, COMP_D = "1111-1111", "2222-1111", "3333-1111"
RICH, CHINA, OTHER = "High-Income Research Countries", "China (CN)", "Other"
#: journal asked for, ISSNs, open-access status ('' without the key), authors; None: no work record.
WORKS = {
    "b1": (BASE, [BASE, "1111-2222"], "gold", [("A1", "first", "X", "US"), ("A2", "last", "Y", "CN")]),
    "b2": (BASE, [BASE], "closed", [(None, "first", None, None)]),
    "b3": (BASE, [BASE], None, None),
    "b4": (BASE, [BASE], "closed", []),
    "c1": (COMP_C, [COMP_C, "2222-2222"], "hybrid", [("A1", "first", "X", "US"), ("A3", "middle", "X", "US"), ("A4", "last", "Z", "TW")]),
    "c2": (COMP_C, [COMP_C], "closed", []),
    "c3": (COMP_C, [COMP_C], None, None),
    "d1": (COMP_D, [COMP_D], "", [(None, "first", "Y", "CN"), ("A3", "last", "X", "US")]),
}
LINKS = [("citations", "b1", "doi:c1"), ("citations", "b2", "doi:c1"), ("citations", "b1", "doi:b2"), ("citations", "b1", "omid:br/9"),
         ("references", "b1", "doi:d1"), ("references", "b2", "doi:c1"), ("references", "b2", "doi:b1")]
TITLES = {"1111": "Base", "2222": "Comp C", "3333": "Comp D"}


def record(doi, status, authors):
    authorships = [{"author_position": at, "author": {"id": who, "display_name": who},
                    "institutions": [{"display_name": where, "country_code": country}] if where else []}
                   for who, at, where, country in authors]
    return {"id": doi, "doi": doi, "authorships": authorships, "open_access": {"oa_status": status} if status else {}}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    issns = sorted({i for _, own, _, _ in WORKS.values() for i in own})
    items = {journal: [{"DOI": d, "ISSN": own, "type": "journal-article", "published-print": {"date-parts": [[2023, 5]]}}
                       for d, (asked, own, _, _) in WORKS.items() if asked == journal] for journal in (BASE, COMP_C, COMP_D)}
    bodies = {
        "work_pages": [(j, {"message": {"total-results": len(x), "items": x}}) for j, x in items.items()],
        "work_records": [(d, record(d, status, authors)) for d, (_, _, status, authors) in WORKS.items() if authors is not None],
        "venue_lookups": [(d, {"message": {"DOI": d, "container-title": [TITLES[own[0][:4]]], "ISSN": own}}) for d, (_, own, _, _) in WORKS.items()],
        "journal_lookups": [(i, {"status": "ok", "message": {"title": TITLES[i[:4]], "ISSN": [i]}}) for i in issns],
    }
    at = dt.datetime(2026, 2, 2)
    tables = {name: [{"request_key": key, "body": json.dumps(body), "page": 1} for key, body in found] for name, found in bodies.items()}
    tables["link_records"] = [{"request_key": key, "mode": mode, "item": i, "creation": "2024-05",
                               "citing": other if mode == "citations" else f"doi:{key}",
                               "cited": f"doi:{key}" if mode == "citations" else other} for i, (mode, key, other) in enumerate(LINKS)]
    for name, found in tables.items():
        full = [{"response_id": i, "attempt": 1, "status": 200, "fetched_at": at, **row} for i, row in enumerate(found)]
        spark.createDataFrame([tuple(row.get(c) for c in LANDED[name].names) for row in full], LANDED[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_ranking_and_final_table(spark, landed):
    ranking = catalog.competitor_ranking(spark, landed).select("journal", "issn", "references", "citations", "total_score")
    assert rows(ranking) == [("Base", BASE, 1, 1, 2), ("Comp C", COMP_C, 1, 2, 3), ("Comp D", COMP_D, 1, 0, 1)]
    assert [r.journal for r in catalog.top_competitors(spark, landed).orderBy("position").collect()] == ["Comp C", "Comp D"]
    final = catalog.final_database(spark, landed)
    counts = final.groupBy("doi", "cites", "referenced").agg({"*": "count"})
    assert rows(counts) == [("b1", 0, 1, 4), ("b2", 1, 0, 1), ("c1", 2, 1, 6), ("d1", 0, 1, 2)]
    assert rows(final.where("journal_author = 'yes'").groupBy("doi").count()) == [("b1", 4), ("b2", 1), ("c1", 2), ("d1", 1)]


def test_institutions_clusters_and_collaboration(spark, landed):
    columns = ["institution", "country", "publications", "region", "oa_percentage", "leadership_percentage", "journal_publications"]
    features = catalog.institution_features(spark, landed).select(*columns)
    assert rows(features) == [("X", "US", 3, RICH, 0.667, 0.714, 1), ("Y", "CN", 2, CHINA, 1.0, 1.0, 1), ("Z", "TW", 1, OTHER, 0.0, 1.0, 0)]
    clusters = catalog.region_clusters(spark, landed)
    assert rows(clusters.select("institution", "publications", "region_cluster", "region_cluster_k")) == [("X", 3.0, 0, 1), ("Y", 2.0, 0, 1), ("Z", 1.0, 0, 1)]
    edges = catalog.coauthorship_edges(spark, landed)
    assert rows(views.cluster_collaboration(clusters, edges)) == [(CHINA, 0, RICH, 0, 2, 1), (RICH, 0, OTHER, 0, 1, 1)]
    assert rows(catalog.institution_collaboration_by_region(spark, landed)) == [(CHINA, RICH, 2), (RICH, OTHER, 1)]


def test_failures_and_open_requests(spark, landed):
    report = catalog.error_report(spark, landed).orderBy("order").select("object", "issn", "total", "failed", "error_percent")
    assert [tuple(r) for r in report.collect()] == [
        ("base issn", BASE, 4, 1, 25.0), ("competitor articles", "all below", 4, 0, 0.0), ("competitor average", "all below", 4, 2, 50.0),
        ("Comp C", COMP_C, 3, 2, 66.67), ("Comp D", COMP_D, 1, 0, 0.0)]
    links = [("link_records", doi, mode, False) for doi in ("b3", "b4") for mode in ("citations", "references")]
    assert rows(catalog.next_harvest_requests(spark, landed)) == [
        *links, ("venue_lookups", "omid:br/9", None, False),
        *(("work_records", doi, None, False) for doi in ("b3", "c3", "omid:br/9"))]


def test_two_year_impact(spark, landed):
    assert rows(catalog.journal_impact_by_year(spark, landed)) == [(2023, 0, 0, None), (2024, 4, 4, 1.0), (2025, 4, 0, 0.0)]


def test_switches(spark, landed):
    study = Study(spark, landed, StudyParams(base_issn=BASE, null_author_matches=False, count_lead_works=True), persist=False)
    assert rows(study.final.where("journal_author = 'yes'").groupBy("doi").count()) == [("b1", 4), ("c1", 2)]
    assert rows(study.features.select("institution", "leadership_percentage")) == [("X", 1.0), ("Y", 1.0), ("Z", 1.0)]
