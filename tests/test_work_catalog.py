"""The catalog of works against plain Python over the landed responses, and its layout."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from citescope.plans import catalog
from tests.conftest import ODD, TINY


def usable(folder, table):
    """The first usable body of each key."""
    found = {}
    for r in sorted(pq.read_table(f"{folder}/{table}.parquet").to_pylist(), key=lambda r: (r["attempt"], r["fetched_at"], r["response_id"])):
        try:
            body = json.loads(r["body"]) if r["status"] == 200 and r["body"] else None
        except ValueError:
            body = None
        if body is not None:
            found.setdefault(r["request_key"], body)
    return found


@pytest.mark.parametrize("folder", [TINY, ODD], ids=["sf0.001", "odd"])
def test_records_from_all_sources(spark, folder):
    venues = {doi: body.get("message") or {} for doi, body in usable(folder, "venue_lookups").items()}
    linked = Counter((r.related_doi, r.mode) for r in catalog.study(spark, folder).links.collect())
    want = []
    for doi, body in usable(folder, "work_records").items():
        authorships = body.get("authorships") or []
        places = {(i["display_name"], i.get("country_code")) for a in authorships for i in a.get("institutions") or [] if i.get("display_name") is not None}
        access, venue, host = body.get("open_access"), venues.get(doi, {}), body.get("host_venue") or {}
        journal = issn = None
        if venue.get("container-title"):
            journal, issn = venue["container-title"][0], (venue.get("ISSN") or [None])[0]
        elif host.get("display_name"):
            journal, issn = host["display_name"], host.get("issn_l") or None
        want.append((doi, body.get("title"), body.get("publication_year"), access.get("oa_status") if access and "oa_status" in access else "unknown",
                     journal, issn, len(authorships), len(places), len({c for _, c in places} - {None}), linked[doi, "citations"], linked[doi, "references"]))
    assert sorted(map(tuple, catalog.work_catalog(spark, folder).collect())) == sorted(want)


def test_joins_on_the_doi_leave_it_in_place(spark):
    works = catalog.work_catalog(spark, TINY)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = works.join(spark.range(50).selectExpr("cast(id as string) doi", "id"), "doi")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan
