"""Each query that has reference SQL returns exactly what DuckDB computes
from the same landed tables."""

from __future__ import annotations

import duckdb
import pytest

from citescope.plans import catalog
from citescope.plans.reference_sql import all_sql
from citescope.streaming import link_counts, overdue, work_records
from tests.conftest import LANDED, ODD, TINY

QUERIES = {
    "overdue_requests": overdue.stream_overdue_requests,
    "stream_link_counts": link_counts.stream_link_counts,
    "stream_work_record_upsert": work_records.stream_work_record_upsert,
}


def query(name):
    return QUERIES.get(name) or getattr(catalog, name)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = con.execute(sql).fetchall()

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(norm(v) for v in r) for r in out), key=repr)


def spark_rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", [TINY, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(all_sql()))
def test_matches_reference_sql(spark, folder, name):
    want = duck_rows(folder, all_sql()[name])
    got = spark_rows(query(name)(spark, folder))
    assert got == want
