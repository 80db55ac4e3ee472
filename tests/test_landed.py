"""Landing more responses: only new files are parsed. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from citescope import schemas
from citescope.config import StudyParams
from citescope.plans.study import Study
from citescope.sources import landed
from tests.conftest import rows


def test_only_new_files_are_parsed(spark, scratch, monkeypatch):
    parsed = []
    plain = landed.parsed_responses
    monkeypatch.setattr(landed, "parsed_responses", lambda df, schema: parsed.append(len(df.inputFiles())) or plain(df, schema))
    table, at = f"{scratch}/journal_lookups.parquet", dt.datetime(2026, 2, 2)

    def land(first, keys, mode="append", attempt=1):
        found = [{"response_id": first + i, "request_key": k, "attempt": attempt, "status": 200, "fetched_at": at,
                  "body": "no json" if k == "bad" else json.dumps({"status": "ok", "message": {"title": f"{k} {first}"}})} for i, k in enumerate(keys)]
        schema = schemas.LANDED["journal_lookups"]
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in found], schema).coalesce(1).write.mode(mode).parquet(table)

    def titles():
        stored = landed.stored_usable_responses(spark, scratch, "journal_lookups", schemas.JOURNAL_BODY)
        return rows(stored.select("request_key", "record.message.title"))

    land(10, ["a", "b", "bad"], attempt=2)
    assert titles() == titles() == [("a", "a 10"), ("b", "b 10")]
    land(20, ["b", "c"])  # an earlier attempt for b lands late
    assert titles() == [("a", "a 10"), ("b", "b 20"), ("c", "c 20")]
    land(30, ["bad"])
    assert titles() == [("a", "a 10"), ("b", "b 20"), ("c", "c 20")]
    assert parsed == [1, 1, 1]
    land(40, ["d"], "overwrite")  # earlier files are gone: nothing stored before counts
    assert titles() == [("d", "d 40")] and parsed == [1, 1, 1, 1]


def test_bodies_are_parsed_once(spark):
    """One made-up response: neither the filter nor the record parses its body again."""
    table = spark.createDataFrame([(1, "k", '{"doi": "a"}', 1, 200, dt.datetime(2026, 2, 2))], schemas.LANDED["work_records"]).repartition(1)
    parsed = landed.parsed_responses(table, schemas.WORK_RECORD_BODY)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_responses_usable_before_a_time(spark):
    """Made-up responses: a late first attempt takes the place of an earlier second one."""
    early, late = dt.datetime(2026, 2, 2), dt.datetime(2026, 3, 2)
    found = [("a", 1, early), ("b", 2, early), ("b", 1, late), ("c", 1, late), ("d", 1, early), ("d", 2, late)]
    table = spark.createDataFrame([(i, k, json.dumps({"doi": f"{k}{n}"}), n, 200, at) for i, (k, n, at) in enumerate(found)], schemas.LANDED["work_records"])
    earlier, how = table.where(F.col("fetched_at") < late), (schemas.WORK_RECORD_BODY, ["request_key"])
    then = landed.usable_before(landed.usable_responses(table, *how), earlier, *how, late)
    assert rows(then.select("record.doi")) == [("a1",), ("b2",), ("d1",)]
    assert rows(then) == rows(landed.usable_responses(earlier, *how))


def test_json_of_another_shape_is_used(spark):
    """Made-up bodies: a field of an unexpected type is null, and the response counts all the same."""
    bodies = ['{"doi": "a", "host_venue": "text", "authorships": [{"author_position": "first"}]}', '{"doi": "b"}', "[1]", '{"doi": "c"', "", None]
    table = spark.createDataFrame([(i, f"k{i}", b, 1, 200, dt.datetime(2026, 2, 2)) for i, b in enumerate(bodies)], schemas.LANDED["work_records"])
    found = landed.usable_responses(table, schemas.WORK_RECORD_BODY)
    assert rows(found.select("request_key", "record.doi", "record.host_venue", "record.authorships.author_position")) == [
        ("k0", "a", None, ["first"]), ("k1", "b", None, None), ("k2", None, None, None)]
    assert rows(landed.malformed_bodies(table, schemas.WORK_RECORD_BODY)) == [(f"k{i}", int(i > 2)) for i in range(6)]


def test_one_file_of_pages_is_parsed_by_all_cores(spark, scratch):
    schema, at = schemas.LANDED["work_pages"], dt.datetime(2026, 2, 2)
    found = [{"response_id": i, "request_key": "1234-5678", "page": i, "attempt": 1, "status": 200, "fetched_at": at, "body": "{}"} for i in range(50)]
    spark.createDataFrame([tuple(r[c] for c in schema.names) for r in found], schema).coalesce(1).write.parquet(f"{scratch}/work_pages.parquet")
    pages = landed.read_landed(spark, scratch, "work_pages")
    dealt = landed.spread(pages)
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism and rows(dealt) == rows(pages)


def test_journals_need_only_records_of_works_without_a_venue(spark, scratch, monkeypatch):
    parsed = []
    plain = landed.parsed_responses
    monkeypatch.setattr(landed, "parsed_responses", lambda df, schema: parsed.append(df.count()) or plain(df, schema))
    schema, at = schemas.LANDED["work_records"], dt.datetime(2026, 2, 2)
    found = [{"response_id": i, "request_key": f"10.1/{i}", "attempt": 1, "status": 200, "fetched_at": at,
              "body": json.dumps({"host_venue": {"display_name": f"host {i}", "issn_l": f"0000-000{i}"}})} for i in range(4)]
    spark.createDataFrame([tuple(r[c] for c in schema.names) for r in found], schema).write.parquet(f"{scratch}/work_records.parquet")
    study = Study(spark, scratch, StudyParams(base_issn="1234-5678"), persist=False)
    study.links = spark.createDataFrame([("citations", "10.1/9", f"10.1/{i}") for i in (0, 1, 2, 2)], "mode string, source_doi string, related_doi string")
    study.venues = spark.createDataFrame([("10.1/0", {"message": {"container-title": ["venue 0"], "ISSN": ["1111-1111"]}}), ("10.1/1", {"message": {"container-title": [], "ISSN": None}})],
                                         "request_key string, record struct<message: struct<`container-title`: array<string>, ISSN: array<string>>>")
    assert rows(study.journal_map.select("doi", "journal", "issn")) == [
        ("10.1/0", "venue 0", "1111-1111"), ("10.1/1", "host 1", "0000-0001"), ("10.1/2", "host 2", "0000-0002")]
    assert parsed == [2]
