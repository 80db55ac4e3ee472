"""The streams give the batch result whatever the arrival order, the split
into micro-batches, copies landed later, or a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from citescope.sources.landed import read_landed
from citescope.streaming import link_counts, overdue, work_records
from citescope.streaming.keyed_table import KeyedTable
from tests.conftest import LANDED, ODD, TINY, rows


def _land_in_pieces(df, folder, pieces):
    """Write rows in shuffled order over several files, with every tenth
    row landed again in a later file as a copy."""
    copies = df.where(F.pmod(F.col("response_id"), F.lit(10)) == 0)
    (df.unionByName(copies).orderBy(F.xxhash64("response_id", F.rand(7)))
     .repartition(pieces).write.parquet(folder))


def test_link_counts_stream_equals_batch_and_resumes(spark, scratch):
    for root in (TINY, ODD):
        landed = read_landed(spark, root, "link_records")
        src = f"{scratch}/{root.rsplit('/', 1)[-1]}/links"
        _land_in_pieces(landed, src, 5)
        home = f"{scratch}/{root.rsplit('/', 1)[-1]}/home"
        table = link_counts.run_link_counts(spark, src, home, max_files_per_trigger=1)
        want = sorted(link_counts.link_counts(landed).collect())
        assert table.current()
        assert sorted(table.read().select(*link_counts.RESULT_COLS).collect()) == want
        again = link_counts.run_link_counts(spark, src, home, max_files_per_trigger=1)
        assert sorted(again.read().select(*link_counts.RESULT_COLS).collect()) == want


def test_link_counts_take_the_best_response_only(spark):
    # Made-up link responses for one key: attempt 2 arrives first, the
    # better attempt 1 later, and one of its rows is landed twice.
    rows = [
        (1, "10.1/a", "citations", 2, 200, "2026-02-03 00:00:00", 0, "doi:10.9/x", None, None),
        (2, "10.1/a", "citations", 2, 200, "2026-02-03 00:00:00", 1, "doi:10.9/y", None, None),
        (3, "10.1/a", "citations", 2, 200, "2026-02-03 00:00:00", 2, "pmid:1", None, None),
        (4, "10.1/a", "citations", 1, 200, "2026-02-02 00:00:00", 0, "pmid:2", None, None),
        (5, "10.1/a", "citations", 1, 200, "2026-02-02 00:00:00", 1, "", None, None),
        (5, "10.1/a", "citations", 1, 200, "2026-02-02 00:00:00", 1, "", None, None),
        (6, "10.1/b", "references", 1, 500, "2026-02-02 00:00:00", None, None, None, None),
        (7, "10.1/c", "references", 1, 200, "2026-02-02 00:00:00", None, None, None, None),
    ]
    schema = ("response_id long, request_key string, mode string, attempt int, status int, "
              "fetched_at string, item int, citing string, cited string, creation string")
    df = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = sorted(tuple(r) for r in link_counts.link_counts(df).collect())
    assert got == [("10.1/a", "citations", 1, 0), ("10.1/c", "references", 0, 0)]


def test_work_record_stream_equals_batch_and_resumes(spark, scratch):
    for root in (TINY, ODD):
        landed = read_landed(spark, root, "work_records")
        src = f"{scratch}/{root.rsplit('/', 1)[-1]}/records"
        _land_in_pieces(landed, src, 4)
        home = f"{scratch}/{root.rsplit('/', 1)[-1]}/home"
        table = work_records.run_work_record_upsert(spark, src, home, max_files_per_trigger=1)
        want = sorted(work_records.work_record_upsert(landed).collect())
        assert sorted(work_records.current_records(table.read()).collect()) == want
        again = work_records.run_work_record_upsert(spark, src, home, max_files_per_trigger=2)
        assert sorted(work_records.current_records(again.read()).collect()) == want


def test_failed_retry_never_replaces_a_usable_record(spark):
    # Made-up work-record responses: a usable first attempt, a later 429,
    # and a key that only ever failed.
    rows = [
        (1, "10.1/a", 1, 200, "2026-02-02 00:00:00", '{"authorships": [{}, {}]}'),
        (2, "10.1/a", 2, 429, "2026-03-02 00:00:00", None),
        (3, "10.1/b", 1, None, "2026-02-02 00:00:00", None),
        (4, "10.1/b", 2, 404, "2026-02-03 00:00:00", None),
        (5, "10.1/c", 1, 200, "2026-02-02 00:00:00", "not json"),
        (6, "10.1/c", 2, None, "2026-02-04 00:00:00", None),
    ]
    schema = ("response_id long, request_key string, attempt int, status int, "
              "fetched_at string, body string")
    df = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r["request_key"]: tuple(r)[1:4] for r in work_records.work_record_upsert(df).collect()}
    assert got == {"10.1/a": (200, 2, 2), "10.1/b": (404, 2, None), "10.1/c": (None, 2, None)}


def test_overdue_requests_in_any_order_and_after_a_restart(spark, scratch):
    want = rows(overdue.stream_overdue_requests(spark, TINY))
    assert want
    for name in LANDED:
        landed = read_landed(spark, TINY, name)
        _land_in_pieces(landed.where("response_id % 3 > 0"), f"{scratch}/landed/{name}.parquet", 3)
    overdue.watch_requests(spark, f"{scratch}/landed", f"{scratch}/home", max_files_per_trigger=1)
    for name in LANDED:
        read_landed(spark, TINY, name).where("response_id % 3 = 0").write.mode("append").parquet(f"{scratch}/landed/{name}.parquet")
    table = overdue.watch_requests(spark, f"{scratch}/landed", f"{scratch}/home")
    assert rows(overdue.overdue_requests(table.read())) == want


def test_requests_are_due_a_week_after_their_first_failure(spark):
    """Made-up responses: answered in time, on the last second, too late, never, and not due yet."""
    landed = [(1, "a", 500, 1), (2, "a", 200, 3), (3, "b", None, 1), (4, "b", 200, 8), (5, "c", 404, 2), (5, "c", 404, 2),
              (6, "c", 429, 12), (7, "c", 200, 11), (8, "c", 200, 20), (9, "d", 200, 9), (10, "d", 500, 1), (11, "e", 500, 14)]
    df = spark.createDataFrame(landed, "response_id long, request_key string, status int, day int").selectExpr(
        "response_id", "request_key", "status", "make_timestamp(2026, 3, day, 0, 0, 0) fetched_at",
        "if(request_key = 'd' and status = 200, '{broken', '{}') body")
    state = overdue.fold_responses(overdue.responses(df, "work_records"))
    got = [(r.request_key, r.first_failed_at.day, r.due_at.day, r.failures, r.answered_at and r.answered_at.day)
           for r in overdue.overdue_requests(state).orderBy("request_key").collect()]
    assert got == [("c", 2, 9, 2, 11), ("d", 1, 8, 2, None)]


def test_keyed_table_counts_a_replayed_batch_once(spark, scratch):
    schema = spark.range(0).selectExpr("id k", "id n").schema
    table = KeyedTable(spark, f"{scratch}/table", schema, lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n")), fold_every=2)
    assert table.read().count() == 0
    for batch in (0, 1, 1, 2, 3, 3, 4, 4, 5, 6):
        table.add(spark.range(batch, batch + 3).selectExpr("id k", "1L n"), batch)
        assert len(table.current()) <= 2
    assert rows(table.read()) == [(0, 1), (1, 2), (2, 3), (3, 3), (4, 3), (5, 3), (6, 3), (7, 2), (8, 1)]
