"""One current work record per DOI, kept as work-record responses land.

Per request_key the table keeps three things, each merged by an
order-independent rule so that late, retried and repeated responses give
the same table whatever order they arrive in:

- the usable response: the least (attempt, fetched_at, response_id) among
  status-200 rows whose body parses (a failed response can never replace
  it, because failures never enter this minimum);
- the latest response: the greatest (attempt, fetched_at, response_id),
  whose status stands for keys that never succeeded;
- the set of attempt numbers seen.

All three are idempotent, so a copy of a row changes nothing and the stream
needs no deduplication state. Each micro-batch is reduced per key before it
is added to the keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from citescope.schemas import LANDED, WORK_RECORD_BODY
from citescope.sources.landed import is_json, parse_body, table_path
from citescope.streaming.keyed_table import KeyedTable
from citescope.streaming.source import read_landed_stream, stream_home

KEYS = ["request_key"]
USABLE = StructType([
    StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("response_id", LongType()),
    StructField("authorships", IntegerType()),
])
LATEST = StructType([
    StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("response_id", LongType()),
    StructField("status", IntegerType()),
])
STATE = StructType([
    StructField("request_key", StringType()),
    StructField("usable", USABLE),
    StructField("latest", LATEST),
    StructField("attempts", ArrayType(IntegerType())),
])
RESULT_COLS = ["request_key", "status", "attempts", "authorships", "fetched_at"]

# Only the authorship list is needed from the body; parsing a narrow schema
# keeps the parse cheap while still rejecting bodies that are not JSON.
_AUTHORSHIPS = StructType([WORK_RECORD_BODY["authorships"]])


def record_state(rows: DataFrame) -> DataFrame:
    """Reduce landed work-record rows to one state row per request_key."""
    rec = parse_body(F.col("body"), _AUTHORSHIPS)
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & is_json(F.col("body"), rec)
    auth = rec["authorships"]
    usable = F.when(ok, F.struct(
        "attempt", "fetched_at", "response_id",
        F.when(auth.isNotNull(), F.array_size(auth)).cast("int").alias("authorships")))
    latest = F.struct("attempt", "fetched_at", "response_id", "status")
    return (rows.select("request_key", usable.alias("usable"), latest.alias("latest"), "attempt")
            .groupBy(*KEYS)
            .agg(F.min("usable").alias("usable"), F.max("latest").alias("latest"),
                 F.array_sort(F.collect_set("attempt")).alias("attempts")))


def fold_states(parts: DataFrame) -> DataFrame:
    """One state row per request_key from those of several batches."""
    return parts.groupBy(*KEYS).agg(
        F.min("usable").alias("usable"), F.max("latest").alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("attempts")))).alias("attempts"))


def current_records(state: DataFrame) -> DataFrame:
    """The published columns of the state table."""
    return state.select(
        "request_key",
        F.when(F.col("usable").isNotNull(), F.lit(200)).otherwise(F.col("latest.status"))
         .cast("int").alias("status"),
        F.array_size("attempts").cast("long").alias("attempts"),
        F.col("usable.authorships").alias("authorships"),
        F.col("usable.fetched_at").alias("fetched_at"))


def work_record_upsert(records: DataFrame) -> DataFrame:
    """The same result computed in one batch over a whole landed table."""
    return current_records(record_state(records))


def run_work_record_upsert(spark: SparkSession, source: str, home: str,
                           max_files_per_trigger: int | None = None) -> KeyedTable:
    """Process every file now in `source` and stop; a later call resumes
    from the checkpoint in `home`."""
    table = KeyedTable(spark, f"{home}/table", STATE, fold_states)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(record_state(batch), batch_id)

    stream = read_landed_stream(spark, source, LANDED["work_records"], max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", f"{home}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def stream_work_record_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the work-record stream over the landed work records and return
    the current table."""
    source = table_path(root, "work_records")
    table = run_work_record_upsert(spark, source, stream_home(spark, "work_records", source))
    return current_records(table.read())
