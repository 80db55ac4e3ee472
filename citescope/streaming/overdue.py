"""Requests that failed and were not answered in time, watched as responses land.

A request is one key asked of one landed table, for links in one direction and
for work lists one page. It is due a number of days after its earliest failure,
and overdue if no usable response was fetched until then, once any response of
any table was fetched at that time or later.

The stored table has a row for each failed response and one for all usable
responses of a request: how early and how late they were fetched. These rows
put together in any order give the same table, so responses may land in any
order, in any number of files, and more than once. The stream itself keeps no
state beside its checkpoint, and a key with very many responses is reduced
before rows are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from citescope.schemas import LANDED
from citescope.sources.landed import is_json, parse_body, table_path
from citescope.streaming.keyed_table import KeyedTable
from citescope.streaming.source import read_landed_stream, stream_home

REQUEST = ["source", "request_key", "part"]
STATE = StructType([
    StructField("source", StringType()),
    StructField("request_key", StringType()),
    StructField("part", StringType()),
    StructField("failed_id", LongType()),
    StructField("first_at", TimestampType()),
    StructField("last_at", TimestampType()),
])
PARTS = {"link_records": "mode", "work_pages": "page"}

# Whether a body parses is asked for, not what it says, so one short field is read.
_ANY_BODY = StructType([StructField("status", StringType())])


def _usable(columns: list[str]) -> Column:
    ok = F.col("status") == 200
    if "body" in columns:
        ok &= F.col("body").isNotNull() & is_json(F.col("body"), parse_body(F.col("body"), _ANY_BODY))
    return F.coalesce(ok, F.lit(False))


def responses(landed: DataFrame, source: str) -> DataFrame:
    """Rows of one landed table (or stream) as rows of the stored table; a usable response has no failed_id."""
    part = F.col(PARTS[source]) if source in PARTS else F.lit(None)
    return landed.select(
        F.lit(source).alias("source"), "request_key", part.cast("string").alias("part"),
        F.when(~_usable(landed.columns), F.col("response_id")).alias("failed_id"),
        F.col("fetched_at").alias("first_at"), F.col("fetched_at").alias("last_at"))


def fold_responses(parts: DataFrame) -> DataFrame:
    """One row for each failed response and one for the usable responses of a request."""
    return parts.groupBy(*REQUEST, "failed_id").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def overdue_requests(state: DataFrame, days: int = 7) -> DataFrame:
    """(source, request_key, part, first_failed_at, due_at, failures, answered_at) of the overdue requests.

    failures counts all failed responses, later ones too; answered_at is when a
    usable response came after all, null if none did.
    """
    failed = F.col("failed_id").isNotNull()
    due = F.timestamp_micros(F.unix_micros("first_failed_at") + F.lit(days * 86_400_000_000))
    now = state.agg(F.max("last_at")).scalar()
    return (state.groupBy(*REQUEST)
            .agg(F.min(F.when(failed, F.col("first_at"))).alias("first_failed_at"),
                 F.count("failed_id").alias("failures"),
                 F.min(F.when(~failed, F.col("first_at"))).alias("answered_at"))
            .withColumn("due_at", due)
            .where((F.col("due_at") <= now) & (F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))))
            .select(*REQUEST, "first_failed_at", "due_at", "failures", "answered_at"))


def watch_requests(spark: SparkSession, root: str, home: str, max_files_per_trigger: int | None = None) -> KeyedTable:
    """Process every response now landed in the five tables and stop; a later
    call resumes from the checkpoint in `home`."""
    table = KeyedTable(spark, f"{home}/table", STATE, fold_responses)
    streams = [responses(read_landed_stream(spark, table_path(root, name), LANDED[name], max_files_per_trigger), name)
               for name in LANDED]

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(fold_responses(batch), batch_id)

    (reduce(DataFrame.union, streams).writeStream.foreachBatch(add_batch)
     .option("checkpointLocation", f"{home}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return table


def stream_overdue_requests(spark: SparkSession, root: str) -> DataFrame:
    """Watch the landed responses and return the requests left without an answer for a week."""
    return overdue_requests(watch_requests(spark, root, stream_home(spark, "overdue_requests", root)).read())
