"""Per-DOI link counts kept current as link responses land.

For each (request_key, mode) with a status-200 response, the result holds
the number of links of its usable response (the status-200 rows of the
lowest attempt, then the earliest fetched_at): `links` counts rows whose
far-side identifier list (citing for `citations`, cited for `references`)
is non-empty, `doi_links` those among them holding a `doi:` token.

The stream drops landed copies by response_id in the state store (RocksDB
when the session names it), so a copy arriving in any later micro-batch
counts once. Each micro-batch is pre-aggregated per response group
(key, mode, attempt, fetched_at) with a map-side partial aggregation, so
the hot DOI never lands whole in one task, and then added to a keyed table,
where counts of the same response group are summed and the best (lowest)
group of a key stands. The result therefore does not depend on the arrival
order or on how files are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from citescope.functions import has_doi
from citescope.operators.links import related_value
from citescope.schemas import LANDED
from citescope.sources.landed import table_path
from citescope.streaming.keyed_table import KeyedTable
from citescope.streaming.source import read_landed_stream, stream_home

KEYS = ["request_key", "mode"]
STATE = StructType([
    StructField("request_key", StringType()),
    StructField("mode", StringType()),
    StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("links", LongType()),
    StructField("doi_links", LongType()),
])
RESULT_COLS = ["request_key", "mode", "links", "doi_links"]


def response_group_counts(rows: DataFrame) -> DataFrame:
    """Best response group per (request_key, mode) among `rows` (copies
    already dropped): its attempt, fetched_at and link counts."""
    value = related_value()
    filled = value.isNotNull() & (value != "")
    return best_groups(rows.where(F.col("status") == 200)
                       .select(*KEYS, "attempt", "fetched_at", filled.cast("long").alias("links"),
                               (filled & has_doi(value)).cast("long").alias("doi_links")))


def best_groups(parts: DataFrame) -> DataFrame:
    """The best response group of each key, its counts summed over `parts`."""
    groups = parts.groupBy(*KEYS, "attempt", "fetched_at").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("links", "doi_links")))
    best = F.min_by(F.struct("attempt", "fetched_at", "links", "doi_links"), F.struct("attempt", "fetched_at"))
    return groups.groupBy(*KEYS).agg(best.alias("b")).select(*KEYS, "b.*")


def link_counts(links: DataFrame) -> DataFrame:
    """The same result computed in one batch over a whole landed table."""
    return response_group_counts(links.distinct()).select(*RESULT_COLS)


def run_link_counts(spark: SparkSession, source: str, home: str,
                    max_files_per_trigger: int | None = None) -> KeyedTable:
    """Process every file now in `source` and stop; a later call resumes
    from the checkpoint in `home` and only reads files it has not seen."""
    table = KeyedTable(spark, f"{home}/table", STATE, best_groups)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(response_group_counts(batch), batch_id)

    stream = (read_landed_stream(spark, source, LANDED["link_records"], max_files_per_trigger)
              .dropDuplicates(["response_id"]))
    query = (stream.writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", f"{home}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def stream_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the link-count stream over the landed link responses and return
    the current result table."""
    source = table_path(root, "link_records")
    table = run_link_counts(spark, source, stream_home(spark, "link_counts", source))
    return table.read().select(*RESULT_COLS)
