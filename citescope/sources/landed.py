"""Landed responses: declared-schema scans and the usable response of a key.

Every landed table shares an envelope (response_id, request_key, attempt,
status, fetched_at). A key's usable response is a status-200 row with a body
that parses; among several, the lowest attempt wins, then the earliest
fetched_at, then the lowest response_id. Rows landed twice are identical, so
picking one winner per key also drops the copies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from citescope.config import checkpoint_dir
from citescope.schemas import CORRUPT, LANDED
from citescope.sources.interim import kept
from citescope.sources.jsonio import committed

ORDER = ("attempt", "fetched_at", "response_id")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (never inferred)."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


def parse_body(body: Column, schema: StructType) -> Column:
    """Parse a JSON body; the result carries `_corrupt_record`, non-null when
    some of the body is not of the declared shape. Fields that are keep their values."""
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    return F.from_json(body, with_corrupt,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json(body: Column, record: Column) -> Column:
    """Whether a body is JSON, of whatever shape; record is what parse_body made of it.

    Only bodies that differ from the declared shape are parsed once more."""
    return F.coalesce(record.isNotNull() & record[CORRUPT].isNull(), F.lit(False)) | F.try_parse_json(body).isNotNull()


def parsed_responses(landed: DataFrame, schema: StructType) -> DataFrame:
    """Status-200 rows whose body parses, with the parsed body as `record`.

    A field of another type than declared is null; the others are used.
    Malformed bodies are dropped here and counted by `malformed_bodies`.

    The record is exploded from an array of one, so that it is a value of its
    own: as a plain expression, each use in the filter would parse the body again.
    """
    parsed = (landed.where((F.col("status") == 200) & F.col("body").isNotNull())
              .select("*", F.explode(F.array(parse_body(F.col("body"), schema))).alias("record")))
    return parsed.where(is_json(F.col("body"), F.col("record"))).withColumn("record", F.col("record").dropFields(CORRUPT)).drop("body")


def malformed_bodies(landed: DataFrame, schema: StructType,
                     keys: Sequence[str] = ("request_key",)) -> DataFrame:
    """Per key, the status-200 rows whose body is missing or does not parse.

    Bodies are judged before copies of a response are dropped, so that only
    the verdicts are shuffled."""
    rec = parse_body(F.col("body"), schema)
    bad = F.col("body").isNull() | ~is_json(F.col("body"), rec)
    return (landed.where(F.col("status") == 200).select(*keys, "response_id", bad.alias("bad")).distinct()
            .groupBy(*keys).agg(F.count_if("bad").alias("malformed")))


def usable_responses(landed: DataFrame, schema: StructType, keys: Sequence[str] = ("request_key",),
                     earlier: DataFrame | None = None) -> DataFrame:
    """One row per key that has a usable response: keys, response_id,
    attempt, fetched_at and the parsed `record`. `earlier` is the result for
    responses that landed before these, and is brought up to date.

    One shuffle on the keys; the record carried through it is the parsed,
    field-pruned struct rather than the raw body.
    """
    cols = [F.col(k) for k in keys]
    winner = F.min_by(F.struct("response_id", "attempt", "fetched_at", "record"),
                      F.struct(*ORDER))
    parsed = parsed_responses(landed, schema)
    if earlier is not None:
        parsed = parsed.select(*earlier.columns).union(earlier)
    return (parsed.groupBy(*cols).agg(winner.alias("u"))
            .select(*cols, "u.response_id", "u.attempt", "u.fetched_at", "u.record"))


def usable_before(usable: DataFrame, earlier: DataFrame, schema: StructType, keys: Sequence[str], before: dt.datetime) -> DataFrame:
    """`usable_responses` of `earlier`, the responses of a landed table fetched
    before the given time, made from `usable`, the result for the whole table.

    A usable response fetched before that time was usable then as well. Only
    the keys whose response came later may have had another one, so just the
    earlier responses of these keys are parsed.
    """
    then = usable.where(F.col("fetched_at") < before)
    late = usable.where(F.col("fetched_at") >= before).select(*keys)
    others = kept(earlier.where("status = 200").join(late, list(keys), "left_semi").select("response_id").distinct())
    if others.isEmpty():
        return then
    return then.union(kept(usable_responses(earlier.join(others, "response_id", "left_semi"), schema, keys)))


def landed_files(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The files of a landed table by an identity that changes with their content (path, size, modification time)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = {}, fs.listFiles(p, True)
    while found.hasNext():
        st = found.next()
        if not st.getPath().getName().startswith(("_", ".")):
            files[f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}"] = st.getPath().toString()
    return files


def landed_signature(spark: SparkSession, root: str, name: str) -> str:
    """A digest of a landed table's files, so that anything derived from it is
    recomputed when new files land."""
    return _digest([table_path(root, name), *sorted(landed_files(spark, root, name))])


def _digest(parts: Sequence[str]) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def _tables(spark: SparkSession, root: str, name: str, schema: StructType, keys: Sequence[str]) -> str:
    return f"{checkpoint_dir(spark)}/citescope/usable/{name}-{_digest([table_path(root, name), schema.simpleString(), *keys])}"


def is_stored(spark: SparkSession, root: str, name: str, schema: StructType, keys: Sequence[str] = ("request_key",)) -> bool:
    """Whether `stored_usable_responses` finds its table already made."""
    return committed(spark, f"{_tables(spark, root, name, schema, keys)}/{_digest(sorted(landed_files(spark, root, name)))}")


def spread(landed: DataFrame) -> DataFrame:
    """landed, dealt out again when it is read in fewer parts than there are cores.

    Work-list pages shrink to a fiftieth in Parquet, so that a file read in one
    part may hold more JSON than one task should parse."""
    cores = landed.sparkSession.sparkContext.defaultParallelism
    return landed if landed.rdd.getNumPartitions() >= cores else landed.repartition(4 * cores, "response_id")


def stored_usable_responses(spark: SparkSession, root: str, name: str, schema: StructType,
                            keys: Sequence[str] = ("request_key",)) -> DataFrame:
    """`usable_responses` of a landed table, each file parsed once, kept as Parquet.

    Later jobs read the columnar parsed records, and Parquet's nested column
    pruning reads only the fields a job uses. The table lives under the
    session's checkpoint directory, named by the landed files' digest. When
    files were only added since an earlier table was stored, just those are
    parsed and the earlier table is brought up to date with them.
    """
    files = landed_files(spark, root, name)
    tables = _tables(spark, root, name, schema, keys)
    version = _digest(sorted(files))
    out = f"{tables}/{version}"
    if not committed(spark, out):
        known, new = parsed_before(spark, f"{tables}/files", files)
        if known is None:
            usable = usable_responses(spread(read_landed(spark, root, name)), schema, keys)
        else:
            usable = usable_responses(spread(spark.read.schema(LANDED[name]).parquet(*new)), schema, keys,
                                      spark.read.parquet(f"{tables}/{known}"))
        usable.write.mode("overwrite").parquet(out)
        spark.createDataFrame([(version, f) for f in files], "version string, file string").coalesce(1) \
            .write.mode("append").parquet(f"{tables}/files")
    return spark.read.parquet(out)


def parsed_before(spark: SparkSession, lists: str, files: dict[str, str]) -> tuple[str | None, list[str]]:
    """The stored table that covers most of the given files and no other file
    (None: there is none), and the paths of the files that it lacks.

    `lists` holds a row (version, file) for each file behind a stored table."""
    if not committed(spark, lists):
        return None, list(files.values())
    listed = spark.read.parquet(lists).distinct()
    present = spark.createDataFrame([(f, True) for f in files], "file string, present boolean")
    best = (listed.join(present, "file", "left").groupBy("version")
            .agg(F.count("*").alias("files"), F.count("present").alias("present"))
            .where("files = present").orderBy(F.desc("files"), "version").first())
    if best is None:
        return None, list(files.values())
    covered = {r.file for r in listed.where(F.col("version") == best.version).collect()}
    return best.version, [path for f, path in files.items() if f not in covered]


def response_status(landed: DataFrame, usable: DataFrame) -> DataFrame:
    """Per distinct request_key of `landed`: whether a usable response exists
    (a row of `usable`, the result of `usable_responses`), that response's
    id, attempt and fetched_at, and the distinct attempts tried."""
    keys = landed.groupBy("request_key").agg(
        F.count_distinct("attempt").alias("tries"))
    usable = usable.select("request_key", "response_id", "attempt", "fetched_at")
    return (keys.join(usable, "request_key", "left")
            .select("request_key",
                    F.col("response_id").isNotNull().alias("usable"),
                    "response_id", "attempt", "fetched_at", "tries"))


def usable_link_rows(links: DataFrame, keys: DataFrame, *values: Column) -> DataFrame:
    """request_key, mode and `values` for the rows of the usable response of each
    (request_key, mode) of the link table whose request_key is in `keys`.

    A link response spans many rows (one per item). Its usable response is
    the status-200 rows of the lowest attempt, then earliest fetched_at.
    Copies (same response_id) are dropped. The winning (attempt, fetched_at)
    per key is found by an aggregation over these narrow columns alone, then
    joined back on the key: the join's right side holds one row per key, so a
    hot key (one DOI holds a tenth of all rows) is split by AQE's skew handling
    instead of landing in one window partition. The values are worked out
    before rows move, so that only those are shuffled.
    """
    response = ["request_key", "mode", "attempt", "fetched_at"]
    ok = links.where(F.col("status") == 200)
    best = (ok.select(*response).distinct().join(keys, "request_key", "left_semi")
            .groupBy("request_key", "mode").agg(F.min(F.struct("attempt", "fetched_at")).alias("best"))
            .select("request_key", "mode", "best.*"))
    rows = ok.select(*response, "response_id", "item", *values).distinct()
    return rows.join(best, response).drop("attempt", "fetched_at", "response_id", "item")
