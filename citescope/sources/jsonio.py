"""JSON sinks and sources of the study's tables.

Newline-delimited records are the stored form of row tables; JSON arrays
are used for reports. Schemas are declared on read, so an empty or absent
table reads back empty and typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, LongType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to `path` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_jsonl(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write newline-delimited JSON with explicit nulls, in place of the whole table."""
    w = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        # also removes the partitions that df has no rows for
        w = w.option("partitionOverwriteMode", "static")
        w = w.partitionBy(*partition_by)
    w.json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read newline-delimited JSON with a declared schema; absent is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def write_json_array(df: DataFrame, path: str, order_by: Sequence[str],
                     rows_per_array: int | None = None) -> None:
    """Write records as JSON arrays, one array per line of text.

    With rows_per_array=None the whole table becomes one array in one file:
    only for reports with a known small bound (such as the error report).
    Otherwise rows are hashed into ceil(rows / rows_per_array) buckets and
    each bucket becomes one array, so no task holds more than a bucket.
    """
    rec = F.struct(*[F.col(c) for c in order_by], F.struct(*df.columns).alias("r"))
    if rows_per_array is None:
        out = df.agg(F.array_sort(F.collect_list(rec)).alias("a")).coalesce(1)
    else:
        n = df.count()
        buckets = max(1, -(-n // rows_per_array))
        out = (df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
               .groupBy("_b").agg(F.array_sort(F.collect_list(rec)).alias("a")))
    (out.select(F.to_json(F.transform("a", lambda e: e["r"]), {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("overwrite").text(path))


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold JSON arrays of records; absent is empty.

    Whole numbers may be written with decimals, as in 3.0.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    whole = (IntegerType, LongType)
    written = StructType([StructField(f.name, DecimalType(38, 6) if isinstance(f.dataType, whole) else f.dataType)
                          for f in schema])
    arr = F.from_json("value", ArrayType(written))
    return (spark.read.text(path).select(F.explode(arr).alias("r"))
            .select(*(F.col(f"r.{f.name}").cast(f.dataType).alias(f.name) for f in schema)))
