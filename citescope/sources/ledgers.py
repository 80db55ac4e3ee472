"""Failure ledgers: the keys a harvest could not collect.

The base ledger is text, one DOI per line, repeats kept; %0A and %0D stand for
line breaks within a key, %25 for % and a line %00 for a null key. Competitor DOI
ledgers are JSON string arrays, one folder per competitor; a competitor's
DOIs are split over several arrays of bounded length. ISSN ledgers are text.
An absent ledger reads back as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.sources.jsonio import path_exists

ARRAY_LEN = 10000
ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]
NULL_KEY = "%00"


def write_text_ledger(keys: DataFrame, path: str) -> None:
    line = reduce(lambda text, e: F.replace(text, F.lit(e[0]), F.lit(e[1])), ESCAPES, F.col(keys.columns[0]).cast("string"))
    keys.select(F.coalesce(line, F.lit(NULL_KEY)).alias("value")).write.mode("overwrite").text(path)


def read_text_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], "key string")
    key = reduce(lambda text, e: F.replace(text, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), F.col("value"))
    return spark.read.text(path).select(F.when(F.col("value") != NULL_KEY, key).alias("key"))


def write_array_ledger(keys: DataFrame, path: str, source_col: str = "source_issn",
                       key_col: str = "doi") -> None:
    """One folder per source; each line a JSON array of at most about
    ARRAY_LEN keys (keys are hashed into ceil(n / ARRAY_LEN) arrays)."""
    counts = keys.groupBy(source_col).agg(F.count("*").alias("_n"))
    chunks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(ARRAY_LEN)))
    out = (keys.join(counts, source_col)
           .withColumn("_c", F.pmod(F.xxhash64(key_col), chunks))
           .groupBy(source_col, "_c")
           .agg(F.to_json(F.array_sort(F.collect_list(key_col))).alias("value")))
    out.select(source_col, "value").write.mode("overwrite").partitionBy(source_col).text(path)


def read_array_ledger(spark: SparkSession, path: str, source_col: str = "source_issn") -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{source_col} string, key string")
    return (spark.read.schema(f"value string, {source_col} string").text(path)
            .select(source_col, F.explode(F.from_json("value", "array<string>")).alias("key")))
