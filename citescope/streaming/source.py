"""Streaming scans of landed tables and where a stream keeps its state."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citescope.config import checkpoint_dir


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_landed_stream(spark: SparkSession, path: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet landing area as a stream with a declared schema.

    `path` is a folder that receives new files, or a single landed file (then
    its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the session's checkpoint directory that holds a
    job's streaming checkpoint and result table for one source."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/citescope/keyed-streams/{job}-{tag}"
