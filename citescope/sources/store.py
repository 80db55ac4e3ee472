"""A per-journal article store that always shows one complete publication.

Each publish writes a new snapshot folder partitioned by source_issn and
never touches earlier ones; readers take the newest committed snapshot.
So a journal that was dropped or came back empty has no rows in the
current state whatever earlier runs wrote, a stopped publish (no commit
marker) is never read, and rerunning gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from citescope.schemas import SOURCED_ARTICLES
from citescope.sources.jsonio import read_jsonl, write_jsonl


def snapshots(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    names = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("snapshot=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def publish(df: DataFrame, root: str) -> str:
    """Write `df` (SOURCED_ARTICLES columns) as a new snapshot; returns its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"
    write_jsonl(df.select(*SOURCED_ARTICLES.fieldNames()), path, ["source_issn"])
    return path


def current(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest committed snapshot (empty when none)."""
    snaps = snapshots(spark, root)
    if not snaps:
        return spark.createDataFrame([], SOURCED_ARTICLES)
    df = read_jsonl(spark, f"{root.rstrip('/')}/{snaps[-1]}", SOURCED_ARTICLES)
    return df.select(*SOURCED_ARTICLES.fieldNames())
