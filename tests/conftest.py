"""Shared fixtures: one local Spark session and the landed test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders and the `odd` copy (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TINY = os.path.join(DATA_DIR, "sf0.001")
SMALL = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(DATA_DIR, "odd")
LANDED = ["work_pages", "work_records", "venue_lookups", "link_records", "journal_lookups"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    """Rows of a DataFrame as sorted tuples (floats to 9 decimals)."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
