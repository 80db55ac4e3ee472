"""Results between two steps, kept where the whole cluster can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from citescope.config import checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """The rows of df, written once as Parquet and read back.

    Unlike a checkpoint, the result has its true size for the planner, so that
    loops of joins don't plan with ever larger estimates.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/citescope/interim/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
