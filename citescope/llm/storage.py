"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.config import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, written once as Parquet and read back.

    Later steps then neither recompute df nor depend on the executors that
    computed it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_stored_order(docs: DataFrame) -> DataFrame:
    """docs with position (long), each row's number from 0 in the order in which its table was written.

    docs is read from Parquet files as a sorted table leaves them: the first rows in
    the file of the first name. Only the files' numbers of rows are looked at. A column
    named position gives way to the new one.
    """
    rows = docs.select(*(f"`{c}`" for c in docs.columns if c != "position"), F.col("_metadata.file_name").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    names = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    before = rows.groupBy("_file").agg(F.count("*").alias("_rows")).select("_file", F.coalesce(F.sum("_rows").over(names), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(before), "_file").withColumn("position", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")
