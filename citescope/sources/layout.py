"""Tables stored so that later joins find their rows in place."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from citescope.config import checkpoint_dir


def laid_out(df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """df stored in buckets by a hash of `key`, sorted within them, and read back.

    Joins and groupings on the key read the buckets as they are, without a
    shuffle of this table. The other side of a join is dealt to as many
    parts; by default these are the session's shuffle partitions. The table is known to the session as
    `name` with a suffix of its own.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid4().hex[:12]}"
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(count, key).write.bucketBy(count, key).sortBy(key)
     .option("path", f"{checkpoint_dir(spark)}/citescope/tables/{table}").saveAsTable(table))
    return spark.table(table)
