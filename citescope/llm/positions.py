"""Running totals over tables that are too large, or too uneven, for one window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Into so many ranges a sort order is cut; each is summed up on its own.
RANGES = 4096


def hash_range(key: str) -> Column:
    """The range of a 64-bit hash: equal parts of all values, in their order."""
    return F.shiftright(key, 52) + RANGES // 2


def running_total(df: DataFrame, name: str, groups: list[str], span: Column, order: list[str], amount: Column) -> DataFrame:
    """df with the column `name`: the sum of `amount` over the rows of the
    same group that come before a row in `order`.

    span numbers the rows' ranges, at most RANGES, and must rise with order.
    The ranges' sums are added up first, so that a window only ever holds the
    rows of one range of a group, however large the group is. groups must not
    be null in any row.
    """
    ranged = df.withColumn("_span", span).withColumn("_amount", amount.cast("long"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.coalesce(F.sum("_sum").over(before(Window.partitionBy(*groups).orderBy("_span"))), F.lit(0))
    starts = ranged.groupBy(*groups, "_span").agg(F.sum("_amount").alias("_sum")).withColumn("_start", so_far).drop("_sum")
    own = F.sum("_amount").over(before(Window.partitionBy(*groups, "_span").orderBy(*order)))
    return (ranged.join(starts, [*groups, "_span"])
            .withColumn(name, F.col("_start") + F.coalesce(own, F.lit(0)))
            .drop("_span", "_amount", "_start"))
