"""Shares and percentages, rounded the way the study reports them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_share(num: Column, den: Column) -> Column:
    """num / den to 3 decimals, halves of the double to even (NumPy's rounding).

    A missing numerator counts as 0; a zero denominator gives null.
    """
    ratio = F.try_divide(F.coalesce(num, F.lit(0)).cast("double"), den.cast("double"))
    return F.rint(ratio * 1000.0) / 1000.0


def guarded_percent(num: Column, den: Column, if_zero: float) -> Column:
    """num / den x 100, rounded half away from zero to 2 decimals, computed in
    exact integer arithmetic; `if_zero` when den is 0 or null."""
    n = F.coalesce(num, F.lit(0)).cast("long")
    d = den.cast("long")
    hundredths = F.floor((n * 20000 + d) / (d * 2))
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(float(if_zero))) \
        .otherwise(hundredths.cast("double") / 100.0)
