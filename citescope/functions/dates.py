"""Publication dates of work items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def publication_window(as_of: dt.date, years: int = 5) -> tuple[dt.date, dt.date]:
    """The last `years` full calendar years before `as_of`: 1 January of
    year(as_of) - years to 31 December of year(as_of) - 1."""
    return dt.date(as_of.year - years, 1, 1), dt.date(as_of.year - 1, 12, 31)


def date_key(item: Column) -> Column:
    """Which date key an item's date comes from: 'print', 'online' or 'none'."""
    return (F.when(item["published-print"].isNotNull(), F.lit("print"))
            .when(item["published-online"].isNotNull(), F.lit("online"))
            .otherwise(F.lit("none")))


def pick_date_parts(item: Column) -> Column:
    """The date parts of an item: those under published-print whenever that
    key exists, even when it holds no usable date; else published-online.

    The two structs are chosen as a whole, never field by field.
    """
    chosen = F.when(item["published-print"].isNotNull(), item["published-print"]) \
        .otherwise(item["published-online"])
    return F.get(chosen["date-parts"], 0)


def first_date_part(parts: Column) -> Column:
    """The year of a parts array; null when it is absent or 0."""
    return F.nullif(F.get(parts, 0), F.lit(0))


def format_partial_date(parts: Column, pad: bool) -> Column:
    """Join the non-null parts with '-'; null when the year is null or 0.

    With `pad`, month and day are written with two digits (2021-03-05),
    otherwise as plain numbers (2021-3-5).
    """
    present = F.filter(parts, lambda x: x.isNotNull())
    if pad:
        text = F.transform(present, lambda x, i: F.when(i == 0, x.cast("string"))
                           .otherwise(F.format_string("%02d", x)))
    else:
        text = F.transform(present, lambda x: x.cast("string"))
    return F.when(first_date_part(parts).isNotNull(), F.array_join(text, "-"))
