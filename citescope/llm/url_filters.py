"""Judging captured pages by the domain lists that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, user and host of a web address; a host name has at most 253 characters.
HOST = r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]{1,253})(?:[/?#:\s]|$)"


def intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, valid_from, valid_to): when each domain was on each list.

    entries: domain, list, action ('add' or 'remove') and day. The last entry
    before a day holds on it; if a domain is added and removed on one day, the
    removal holds. valid_to is exclusive, and null while an entry still holds.
    Entries without a domain, day or known action are void.
    """
    domain = F.trim(F.lower("domain"))
    days = (entries.where("action in ('add', 'remove') and day is not null and trim(domain) != ''")
            .groupBy(domain.alias("domain"), F.coalesce("list", F.lit("")).alias("list"), F.col("day").cast("date").alias("valid_from"))
            .agg(F.bool_and(F.col("action") == "add").alias("listed")))
    following = F.lead("valid_from").over(Window.partitionBy("domain", "list").orderBy("valid_from"))
    return days.withColumn("valid_to", following).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """captures with host, blocked and matches, by the lists as of fetched_at.

    captures has the columns url and fetched_at. A page is blocked if its host
    or a domain above it was on a list on the day of the fetch; matches has
    each such domain, list and since when. Pages without a host or time match
    nothing. Each host and day is judged once, whatever its number of pages.
    Columns of captures named like a new one give way to it.
    """
    kept = captures.drop("host", "blocked", "matches")
    pages = (kept.withColumn("host", F.nullif(F.rtrim(F.regexp_extract(F.lower("url"), HOST, 1), F.lit(".")), F.lit("")))
             .withColumn("_day", F.col("fetched_at").cast("date")))
    asked = pages.where("host is not null and _day is not null").select("host", "_day").distinct()
    above = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 253), '.'))")
    dated = intervals(entries)
    found = (asked.withColumn("domain", F.explode(above)).join(dated, "domain")
             .where("valid_from <= _day and (valid_to is null or _day < valid_to)")
             .groupBy(F.col("host").alias("_host"), F.col("_day").alias("_on"))
             .agg(F.sort_array(F.collect_list(F.struct("domain", "list", "valid_from"))).alias("matches")))
    return (pages.join(found, (F.col("host") == F.col("_host")) & (F.col("_day") == F.col("_on")), "left")
            .select(*kept.columns, "host", F.col("matches").isNotNull().alias("blocked"), "matches"))
