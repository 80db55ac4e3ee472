"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from citescope.functions import (classify_region, extract_doi, format_partial_date,
                                 guarded_percent, has_doi, rounded_share)


def test_extract_doi(spark):
    df = spark.createDataFrame(
        [("omid:br/1 doi:10.1/ABC pmid:9",), ("doi:10.2/x",), ("pmid:5",), ("",), (None,),
         ("doi: doi:10.3/y",), ("xdoi:10.4/z doi:10.5/w",)], "v string")
    got = [tuple(r) for r in df.select(extract_doi(F.col("v")), has_doi(F.col("v"))).collect()]
    assert got == [("10.1/ABC", True), ("10.2/x", True), ("pmid:5", False), ("", False),
                   (None, None), ("", True), ("10.5/w", True)]


def test_format_partial_date(spark):
    df = spark.createDataFrame(
        [([2021, 3, 5],), ([2021, 11],), ([2021],), ([None],), ([0, 1, 1],), (None,), ([],),
         ([2020, None, 7],)], "p array<int>")
    padded = [r[0] for r in df.select(format_partial_date(F.col("p"), pad=True)).collect()]
    plain = [r[0] for r in df.select(format_partial_date(F.col("p"), pad=False)).collect()]
    assert padded == ["2021-03-05", "2021-11", "2021", None, None, None, None, "2020-07"]
    assert plain == ["2021-3-5", "2021-11", "2021", None, None, None, None, "2020-7"]


def test_classify_region(spark):
    df = spark.createDataFrame([("CN",), ("IN",), ("US",), ("BR",), ("TW",), ("cn",), (None,),
                                ("",)], "c string")
    got = [r[0] for r in df.select(classify_region(F.col("c"))).collect()]
    assert got == ["China (CN)", "Korea & India", "High-Income Research Countries",
                   "Emerging/Transition Countries", "Other", "Other", "Other", "Other"]


def test_rounded_share_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(1, 8), (5, 8), (2, 3), (None, 4), (0, 0)], "n int, d int")
    got = [r[0] for r in df.select(rounded_share(F.col("n"), F.col("d"))).collect()]
    assert got == [0.125, 0.625, 0.667, 0.0, None]


def test_guarded_percent_rounds_halves_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (1, 400), (None, 5)],
                               "n int, d int")
    got = [r[0] for r in df.select(guarded_percent(F.col("n"), F.col("d"), 100.0)).collect()]
    assert got == [12.5, 33.33, 66.67, 100.0, 0.25, 0.0]
