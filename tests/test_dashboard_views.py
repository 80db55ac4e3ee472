"""Estimated counts for spans of years, and emerging institutions, against plain counts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from citescope.operators import sketches
from citescope.plans import catalog
from tests.conftest import ODD, SMALL, rows


def year_of(row):
    return int(row.published_date[:4]) if row.published_date and row.published_date[:4].isdigit() else None


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_views_equal_plain_counts(spark, folder):
    final = [r for r in catalog.study(spark, folder).final.collect()]
    years = sorted({year_of(r) for r in final} - {None})
    exact = defaultdict(lambda: (set(), set(), set()))
    for r in final:
        if year_of(r):
            for first in range(years[0], year_of(r) + 1):
                for last in range(year_of(r), years[-1] + 1):
                    for key in ((False, r.journal), (True, None)):
                        works, institutions, authors = exact[*key, first, last]
                        works.add(r.doi)
                        institutions.add((r.affiliation, r.country) if r.affiliation is not None and r.country is not None else None)
                        authors.add(r.author_id)
    found = {tuple(r[:4]): r[4:] for r in catalog.mergeable_publication_cube(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, sets in exact.items():
        for estimate, items in zip(found[key], sets, strict=True):
            n = len(items - {None})
            assert abs(estimate - n) <= max(0.05 * n, n > 0)


def test_new_rows_are_added_to_summaries(spark):
    """Made-up rows; half of the new ones repeat old works."""
    rows_of = lambda first: spark.range(first, first + 3000).selectExpr(
        "cast(id % 5000 as string) doi", "if(id % 3 = 0, 'a', null) journal", "concat(2020 + id % 2, '-05') published_date",
        "concat('u', id % 70) affiliation", "if(id % 7 = 0, null, 'XX') country", "cast(null as string) author_id")
    old, new = sketches.summaries(rows_of(0)), sketches.summaries(rows_of(1500))
    whole = sketches.publication_spans(sketches.summaries(rows_of(0).union(rows_of(1500)))).where("all_journals and from_year != to_year").first()
    both = sketches.publication_spans(sketches.merged(old, new)).where("all_journals and from_year != to_year").first()
    assert abs(both.works - 4500) < 225 and abs(whole.works - 4500) < 225 and both.authors == 0 and both.institutions == whole.institutions == 60
    assert sketches.publication_spans(sketches.summaries(rows_of(0).limit(0))).count() == 0


def test_emerging_institutions(spark):
    final = spark.createDataFrame(
        [("u", "XX", f"d{i}", f"{y}-01") for i, y in enumerate([2025, 2024, 2024, 2022, 2019])] + [("v", "XX", "d0", "2023"), ("v", "XX", "d0", "2025")]
        + [("w", "XX", "d3", None), ("u", "XX", "d0", "2025-01"), (None, "XX", "d1", "2025"), ("w", "XX", "none", "2025")],
        "affiliation string, country string, doi string, published_date string")
    themes = spark.createDataFrame([(f"d{i}", 1 if i == 2 else 0, ["t"]) for i in range(5)] + [("none", None, None)], "doi string, area int, terms array<string>")
    assert rows(catalog.areas.emerging_institutions(final, themes, 2025)) == [
        (0, ["t"], "u", "XX", 4, 2, 1, 1, 1, 1), (0, ["t"], "v", "XX", 1, 0, 1, -1, 2, 3), (0, ["t"], "w", "XX", 1, 0, 0, 0, 3, 2),
        (1, ["t"], "u", "XX", 1, 1, 0, 1, 1, 1)]
