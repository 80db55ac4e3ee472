"""Institutions under several spellings, and those likely to publish next, on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

from citescope.operators.leads import institution_leads
from citescope.operators.variants import merge_institution_variants, plain_name


def test_plain_name():
    assert plain_name(" École  \tNormale ") == "ecole normale" == plain_name("ÉCOLE NORMALE")
    assert plain_name("\u3000") == plain_name("") == ""
    assert plain_name("a\x1cb") == "a\x1cb"


def test_spellings_of_one_institution(spark):
    rng = random.Random(3)
    names = ["École X", "ecole x", "ECOLE  X ", "Y", "y ", "Z", "z", "", " ", None]
    rows = [(rng.choice(names), rng.choice(["FR", "fr", " FR", None] if i % 9 else ["US", None]), rng.choice([*map(str, range(40)), None])) for i in range(150)]
    rows += [("Lone", None, None), ("Agreed", "de ", "1"), ("agreed", None, "1"), ("AGREED", None, "2")]
    got = merge_institution_variants(spark.createDataFrame(rows, "affiliation string, country string, doi string")).collect()
    assert len(got) == len({(a, c) for a, c, _ in rows if a is not None}) == len({(r.affiliation, r.country) for r in got})

    code = lambda c: c if c is None else c.strip().upper()
    countries = defaultdict(set)
    for a, c, _ in rows:
        if a is not None and c is not None:
            countries[plain_name(a)].add(code(c))
    place = lambda a, c: code(c) or (next(iter(countries[plain_name(a)])) if len(countries[plain_name(a)]) == 1 else None)
    dois = defaultdict(lambda: defaultdict(set))
    for a, c, d in rows:
        if a is not None:
            dois[plain_name(a), place(a, c)][a] |= {d} - {None}
    for r in got:
        own = dois[plain_name(r.affiliation), place(r.affiliation, r.country)]
        assert r.institution_country == place(r.affiliation, r.country)
        assert r.institution == min(own, key=lambda a: (-len(own[a]), a))
        assert r.publications == len(set().union(*own.values()))


def test_leads_do_not_look_ahead(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):  # every other institution publishes in the base journal in most years
        for year in range(2021, 2026):
            rows += [(f"I{i}", "US", f"{i}-{year}-{n}", f"{year}-0{n + 1}", "base" if i % 2 and rng.random() < 0.7 else "other") for n in range(2)]
    rows += [("New", "US", "n", "2025", "base"), ("Undated", "US", "u", None, "base"), (None, "US", "x", "2024", "base"), ("No work", "US", None, "2024", None)]
    schema = "affiliation string, country string, doi string, published_date string, issn string"
    leads = lambda given: {r.institution: r for r in institution_leads(spark.createDataFrame(given, schema), "base", 2025).collect()}
    got = leads(rows)
    assert set(got) == {f"I{i}" for i in range(200)} | {"New", "No work"}
    assert (got["I1"].works, got["I1"].recent_works, got["No work"].works) == (10, 2, 0)
    assert got["New"].published and got["New"].test_score is None and got["No work"].test_score is not None
    ranked = sorted(got.values(), key=lambda r: r.lead_rank)
    assert [r.lead_rank for r in ranked] == list(range(1, 203))
    assert all(1 >= a.score >= b.score >= 0 for a, b in zip(ranked, ranked[1:]))
    tested = [r for r in got.values() if r.test_score is not None]
    pairs = [(a.test_score > b.test_score) + (a.test_score == b.test_score) / 2 for a in tested if a.published for b in tested if not b.published]
    assert sum(pairs) / len(pairs) > 0.7

    changed = leads([(a, c, d, y, "other" if y and y.startswith("2025") else i) for a, c, d, y, i in rows])
    assert all(abs(changed[r.institution].test_score - r.test_score) < 1e-9 for r in tested)
    assert institution_leads(spark.createDataFrame([], schema), "base", 2025).count() == 0
