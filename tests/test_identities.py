"""Journals, authors, research areas and coupled articles on made-up rows, against plain loops; and on the given tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from citescope.operators import areas, components, coupling, journals, people
from citescope.plans import catalog
from tests.conftest import ODD, SMALL, TINY, rows


def united(links):
    """Plain union of sets: each node's smallest partner."""
    group = {}
    for a, b in links:
        both = group.get(a, {a}) | group.get(b, {b})
        for node in both:
            group[node] = both
    return {node: min(nodes) for node, nodes in group.items()}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = [(str(a), str(b)) for a, b in zip(chain, chain[1:])] + [("hub", str(i)) for i in range(300)]
    links += [(f"x{rng.randrange(90)}", f"x{rng.randrange(90)}") for _ in range(60)] + links[:5] + [("self", "self")]
    got = components.connected_components(spark.createDataFrame([*links, (None, "lost"), ("lost", None)], "a string, b string"))
    assert {r.node: r.root for r in got.collect()} == united(links)
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_journals_under_several_issns(spark):
    record = "request_key string, record struct<message: struct<ISSN: array<string>>>"
    lists = [("1000-0001", ["10000001", "2000-000x"]), ("3000-0003", ["2000-000X", None, ""]), ("4000-0004", None), ("5", []),
             (" - ", ["6000-0006", "70000007"])]
    found = journals.journal_identities(
        spark.createDataFrame([(key, ((issns,),)) for key, issns in lists], record),
        spark.createDataFrame([("1000-0001",), ("8000-0008",)], "request_key string"),
        spark.createDataFrame([("30000003", 5), ("2000-000X", 4), ("6000-0006", 9), ("4000-0004", 9), ("9000-0009", 0), (None, 7)],
                              "issn string, total_score long"), "20000-00x")
    base = ("1000-0001", True, 9, None)
    assert rows(found) == sorted([("1000-0001", *base), ("2000-000X", *base), ("3000-0003", *base), ("4000-0004", "4000-0004", False, 9, 1),
                                  ("5", "5", False, 0, None), ("6000-0006", "6000-0006", False, 9, 2), ("7000-0007", "6000-0006", False, 9, 2),
                                  ("8000-0008", "8000-0008", False, 0, None), ("9000-0009", "9000-0009", False, 0, None)], key=repr)


@pytest.mark.parametrize("folder", [TINY, SMALL, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_authors_are_found_without_their_ids(spark, folder):
    """Ids are hidden from test_person, and then show how often it is right."""
    found = catalog.author_identities(spark, folder).collect()
    assert len({r[:6] for r in found}) == len(found)
    known = [r for r in found if r.author_id and r.test_person]
    pairs = lambda keys: sum(n * (n - 1) // 2 for n in Counter(keys).values())
    both = pairs((r.author_id, r.test_person) for r in known)
    assert both >= 0.9 * pairs(r.test_person for r in known) and both >= 0.8 * pairs(r.author_id for r in known)
    assert all((r.test_person is None) == (not (r.author_name or "").strip()) for r in found)
    ids = defaultdict(set)
    for r in known:
        ids[r.test_person].add(r.author_id)
    for r in found:
        only = r.author_id or next(iter(ids[r.test_person]), None) if len(ids[r.test_person]) < 2 or r.author_id else None
        assert r.person == (f"id {only}" if only else f"name {r.test_person}" if r.test_person else None)


def test_authors_with_one_name(spark):
    """Made-up authors: equal names are told apart by ORCID iD and affiliation."""
    people_ = [("Ann Li", "o1", "Uni A", None), ("ann li ", None, "uni a", None), ("ANN LI", "o1", "Uni B", None), ("Ann Li", "o2", "Uni C", None),
               ("Ann Li", "o3", "Uni C", None), ("Ann Li", None, "Uni C", None), ("Ann Li", None, None, None), ("  ", "o1", "Uni A", None), (None, None, None, "id9")]
    table = spark.createDataFrame([(f"d{i}", n, o, a, "XX", key) for i, (n, o, a, key) in enumerate(people_)],
                                  "doi string, author_name string, orcid string, affiliation string, country string, author_id string")
    of = {r.doi: r.test_person for r in people.author_identities(table.union(table)).collect()}
    assert len(of) == 9 and of["d0"] == of["d1"] == of["d2"] and of["d7"] is None and of["d8"] is None
    assert len({of[f"d{i}"] for i in (0, 3, 4, 5, 6)}) == 5


def overlaps(found):
    """Mean overlap of titles within an area and between areas, without very common words."""
    sets = [(r.area, set(re.findall(r"[^\W_]+", r.title.lower()))) for r in found if r.area is not None]
    often = Counter(w for _, words in sets for w in words)
    sets = [(area, {w for w in words if 2 * often[w] <= len(sets)}) for area, words in sets]
    sums = {True: [0, 0], False: [0, 0]}
    for (a, x), (b, y) in combinations(sets, 2):
        sums[a == b][0] += len(x & y) / max(1, len(x | y))
        sums[a == b][1] += 1
    return [total / max(1, n) for total, n in (sums[True], sums[False])]


@pytest.mark.parametrize("folder", [TINY, ODD], ids=["sf0.001", "odd"])
def test_areas_of_the_study(spark, folder):
    found = catalog.research_areas(spark, folder).collect()
    assert {r.area for r in found} - {None} == set(range(10)) and len({r.doi for r in found}) == len(found)
    within, between = overlaps(found)
    assert within >= 2 * between and within > 0


def test_areas_of_made_up_titles(spark):
    rng = random.Random(3)
    themes = [["river", "delta"], ["stars", "dust"], ["bees"], ["Königs", "wahl"]]
    titles = [f"{rng.choice(['On', 'The'])} {' '.join(rng.choice(themes))}: study {rng.randrange(40)}" for _ in range(160)]
    titles += [None, "", " ?! ", "STUDY river on delta 7", "On river delta: study 7"]
    table = lambda t: spark.createDataFrame(list(enumerate(t)), "doi int, title string")
    found = areas.research_areas(table(titles), k=4).collect()
    assert len(found) == len(titles) and {r.area for r in found} == {None, 0, 1, 2, 3}
    of, words = defaultdict(set), defaultdict(set)
    for r in found:
        assert (r.area is None) == (r.terms is None) == (not re.search(r"\w", r.title or ""))
        if r.terms:
            of[r.area].add(tuple(r.terms))
            words[r.area] |= set(areas_words(r.title))
    assert all(len(t) == 1 and 1 <= len(set(*t)) <= 5 and set(*t) <= words[a] for a, t in of.items())
    within, between = overlaps(found)
    assert within >= 2 * between
    few = areas.research_areas(table(["one", "two", "TWO", "three", "in one"]), k=4).collect()  # nothing to learn from, but four titles
    assert {r.area for r in few} == {0, 1, 2, 3} and few[1].area == few[2].area
    assert {r.area for r in areas.research_areas(table([None, "-"])).collect()} == {None}


def areas_words(title):
    return re.findall(r"[^\W_]+", title.lower())


@pytest.mark.parametrize("least", [0.05, 0.3, 1.0])
def test_coupled_articles_equal_all_pairs(spark, least):
    rng = random.Random(4)
    lists = {f"a{i}": {f"w{int(rng.paretovariate(0.7)) % 200}" for _ in range(rng.randrange(1, 45))} | ({"hot"} if i % 3 else set()) for i in range(90)}
    lists |= {"copy": lists["a1"], "one": {"hot"}}
    links = [("references", a, w) for a, works in lists.items() for w in [*works, *list(works)[:2]]] + [("citations", "a1", "x"), ("references", "none", None)]
    found = coupling.coupled_articles(spark.createDataFrame(links, "mode string, source_doi string, related_doi string"), least)
    want = [(a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(sorted(lists.items()), 2) if len(x & y) / len(x | y) >= least]
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_lists_that_met_too_rarely_are_not_compared(spark):
    """Made-up lists of 40 works: a and b share four, c shares one with each."""
    works = {0: range(40), 1: range(36, 76), 2: [0, 75, *range(100, 138)]}
    lists = spark.createDataFrame([(i, [f"w{w:03}" for w in ws], len(ws)) for i, ws in works.items()], "id long, works array<string>, n int")
    assert [tuple(r)[:2] for r in coupling.close_pairs(lists, 0.05).collect()] == [(0, 1)]
