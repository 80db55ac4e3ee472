"""Communities of the co-authorship network: planted ones, the best division of a small network, and parts without a link."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from citescope.operators.communities import _changed, _summed, collaboration_communities
from citescope.operators.views import coauthorship_edges, coauthorship_links
from citescope.plans import catalog
from tests.conftest import TINY

EDGES = "a_institution string, a_country string, b_institution string, b_country string, works long"


def modularity(edges, group):
    total, inner, weight = 2 * sum(edges.values()), 0, Counter()
    for (a, b), works in edges.items():
        inner += 2 * works * (group[a] == group[b])
        weight[group[a]] += works
        weight[group[b]] += works
    return inner / total - sum((w / total) ** 2 for w in weight.values())


def divisions(nodes):
    """Every way to divide nodes into groups, as node -> group."""
    if not nodes:
        yield {}
        return
    for rest in divisions(nodes[1:]):
        for group in range(len(set(rest.values())) + 1):
            yield {**rest, nodes[0]: group}


def found(spark, edges, parts=1):
    rows = [(f"u{a}", "XX", f"u{b}", "XX", works) for (a, b), works in edges.items()]
    return collaboration_communities(spark.createDataFrame(rows, EDGES).repartition(parts)).collect()


def test_planted_communities_in_any_partitioning(spark):
    """Four groups of eight, weakly linked, and a pair on its own."""
    draw = random.Random(5)
    edges = {(a, b): draw.randint(3, 6) if a // 8 == b // 8 else 1
             for a, b in combinations(range(32), 2) if a // 8 == b // 8 or draw.random() < 0.1} | {(90, 91): 1}
    rows = found(spark, edges)
    group = {int(r.institution[1:]): r.community for r in rows}
    assert sorted(set(group.values())) == [0, 1, 2, 3, 4]
    assert all((group[a] == group[b]) == (a // 8 == b // 8) for a, b in combinations(group, 2))
    assert abs(rows[0].modularity - modularity(edges, group)) < 1e-9 and len({r.modularity for r in rows}) == 1
    for r in rows:
        own = {pair: w for pair, w in edges.items() if int(r.institution[1:]) in pair}
        assert (r.weight, r.inner_weight) == (sum(own.values()), sum(w for (a, b), w in own.items() if group[a] == group[b]))
    backwards = dict(reversed(edges.items()))
    assert sorted(r[:3] for r in found(spark, backwards, 7)) == sorted(r[:3] for r in rows)


def test_close_to_the_best_division(spark):
    draw = random.Random(2)
    edges = {pair: draw.randint(1, 9) for pair in combinations(range(9), 2) if draw.random() < 0.5}
    best = max(modularity(edges, d) for d in divisions(sorted({n for pair in edges for n in pair})))
    assert found(spark, edges)[0].modularity >= 0.8 * best


def test_landed_network_and_no_edges(spark):
    edges = catalog.coauthorship_edges(spark, TINY)
    rows = catalog.collaboration_communities(spark, TINY).collect()
    assert {tuple(r[:2]) for r in rows} == {tuple(r[i:i + 2]) for r in edges.collect() for i in (0, 2)}
    assert collaboration_communities(edges.limit(0)).count() == 0


def test_numbered_links_give_the_same_communities(spark):
    draw = random.Random(3)
    rows = [(f"10.1/{w}", f"u{i}", "XX", "2024-01-01") for w in range(60) for i in draw.sample(range(w % 4 * 10, w % 4 * 10 + 12), 4)]
    final = spark.createDataFrame([*rows, ("10.1/alone", "a", "XX", "2024-01-01")], "doi string, affiliation string, country string, published_date string")
    edges = Counter(pair for w in range(60) for pair in combinations(sorted({r[1] for r in rows if r[0] == f"10.1/{w}"}), 2))
    for block_rows in (256, 2):
        named = coauthorship_edges(final, block_rows)
        assert {(r.a_institution, r.b_institution): r.works for r in named.collect()} == edges
        assert sorted(collaboration_communities(*coauthorship_links(final, block_rows)).collect()) == sorted(collaboration_communities(named).collect())


def test_links_of_moved_nodes_keep_the_sums_right(spark):
    """Nodes 1 and 2 leave their groups; the changed sums equal those of all links."""
    draw = random.Random(4)
    pairs = {pair: draw.randint(1, 9) for pair in combinations(range(8), 2) if draw.random() < 0.6}
    links = spark.createDataFrame([(*way, works) for (a, b), works in pairs.items() for way in ((a, b), (b, a))], "a int, b int, works long")
    before, after = [0, 0, 0, 3, 3, 3, 6, 6], [0, 3, 6, 3, 3, 3, 6, 6]
    sums = lambda group: _summed(links.join(spark.createDataFrame(list(enumerate(group)), "b int, to int"), "b"))
    moved = spark.createDataFrame([(n, before[n], after[n]) for n in (1, 2)], "node int, before int, group int")
    assert sorted(_changed(sums(before), links, moved).collect()) == sorted(sums(after).collect())
