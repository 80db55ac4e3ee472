"""Silhouettes on made-up institutions: worked values and a plain double loop."""

from __future__ import annotations

import dataclasses
import random
import tracemalloc
from math import dist

import numpy as np
import pandas as pd
import pytest

from citescope.config import StudyParams
from citescope.operators import clustering

FEATURES = ("institution string, country string, region string, publications long, "
            "oa_percentage double, leadership_percentage double, journal_publications long")


@pytest.mark.parametrize("block", [4000, 2])
def test_six_institutions(spark, block):
    rows = [("i1", 1, 0.10, 0.20), ("i2", 2, 0.12, 0.22), ("i3", 3, 0.14, 0.20),
            ("i4", 50, 0.80, 0.90), ("i5", 52, 0.82, 0.88), ("i6", 55, 0.80, 0.92)]
    features = spark.createDataFrame([(i, "US", "r", p, oa, lead, 0) for i, p, oa, lead in rows], FEATURES)
    params = dataclasses.replace(StudyParams(), silhouette_block=block)
    found = clustering.region_clusters(features, params).collect()
    groups = {}
    for r in found:
        assert r.region_cluster_k == 2 and r.journal_publications == 0
        groups.setdefault(r.region_cluster, set()).add(r.institution)
    assert sorted(map(sorted, groups.values())) == [["i1", "i2", "i3"], ["i4", "i5", "i6"]]
    scaled = clustering.minmax_scale_by_region(features)

    points = {r.institution: r for r in scaled.collect()}
    inertia = lambda labels: sum(dist(x, [sum(c) / len(g) for c in zip(*g, strict=True)]) ** 2 for g in _groups(labels, points) for x in g)
    best = {k: min(_partitions(6, k), key=inertia) for k in (2, 3, 4, 5)}
    assigned = _assigned(spark, [("r", [points[f"i{i + 1}"][f] for f in clustering.FEATURES], 1, {k: labels[i] for k, labels in best.items()})
                                 for i in range(6)])
    scores = {r.k: round(r.score, 4) for r in clustering.silhouette_by_region(assigned, params).collect()}
    assert scores == {2: 0.9608, 3: 0.6165, 4: 0.1905, 5: 0.0583}


def test_a_block_is_compared_with_several_at_once(spark, monkeypatch):
    """Made-up points in about six blocks: each gets one row of sums, not one for each block."""
    plain = clustering.distance_sums

    def whole(scored, others):
        assert len(others) == 12
        return plain(scored, others)

    monkeypatch.setattr(clustering, "distance_sums", whole)
    assigned = _assigned(spark, [("r", [i / 12, 0.0, 0.0, 0.0], 1, {2: int(i > 5)}) for i in range(12)])
    found = clustering.silhouette_by_region(assigned, dataclasses.replace(StudyParams(), silhouette_block=2)).collect()
    assert [(r.k, r.scored, r.points) for r in found] == [(2, 12, 12)]


def _partitions(n, k):
    """Every way to label n points with exactly k labels, in order of first use."""
    def grow(labels):
        if len(labels) == n:
            if max(labels) == k - 1:
                yield tuple(labels)
            return
        for label in range(min(max(labels, default=-1) + 2, k)):
            yield from grow([*labels, label])
    return grow([])


def _groups(labels, points):
    out = {}
    for i, label in enumerate(labels):
        out.setdefault(label, []).append([points[f"i{i + 1}"][f] for f in clustering.FEATURES])
    return out.values()


def _assigned(spark, points):
    """points: region, features, weight and the label in each fit."""
    rows = [(region, *map(float, x), w, i, k, label) for i, (region, x, w, fits) in enumerate(points) for k, label in fits.items()]
    columns = ", ".join(f"{f} double" for f in clustering.FEATURES)
    return spark.createDataFrame(rows, f"region string, {columns}, w long, pid long, k int, label int")


@pytest.mark.parametrize("block,sample", [(4000, None), (7, None), (7, 1000), (7, 12)])
def test_weighted_points_against_a_plain_loop(spark, block, sample):
    rng = random.Random(3)
    # In region b one cluster of the fit with three has no members.
    points = [(region, [rng.random() for _ in range(4)], rng.choice([1, 1, 3]), {k: rng.randrange(k - (region == "b" and k == 3)) for k in ks})
              for region, n, ks in [("a", 40, (2, 3, 4)), ("b", 9, (2, 3))] for _ in range(n)]
    params = dataclasses.replace(StudyParams(), silhouette_block=block)
    got = {(r.region, r.k): r for r in clustering.silhouette_by_region(_assigned(spark, points), params, sample).collect()}
    assert set(got) == {("a", 2), ("a", 3), ("a", 4), ("b", 2), ("b", 3)}
    for (region, k), r in got.items():
        own = [(x, w, fits[k]) for reg, x, w, fits in points if reg == region]
        assert r.points == sum(w for _, w, _ in own) and r.sampled == (sample == 12 and region == "a")
        if r.sampled:
            assert 0 < r.scored < 40 and -1 <= r.score <= 1
            continue
        total = 0.0
        for x, w, label in own:
            size = {c: sum(v for _, v, m in own if m == c) for c in {m for _, _, m in own}}
            mean = {c: sum(v * dist(x, y) for y, v, m in own if m == c) / max(n - (c == label), 1) for c, n in size.items()}
            b = min(m for c, m in mean.items() if c != label)
            total += 0 if size[label] == 1 else w * (b - mean[label]) / max(mean[label], b)
        assert r.scored == len(own) and abs(r.score - total / r.points) < 1e-9


def test_distances_of_two_blocks_take_little_memory():
    """The distances of 1,500 points to 4,000 others would take 48 MB at once."""
    draw = np.random.default_rng(3)
    x, y = (pd.DataFrame(draw.random((n, 4)), columns=clustering.FEATURES).assign(region="R", pid=range(n)) for n in (1500, 4000))
    label = draw.integers(0, 2, len(y))
    others = y.assign(w=1, ks=[[2]] * len(y), labels=[[int(c)] for c in label])
    tracemalloc.start()
    sums = clustering.distance_sums(x, others)["sums"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6
    far = [dist(x.loc[1400, clustering.FEATURES], p) for p in y[clustering.FEATURES].to_numpy()]
    assert np.allclose(sums[1400][1:], [sum(d for d, c in zip(far, label) if c == own) for own in (0, 1)])
