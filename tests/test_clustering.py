"""Per-region clustering on made-up institution features: separated blobs
are recovered, small regions fall back, and repartitioning changes nothing."""

from __future__ import annotations

import pandas as pd

from citescope.config import StudyParams
from citescope.operators import clustering


def _features(spark):
    # Made up for the test: three tight, far-apart blobs in one region, one
    # region of two institutions, and repeated feature vectors.
    rows = []
    centres = [(10, 0.1, 0.1, 0), (200, 0.9, 0.2, 50), (100, 0.5, 0.9, 20)]
    for b, (p, oa, lead, jp) in enumerate(centres):
        for i in range(8):
            rows.append((f"inst-{b}-{i}", "US", "High-Income Research Countries",
                         p + i % 3, oa + 0.001 * (i % 2), lead, jp + i % 2))
    rows.append(("dup-a", "US", "High-Income Research Countries", 10, 0.1, 0.1, 0))
    rows += [("small-1", "CN", "China (CN)", 5, 0.5, 0.5, 1),
             ("small-2", "CN", "China (CN)", 7, 0.25, 0.0, 0)]
    schema = ("institution string, country string, region string, publications bigint, "
              "oa_percentage double, leadership_percentage double, journal_publications bigint")
    return spark.createDataFrame(rows, schema)


def test_blobs_recovered_and_small_region_kept_raw(spark):
    out = {r["institution"]: r for r in
           clustering.region_clusters(_features(spark), StudyParams()).collect()}
    big = [r for name, r in out.items() if name.startswith(("inst", "dup"))]
    assert {r["region_cluster_k"] for r in big} == {3}
    for b in range(3):
        labels = {out[f"inst-{b}-{i}"]["region_cluster"] for i in range(8)}
        assert len(labels) == 1
    assert len({out[f"inst-{b}-0"]["region_cluster"] for b in range(3)}) == 3
    assert out["dup-a"]["region_cluster"] == out["inst-0-0"]["region_cluster"]
    small = out["small-1"]
    assert (small["region_cluster"], small["region_cluster_k"]) == (0, 1)
    assert small["publications"] == 5.0 and small["oa_percentage"] == 0.5
    assert all(0.0 <= r["oa_percentage"] <= 1.0 for r in big)


def test_same_labels_after_repartition(spark):
    feats = _features(spark)
    a = sorted(tuple(r) for r in clustering.region_clusters(feats, StudyParams()).collect())
    b = sorted(tuple(r) for r in
               clustering.region_clusters(feats.repartition(7), StudyParams()).collect())
    assert a == b


def test_minmax_scaling_sends_constant_feature_to_zero(spark):
    scaled = clustering.minmax_scale_by_region(_features(spark), 3).collect()
    assert {r["region"] for r in scaled} == {"High-Income Research Countries"}
    assert max(r["publications"] for r in scaled) == 1.0
    assert min(r["publications"] for r in scaled) == 0.0


def test_points_are_summed_up_by_their_nearest_centroid():
    """A point halfway between two centroids belongs to the first of them, and other regions have no part in a fit."""
    points = pd.DataFrame([("R", 2, 0.0, 0, 0, 0), ("R", 1, 0.5, 0, 0, 0), ("R", 3, 1.0, 0, 0, 1), ("S", 9, 0.0, 0, 0, 0)],
                          columns=["region", "w", *clustering.FEATURES])
    cents = {("R", 2): [(0.0, 0, 0, 0), (1.0, 0, 0, 0)], ("R", 3): [(0.0, 0, 0, 0), (9.0, 9, 9, 9), (1.0, 0, 0, 1)]}
    assert [tuple(r) for r in clustering.cluster_sums(points, cents).itertuples(index=False)] == [
        ("R", 2, 0, 3, 0.5, 0, 0, 0), ("R", 2, 1, 3, 3, 0, 0, 3), ("R", 3, 0, 3, 0.5, 0, 0, 0), ("R", 3, 2, 3, 3, 0, 0, 3)]
