"""Per-region clustering of institutions.

Regions with at least `min_region_rows` institutions are min-max scaled
within the region and clustered by k-means for every k in
[k_min, min(k_max, n - 1)]; the k with the best mean Euclidean silhouette
wins (smallest k on ties). Smaller regions keep their raw features with one
cluster.

All (region, k) fits run together: every Lloyd round is one aggregation
over the points, and only centroids (at most regions x sum(k) rows) return
to the driver. Identical feature vectors are folded into weighted points
first. Silhouettes compare blocks of a region's points with each other; a
task emits one row of distance sums for each scored point, never point pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from citescope.config import StudyParams

FEATURES = ["publications", "oa_percentage", "leadership_percentage", "journal_publications"]
KEY = ["institution", "country"]
ROUND = 9
SPAN = 8  # blocks that one block is compared with at once
TILE = 256  # points on each side whose distances are worked out together, few enough for a core's own cache


def region_sizes(features: DataFrame) -> DataFrame:
    return features.groupBy("region").agg(F.count("*").alias("n"))


def small_region_fallback(features: DataFrame, min_rows: int = 3) -> DataFrame:
    """Institutions of regions with fewer than `min_rows` rows: unscaled
    features as doubles, cluster 0, k = 1."""
    small = region_sizes(features).where(F.col("n") < min_rows).select("region")
    return (features.join(F.broadcast(small), "region")
            .select(*KEY, F.col("publications").cast("double"), "region",
                    *[F.col(f).cast("double") for f in FEATURES[1:]],
                    F.lit(0).alias("region_cluster"), F.lit(1).alias("region_cluster_k")))


def minmax_scale_by_region(features: DataFrame, min_rows: int = 3) -> DataFrame:
    """Rescale each feature to 0-1 within its region, for regions of at least
    `min_rows` institutions; a constant feature becomes 0.

    The per-region bounds are one row per region (a handful of labels), so
    they are broadcast back."""
    aggs = [F.count("*").alias("n")]
    for f in FEATURES:
        aggs += [F.min(F.col(f).cast("double")).alias(f"{f}_lo"),
                 F.max(F.col(f).cast("double")).alias(f"{f}_hi")]
    bounds = features.groupBy("region").agg(*aggs).where(F.col("n") >= min_rows)
    scaled = [F.coalesce(F.try_divide(F.col(f).cast("double") - F.col(f"{f}_lo"),
                                      F.col(f"{f}_hi") - F.col(f"{f}_lo")), F.lit(0.0)).alias(f)
              for f in FEATURES]
    return features.join(F.broadcast(bounds), "region").select(*KEY, "region", *scaled)


def weighted_points(scaled: DataFrame) -> DataFrame:
    """Distinct feature vectors per region with their multiplicity `w` and a
    stable id `pid` (a hash of the vector)."""
    return (scaled.groupBy("region", *FEATURES).agg(F.count("*").alias("w"))
            .withColumn("pid", F.xxhash64(*FEATURES)))


def k_grid(points: DataFrame, params: StudyParams) -> DataFrame:
    """(region, k) pairs to fit: k from k_min to min(k_max, n - 1, distinct
    vectors): more clusters than distinct vectors would leave some empty. A region
    with fewer than two distinct vectors gets none."""
    per = points.groupBy("region").agg(F.sum("w").alias("n"), F.count("*").alias("d"))
    hi = F.least(F.lit(params.k_max), F.col("n") - 1, F.col("d"))
    return (per.select("region", F.sequence(F.lit(params.k_min), hi).alias("ks"))
            .where(hi >= params.k_min)
            .select("region", F.explode("ks").alias("k")))


def _sq_dist(cols_a, cols_b):
    return sum((a - b) * (a - b) for a, b in zip(cols_a, cols_b))


def _unit_hash(seed: int, step: int):
    """A deterministic uniform (0, 1] draw per point."""
    h = F.xxhash64(F.lit(seed), F.lit(step), F.col("pid"))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 1.0) / float(1 << 52)


def kmeanspp_seeds(points: DataFrame, regions: list[str], params: StudyParams) -> dict:
    """k-means++ seeds per region, drawn deterministically.

    Each step picks one point per region with probability proportional to
    w * D^2 (D: distance to the nearest chosen seed), using a hash-keyed
    exponential race, so the draw is one min_by aggregation. The first k
    seeds of the k_max-seed sequence seed every k.
    """
    first = (points.withColumn("_u", _unit_hash(params.seed, 0))
             .groupBy("region").agg(F.min_by(F.struct(*FEATURES), F.col("_u")).alias("c"))
             .collect())
    seeds = {r["region"]: [tuple(float(x) for x in r["c"])] for r in first}
    for step in range(1, params.k_max):
        cent = F.broadcast(_centroid_frame(
            points.sparkSession, {(reg, 0): c for reg, c in seeds.items()}).drop("k"))
        d2 = _nearest(F.col("cs"))["d"]
        race = F.try_divide(-F.log(_unit_hash(params.seed, step)), F.col("w") * d2)
        pick = (points.join(cent, "region")
                .withColumn("_d2", d2).where(F.col("_d2") > 0)
                .withColumn("_r", race)
                .groupBy("region").agg(F.min_by(F.struct(*FEATURES), F.col("_r")).alias("c"))
                .collect())
        for r in pick:
            seeds[r["region"]].append(tuple(float(x) for x in r["c"]))
    return seeds


_CENT = ("region string, k int, "
         "cs array<struct<label: int, c0: double, c1: double, c2: double, c3: double>>")


def _centroid_frame(spark: SparkSession, cents: dict) -> DataFrame:
    """A local table of centroid lists, one row per (region, k); at most
    regions x (k_max - k_min + 1) rows, so it is broadcast."""
    rows = [(reg, k, [(lab, *c) for lab, c in enumerate(cs)]) for (reg, k), cs in cents.items()]
    return spark.createDataFrame(rows, _CENT)


def _nearest(cs) -> F.Column:
    return F.array_min(F.transform(cs, lambda c: F.struct(
        _sq_dist([c[f"c{j}"] for j in range(4)], [F.col(f) for f in FEATURES]).alias("d"),
        c["label"].alias("label"))))


def _assign(pk: DataFrame, cents: dict) -> DataFrame:
    """Nearest centroid per (point, k); distance ties go to the lower label."""
    cent = F.broadcast(_centroid_frame(pk.sparkSession, cents))
    return pk.join(cent, ["region", "k"]).withColumn("label", _nearest(F.col("cs"))["label"]).drop("cs")


_CLUSTER_SUMS = "region string, k int, label int, n double, " + ", ".join(f"{f} double" for f in FEATURES)


def cluster_sums(points: pd.DataFrame, cents: dict) -> pd.DataFrame:
    """For each fit (region, k) of `cents`, the weight n and the weighted feature
    sums of the points nearest to each centroid; the lower label wins ties."""
    rows = []
    for region, own in points.groupby("region"):
        x, w = own[FEATURES].to_numpy(float), own["w"].to_numpy(float)
        for k, cs in ((k, np.array(cs)) for (reg, k), cs in cents.items() if reg == region):
            near = _sq_dist(cs.T[:, None, :], x.T[:, :, None]).argmin(axis=1)
            sums = [np.bincount(near, values, len(cs)) for values in (w, *(x.T * w))]
            rows += [(region, k, label, *of) for label, of in enumerate(zip(*sums)) if of[0]]
    return pd.DataFrame(rows, columns=["region", "k", "label", "n", *FEATURES])


def lloyd(points: DataFrame, grid: DataFrame, seeds: dict, params: StudyParams):
    """Lloyd rounds for all (region, k) together until no centroid moves
    (centroids rounded to 9 decimals). A fit whose centroids come back to an
    earlier state stops there. An empty cluster keeps its centroid. Returns (assigned points, centroids, rounds)."""
    spark = points.sparkSession
    pairs = [(r["region"], r["k"]) for r in grid.collect()]
    grid = spark.createDataFrame(pairs, "region string, k int")
    pk = points.join(F.broadcast(grid), "region")
    cents = {(reg, k): [tuple(round(x, ROUND) for x in c) for c in seeds[reg][:k]] for reg, k in pairs}
    # A fit whose centroids did not move is at a fixed point (the same
    # assignment gives the same centroids), so later rounds skip it.
    active = set(cents)
    seen = {key: {tuple(cs)} for key, cs in cents.items()}
    rounds = 0
    while active:
        rounds += 1
        moving = {key: cents[key] for key in active}
        sums = (points.select("region", "w", *FEATURES)
                .mapInPandas(lambda parts, moving=moving: (cluster_sums(part, moving) for part in parts), _CLUSTER_SUMS)
                .groupBy("region", "k", "label")
                .agg(*[F.sum(c).alias(c) for c in ("n", *FEATURES)])
                .collect())
        new = {key: list(cs) for key, cs in cents.items()}
        for r in sums:
            new[(r["region"], r["k"])][r["label"]] = tuple(
                round(r[f] / r["n"], ROUND) for f in FEATURES)
        active = {key for key in active if tuple(new[key]) not in seen[key]}
        for key in active:
            seen[key].add(tuple(new[key]))
        cents = new
    # Renumber labels by centroid order so labels do not depend on seeding.
    final = {}
    for key, cs in cents.items():
        order = sorted(range(len(cs)), key=lambda i: (cs[i], i))
        final[key] = [cs[i] for i in order]
    return _assign(pk, final), final, rounds


def kmeans_by_region(scaled: DataFrame, params: StudyParams) -> tuple[DataFrame, DataFrame, dict]:
    """Fit every (region, k). Returns (assignments of weighted points,
    centroid table, centroids dict)."""
    spark = scaled.sparkSession
    points = weighted_points(scaled)
    grid = k_grid(points, params)
    regions = [r["region"] for r in grid.select("region").distinct().collect()]
    if not regions:
        empty = spark.createDataFrame([], CENTROIDS)
        return points.limit(0).withColumn("k", F.lit(0)).withColumn("label", F.lit(0)), empty, {}
    # The points are read by every seeding step and Lloyd round: checkpoint
    # them once (a reliable copy in the checkpoint folder, lineage cut).
    pts = points.join(F.broadcast(grid.select("region").distinct()), "region").checkpoint(eager=True)
    seeds = kmeanspp_seeds(pts, regions, params)
    assigned, cents, rounds = lloyd(pts, grid, seeds, params)
    assigned = assigned.checkpoint(eager=True)
    sizes = assigned.groupBy("region", "k", "label").agg(F.sum("w").alias("members"))
    rows = [(reg, k, lab, *c, rounds) for (reg, k), cs in cents.items() for lab, c in enumerate(cs)]
    table = spark.createDataFrame(rows, CENTROIDS_NO_MEMBERS) \
        .join(sizes, ["region", "k", "label"], "left") \
        .withColumn("members", F.coalesce("members", F.lit(0)).cast("long"))
    return assigned, table, cents


CENTROIDS_NO_MEMBERS = StructType(
    [StructField("region", StringType()), StructField("k", IntegerType()),
     StructField("label", IntegerType())]
    + [StructField(f, DoubleType()) for f in FEATURES]
    + [StructField("rounds", IntegerType())])
CENTROIDS = StructType(CENTROIDS_NO_MEMBERS.fields + [StructField("members", LongType())])


def _slot(k, label=0):
    """Where the cluster `label` of the fit with k clusters stands in an array over all fits' clusters."""
    return k * (k - 1) // 2 + label


_SUMS = "region string, pid long, sums array<double>"


def distance_sums(scored: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each scored point its weighted distances to the other block's
    points, summed up by the cluster they belong to in each fit.

    Distances are worked out tile by tile, as arrays over a whole block would
    keep all cores waiting for memory."""
    if scored.empty or others.empty:
        return pd.DataFrame({"region": [], "pid": [], "sums": []}, dtype=object)
    ks = np.array(others["ks"].iloc[0])
    slots = _slot(ks, np.stack(others["labels"].to_numpy()))
    members = np.zeros((len(others), _slot(ks.max() + 1)))
    members[np.arange(len(others))[:, None], slots] = others["w"].to_numpy(float)[:, None]
    x, y = scored[FEATURES].to_numpy(float), others[FEATURES].to_numpy(float).T.copy()
    sums = np.zeros((len(x), members.shape[1]))
    for i, j in product(range(0, len(x), TILE), range(0, y.shape[1], TILE)):
        a, b = x[i:i + TILE], y[:, j:j + TILE]
        far, part = np.zeros((2, len(a), b.shape[1]))
        for f in range(len(FEATURES)):
            np.subtract(a[:, f, None], b[f], out=part)
            part *= part
            far += part
        sums[i:i + TILE] += np.sqrt(far, out=far) @ members[j:j + TILE]
    return pd.DataFrame({"region": scored["region"], "pid": scored["pid"], "sums": list(sums)})


def silhouette_by_region(assigned: DataFrame, params: StudyParams, sample: int | None = None
                         ) -> DataFrame:
    """(region, k, score, scored, points, sampled): mean Euclidean silhouette
    of each fit. A point alone in its cluster scores 0.

    Every distinct point of a region is scored. A seeded hash u in [0, 1)
    cuts a region into blocks of about `params.silhouette_block` points, and
    every pair of a block and SPAN others is one group of a cogrouped job that
    returns a row of distance sums for each scored point. So the work is the exact
    quadratic sum, but no task holds more than SPAN + 1 blocks, and a point's sums,
    the widest rows, are shuffled once for SPAN blocks. With `sample`, only points
    with u < sample / d of the region's d points are scored, in one block
    (about `sample` per region, weighted by multiplicity; all of a region that
    has no more), and regions with more points are marked sampled.
    For each scored point, a is its mean distance to the other members of
    its cluster, b the smallest mean distance to another cluster.
    """
    fits = F.sort_array(F.collect_list(F.struct("k", "label")))
    points = assigned.groupBy("region", "pid", "w", *FEATURES).agg(fits.alias("fits"))
    width = _slot(params.k_max + 1)
    sizes = assigned.groupBy("region").agg(
        F.count_distinct("pid").alias("d"),
        F.array(*(F.coalesce(F.sum(F.when(F.expr(f"k * (k - 1) div 2 + label = {i}"), F.col("w"))), F.lit(0))
                  for i in range(width))).alias("sizes"))
    u = F.pmod(F.xxhash64(F.lit(params.seed), F.col("pid")), F.lit(1 << 40)) / float(1 << 40)
    placed = (points.join(F.broadcast(sizes.select("region", "d")), "region").withColumn("u", u)  # one row for each region
              .withColumn("blocks", F.ceil(F.col("d") / params.silhouette_block).cast("int"))
              .withColumn("block", F.floor(F.col("u") * F.col("blocks")).cast("int")))
    scored, groups = placed, F.col("blocks")
    if sample:
        scored, groups = placed.where(F.col("u") * F.col("d") < sample).withColumn("block", F.lit(0)), F.lit(1)
    pair = ["region", "scored_block", "other_block"]
    left = scored.select("region", F.col("block").alias("scored_block"), "pid", *FEATURES,
                         F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / SPAN))).alias("other_block"))
    right = placed.select("region", F.explode(F.sequence(F.lit(0), groups - 1)).alias("scored_block"),
                          F.floor(F.col("block") / SPAN).alias("other_block"), "w", *FEATURES,
                          F.col("fits.k").alias("ks"), F.col("fits.label").alias("labels"))
    right = right.toDF(*right.columns)  # both sides come from the same points, so one needs columns of its own
    sums = (left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(distance_sums, _SUMS)
            .groupBy("region", "pid")
            .agg(F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums")))
    first = "k * (k - 1) div 2"
    mean_to = F.expr(f"""array_min(transform(sequence(0, k - 1), other -> if(other = label, null,
        try_divide(get(sums, int({first}) + other), get(sizes, int({first}) + other)))))""")
    own = F.expr(f"int({first}) + label")
    a = F.try_divide(F.get("sums", own), F.get("sizes", own) - 1)
    sil = F.when(F.get("sizes", own) <= 1, 0.0).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    return (sums.join(points.select("region", "pid", "w", "fits"), ["region", "pid"])
            .join(F.broadcast(sizes), "region")
            .select("region", "w", "d", "sums", "sizes", F.inline("fits"))
            .withColumn("a", a).withColumn("b", mean_to).withColumn("sil", sil)
            .groupBy("region", "k")
            .agg((F.sum(F.col("sil") * F.col("w")) / F.sum("w")).alias("score"), F.count("*").alias("scored"),
                 F.first(F.aggregate(F.expr(f"slice(sizes, int({first}) + 1, k)"), F.lit(0).cast("long"), lambda n, m: n + m)).alias("points"),
                 F.first(F.col("d") > sample if sample else F.lit(False)).alias("sampled")))


def select_best_k(scores: DataFrame) -> DataFrame:
    """Per region, the k of the best score; the smallest k wins ties."""
    order = Window.partitionBy("region").orderBy(F.desc("score"), "k")
    return (scores.withColumn("_r", F.row_number().over(order)).where("_r = 1")
            .select("region", "k", "score"))


def region_clusters(features: DataFrame, params: StudyParams) -> DataFrame:
    """Per-region clusters of institutions, with the saved (scaled) features.

    Regions below min_region_rows keep raw features with cluster 0, k = 1;
    a region whose scaled vectors are all identical gets cluster 0, k = 1.
    """
    scaled = minmax_scale_by_region(features, params.min_region_rows)
    assigned, _, _ = kmeans_by_region(scaled, params)
    best = select_best_k(silhouette_by_region(assigned, params))
    labels = assigned.join(best.select("region", "k"), ["region", "k"]) \
        .select("region", *FEATURES, F.col("label").alias("region_cluster"),
                F.col("k").alias("region_cluster_k"))
    clustered = (scaled.join(labels, ["region", *FEATURES], "left")
                 .select(*KEY, "publications", "region", *FEATURES[1:],
                         F.coalesce("region_cluster", F.lit(0)).cast("int").alias("region_cluster"),
                         F.coalesce("region_cluster_k", F.lit(1)).cast("int").alias("region_cluster_k")))
    return clustered.unionByName(small_region_fallback(features, params.min_region_rows))
