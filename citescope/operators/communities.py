"""Communities of a weighted network, found in rounds over its table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.operators.ranking import numbered
from citescope.sources.interim import kept
from citescope.sources.layout import laid_out

PATIENCE = 4
LEAST_GAIN = 1e-6
FEW = 4
BUCKETS = 64


def collaboration_communities(edges: DataFrame, institutions: DataFrame | None = None) -> DataFrame:
    """(institution, country, community, weight, inner_weight, modularity) for every institution with an edge.

    `edges` is the co-authorship network: named edges, or links between the
    numbers that `institutions` gives (both as views.coauthorship_links returns
    them), which spares large networks the joins on names. weight sums an
    institution's edges, inner_weight those inside its community, and
    modularity tells how much more the communities keep to themselves than
    chance would have it.

    The links are stored in buckets by their first node, so that rounds sum up
    each node's links without a shuffle.
    Communities never reach over parts of the network that no edge links.
    """
    if institutions is None:
        edges, institutions = _by_number(edges)
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = laid_out(edges.select(F.explode(ways).alias("way"), "works").select("way.*", "works"), "collaboration_links", "a", BUCKETS)
    found = communities(links)
    numbers = numbered(found.select("group").distinct(), [F.col("group")], "number")
    member = kept(found.join(numbers, "group").select("node", (F.col("number") - 1).alias("community")))
    a, b = (member.toDF(side, f"{side}_in") for side in "ab")
    sums = kept(links.join(a, "a").join(b, "b").groupBy(F.col("a").alias("node"), F.col("a_in").alias("community"))
                .agg(F.sum("works").alias("weight"), F.sum(F.when(F.col("a_in") == F.col("b_in"), F.col("works")).otherwise(0)).alias("inner_weight")))
    total = sums.agg(F.sum("weight")).scalar()
    modularity = (sums.groupBy("community").agg(F.sum("inner_weight").alias("i"), F.sum("weight").alias("w"))
                  .agg(F.sum(F.col("i") / total - (F.col("w") / total) * (F.col("w") / total))).scalar())
    return sums.join(institutions, "node").select("institution", "country", "community", "weight", "inner_weight", modularity.alias("modularity"))


def _by_number(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Named edges as links (a, b, works) between numbers, and the institutions (node, institution, country)."""
    ends = [[F.col(f"{side}_institution").alias("institution"), F.col(f"{side}_country").alias("country")] for side in "ab"]
    pairs = kept(edges.select(F.struct(*ends[0]).alias("x"), F.struct(*ends[1]).alias("y"), "works"))
    names = kept(numbered(pairs.select("x").union(pairs.select("y")).distinct(), [F.col("x")], "node"))
    links = (pairs.join(names.withColumnRenamed("node", "a"), "x")
             .join(names.select(F.col("x").alias("y"), F.col("node").alias("b")), "y").select("a", "b", "works"))
    return links, names.select("node", "x.*")


def communities(links: DataFrame) -> DataFrame:
    """(node, group) for links (a, b, works), which hold every link in both directions.

    Nodes move to the neighbouring group that raises modularity most. When that
    ends, each group becomes one node of a smaller network, until no move
    helps any more. Weights are whole numbers, so the same links give the same
    groups however they are partitioned.
    """
    found = None
    while True:
        groups, better = _moved(links)
        found = groups if found is None else kept(
            found.withColumnRenamed("group", "via").join(groups.withColumnRenamed("node", "via"), "via").select("node", "group"))
        if not better:
            return found
        links = kept(links.join(groups.toDF("a", "to_a"), "a").join(groups.toDF("b", "to_b"), "b")
                     .groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(F.sum("works").alias("works")))


def _moved(links: DataFrame) -> tuple[DataFrame, bool]:
    """The best groups that moves of single nodes reach, and whether they beat one group for each node.

    A hashed half of the nodes may move in one round and the other half in the
    next, so that two neighbours don't swap groups for ever; of two nodes that
    are each alone, the one with the greater group joins the other. As nodes
    move at the same time, a round may also lose modularity; the best groups
    seen are returned after PATIENCE rounds without a gain.

    While many nodes move, a round sums up all links. Once fewer than one in
    FEW wants to, the sums are kept and only the links of moved nodes change them.
    """
    loop = F.when(F.col("a") == F.col("b"), F.col("works")).otherwise(0)
    now = kept(links.groupBy(F.col("a").alias("node"), F.col("a").alias("group"))
               .agg(F.sum("works").alias("weight"), F.sum(loop).alias("loop")))
    between = links.where("a != b")
    total, nodes = now.agg(F.sum("weight"), F.count("*")).first()
    if total is None:
        return now.select("node", "group"), False
    best, start, top, idle, stored = now, None, None, 0, False
    sums = between.select(F.col("a").alias("node"), F.col("b").alias("to"), "works")
    for turn in count():
        step = kept(_wishes(now, sums, total))
        seen = (step.groupBy("group").agg(F.sum(F.col("inner") + F.col("loop")).alias("inner"), F.sum("weight").cast("decimal(19,0)").alias("w"),
                                          F.count_if(F.col("wish") != F.col("group")).alias("movers"))
                .agg(F.sum("inner").alias("inner"), F.sum(F.col("w") * F.col("w")).alias("squares"), F.sum("movers").alias("movers")).first())
        modularity = (seen.inner * total - int(seen.squares)) / total ** 2
        if top is None or modularity > top + LEAST_GAIN:
            best, top, idle = step, modularity, 0
        else:
            idle += 1
        start = modularity if start is None else start
        if not seen.movers or idle == PATIENCE:
            return best.select("node", "group"), top > start
        half = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moves = F.when(F.col("alone"), F.col("wish") < F.col("group")).otherwise(half)
        after = step.withColumn("before", F.col("group")).withColumn("group", F.when(moves, F.col("wish")).otherwise(F.col("group")))
        now = after.select("node", "group", "weight", "loop")
        if stored:
            sums = kept(_changed(sums, between, after.where("group != before")))
        else:
            sums = _summed(between.join(now.select(F.col("node").alias("b"), F.col("group").alias("to")), "b"))
            if seen.movers * FEW < nodes:
                sums, stored = kept(sums), True


def _summed(links: DataFrame) -> DataFrame:
    """(node, to, works): the links of each node into each group that it has links to."""
    return links.groupBy(F.col("a").alias("node"), "to").agg(F.sum("works").alias("works"))


def _changed(sums: DataFrame, between: DataFrame, moved: DataFrame) -> DataFrame:
    """sums after the nodes of moved went from the group `before` to `group`."""
    ways = F.array(F.struct(F.col("before").alias("to"), F.lit(-1).alias("sign")), F.struct(F.col("group").alias("to"), F.lit(1).alias("sign")))
    changes = (between.join(moved.select(F.col("node").alias("b"), "before", "group"), "b")
               .select("a", "works", F.explode(ways).alias("way")).select("a", "way.to", (F.col("works") * F.col("way.sign")).alias("works")))
    return _summed(sums.withColumnRenamed("node", "a").union(_summed(changes).withColumnRenamed("node", "a"))).where("works != 0")


def _wishes(now: DataFrame, sums: DataFrame, total: int) -> DataFrame:
    """now with inner, each node's links into its own group, wish, the group that suits
    it best (ties: its own, then the smallest), and alone, whether both groups hold one node."""
    sizes = now.groupBy(F.col("group").alias("to")).agg(F.sum("weight").alias("size"), F.count("*").alias("nodes"))
    gain = lambda works, others: works - F.col("weight").cast("double") * others / F.lit(float(total))
    own = F.col("to") == F.col("group")
    other = F.struct(gain(F.col("works"), F.col("size")).alias("gain"), (-F.col("to")).alias("to"), "nodes")
    found = (sums.join(sizes, "to").join(now.select("node", "group", "weight"), "node").groupBy("node")
             .agg(F.sum(F.when(own, F.col("works")).otherwise(0)).alias("inner"), F.max(F.when(~own, other)).alias("best")))
    inner = F.coalesce("inner", F.lit(0))
    better = F.col("best.gain") > gain(inner, F.col("size") - F.col("weight"))
    return (now.join(sizes.withColumnRenamed("to", "group"), "group").join(found, "node", "left")
            .select("node", "group", "weight", "loop", inner.alias("inner"), F.when(better, -F.col("best.to")).otherwise(F.col("group")).alias("wish"),
                    F.coalesce((F.col("nodes") == 1) & (F.col("best.nodes") == 1), F.lit(False)).alias("alone")))
