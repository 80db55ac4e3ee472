"""A manifest of a dataset as Merkle trees, with a proof for every row.

Every row is a leaf, every language has a tree of its own, and the trees'
roots are the leaves of one more tree. Each tree is cut into superblocks that
a task can fold on its own. On the way up, a superblock gives its root to the
level above. On the way down, it meets the digests that it needs from outside,
and one task folds it again, joins its rows' proofs with the outer part and
follows each proof up to the root of all.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.llm.storage import stored

#: So many nodes have one parent, and a superblock holds so many levels of them.
FANOUT, LEVELS = 8, 4
SUPERBLOCK = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, place long, n long, digest string"
OUTER = "tree string, place long, subroot string, root string, path array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or as - if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(n: int) -> int:
    """How often n nodes are folded until one remains."""
    return 0 if n <= 1 else 1 + height(-(-n // FANOUT))


def folded(digests: list[str], times: int) -> list[list[str]]:
    """The digests of a superblock and those of each level above them."""
    levels = [digests]
    for _ in range(times):
        last = levels[-1]
        levels.append([digest("".join(last[i:i + FANOUT])) for i in range(0, len(last), FANOUT)])
    return levels


def steps(levels: list[list[str]]) -> list[list[str]]:
    """The way up from each digest of levels[0]: at each level how many siblings stand before it, and all siblings."""
    found: list[list[str]] = [[]]
    for level in reversed(levels[:-1]):
        ways = []
        for i in range(len(level)):
            first, at = i - i % FANOUT, i % FANOUT
            ways.append([f"{at}{''.join(level[first:i] + level[i + 1:first + FANOUT])}", *found[i // FANOUT]])
        found = ways
    return found


def followed(own: str, path: list[str]) -> str:
    """The digest at the end of a path that begins with `own`."""
    for step in path:
        at = 1 + len(own) * int(step[0])
        own = digest(step[1:at] + own + step[at:])
    return own


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """leaves with place, a row's number from 0 in its tree by `order`, and n, the rows of its tree.

    Rows are sorted in ranges; the ranges' sizes then give each range its first number."""
    spans = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(spans, "tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_span", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    sizes = (ranged.groupBy("tree", "_span").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
             .select("tree", "_span", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("n")))
    return (ranged.join(sizes, ["tree", "_span"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_span", "_row", "_shift"))


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {SUPERBLOCK}").alias("block"))


def _above(nodes: DataFrame) -> DataFrame:
    """The root of each superblock, as a node of the level above."""
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        n = int(block["n"].iloc[0])
        root = folded(block.sort_values("place")["digest"].tolist(), min(LEVELS, height(n)))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "n": [-(-n // SUPERBLOCK)], "digest": [root]})
    return _blocks(nodes.select("tree", "place", "n", "digest")).applyInPandas(run, NODES)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, their superblocks' roots, the roots of superblocks of these, ... up to one node for each tree."""
    n, levels = leaves.agg(F.max("n")).first()[0] or 0, [leaves]
    while n > 1:
        levels.append(stored(_above(levels[-1])))
        n = -(-n // SUPERBLOCK)
    return levels


def _below(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The way from each node to the root of all. outer has the ways of the level above."""
    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, way = block.sort_values("place"), above.iloc[0]
        inner = steps(folded(block["digest"].tolist(), min(LEVELS, height(int(block["n"].iloc[0])))))
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "subroot": way["subroot"], "root": way["root"],
                             "path": [[*own, *way["path"]] for own in inner]})
    return (_blocks(nodes.select("tree", "place", "n", "digest"))
            .cogroup(outer.groupBy("tree", "place")).applyInPandas(run, OUTER))


def manifest(docs: DataFrame, presented: Mapping[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, folded_root, verified) for every row of docs.

    subroot is the root of the row's language, root that of all languages.
    path leads from the leaf to root: for each level, the number of siblings
    before the row's own digest, then all siblings' digests. presented names
    fields whose values are to be checked in place of those in docs;
    folded_root is what the path makes of them, and verified says whether it
    is root.

    docs has the columns FIELDS; others play no part. In a tree, leaves follow
    doc_id, null first, then their digests, so equal rows are leaves side by
    side. Languages follow their names, null first. No rows: an empty result.
    """
    own = {f: F.col(f"`{f}`") for f in FIELDS}
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
                              leaf(list(own.values())).alias("digest"), leaf(list((own | dict(presented or {})).values())).alias("shown")))
    levels = _levels(numbered(rows, "doc_id", "digest"))
    tops = numbered(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    upper = _levels(stored(tops))
    ways = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    for nodes in reversed(upper[:-1]):
        ways = _below(nodes, ways)
    ways = (upper[0].select("place", "name", "digest").join(ways.drop("tree", "subroot"), "place")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path"))
    for nodes in reversed(levels[1:-1]):
        ways = _below(nodes, ways)

    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, way = block.sort_values("place"), above.iloc[0]
        inner = steps(folded(block["digest"].tolist(), min(LEVELS, height(int(block["n"].iloc[0])))))
        paths = [[*own, *way["path"]] for own in inner]
        ends = [followed(shown, path) for shown, path in zip(block["shown"], paths, strict=True)]
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": way["subroot"], "root": way["root"],
                             "path": paths, "folded_root": ends, "verified": [end == way["root"] for end in ends]})
    schema = "doc_id long, leaf string, subroot string, root string, path array<string>, folded_root string, verified boolean"
    return _blocks(levels[0]).cogroup(stored(ways).groupBy("tree", "place")).applyInPandas(run, schema)
