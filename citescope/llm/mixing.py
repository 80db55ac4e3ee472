"""Interleaving sources so that any prefix has their target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.llm.positions import RANGES, hash_range, running_total
from citescope.llm.storage import stored

#: Each source's text goes in blocks of so many bytes, or of more where these would be more than TURNS_AT_MOST blocks.
BLOCK_BYTES, TURNS_AT_MOST = 1 << 18, 1 << 14
#: Into so many ranges a source's keys are cut to look up blocks.
LOOKUP_BITS = 8
#: Weights are whole numbers, the largest so high; sums of them do not depend on the order of rows.
LARGEST = 10**12
#: So many turns are gathered before they join the others; else each turn would copy all before it.
TOGETHER = 256

#: Block k (from 0) of a source may not come before floor(k / weight), with all
#: weights adding up to 1, and has to come before ceil((k + 1) / weight).
RELEASE = "cast({k} as decimal(19)) * total div {weight}"
DEADLINE = "(cast({k} as decimal(19)) * total + total + {weight} - 1) div {weight}"

#: Earliest-deadline-first scheduling. sources has each source's weight and
#: number of blocks, next the next block of each. Of the blocks that may come,
#: the one with the earliest deadline does; if none may, the first that will.
SCHEDULE = f"""
aggregate(
  sequence(0L, (n_blocks - 1) div {TOGETHER}),
  named_struct('last', named_struct('now', 0L, 'next', next, 'turns', {(none := "cast(array() as array<struct<source: int, block: bigint, slot: bigint>>)")}),
               'turns', array({none})),
  (all, part) -> named_struct(
    'last', aggregate(
      sequence(1L, least({TOGETHER}L, n_blocks - part * {TOGETHER})),
      named_struct('now', all.last.now, 'next', all.last.next, 'turns', {none}),
      (state, _) -> element_at(transform(
        array(array_min(transform(state.next, b -> named_struct(
          'slot', greatest(b.release, state.now), 'deadline', b.deadline, 'source', b.source, 'block', b.block)))),
        turn -> named_struct(
          'now', turn.slot + 1,
          'next', if(turn.block + 1 < sources[turn.source].blocks,
            transform(state.next, b -> if(b.source != turn.source, b, named_struct(
              'source', b.source, 'block', b.block + 1,
              'release', {RELEASE.format(k="(b.block + 1)", weight="sources[b.source].weight")},
              'deadline', {DEADLINE.format(k="(b.block + 1)", weight="sources[b.source].weight")}))),
            filter(state.next, b -> b.source != turn.source)),
          'turns', array_append(state.turns, named_struct('source', turn.source, 'block', turn.block, 'slot', turn.slot)))), 1)),
    'turns', array_append(all.turns, all.last.turns)),
  all -> flatten(array_append(all.turns, all.last.turns)))
"""


def tempered_weights(docs: DataFrame, temperature: float = 0.7) -> DataFrame:
    """(source, weight): weights in proportion to a source's bytes to the power
    of temperature; below 1, small sources get more than their share."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return (docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
            .agg(F.pow(F.sum(size), F.lit(temperature)).alias("weight")))


def turns(sources: DataFrame) -> DataFrame:
    """(source, block, slot, release, deadline): the slot of every block.

    sources has the columns source, weight and blocks, the number of a source's
    blocks. Its rows are gathered in one, and each turn looks at all sources
    that have blocks left, so it is meant for up to some thousands of sources."""
    whole = F.greatest(F.lit(1), F.round(F.col("weight") / F.max("weight").over(Window.partitionBy()) * LARGEST)).cast("long")
    table = (sources.select("source", whole.alias("weight"), F.col("blocks").cast("long"))
             .agg(F.sort_array(F.collect_list(F.struct("source", "weight", "blocks"))).alias("sources"),
                  F.sum("weight").alias("total"), F.sum("blocks").alias("n_blocks")).where("n_blocks > 0"))
    first = f"""filter(transform(sources, (s, i) -> named_struct('source', i, 'block', 0L, 'release', 0L,
        'deadline', {DEADLINE.format(k="0", weight="s.weight")})), b -> sources[b.source].blocks > 0)"""
    slots = table.withColumn("next", F.expr(first)).select("sources", "total", F.explode(F.expr(SCHEDULE)).alias("turn"))
    return (slots.select(F.expr("sources[turn.source]").alias("of"), "total", "turn.block", "turn.slot")
            .select("of.source", "block", "slot", F.expr(RELEASE.format(k="block", weight="of.weight")).alias("release"),
                    F.expr(DEADLINE.format(k="block", weight="of.weight")).alias("deadline")))


def _placed(docs: DataFrame, weights: DataFrame | None, block_bytes: int | None, seed: int) -> DataFrame:
    """The slot of every row, with its key and the bytes of its source before it."""
    rows = stored(docs.select("doc_id", _source().alias("source"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                              _key(seed).alias("_key")))
    if block_bytes is None:
        block_bytes = max(BLOCK_BYTES, -(-(rows.agg(F.sum("size")).first()[0] or 0) // TURNS_AT_MOST))
    blocks = rows.groupBy("source").agg(F.expr(f"(sum(size) - 1) div {block_bytes} + 1").alias("blocks"))
    weights = tempered_weights(docs) if weights is None else weights
    schedule = stored(turns(weights.join(blocks, "source", "left").fillna(0, ["blocks"])))
    offset = running_total(rows, "_offset", ["source"], hash_range("_key"), ["_key", "size"], F.col("size"))
    placed = offset.withColumn("block", F.expr(f"_offset div {block_bytes}")).join(schedule, ["source", "block"])
    return stored(placed.select("doc_id", "source", "size", "block", "slot", "release", "deadline", "_offset", "_key"))


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def mixed_order(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int | None = None,
                seed: int = 42) -> DataFrame:
    """(doc_id, source, size, block, slot, release, deadline, position) for every row of docs.

    The rows of each source are shuffled by a seeded hash and cut into blocks
    of block_bytes bytes (a text belongs to the block in which it begins).
    Without block_bytes they have BLOCK_BYTES, or more if docs is so large that
    there would be over TURNS_AT_MOST blocks and one for each source.
    Blocks take turns as in Pfair scheduling, so that at any slot each source
    has had its weight's share of slots to within one block, as long as it has
    blocks left; when a source ends, the others keep their shares and slots may
    stay empty. No row is left out or repeated. position numbers the rows of the whole mix from 0.

    weights has the columns source and weight, with every source in docs and
    positive weights; the default is tempered_weights. Null sources count as
    '', null texts as empty. size is the text's bytes plus 1.
    """
    placed = _placed(docs, weights, block_bytes, seed)
    last = placed.agg(F.max("slot")).first()[0] or 0
    ordered = running_total(placed, "position", [], F.expr(f"slot div {last // RANGES + 1}"), ["slot", "_offset"], F.lit(1))
    return ordered.drop("_offset", "_key")


def mixed(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int | None = None, seed: int = 42) -> DataFrame:
    """The rows of docs in the order of the mix; options as for mixed_order. Rows that share a doc_id stay together.

    A row's block follows from its source and its key, so the only table that
    texts are joined with has a few rows for each block and source. Texts are
    shuffled once, by the sort.
    """
    blocks = _placed(docs, weights, block_bytes, seed).groupBy("source", "slot").agg(F.min("_key").alias("first"))
    after = F.lead("first").over(Window.partitionBy("source").orderBy("first", "slot"))
    part = lambda key: F.shiftright(key, 64 - LOOKUP_BITS)
    spans = (blocks.withColumn("last", F.coalesce(after - 1, F.lit(2**63 - 1))).where("first <= last")
             .select(F.col("source").alias("_source"), F.col("slot").alias("_slot"), F.col("first").alias("_first"), F.col("last").alias("_last"),
                     F.explode(F.sequence(part("first"), part("last"))).alias("_part")))
    keyed = docs.withColumns({"_of": _source(), "_key": _key(seed)})
    found = keyed.join(F.broadcast(stored(spans)), (F.col("_of") == F.col("_source")) & (part("_key") == F.col("_part"))
                       & F.col("_key").between(F.col("_first"), F.col("_last")))
    return found.orderBy("_slot", "_key").select(*(f"`{c}`" for c in docs.columns))
