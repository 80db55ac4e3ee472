"""Shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.positions import RANGES, hash_range, running_total
from citescope.llm.storage import stored


def stratified_shards(docs: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """(doc_id, source, size, text_crc32, shard, slot) for every row of docs.

    The rows of each source are shuffled by a seeded hash and ranked; sorting
    all rows by their rank as a fraction of their source's rows interleaves
    the sources in proportion. This order is cut into `shards` pieces whose
    row counts are at most one apart, so each has every source's share of rows
    to within one row. slot numbers a shard's rows from 0. size is the text's
    bytes plus 1; null texts count as empty, null sources as the source ''.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                              (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64("doc_id", F.lit(seed)).alias("_key")))
    total, one = max(rows.count(), 1), F.lit(1)
    same = ["doc_id", "text_crc32", "size"]
    ranked = running_total(rows, "_rank", ["source"], hash_range("_key"), ["_key", *same], one)
    sizes = rows.groupBy("source").agg(F.count("*").alias("_of"))
    placed = ranked.join(sizes, "source").withColumn("_part", (F.col("_rank") + 0.5) / F.col("_of"))
    ordered = running_total(placed, "_place", [], F.floor(F.col("_part") * RANGES), ["_part", "source", "_key", *same], one)
    return (ordered.withColumn("shard", F.expr(f"int(_place * {shards} div {total})"))
            .withColumn("slot", F.expr(f"_place - (shard * bigint({total}) + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))
