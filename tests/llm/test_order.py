"""Shards and mixes of sources: laws that every row and every prefix must keep."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from citescope.llm import mixing, sharding


def made_docs(spark, n=3000):
    source = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.concat(F.lit("s"), F.col("id") % 7))
    return spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"),
                                 F.when(F.col("id") % 50 != 1, F.repeat(F.lit("é"), (F.col("id") % 40).cast("int"))).alias("text"))


def test_shards_are_even_and_match_the_mixture(spark):
    docs = made_docs(spark)
    rows = sharding.stratified_shards(docs.union(docs.limit(5))).collect()
    assert len(rows) == 3005
    shards = Counter(r.shard for r in rows)
    assert set(shards) == set(range(16)) and max(shards.values()) - min(shards.values()) <= 1
    for shard, n in shards.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    of = Counter(r.source for r in rows)
    for (_, source), n in Counter((r.shard, r.source) for r in rows).items():
        assert abs(n - of[source] / 16) < 2
    assert sharding.stratified_shards(docs.limit(0)).count() == 0
    assert sharding.stratified_shards(docs.limit(3)).count() == 3


def test_every_prefix_of_the_schedule_has_the_weights(spark):
    few = {"a": 5.0, "b": 3.0, "c": 1.0, "d": 0.5, "e": 11.1}
    many = {"hot": 16.9} | {f"s{i}": 1.0 for i in range(300)}
    for weights, length in ((few, 20_000), (many, 3000)):
        total = sum(weights.values())
        sources = [(s, w, int(length * w / total) + 2) for s, w in weights.items()]
        slots = mixing.turns(spark.createDataFrame(sources, "source string, weight double, blocks long")).collect()
        assert Counter(r.source for r in slots) == {s: n for s, _, n in sources}
        order = sorted(slots, key=lambda r: r.slot)[:length]
        assert [r.slot for r in order] == list(range(length))
        seen = Counter()
        for slot, r in enumerate(order, 1):
            assert r.block == seen[r.source] and r.release <= r.slot < r.deadline
            seen[r.source] += 1
            for s in weights if slot % 10 == 0 else [r.source]:
                assert abs(seen[s] - slot * weights[s] / total) < 1 + 1e-6


def test_the_mix_keeps_all_rows_and_deadlines(spark):
    docs = made_docs(spark)
    rows = sorted(mixing.mixed_order(docs, block_bytes=200).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(3000)) and {r.doc_id for r in rows} == set(range(3000))
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert [r.slot for r in rows] == sorted(r.slot for r in rows)
    got = mixing.mixed(docs, block_bytes=200)
    assert got.columns == docs.columns and [r.doc_id for r in got.collect()] == [r.doc_id for r in rows]
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_tokens_keep_the_order_of_the_mix_over_several_files(spark, scratch):
    docs = made_docs(spark, 300).withColumn("position", F.lit("clash"))
    mix = [r.doc_id for r in mixing.mixed(docs, block_bytes=200).collect()]
    mixing.mixed(docs, block_bytes=200).write.option("maxRecordsPerFile", 17).parquet(f"{scratch}/docs")
    corpus_pipeline.tokenized(spark, spark.read.parquet(f"{scratch}/docs"), scratch).repartition(7).write.parquet(f"{scratch}/tokens")
    rows = spark.read.parquet(f"{scratch}/tokens").collect()
    assert sorted(r.position for r in rows) == list(range(300))
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.position)] == mix


def test_large_tables_have_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 10)
    monkeypatch.setattr(mixing, "TURNS_AT_MOST", 40)
    docs = made_docs(spark)
    rows = mixing.mixed_order(docs).collect()
    assert len(rows) == 3000 and 40 <= len({r.slot for r in rows}) <= 40 + len({r.source for r in rows})
    assert [r.doc_id for r in mixing.mixed(docs).collect()] == [r.doc_id for r in sorted(rows, key=lambda r: r.position)]
