"""One function per query: it reads the tables it needs from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.llm import bpe, chat, fingerprints, language, mixing, quality, recompression, sharding, simhash, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    tokenizer_file defaults to the 50,257-token byte-level vocabulary in TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, file, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word passages that an earlier one has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return recompression.cut_repeats(docs, window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, each with the whole corpus's mixture of sources."""
    found = sharding.stratified_shards(_table(spark, folder, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources, small sources raised above their share."""
    return mixing.mixed_order(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in every document, 0 to 2, and whether it is rejected."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = toxicity.severities(docs, toxicity.train(docs, _table(spark, folder, "labels")))
    return found.select("doc_id", "severity", (F.col("severity") >= toxicity.REJECTED_FROM).alias("rejected"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a transcript with legal turns, and what its repair took."""
    return chat.repaired(_table(spark, folder, "conversations"))


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return fingerprints.fingerprints(_table(spark, folder, "documents"))


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether it is kept for its quality."""
    return quality.judged(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; held_out marks the others."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identified(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
