"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and is written as Parquet before the next one reads it. All but the last
return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.llm import bpe, mixing, recompression, simhash, toxicity
from citescope.llm.storage import in_stored_order, stored


def _kept(docs: DataFrame, names: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a stage makes of docs, in the columns of docs; those named like a column that the stage adds are put aside meanwhile."""
    aside = {c: f"{c} of documents" for c in docs.columns if c in names}
    return stage(docs.withColumnsRenamed(aside)).select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose expected severity is too high, by a model trained on the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _kept(docs, ("severity",), lambda d: toxicity.severities(d, model).where(F.col("severity") < toxicity.REJECTED_FROM))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words and more that an earlier document has; n_chars follows the text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _kept(docs, ("n_words", "n_removed"), lambda d: recompression.cut_repeats(d, window=50).withColumn("n_chars", length))


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sorts the documents so that every stretch has the sources' target weights."""
    return mixing.mixed(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's token ids and its position in the order in which docs was written, as readers need not keep it."""
    return bpe.encode(in_stored_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", in_mixed_order),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table documents in sf_dir to token ids; sorted by position, they have the order of the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
