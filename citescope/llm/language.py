"""The language of a text, by filters that hold the n-grams of all languages at once.

A Bloom filter for each language would have to be asked one by one. Here the
filters lie in slices: each slot has one bit for every language. So a few
lookups return all languages that have an n-gram. The languages' counts over a
text, less what their filters return by mistake, decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training: about so many documents of each language. An n-gram is a language's own if this share of them has it.
TRAINING_DOCS, OWN_SHARE = 2000, 0.02
#: Slots of the filters, and lookups for each n-gram, each with other bits of its hash.
SLOT_BITS, LOOKUPS = 18, 3
SLOT_MASK = (1 << SLOT_BITS) - 1
#: So many characters are worked on together; longer texts are cut into pieces.
PIECE = 1 << 19
BLANK = ord(" ")
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a blank."""
    points = range(0x110000)
    return np.where(np.fromiter(map(str.isalpha, map(chr, points)), bool, len(points)), np.arange(len(points)), BLANK).astype(np.uint64)


def grams(text: str) -> np.ndarray:
    """The hashes of each letter with its two neighbours; all that is no letter counts as blank."""
    codes = letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    at = 1 + np.flatnonzero(codes[1:-1] != BLANK)
    found = (codes[at - 1] << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]
    for _ in range(2):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(32))


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of all texts of a batch, a piece after the other, each with the number of its row."""
    waiting, size = [], 0
    def ready() -> tuple[np.ndarray, np.ndarray]:
        found = [grams(part) for _, part in waiting]
        return np.concatenate(found), np.repeat([row for row, _ in waiting], [len(f) for f in found])
    for row, text in enumerate(batch["text"]):
        text = f" {(text.as_py() or '').lower()} "
        for first in range(0, len(text) - 2, PIECE):
            waiting.append((row, text[first:first + PIECE + 2]))  # the next piece's first letter needs these two
            size += len(waiting[-1][1])
            if size > PIECE:
                yield ready()
                waiting, size = [], 0
    if waiting:
        yield ready()


@dataclass
class Languages:
    """names, the most frequent first; slots: the languages' bits in each slot, as 64-bit words;
    wrong: the chance of each language to be returned for an n-gram that it lacks."""

    names: list[str]
    slots: np.ndarray
    wrong: np.ndarray

    def holding(self, found: np.ndarray) -> np.ndarray:
        """The languages that have each n-gram, as bits."""
        held = self.slots[found & np.uint64(SLOT_MASK)]
        for i in range(1, LOOKUPS):
            held &= self.slots[(found >> np.uint64(SLOT_BITS * i)) & np.uint64(SLOT_MASK)]
        return held


def train(docs: DataFrame) -> Languages:
    """Learns the languages named in the column lang of docs from doc_id and text.

    Rows without a language play no part. Of each language, about TRAINING_DOCS
    documents are used, chosen by a hash; if it has no more, all. Neither the
    n-grams that are kept nor the filters grow with docs; one row for each
    language comes to the driver.
    """
    known = docs.where("lang is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"),
                                                  F.expr("pmod(xxhash64(doc_id, text), 1 << 30) / (1 << 30)").alias("lot"))
    sizes = sorted(((r["count"], r.lang) for r in known.groupBy("lang").count().collect()), key=lambda s: (-s[0], s[1]))
    names = [name for _, name in sizes]
    slots = np.zeros((1 << SLOT_BITS, len(names) // 64 + 1), np.uint64)
    if not names:
        return Languages(names, slots, np.zeros(0))
    drawn = docs.sparkSession.createDataFrame([(name, number, TRAINING_DOCS / size, OWN_SHARE * min(size, TRAINING_DOCS))
                                               for number, (size, name) in enumerate(sizes)], "lang string, number int, share double, needed double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            for found, row in pieces(batch):
                once = np.unique(np.stack([number[row].astype(np.uint64), found, row.astype(np.uint64)]), axis=1)[:2]
                own, docs_ = np.unique(once, axis=1, return_counts=True)
                yield pa.record_batch({"number": own[0].astype(np.int32), "gram": own[1].view(np.int64), "docs": docs_})
    sample = known.join(F.broadcast(drawn), "lang").where("lot < share").select("number", "text")
    own = (sample.mapInArrow(run, "number int, gram long, docs long").groupBy("number", "gram").agg(F.sum("docs").alias("docs"))
           .join(F.broadcast(drawn), "number").where("docs >= needed"))
    at = F.explode(F.array(*(F.shiftrightunsigned("gram", SLOT_BITS * i).bitwiseAND(F.lit(SLOT_MASK)) for i in range(LOOKUPS))))
    bits = (own.select("number", at.alias("slot")).groupBy("slot", F.expr("number div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("bits")).toArrow())
    slots[bits["slot"].to_numpy(), bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    filled = np.array([(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(names))])
    return Languages(names, slots, filled**LOOKUPS)


def identified(docs: DataFrame, model: Languages) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs, from its text alone.

    score is the share of the text's n-grams that the predicted language has,
    0 to 1. Of languages with equal counts the most frequent one is taken.
    Texts that are null or have no letter are UNKNOWN with score 0, and so are all if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            held, total = np.zeros((len(batch), len(names) - 1)), np.zeros(len(batch))
            for found, row in pieces(batch):
                bits = model.holding(found)
                total += np.bincount(row, minlength=len(batch))
                for i in range(len(names) - 1):
                    has = bits[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
                    held[:, i] += np.bincount(row, has, len(batch))
            share = (held / np.maximum(total, 1)[:, None] - model.wrong) / np.maximum(1 - model.wrong, 1e-9)
            share = np.hstack([np.clip(share, 0, 1), np.zeros((len(batch), 1))])
            best = np.where(total > 0, share.argmax(axis=1), len(names) - 1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names[best], pa.string()),
                                   "score": share[np.arange(len(batch)), best]})
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
