"""Severity of toxic language by cumulative-link ordinal regression.

A document's features are its distinct words and their first letters. One set
of weights gives a score, and ordered thresholds on this score separate each
grade of severity from the next.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citescope.llm.storage import stored

#: Training: at most so many labelled documents, and so many features.
TRAINING_ROWS, FEATURES = 10_000, 4096
#: Word beginnings of these lengths are features too, for inflected and compound words.
BEGINNINGS = (4, 5, 6)
REMEMBERED = 400_000
#: Documents of at least this expected severity are rejected.
REJECTED_FROM = 0.35


def words(text: str | None) -> set[str]:
    """Distinct words in lower case, without punctuation around them."""
    return {w.strip(string.punctuation) for w in (text or "").lower().split()} - {""}


def features(word: str) -> list[int]:
    """The names of a word's features, as 64-bit numbers."""
    parts = [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]
    return [xxh64_intdigest(p.encode()) - 2**63 for p in parts]


@dataclass
class Severity:
    """weights by feature; thresholds rise, one less than there are grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of the chances to lie above each threshold."""
        return _chance(scores[:, None] - self.thresholds).sum(axis=1)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                steps: int = 600, rate: float = 0.05, shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by gradient steps.

    The sparse matrix has a one at each (row, column). Chances to exceed a
    threshold are logistic; a grade's chance is the difference of two.
    """
    levels = int(grades.max()) if len(grades) else 0
    above = np.array([np.clip((grades > k).mean(), 0.001, 0.999) for k in range(levels)])
    start = np.log(1 / above - 1)
    values = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if levels else 1):
        cuts = _thresholds(values[n_features:])
        score = np.bincount(rows, values[columns], len(grades))
        over = _chance(score[:, None] - cuts)  # chance to lie above each threshold
        edges = np.hstack([np.ones((len(grades), 1)), over, np.zeros((len(grades), 1))])
        slopes = edges * (1 - edges)
        at = np.arange(len(grades)), grades
        chance = np.maximum(edges[at] - edges[at[0], grades + 1], 1e-12)
        by_score = (slopes[at] - slopes[at[0], grades + 1]) / chance
        by_cut = np.array([(np.where(grades == k, slopes[:, k + 1], 0) - np.where(grades == k + 1, slopes[:, k + 1], 0)) @ (1 / chance)
                           for k in range(levels)])
        by_steps = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(values[n_features + 1:])])
        up = np.concatenate([np.bincount(columns, by_score[rows], n_features), by_steps]) / len(grades)
        up[:n_features] -= shrink * values[:n_features]
        mean, square = 0.9 * mean + 0.1 * up, 0.999 * square + 0.001 * up**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values[:n_features], _thresholds(values[n_features:])


def _thresholds(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([values[:1], np.exp(values[1:])]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Severity:
    """A model from labelled documents. labels: doc_id and toxic (0 or 1).

    Trains on at most `rows` labelled documents, those with the smallest hash
    of doc_id. Features are chosen by how much more often toxic documents of
    these have them. Toxic documents are grade 1, and grade 2 if more of their
    words have such features than in the median toxic document. Without
    toxic and other documents to learn from, every expected severity is 0.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows).select("doc_id", F.col("toxic").cast("int")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[f for w in words(t.as_py()) for f in features(w)] for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                   "n": pa.array(map(len, found), pa.int32()),
                                   "features": pa.array([sorted(set(f)) for f in found], pa.list_(pa.int64()))})
    labelled = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
                      .mapInArrow(run, "doc_id long, toxic int, n int, features array<long>"))
    count, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < count:
        return Severity({}, np.array([40.0]))
    exploded = labelled.select("doc_id", "toxic", "n", F.explode("features").alias("feature"))
    share = F.col("n") / count
    excess = (F.col("a") / toxic - (F.col("n") - F.col("a")) / (count - toxic)) / F.sqrt(share * (1 - share))
    chosen = (exploded.groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("a"))
              .where(F.col("n") < count).where("a > 1").withColumn("excess", excess).where("excess > 0")
              .orderBy(F.desc("excess"), "feature").limit(FEATURES).select("feature", (2 * F.col("a") > F.col("n")).alias("telling")))
    names = chosen.toArrow()
    known, is_telling = names["feature"].to_numpy(), names["telling"].to_numpy().astype(int)
    found = (exploded.join(F.broadcast(chosen), "feature", "left")
             .groupBy("doc_id", "toxic", "n").agg(F.collect_list(F.when(F.col("telling").isNotNull(), F.col("feature"))).alias("features"))
             .toArrow().combine_chunks())
    has, n = found["features"].combine_chunks(), found["n"].to_numpy()
    row = np.repeat(np.arange(len(n)), has.value_lengths().to_numpy(zero_copy_only=False))
    order = np.argsort(known)
    column = order[np.searchsorted(known[order], has.flatten().to_numpy())] if len(known) else np.empty(0, np.int64)
    telling = np.bincount(row, is_telling[column], len(n)) / n
    is_toxic = found["toxic"].to_numpy() == 1
    grades = is_toxic * (1 + (telling > np.median(telling[is_toxic])))
    weights, thresholds = fit_ordinal(row, column, grades.astype(int), len(known))
    return Severity(dict(zip(known.tolist(), weights.tolist(), strict=True)), thresholds)


def severities(docs: DataFrame, model: Severity) -> DataFrame:
    """docs with severity (double), the expected grade; null and empty texts are judged as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "severity"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "severity double"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weight: dict[str, dict[int, float]] = {}  # of each word, its features that count
        for batch in batches:
            scores = np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                own: dict[int, float] = {}
                for word in words(text.as_py()):
                    if (found := weight.get(word)) is None:
                        found = weight[word] = {f: w for f in features(word) if (w := model.weights.get(f))}
                    if found:
                        own |= found
                scores[i] = sum(own.values())
            if len(weight) > REMEMBERED:
                weight.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.expected(scores))], [*batch.schema.names, "severity"])
    return kept.mapInArrow(run, schema)
