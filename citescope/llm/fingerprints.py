"""SpotSigs: fingerprints from the content words that follow very common words.

Prose is full of words like 'the'; menus, tables and lists are not. Each such
word is a spot, and the next content words after it are a signature. The set
of a text's signatures is its fingerprint, and likeness is their Jaccard
similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_hexdigest

#: Very common words of English, German, French and Spanish.
SPOTS = frozenset((
    "the of and to in a is that for it was on with as be by are this from or "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un du une que est pour qui dans par au sur pas "
    "el y los se del las con no su al lo como más").split())
CHAIN = 3


def signatures(text: str) -> frozenset[str]:
    """Each spot with the next CHAIN content words, as eight hexadecimal digits.

    A text without such a chain has one signature, of all its words."""
    content: list[str] = []
    spots: list[tuple[str, int]] = []
    for word in text.lower().split():
        if word in SPOTS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    last = len(content) - CHAIN
    chains = {f"{spot} {' '.join(content[i:i + CHAIN])}" for spot, i in spots if i <= last}
    return frozenset(xxh32_hexdigest(c) for c in chains or {" ".join(text.split())})


def likeness(a: frozenset[str], b: frozenset[str], floor: float = 0.0) -> float:
    """Jaccard similarity. Sets whose sizes alone keep it below `floor` are not compared and give 0."""
    small, large = sorted((len(a), len(b)))
    if small < floor * large:
        return 0.0
    shared = len(a & b)
    return shared / (small + large - shared)


def edited(text: str, following: str) -> str:
    """text with its last quarter replaced by as much of the beginning of another."""
    part = len(text) // 4
    return text[:len(text) - part] + following[:part]


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) of each row.

    Each text is compared with an edited copy of itself and with the next
    document by ascending doc_id (after the last: the first). Null texts count
    as empty. Rows that share a doc_id follow each other by text; those without
    one come first.

    Texts are shuffled once: into ranges of doc_id, each of which also gets the
    first row of the next range.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(texts.approxQuantile("id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else [], float)
    place = lambda ids: np.searchsorted(cuts, ids.to_numpy().astype(float), "right")
    span = F.pandas_udf(lambda ids: pd.Series(place(ids)), "int")
    firsts = sorted((r.span, r.id) for r in texts.select("id", span("id").alias("span")).groupBy("span").agg(F.min("id").alias("id")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # the range that a first row also goes to
    spans = F.pandas_udf(lambda ids: pd.Series([[s, *([before[i]] if i in before else [])] for s, i in zip(place(ids).tolist(), ids, strict=True)]), "array<int>")
    dealt = (texts.select("id", "text", F.posexplode(spans("id")).alias("guest", "span"))
             .repartitionById(n, "span").sortWithinPartitions("guest", "id", "text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        waiting = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(batch[c].to_pylist() for c in ("id", "text", "guest")), strict=True):
                own = signatures(text)
                if waiting:
                    last_id, last_text, last = waiting
                    changed = edited(last_text, text)
                    other = signatures(changed)
                    rows.append((None if last_id == -2**63 else last_id, len(last_text), hashlib.sha256(changed.encode()).hexdigest(),
                                 " ".join(sorted(last)), " ".join(sorted(other)), likeness(last, other), likeness(last, own)))
                waiting = None if guest else (doc_id, text, own)
                if guest:
                    break  # only the first of the next range's rows counts
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)
            if waiting is None:
                return
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]
    return dealt.mapInArrow(run, schema)
