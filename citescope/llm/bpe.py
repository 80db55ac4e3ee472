"""Byte-pair encoding of whole corpora with a public vocabulary.

The most frequent words of the corpus are encoded once and compiled into a
transducer; tasks look words up there and merge only those that it lacks. No
token crosses the white space before a word, so words can be encoded alone.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citescope.llm.batches import parts
from citescope.llm.lexicon import Lexicon
from citescope.llm.storage import stored

#: White space and what follows up to the next white space. No piece crosses
#: such a boundary. The tokenizer does not count \x1c to \x1f as white space.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Lexicon: at most so many words of at most so many bytes.
LEXICON_WORDS, LEXICON_BYTES = 131_072, 64
#: A task encodes texts of about so many bytes together, and remembers so many words.
GROUP_BYTES, REMEMBERED = 2_000_000, 600_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with a byte-level BPE tokenizer, given as the text of its file."""

    def __init__(self, spec: str):
        letters, parsed = byte_letters(), json.loads(spec)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in parsed["model"]["vocab"].items()}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.merger = Tokenizer.from_str(spec)
        self.merger.no_truncation()
        self.merger.no_padding()

    def merged(self, words: list[str]) -> list[bytes]:
        """Each word's ids, packed, by the vocabulary's merges."""
        return [_packed(e.ids) for e in self.merger.encode_batch_fast(words, add_special_tokens=False)]

    def split(self, text: str) -> list[str]:
        """Words with the white space before them; special tokens stand alone."""
        if not any(s in text for s in self.special):
            return WORD.findall(text)
        return [w for part in self.specials.split(text) for w in ([part] if part in self.special else WORD.findall(part))]

    def decoded(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> DataFrame:
    """(word): those that stand most often in all texts: all that stand more than
    n times, for the smallest n from 1 on that leaves at most `limit`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) > REMEMBERED:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)
    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    often = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(f"n > 1 and octet_length(word) <= {LEXICON_BYTES}"))
    least, total = 1, 0
    for n, words in often.groupBy("n").count().orderBy(F.desc("n")).limit(limit + 1).collect():
        total += words
        if total > limit:
            least = n
            break
    return often.where(F.col("n") > least).select("word")


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


def compiled(words: DataFrame, spec: str) -> tuple[Lexicon, np.ndarray, bytes]:
    """The lexicon of the given words, how many bytes each word's ids take, and all these ids; made in one task, as words are at most LEXICON_WORDS."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(spec)
        found = sorted((w for b in batches for w in b["word"].to_pylist() if not any(t in w for t in codec.special)), key=str.encode)
        lexicon, ids = Lexicon.compiled(w.encode() for w in found), codec.merged(found)
        yield pa.record_batch({"arcs": [lexicon.arcs.tobytes()], "final": [lexicon.final.astype(bool).tobytes()], "longest": [lexicon.longest],
                               "sizes": [np.array([len(i) for i in ids], np.int32).tobytes()], "ids": [b"".join(ids)]})
    made = words.repartition(1).mapInArrow(run, "arcs binary, final binary, longest long, sizes binary, ids binary").toArrow().to_pylist()
    if not made:
        return Lexicon.compiled([]), np.empty(0, np.int32), b""
    row = made[0]
    lexicon = Lexicon(np.frombuffer(row["arcs"], Lexicon.ARC), np.frombuffer(row["final"], bool), row["longest"])
    return lexicon, np.frombuffer(row["sizes"], np.int32), row["ids"]


def encode(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """The columns of docs, with n_tokens (long) and ids (binary: unsigned
    32-bit integers, little-endian); with `decode` also decoded, the text
    that the ids stand for.

    Ids are those of the tokenizers library for the whole text, special
    tokens written in the text included and none added. A null text counts as
    empty. Columns of docs named like a new one give way to it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, *compiled(frequent_words(docs), spec)))
    new = {"n_tokens": "long", "ids": "binary"} | ({"decoded": "string"} if decode else {})
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in new))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"{c} {t}" for c, t in new.items()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        spec, lexicon, sizes, packed_ids = shared.value
        codec, lexicon, ends = Codec(spec), lexicon.mapped(), np.cumsum(sizes)
        ids = [packed_ids[end - size:end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
        known: dict[str, bytes] = {}
        for batch in batches:
            for part in parts(batch, GROUP_BYTES):
                texts = [codec.split(t.as_py() or "") for t in part["text"]]
                if len(known) > REMEMBERED:
                    known.clear()
                unknown = [w for w in set(chain.from_iterable(texts)) if w not in known]
                places = lexicon.places([w.encode() for w in unknown]).tolist()
                known |= {word: ids[place] for word, place in zip(unknown, places, strict=True) if place >= 0}
                unseen = [word for word, place in zip(unknown, places, strict=True) if place < 0]
                known |= zip(unseen, codec.merged(unseen), strict=True)
                packed = [b"".join(map(known.__getitem__, words)) for words in texts]
                columns = {"n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()), "ids": pa.array(packed, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array([codec.decoded(np.frombuffer(p, "<u4")) for p in packed], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, *columns.values()], [*part.schema.names, *columns])
    return kept.mapInArrow(run, schema)
