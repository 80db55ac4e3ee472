"""Passages that repeat across documents, found by recompression.

Rounds of recompression replace runs of equal symbols, then pairs of
neighbours, by new symbols whose names follow from their contents alone. Equal
passages therefore get equal symbols inside, wherever they stand; only near
their edges may the symbols depend on what lies around. Each symbol carries
the range of words that it depends on. A window of words can only repeat in
another document if that document has every symbol that depends on words of
the window alone. So a few symbols for each document, shared over the cluster,
show where repeats can be at all, and only the windows there are looked up, by
a rolling hash of their words. The same hash of a whole text reveals exact copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citescope.llm.batches import parts

ROUNDS = 4
#: A task works on texts of about so many bytes together, and remembers the names of so many words.
GROUP_BYTES, REMEMBERED = 8_000_000, 400_000
#: Odd 64-bit multipliers.
MIX, BASE, CHECK_BASE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
OPEN = np.int64(2**62)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit names scrambled so that every bit depends on every other."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class WordNames(dict):
    """The 64-bit name of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        name = self[word] = xxh64_intdigest(word)
        return name


class Symbols(NamedTuple):
    """Symbols of several documents in a row. A symbol depends on the words
    from left up to right; past a document's edge they are open."""

    name: np.ndarray
    doc: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """The ranges including those of the neighbours."""
        same = self.doc[1:] == self.doc[:-1]
        before = np.concatenate([[-1], np.where(same, self.left[:-1], -1)])
        after = np.concatenate([np.where(same, self.right[1:], OPEN), [OPEN]])
        return np.minimum(before, self.left), np.maximum(after, self.right)


def runs_named(s: Symbols) -> Symbols:
    """Each run of equal symbols as one symbol."""
    starts = np.flatnonzero(np.concatenate([[True], (s.name[1:] != s.name[:-1]) | (s.doc[1:] != s.doc[:-1])]))
    ends = np.append(starts[1:], len(s.name)) - 1
    left, right = s.around()
    length = (ends - starts + 1).astype(np.uint64)
    name = np.where(length > 1, mixed(s.name[starts] + length * MIX), s.name[starts])
    return Symbols(name, s.doc[starts], left[starts], right[ends])


def pairs_named(s: Symbols, number: int) -> Symbols:
    """The names split into openers and closers, anew in each round; an opener before a closer becomes one symbol with it."""
    closes = mixed(s.name ^ np.uint64(number + 1)) >> np.uint64(63) == 1
    opens_pair = np.append(~closes[:-1] & closes[1:] & (s.doc[1:] == s.doc[:-1]), False)
    first = np.flatnonzero(~np.concatenate([[False], opens_pair[:-1]]))
    pair, after = opens_pair[first], np.minimum(first + 1, len(s.name) - 1)
    left, right = s.around()
    name = np.where(pair, mixed(mixed(s.name[first]) * MIX + s.name[after]), s.name[first])
    return Symbols(name, s.doc[first], np.where(pair | ~closes[first], s.left[first], left[first]),
                   np.where(pair, s.right[after], np.where(closes[first], s.right[first], right[first])))


def anchors(names: np.ndarray, doc: np.ndarray) -> Symbols:
    """Symbols after ROUNDS rounds, thinned to those whose scrambled name is smaller than their neighbours'."""
    at = np.arange(len(names))
    s = runs_named(Symbols(names, doc, at, at + 1))
    for number in range(ROUNDS):
        s = pairs_named(s, number)
    order, same = mixed(s.name ^ MIX), s.doc[1:] == s.doc[:-1]
    low = np.append(~same | (order[:-1] <= order[1:]), True) & np.concatenate([[True], ~same | (order[1:] <= order[:-1])])
    left, right = s.around()
    return Symbols(s.name[low], s.doc[low], left[low], right[low])


def sequence_names(names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the word sequences from starts up to ends: 64 bits, and 31 others as a check."""
    found = []
    for base in (BASE, CHECK_BASE):
        inverse = np.uint64(pow(int(base), -1, 2**64))
        up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(names), b)])) for b in (base, inverse))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(names * up[:-1])])
        found.append(mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return found[0].view(np.int64), (found[1] >> np.uint64(33)).astype(np.int32)


def _words(part: pa.RecordBatch, names: WordNames, skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The names of all words of the texts, and how many words each text has; none for those to skip."""
    found = [np.fromiter(map(names.__getitem__, (t.as_py() or "").encode().split()), np.uint64)
             if skip is None or not skip[i] else np.empty(0, np.uint64) for i, t in enumerate(part["text"])]
    return np.concatenate(found), np.array([len(f) for f in found], np.int64)


def _keys(key: np.ndarray, check: np.ndarray, doc: np.ndarray, ids: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """A row for each key and document. Of the documents here that have a key,
    only the smallest has to meet those of other tasks; the others are known
    to have it later."""
    order = np.lexsort((ids[doc], check, key))
    key, check, ids, whole = key[order], check[order], ids[doc][order], whole[order]
    same = (key[1:] == key[:-1]) & (check[1:] == check[:-1])
    new = np.concatenate([[True], ~(same & (ids[1:] == ids[:-1]))])[:len(key)]
    later = np.concatenate([[False], same])[:len(key)] & new
    first_of = np.flatnonzero(~np.concatenate([[False], same])[:len(key)])
    sizes = np.add.reduceat(new, first_of, dtype=np.int64) if len(key) else np.empty(0, np.int64)
    shared = np.repeat(sizes > 1, np.diff(np.append(first_of, len(key))))
    return pa.record_batch({"key": key[new], "check": check[new], "doc_id": ids[new], "later": later[new],
                            "shared": shared[new], "whole": whole[new]})


KEYS = "key long, check int, doc_id long, later boolean, shared boolean, whole boolean"


def _met(rows: DataFrame) -> DataFrame:
    """The same rows, with `shared` where another document has the key too,
    and `later` where a smaller one has it. Keys that many documents of a
    task have come from it once, so that no key gathers many rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, None  # the last row waits for its successor; the first row of its key
        for batch in batches:
            table = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            key, check, ids, later, shared, whole = (c.to_numpy() for c in table.columns)
            same = (key[1:] == key[:-1]) & (check[1:] == check[:-1])
            start = np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(len(key))))
            smallest = ids[start]
            if first and first[:2] == (key[0], check[0]):
                smallest = np.where(start == 0, first[2], smallest)
            later = later | (ids > smallest)
            differ = same & (ids[1:] != ids[:-1])
            shared = shared | later | np.append(differ, False) | np.concatenate([[False], differ])
            done = pa.RecordBatch.from_arrays([pa.array(c) for c in (key, check, ids, later, shared, whole)], names=batch.schema.names)
            held, first = done.slice(len(key) - 1), (key[-1], check[-1], smallest[-1])
            yield done.slice(0, len(key) - 1)
        if held:
            yield held
    place = F.when(F.col("later"), F.xxhash64("doc_id", "key")).otherwise(F.col("key"))
    return rows.repartition(place).sortWithinPartitions("key", "check", "doc_id").mapInArrow(run, KEYS)


def _symbol_keys(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            for part in parts(batch, GROUP_BYTES):
                ids = part["doc_id"].to_numpy()
                words, sizes = _words(part, names)
                if not len(words):
                    continue
                ends = np.cumsum(sizes)
                found = anchors(words, np.repeat(np.arange(len(sizes)), sizes))
                long = np.flatnonzero(sizes >= window)
                whole, check = sequence_names(words, (ends - sizes)[long], ends[long])
                yield _keys(np.concatenate([found.name.view(np.int64), whole]),
                            np.concatenate([np.full(len(found.name), -1, np.int32), check]),
                            np.concatenate([found.doc, long]), ids, np.arange(len(found.name) + len(long)) >= len(found.name))
    return run


def _window_keys(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            for part in parts(batch, GROUP_BYTES):
                ids, copy = part["doc_id"].to_numpy(), part["copy"].to_numpy(zero_copy_only=False)
                copies = np.flatnonzero(copy)
                # a copy's mark has a key of its own, so that marks spread over the tasks, and a check that no window has
                yield _keys(mixed(ids[copies].view(np.uint64)).view(np.int64), np.full(len(copies), -1, np.int32), copies, ids,
                            np.ones(len(copies), bool))
                words, sizes = _words(part, names, skip=copy)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                if len(words) < window:
                    continue
                found = anchors(words, doc)
                shared = part["shared"]
                of = np.repeat(np.arange(len(sizes)), [len(s) if s.is_valid else 0 for s in shared])
                there = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                tied = lambda name, doc: mixed(name + doc.astype(np.uint64) * MIX)
                alone = ~np.isin(tied(found.name, found.doc), tied(there, of)) & (found.left >= 0)
                # for each word, where the first range ends that a symbol found nowhere else depends on
                ends = np.full(len(words) + 1, OPEN)
                np.minimum.at(ends, found.left[alone], found.right[alone])
                ends = np.minimum.accumulate(ends[::-1])[::-1]
                start = np.arange(len(words) - window + 1)
                start = start[(doc[start] == doc[start + window - 1]) & (ends[start] > start + window)]
                key, check = sequence_names(words, start, start + window)
                yield _keys(key, check, doc[start], ids, np.zeros(len(start), bool))
    return run


def _cut(text: bytes, repeated: np.ndarray, window: int, names: WordNames) -> tuple[int, str]:
    """How many words the given windows cover, and the text without them."""
    spans = [m.span() for m in WORD.finditer(text)]
    words = np.fromiter((names[text[a:b]] for a, b in spans), np.uint64, len(spans))
    start = np.arange(max(0, len(words) - window + 1))
    hit = start[np.isin(sequence_names(words, start, start + window)[0], repeated)]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + window, -1)
    gone = np.cumsum(cover)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    begins = [a for a, _ in spans] + [len(text)]
    kept, at = [], 0
    for a, b in edges.reshape(-1, 2):
        kept.append(text[at:begins[a]])
        at = begins[b]
    return int(gone.sum()), b"".join([*kept, text[at:]]).decode()


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """docs without the passages that a document with a smaller doc_id has
    too; with n_words and n_removed (long), the words before and taken out.

    A word (characters other than ASCII white space) goes if it lies in
    `window` consecutive words that also stand together in a document with a
    smaller doc_id; this is judged on the texts as given. White space around
    what stays is kept. Null texts count as empty and stay null. doc_id names a
    text: rows that share one are taken for copies of one row. Rows without a
    doc_id stay as they are and are no one's earlier document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = texts.where("doc_id is not null and text is not null")
    symbols = _met(named.mapInArrow(_symbol_keys(window), KEYS)).where("if(whole, later, shared)")
    marks = symbols.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("whole"), F.col("key"))).alias("shared"),
                                          F.bool_or("whole").alias("copy"))
    marked = (named.join(marks, "doc_id", "left")
              .select("doc_id", F.when(~F.coalesce("copy", F.lit(False)), F.col("text")).alias("text"),
                      "shared", F.coalesce("copy", F.lit(False)).alias("copy")))
    repeats = _met(marked.mapInArrow(_window_keys(window), KEYS)).where("whole or later")
    repeats = repeats.groupBy("doc_id").agg(F.collect_set(F.when(~F.col("whole"), F.col("key"))).alias("repeated"),
                                            F.bool_or("whole").alias("copy"))
    new = ("n_words", "n_removed")
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in new))
    found = repeats.select(F.col("doc_id").alias("_id"), "repeated", "copy")
    joined = kept.join(found, kept.doc_id == found._id, "left").drop("_id")
    columns_out = [*kept.columns, *new]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            texts, counts = [], []
            for text, repeated, copy in zip(batch["text"], batch["repeated"], batch["copy"], strict=True):
                plain = text.as_py()
                n, removed = len((plain or "").encode().split()), 0
                if copy.as_py():
                    removed, plain = n, ""
                elif repeated.is_valid:
                    removed, plain = _cut(plain.encode(), repeated.values.to_numpy(), window, names)
                texts.append(plain)
                counts.append((n, removed))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.string())}
            columns |= dict(zip(new, np.array(counts, np.int64).reshape(-1, 2).T.copy(), strict=True))
            yield pa.record_batch({c: columns[c] for c in columns_out})
    return joined.mapInArrow(run, ", ".join([*fields, "n_words long", "n_removed long"]))
