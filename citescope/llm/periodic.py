"""Stretches of a text in which a group of words repeats again and again.

Such a run with period p contains a Lyndon word of length p, which is smaller
than all its own suffixes, by the order of symbols or by the opposite one. At
each position the longest Lyndon word ends where the next smaller suffix
begins. So there are two candidates for each position, and suffix trees of the
text and of its reversal tell how far each one's period lasts in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.batches import parts
from citescope.llm.suffix_tree import SuffixTree

#: A task works on texts of about so many bytes together, and puts so many symbols of several texts in one tree.
GROUP_BYTES, TREE_SYMBOLS = 8_000_000, 100_000
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _next_smaller(order: np.ndarray) -> np.ndarray:
    """For each suffix the start of the next one that comes before it in the given order; the last suffix is the smallest."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    ranks, found, open_ = rank.tolist(), [0] * len(rank), []
    for i, r in enumerate(ranks):
        while open_ and ranks[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found, np.int64)


def runs(word: np.ndarray, repeats: int = 2, least: int = 2) -> np.ndarray:
    """(start, length, period) of each run in a sequence of positive numbers, in order of start and period.

    A run is as long as its smallest period lasts, at least `least` symbols and `repeats` periods (2 or more).
    """
    n = len(word)
    tree, back = SuffixTree(word.tolist()), SuffixTree(word[::-1].tolist())
    found = []
    for order in (tree.order, tree.opposite()):
        start, after = np.arange(n), _next_smaller(order)[:n]
        start, after = start[after < n], after[after < n]
        right = tree.agreement(start, after)
        left = np.zeros_like(right)
        inner = start > 0
        left[inner] = back.agreement(n - start[inner], n - after[inner])
        period = after - start
        length = left + right + period
        enough = length >= np.maximum(repeats * period, least)
        found.append(np.stack([start - left, length, period], axis=1)[enough])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _frequent(words: np.ndarray, piece: np.ndarray, times: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that stand `times` times in their piece, without stretches shorter than `least`; and the stretch of each.

    All words of a run with so many periods are among them."""
    _, of, often = np.unique(piece * (words.max(initial=0) + 1) + words, return_inverse=True, return_counts=True)
    at = np.flatnonzero(often[of] >= times)
    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(piece[at]) > 0)])[:len(at)]
    stretch = np.cumsum(new)
    long = np.bincount(stretch)[stretch] >= least
    return at[long], stretch[long]


def text_runs(words: np.ndarray, doc: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """(start, length, period) of the runs in the words of several texts; doc rises from text to text."""
    at, piece, before = np.arange(len(words)), doc, -1
    while before != len(at):  # stretches that got shorter may have lost more frequent words
        before = len(at)
        inner, piece = _frequent(words[at], piece, repeats, least)
        at = at[inner]
        if len(at) > 0.9 * before:
            break
    if not len(at):
        return np.empty((0, 3), np.int64)
    found = []
    ends = np.append(np.flatnonzero(np.diff(piece)) + 1, len(at))
    first = 0
    while first < len(at):  # whole stretches together, a long one alone
        last = ends[max(np.searchsorted(ends, first + TREE_SYMBOLS, "right") - 1, np.searchsorted(ends, first, "right"))]
        own, symbols = at[first:last], np.unique(words[at[first:last]], return_inverse=True)[1] + 1
        gaps = np.flatnonzero(np.diff(piece[first:last])) + 1
        parted = np.insert(symbols, gaps, symbols.max() + 1 + np.arange(len(gaps)))  # between stretches a symbol found nowhere else
        place = np.insert(own, gaps, -1)
        some = runs(parted, repeats, least)
        found.append(np.column_stack([place[some[:, 0]], some[:, 1:]]))
        first = last
    return np.concatenate(found)


def periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """(doc_id, runs, strongest, collapsed) for every row of docs, which has the columns doc_id and text.

    Words are runs of characters other than ASCII white space, numbered from 0.
    runs lists the stretches of at least `least` words and `repeats` periods
    in which words a period apart are equal, with their smallest period, as
    long as they last, by start and period. strongest is the run with the most
    periods (then the first, then the shortest period), null if there is none.
    collapsed has the text's words, joined by single spaces, without those that
    come after the first period of a run. Null texts count as empty; repeated
    rows are judged each on its own.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, GROUP_BYTES):
                yield _judged(part, repeats, least)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def _judged(part: pa.RecordBatch, repeats: int, least: int) -> pa.RecordBatch:
    texts = [(t.as_py() or "").encode().split() for t in part["text"]]
    ends = np.cumsum([len(t) for t in texts])
    numbers = defaultdict(count(1).__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
    found = text_runs(words, np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)), repeats, least)
    cuts = np.searchsorted(found[:, 0], ends).tolist()
    lists, strongest, collapsed, first = [], [], [], 0
    for words_, end, cut in zip(texts, ends.tolist(), cuts, strict=True):
        own = [(start - end + len(words_), length, period) for start, length, period in found[first:cut].tolist()]
        dropped = np.zeros(len(words_), bool)
        for start, length, period in own:
            dropped[start + period:start + length] = True
        lists.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
        strongest.append(lists[-1][max(range(len(own)), key=lambda i: (Fraction(own[i][1], own[i][2]), -i))] if own else None)
        collapsed.append(b" ".join([words_[i] for i in np.flatnonzero(~dropped)] if own else words_).decode())
        first = cut
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.record_batch({"doc_id": part["doc_id"], "runs": pa.array(lists, pa.list_(kind)), "strongest": pa.array(strongest, kind),
                            "collapsed": pa.array(collapsed, pa.string())})
