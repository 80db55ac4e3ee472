"""Periodic runs against a plain search for every period, on made-up texts."""

import random
import re

import numpy as np
import pytest

from citescope.llm import periodic


def plain_runs(words, repeats, least):
    found = []
    for p in range(1, len(words) // repeats + 1):
        first = 0
        while first + p < len(words):
            last = first
            while last + p < len(words) and words[last] == words[last + p]:
                last += 1
            run = words[first:last + p]
            if last > first and len(run) >= max(repeats * p, least) and not any(
                    run[q:] == run[:-q] for q in range(1, p)):
                found.append((first, len(run), p))
            first = max(last, first + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("repeats", "least"), [(2, 2), (4, 6), (3, 1)])
def test_sequences(repeats, least):
    rng = random.Random(12)
    for _ in range(400):
        word = [rng.randrange(1, rng.randrange(2, 6)) for _ in range(rng.randrange(45))]
        word = word * rng.randrange(1, 4)
        assert [tuple(r) for r in periodic.runs(np.array(word, np.int64), repeats, least).tolist()] == plain_runs(word, repeats, least)


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic, "TREE_SYMBOLS", 300)
    rng = random.Random(13)
    part = lambda n, k: [rng.choice(["a", "b", "é", "a\x85", *map(str, range(k))]) for _ in range(n)]
    texts = [None, "", " \n", "a", "a a a a a a", "a a a a a", "x y\tx y x\x0b\x0by x y", "w " * 20_000]
    for _ in range(150):
        words = part(rng.randrange(30), 50)
        for _ in range(rng.randrange(4)):
            words += part(rng.randrange(1, 9), 3) * rng.randrange(1, 9) + part(rng.randrange(6), 0)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += texts[-3:]
    rows = [(i if i % 9 else None, t, "clash") for i, t in enumerate(texts)]
    got = periodic.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        own = plain_runs(words, 4, 6) if len(words) < 9999 else [(0, 20_000, 1)]
        gone = {j for start, length, period in own for j in range(start + period, start + length)}
        best = max(own, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if own else None
        want.append((i, own, best, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sum(bool(runs) for _, runs, _, _ in want) > 50
    assert sorted([(r.doc_id, list(map(tuple, r.runs)), r.strongest and tuple(r.strongest), r.collapsed) for r in got], key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
