"""Repeated passages against a comparison of all windows."""

import random

import pyarrow as pa

from citescope.llm import recompression


def plain(rows, window):
    """rows: (doc_id, words) -> {doc_id: kept words}"""
    first = {}
    for d, words in rows:
        for i in range(len(words) - window + 1):
            w = tuple(words[i:i + window])
            first[w] = min(first.get(w, d), d)
    kept = {}
    for d, words in rows:
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < d for j in range(i, i + window)}
        kept[d] = [w for j, w in enumerate(words) if j not in gone]
    return kept


def made_texts(rng):
    """Invented texts that share passages, with runs, copies and edges."""
    word = lambda: rng.choice(["the", "of", "é", f"w{rng.randrange(300)}"])
    passages = [[word() for _ in range(rng.randrange(30, 150))] for _ in range(8)] + [["again"] * 120, ["a", "b"] * 60]
    texts = []
    for _ in range(150):
        parts = [[word() for _ in range(rng.randrange(60))]]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            parts += [p[rng.randrange(10):len(p) - rng.randrange(10)], [word() for _ in range(rng.randrange(70))]]
        texts.append(sum(parts, []))
    return texts + texts[:20] + [[], ["x"], ["y"] * 50, ["y"] * 50, ["y"] * 5000]


def test_kept_words_match_all_windows(spark):
    rng = random.Random(5)
    texts = made_texts(rng)
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t), i) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long").repartition(7)
    got = {r.doc_id: r for r in recompression.cut_repeats(docs).collect()}
    kept = plain([(i, t.split()) for i, t, _ in rows], 50)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i].text.split() == kept[i]
        assert (got[i].n_words, got[i].n_removed) == (len(text.split()), len(text.split()) - len(kept[i]))
        assert got[i].n_removed or got[i].text == text


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(1, None), (2, ""), (None, long), (3, long), (3, long), (4, long), (5, "\xa0 " + long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = recompression.cut_repeats(docs).collect()
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in got), key=str) == sorted(
        [(1, None, 0), (2, "", 0), (None, long, 0), (3, long, 0), (3, long, 0), (4, "", 80), (5, "\xa0 ", 80)], key=str)
    assert recompression.cut_repeats(docs.limit(0)).count() == 0


def test_marks_of_copies_spread_over_the_tasks():
    n = 100
    batch = pa.record_batch({"doc_id": pa.array(range(n), pa.int64()), "text": pa.nulls(n, pa.string()),
                             "shared": pa.nulls(n, pa.list_(pa.int64())), "copy": pa.array([True] * n)})
    marks = pa.Table.from_batches(recompression._window_keys(50)(iter([batch])))
    assert marks["doc_id"].to_pylist() != [] and len(set(marks["key"].to_pylist())) == n
