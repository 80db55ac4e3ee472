"""Near-duplicate groups against all pairs compared one by one."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from citescope.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\x0b", " ")
             .translate({9: " ", 10: " ", 12: " ", 13: " "}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: {doc_id: fingerprint}"""
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_match_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("one two three four five six Seven été") + str(rng.randrange(9)) for _ in range(200))
            for _ in range(12)]
    texts = [None, "", " \x0b\n", "a", "A b", "word " * 5000, "\xa0x y z"]
    for text in base:
        words = text.split(" ")
        for _ in range(9):
            words[rng.randrange(200)] = "changed"
            texts.append("\t".join(words))
    rows = [(i, t, "other column") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


def test_long_index_lists_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_BLOCK", 5)
    rng = random.Random(2)
    value, chain = 0x0123456789ABCDEF, []
    for _ in range(60):
        value ^= 1 << rng.randrange(30) | 1 << rng.randrange(30)
        chain.append(value)
    chain += [rng.getrandbits(64) for _ in range(20)]
    prints = {i: p for i, p in enumerate(dict.fromkeys(chain))}
    signed = {i: int(np.uint64(p).view(np.int64)) for i, p in prints.items()}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long"))
    of = {p: i for i, p in signed.items()}
    root = {i: i for i in prints}
    pairs = [(of[r.a], of[r.b]) for r in links.collect()]
    for _ in prints:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert root == plain_components(prints)


def test_dropping_keeps_one_document_of_each_group(spark):
    rows = [(1, "a b c d", "x"), (2, "a b c d", "y"), (1, "a b c d", "x"), (3, "quite another text", "x"),
            (None, "a b c d", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_are_judged_apart(spark):
    rows = [(1, "a b c d", "x"), (2, "a b c d", "x"), (2, "quite another text", "x"), (1, "A b c d", "x")]
    kept = [tuple(r) for r in simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == 2 and rows[2] in kept and (rows[0] in kept or rows[3] in kept)
