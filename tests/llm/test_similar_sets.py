"""Similar documents against a comparison of all pairs, on made-up texts with edited copies."""

import random
from itertools import combinations

import pytest

from citescope.llm.fingerprints import likeness, signatures
from citescope.llm.similar_sets import fingerprint_classes, similar_classes


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_no_similar_pair_is_lost(spark, least):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "and", f"w{rng.randrange(400)}"])
    texts = [None, "", " ", "the", "x", "word " * 20_000]
    for _ in range(25):
        words = [word() for _ in range(rng.choice([6, 40, 150, 400]))]
        for edits in (0, 0, 1, 1, 2, 3, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    ids = rng.sample(range(9999), len(texts))
    docs = spark.createDataFrame([*zip(ids, texts, ["clash"] * len(ids)), (None, "x", ""), (ids[9], texts[9], "")], "doc_id long, text string, set string")
    sets = {i: signatures(t or "") for i, t in zip(ids, texts)}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    classes = fingerprint_classes(docs).collect()
    assert len(classes) == len(ids) + 1 and {r.doc_id: r.class_id for r in classes} == {i: first[s] for i, s in sets.items()}
    want = {(a, b): likeness(sets[a], sets[b]) for a, b in combinations(sorted(first.values()), 2)}
    want = {pair: share for pair, share in want.items() if share >= least}
    got = similar_classes(docs, least).collect()
    assert len(want) > 30 and len(got) == len(want) and {(r.a, r.b): r.likeness for r in got} == want
    assert similar_classes(docs.limit(0)).count() == fingerprint_classes(docs.limit(0)).count() == 0
