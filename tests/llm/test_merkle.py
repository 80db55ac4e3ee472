"""Manifests against a plain tree built in a loop, on made-up rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from citescope.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, `a.b` int"


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(*fields):
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes):
    """The root, and for each node the runs that it passes on its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for i, way in enumerate(ways):
            way.append((at[i] % 8, runs[at[i] // 8]))
            at[i] //= 8
        nodes = [h("".join(run)) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    """Small superblocks need several levels of them; trees of one leaf and of many stand side by side."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SUPERBLOCK", 8**levels)
    rng = random.Random(11)
    langs = ["en"] * 6 + ["é", None, "", "de"] + [f"x{i}" for i in range(11)]
    rows = [(i, rng.choice([None, "", f"Text {i} É", "same"]), rng.choice(langs), rng.choice([None, "s"]), rng.choice([None, 5]), "clash", 1)
            for i in rng.sample(range(-9, 5000), 700)]
    rows += [(9000, "lone", "only", "s", 1, "", 1), (9001, "A" * 100_000, "en", "s", 1, "", 1)] + rows[:3]
    changed = lambda i, text: text and text.lower() if i % 3 == 0 else text
    docs = spark.createDataFrame(rows, DOCS)
    got = merkle.manifest(docs, {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}).collect()

    trees = {}
    for i, text, lang, source, n, *_ in rows:
        fields = (i, source, lang, n)
        trees.setdefault(lang, []).append((i, plain_leaf(*fields, text), plain_leaf(*fields, changed(i, text))))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    subroots = {lang: plain_tree([own for _, own, _ in sorted(trees[lang])]) for lang in order}
    root, upper = plain_tree([subroots[lang][0] for lang in order])
    want = []
    for lang, top in zip(order, upper, strict=True):
        for (i, own, shown), way in zip(sorted(trees[lang]), subroots[lang][1], strict=True):
            path, end = [], shown
            for at, run in way + top:
                path.append(f"{at}{''.join(run[:at] + run[at + 1:])}")
                end = h("".join([*run[:at], end, *run[at + 1:]]))
            want.append((i, own, subroots[lang][0], root, path, end, end == root))
    assert sorted(map(tuple, got)) == sorted(want)
    assert {r.verified for r in got} == {True, False}


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None, "", 1)], DOCS)
    (row,) = merkle.manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("-----") and row.path == [] and row.verified
    assert merkle.manifest(docs.limit(0)).count() == 0
