"""Languages learned from made-up words, measured on other documents."""

import random

import numpy as np
import pyarrow as pa

from citescope.llm import language

DOCS = "doc_id long, text string, lang string, score string"


def made_texts(rng, letters, n):
    """Texts of made-up words that favour the given letters."""
    words = ["".join(rng.choices(letters + "etaoin", k=rng.randrange(2, 7))) for _ in range(600)]
    return [" ".join(rng.choices(words, k=rng.randrange(10, 80))).capitalize() + ". 12!" for _ in range(n)]


def test_held_out_documents(spark):
    """More languages than a word has bits; a hot one has a third of all rows."""
    rng = random.Random(14)
    alphabets = {f"x{i:02}": "".join(chr(0x100 + i * 12 + j) for j in range(12)) for i in range(66)} | {"hot": "qxzj"}
    rows = [(text, name) for name, letters in alphabets.items() for text in made_texts(rng, letters.lower(), 1200 if name == "hot" else 36)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, text, lang, "clash") for i, (text, lang) in enumerate(rows)], DOCS)
    model = language.train(docs.where("doc_id % 3 != 0"))
    assert model.names[0] == "hot" and len(model.names) == 67
    got = {r.doc_id: r for r in language.identified(docs, model).collect()}
    held = [got[i].lang_pred == lang for i, (_, lang) in enumerate(rows) if i % 3 == 0]
    assert np.mean(held) > 0.97 and all(0 <= r.score <= 1 for r in got.values())


def test_filters_return_every_language_of_a_gram(spark):
    docs = spark.createDataFrame([(1, "abc abd", "a", ""), (2, "abc", "b", ""), (3, None, None, ""), (None, "ABD", "c", "")], DOCS)
    model = language.train(docs)
    assert model.names == ["a", "b", "c"]
    held = lambda word: {model.names[i] for i in range(3) if np.all(model.holding(language.grams(f" {word} "))[:, 0] >> np.uint64(i) & np.uint64(1))}
    assert held("abc") == {"a", "b"} and held("abd") == {"a", "c"} and held("xyz") == set()


def test_pieces_do_not_change_the_result(spark, monkeypatch):
    rng = random.Random(15)
    texts = made_texts(rng, "äöüß", 30) + [None, "", "1 2 !", "x", "É" * 500]
    docs = spark.createDataFrame([(i, t, "de" if i % 2 else "en", "") for i, t in enumerate(texts)], DOCS)
    model = language.train(docs)
    whole = sorted(map(tuple, language.identified(docs, model).collect()))
    monkeypatch.setattr(language, "PIECE", 7)
    batch = pa.record_batch({"text": texts})
    found, rows = map(np.concatenate, zip(*language.pieces(batch), strict=True))
    for i, text in enumerate(texts):
        assert found[rows == i].tolist() == language.grams(f" {(text or '').lower()} ").tolist()
    assert [r[1] for r in whole[30:33]] == ["und"] * 3 and whole[30][2] == 0 and whole[33][1] in model.names


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "abc", None, "")], DOCS)
    assert [tuple(r) for r in language.identified(docs, language.train(docs)).collect()] == [(1, "und", 0.0)]
    assert language.identified(docs.limit(0), language.train(docs.limit(0))).count() == 0
