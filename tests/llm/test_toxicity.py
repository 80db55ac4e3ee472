"""Severity grades learnt from a made-up language, measured on held-out documents."""

import random

from citescope.llm import toxicity


def made_docs(rng, n):
    """Made-up texts; the toxic ones contain words that begin with 'zorg' or the word 'blah'."""
    rows = []
    for i in range(n):
        text = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randrange(5, 400))]
        toxic = int(rng.random() < 0.15)
        for _ in range(toxic * rng.randrange(1, 6)):
            text.insert(rng.randrange(len(text)), rng.choice([f"Zorg{rng.choice('abcdefgh')}{rng.randrange(9)}!", "blah"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_documents(spark):
    rows = made_docs(random.Random(6), 2500)
    table = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    model = toxicity.train(table, table.where("doc_id < 1500").selectExpr("doc_id", "severity as toxic", "'x' as text"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    found = {r.doc_id: r.severity for r in toxicity.severities(table, model).collect()}
    held = [(t, found[i] >= toxicity.REJECTED_FROM) for i, _, t in rows if i >= 1500]
    assert sum(t == r for t, r in held) / len(held) > 0.98


def test_odd_rows_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity.severities(docs, toxicity.train(docs, known)).collect()
        assert len(found) == 4 and all(r.severity < 1e-9 for r in found)
