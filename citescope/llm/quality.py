"""Keeping documents by weak supervision: rules vote, a model weighs the votes.

Each rule calls a document good or bad, or abstains. Expectation maximisation
over all documents estimates how often each rule is right about good and about
bad documents; the chance to be good then follows from a document's votes.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.storage import stored

BLANK = r"[\x20\x09-\x0D]+"
#: name: (bad if, good if), over the columns of word_counts; neither: the rule abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "repeated phrases": ("n_repeat_words > 0.5 * n_words", "n_repeat_words < 0.2 * n_words"),
    "repeated lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "word length": ("word_chars < 2.5 * n_words or word_chars > 12 * n_words", "word_chars between 3.5 * n_words and 8.5 * n_words"),
    "vocabulary": ("n_distinct_words < 0.2 * n_words and n_words < 1000", "n_distinct_words > 0.45 * n_words"),
}
#: Before the first round: how often a rule calls a good and a bad document bad, and the share of good ones.
START = {"bad_if_good": 0.002, "bad_if_bad": 0.3, "good": 0.85}
#: Rules are written to spare good documents, and each finds one kind of fault.
#: So a rule is taken to call at most so many good documents bad, and of the bad
#: ones neither fewer nor more than these shares; else the most frequent fault would
#: come to define what is bad, and finding no such fault would outweigh any other.
MOST_IF_GOOD, IF_BAD = 0.002, (0.2, 0.5)
SETTLED = 1e-4


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_distinct_words) of each row.

    Words are runs of characters other than ASCII white space; null texts have
    none. n_repeat_words counts the words in three-word windows that stand in
    the text twice or more: equal windows become neighbours by sorting their
    hashes, and overlapping windows' words count once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, BLANK), lambda w: w != "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.expr("""array_sort(transform(if(size(words) > 2, sequence(0, size(words) - 3), cast(array() as array<int>)),
        i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) as h, i as i)))""")
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"), F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        windows.alias("windows"))
    repeated = F.expr("""array_sort(transform(filter(windows, (w, i) ->
        coalesce(w.h = get(windows, i - 1).h, false) or coalesce(w.h = get(windows, i + 1).h, false)), w -> w.i))""")
    covered = F.expr("""aggregate(repeated, struct(0L as n, -3 as last),
        (s, i) -> struct(s.n + least(3, i - s.last) as n, i as last), s -> s.n)""")
    return counted.withColumn("repeated", repeated).withColumn("n_repeat_words", covered).drop("windows", "repeated")


def votes() -> Column:
    """One letter for each rule: b for bad, g for good, - if it abstains."""
    return F.concat(*(F.expr(f"case when n_words = 0 then '-' when {bad} then 'b' when {good} then 'g' else '-' end")
                      for bad, good in RULES.values()))


def chance_good(model: dict) -> Column:
    """The chance to be good, from the column votes."""
    terms = [F.when(F.substring("votes", i + 1, 1) == "b", log(a / b)).when(F.substring("votes", i + 1, 1) == "g", log((1 - a) / (1 - b))).otherwise(0.0)
             for i, (a, b) in enumerate(zip(model["bad_if_good"], model["bad_if_bad"], strict=True))]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(log(model["good"] / (1 - model["good"]))))))


def estimate(patterns: DataFrame) -> dict:
    """The model of greatest likelihood. patterns: (votes, n), a row for each
    of the few ways to vote. Rounds go on until nothing moves by SETTLED."""
    rules = range(len(RULES))
    model = {"bad_if_good": [START["bad_if_good"]] * len(RULES), "bad_if_bad": [START["bad_if_bad"]] * len(RULES), "good": START["good"]}
    moved = 1.0
    while moved > SETTLED:
        scored = patterns.withColumn("good", F.col("n") * chance_good(model)).withColumn("bad", F.col("n") - F.col("good"))
        total = lambda weight, i, kind: F.coalesce(F.sum(F.when(F.substring("votes", i + 1, 1).isin(*kind), F.col(weight))), F.lit(0.0))
        sums = scored.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0)),
                          *(total(w, i, kind) for i in rules for w in ("good", "bad") for kind in ("b", "bg"))).first()
        good, n, *of = sums
        # as if each rule had also voted on 20 more documents as at the start
        share = lambda bad, both, start: (bad + 20 * start) / (both + 20)
        new = {"bad_if_good": [min(share(of[4 * i], of[4 * i + 1], START["bad_if_good"]), MOST_IF_GOOD) for i in rules],
               "bad_if_bad": [min(max(share(of[4 * i + 2], of[4 * i + 3], START["bad_if_bad"]), IF_BAD[0]), IF_BAD[1]) for i in rules],
               "good": (good + 20 * START["good"]) / (n + 20)}
        moved = max(abs(new["good"] - model["good"]),
                    *(abs(a - b) for k in ("bad_if_good", "bad_if_bad") for a, b in zip(new[k], model[k], strict=True)))
        model = new
    return model


def judged(docs: DataFrame) -> DataFrame:
    """The columns of word_counts with base_failed, votes, quality (the chance to be good) and kept, for each row of docs.

    base_failed: under 50 words, or over half of them in repeated windows;
    such documents are not kept. Of the others, those stay that are at least
    as likely good as bad.
    """
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    counts = stored(word_counts(docs).withColumn("base_failed", base).withColumn("votes", votes()))
    model = estimate(stored(counts.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1)))
    return (counts.withColumn("quality", chance_good(model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
