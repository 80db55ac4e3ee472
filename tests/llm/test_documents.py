"""Fingerprints, quality and web lists on small made-up rows, against plain counts."""

import hashlib
import random
import re
from collections import Counter
from datetime import datetime

from citescope.llm import fingerprints, quality, url_filters

DOCS = "doc_id long, text string, n_words string"


def test_fingerprints_of_neighbours(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["the", "of", "y", f"w{rng.randrange(60)}é"]) for _ in range(rng.randrange(90))) for _ in range(80)]
    texts += [None, "", "x", texts[3], "word " * 30_000]
    ids = rng.sample(range(-50, 5000), len(texts))
    got = {r.doc_id: r for r in fingerprints.fingerprints(spark.createDataFrame([(i, t, "") for i, t in zip(ids, texts, strict=True)], DOCS)).collect()}
    order = sorted(zip(ids, [t or "" for t in texts], strict=True))
    assert len(got) == len(order)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        part = len(text) // 4
        changed = text[:len(text) - part] + after[:part]
        sets = [fingerprints.signatures(t) for t in (text, changed, after)]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert set(got[i].fingerprint.split()) == sets[0]
        assert got[i].near_edited == len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        assert got[i].near_next == len(sets[0] & sets[2]) / len(sets[0] | sets[2])
    one = spark.createDataFrame([(None, "the a b c d e", "")], DOCS)
    assert [(r.doc_id, r.near_next) for r in fingerprints.fingerprints(one).collect()] == [(None, 1.0)]
    assert fingerprints.fingerprints(one.limit(0)).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(9)
    prose = lambda n: "\n".join(" ".join(f"word{rng.randrange(4000)}" for _ in range(12)) for _ in range(n))
    good = [prose(rng.randrange(6, 40)) for _ in range(300)]
    junk = [" ".join(f"w{rng.randrange(5000)}###" for _ in range(99)) for _ in range(40)] + ["same line here\n" * 30] * 10
    odd = [None, "", " \x0b", "a", "a b", "a b c", "a a a a", "é\x85b c\n\n \n", "x y z " * 9000, "a b a b a b a"]
    texts = good + junk + odd
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), repr(text)[:60]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (i < len(good))
    assert quality.judged(spark.createDataFrame([], DOCS)).count() == 0


def test_lists_hold_from_day_to_day(spark):
    rng = random.Random(10)
    day = lambda: datetime(2025, 1, rng.randrange(1, 29), 12)
    hosts = ["a.example.com", "b.example.com", "example.com", "x.org"]
    entries = [(rng.choice([*hosts, "Example.com", "org", None, " "]), "l", rng.choice(["add", "remove", None]), rng.choice([day(), None])) for _ in range(60)]
    pages = [(i, rng.choice([f"HTTP://u@{rng.choice(hosts)}:80/p?q", f"http://{rng.choice(hosts)}.", "no host", None, "http://" + "a." * 5000]),
              rng.choice([day(), day(), None]), "clash") for i in range(200)]
    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, host string")
    got = {r.page_id: r for r in url_filters.judge_captures(captures, spark.createDataFrame(entries, "domain string, list string, action string, day timestamp")).collect()}
    assert len(got) == len(pages)
    for i, url, at, _ in pages:
        host = next((h for h in sorted(hosts, key=len, reverse=True) if url and len(url) < 99 and h in url.lower()), None)
        listed = set()
        for domain in {e[0].lower().strip() for e in entries if e[0]} - {""} if host and at else ():
            past = sorted(((e[3], e[2] == "remove") for e in entries if e[0] and e[0].lower() == domain and e[2] and e[3] and e[3] <= at))
            if past and not past[-1][1] and f".{host}".endswith(f".{domain}"):
                listed.add(domain)
        assert got[i].host == host and got[i].blocked == bool(listed)
        assert {m.domain for m in got[i].matches or []} == listed
