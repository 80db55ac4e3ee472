"""Repairs against a search over all of them, on made-up conversations."""

import random
import re
from heapq import heappop, heappush

from citescope.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def least_cost(roles):
    """Dijkstra over (turns used, last role): merge, relabel or insert one turn at a time."""
    queue, seen = [(0, 0, "")], set()
    legal = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    while queue:
        cost, i, last = heappop(queue)
        if i == len(roles) and last in ("", "assistant"):
            return cost
        if (i, last) in seen:
            continue
        seen.add((i, last))
        for r in legal[last]:
            heappush(queue, (cost + 3, i, r))
        for r in ("system", "user", "assistant") if i < len(roles) else ():
            named = 0 if r == roles[i] else 2 if roles[i] in legal and roles[i] else 1
            if r == last:
                heappush(queue, (cost + named + 1, i + 1, r))
            if r in legal[last]:
                heappush(queue, (cost + named, i + 1, r))
    return None


def test_repairs_cost_the_least_and_are_legal(spark):
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]), f"text {c} {t} <|user|>")
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(99, t, rng.choice(["user", "assistant"]), f"t{t}") for t in range(700)]  # spans several ranges
    rows += [(None, None, None, None), (98, 0, "User ", ""), (98, 0, "User ", "")]
    rng.shuffle(rows)
    found = {}
    for r in sorted(chat.repaired(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.piece):
        text, cost, n = found.get(r.conv_id, ("", 0, 0))
        found[r.conv_id] = (text + r.transcript, cost + r.cost, n + r.n_turns)
    assert set(found) == {r[0] for r in rows}
    for conv, (text, cost, n) in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: [(v is not None, v) for v in r[1:]])
        assert n == len(own) and cost == least_cost([(r[2] or "").strip().lower() for r in own])
        roles = re.findall(r"<\|(system|user|assistant)\|>", text)
        assert re.fullmatch("s?(ua)+", "".join(r[0] for r in roles)) and text.count("<|end|>") == len(roles)
        spots = [text.index(r[3].replace("<|", "< |")) for r in own if r[3]]
        assert spots == sorted(spots)
    assert chat.repaired(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_do_not_depend_on_partitions(spark, monkeypatch):
    """One row for each made-up conversation, and the same pieces of the one that is too long, however the rows are dealt."""
    monkeypatch.setattr(chat, "PIECE_CHARS", 3000)
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", None]), "é" * rng.randrange(9)) for c in range(40) for t in range(rng.randrange(1, 60))]
    rows += [(77, t, rng.choice(["user", "assistant"]), "x" * rng.randrange(90)) for t in range(200)]
    found = []
    for parts in ("2", "8", "64"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            found.append(sorted(map(tuple, chat.repaired(spark.createDataFrame(rows, SCHEMA)).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]
    assert [r[0] for r in found[0]][:40] == list(range(40)) and [r[1] for r in found[0][40:]] == [0, 1, 2]
