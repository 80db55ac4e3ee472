"""Chat transcripts with legal turns, at the least cost of repair.

A transcript may begin with a system turn; then user and assistant take turns,
and the assistant has the last word. Where a conversation breaks this,
neighbouring turns of one role are merged, turns get another role, or empty
turns are put in. Dynamic programming over the roles chooses the repairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.config import checkpoint_dir
from citescope.llm.storage import stored

#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, NAME, INSERT = 1, 2, 1, 3  # NAME: a role for a turn whose own is missing or unknown
NEVER = 10**9
#: A transcript of more characters is returned in pieces: a new one begins with the first turn after each so many.
PIECE_CHARS = 4_000_000


def _between(state: int, role: int) -> list[int] | None:
    """The fewest empty turns that let `role` follow; None if it never can."""
    paths = [[state]]
    for path in paths:
        if role in FOLLOWS[path[-1]]:
            return path[1:]
        paths += [[*path, s] for s in FOLLOWS[path[-1]] if s not in path]
    return None


INSERTED = {(s, r): _between(s, r) for s in range(4) for r in (SYSTEM, USER, ASSISTANT)}
CLOSING = {START: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}


def _steps(own: int) -> np.ndarray:
    """Costs of a turn by the state before it (row) and after it (column); own: its role, START if unknown."""
    cost = np.full((4, 4), NEVER, np.int64)
    for (state, role), inserted in INSERTED.items():
        named = 0 if role == own else NAME if own == START else RELABEL
        if state == role:
            cost[state, role] = named + MERGE
        elif inserted is not None:
            cost[state, role] = named + INSERT * len(inserted)
    return cost


STEPS = [_steps(own) for own in range(4)]
END = np.array([INSERT * len(CLOSING[s]) for s in range(4)])


def _own(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else START


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs of one stretch after another."""
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), NEVER)


BEGIN = np.where(np.arange(4) == START, 0, NEVER)


def best_states(turns: list[int], costs: np.ndarray, ends: list[int | None]) -> list[list[int]]:
    """For each of the given last states (None: the one of the cheapest close), the states before the first turn and after
    each one at the least cost. costs has the least cost of each state before the first turn; of equal ways the one through smaller states is taken."""
    back = []
    for own in turns:
        through = costs[:, None] + STEPS[own]
        back.append(through.argmin(axis=0))
        costs = np.minimum(through.min(axis=0), NEVER)
    found = []
    for end in ends:
        states = [int((costs + END).argmin()) if end is None else end]
        for choice in reversed(back):
            states.append(int(choice[states[-1]]))
        found.append(states[::-1])
    return found


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for (part, conv), turns in groupby(rows, key=lambda r: r[:2]):
        yield part, conv, turns


def repaired(turns: DataFrame) -> DataFrame:
    """(conv_id, piece, transcript, n_turns, n_merged, n_relabelled, n_inserted, cost) for each conversation.

    turns: conv_id, turn, role and text. Turns are taken in the order of turn
    and role, nulls first, then by a hash of the text; null texts count as empty, and turns without a
    conv_id make up one conversation. Each conversation has one row, but for those of more than
    PIECE_CHARS characters: they come in pieces, to be joined in the order of piece.

    Sorted turns are cut into ranges that may part a conversation. A stretch is
    summed up by its least cost between any two states; from these few numbers
    follows the state at each cut, and every range is repaired on its own. The
    few conversations that were cut are then put together again.
    """
    checkpoint_dir(turns.sparkSession)
    keys = ["conv_id", "turn", "role", "_text"]  # a hash, as the keys of some rows come to the driver
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
               .withColumn("_text", F.xxhash64("text"))
               .repartitionByRange(parts, *keys).sortWithinPartitions(*keys, "text")
               .select(F.spark_partition_id().alias("part"), "conv_id", "role", "text").checkpoint())

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for part, conv, rows in _stretches(batches):
            costs, size = np.where(np.eye(4, dtype=bool), 0, NEVER), 0
            for _, _, role, chars in rows:
                costs, size = _joined(costs, STEPS[_own(role)]), size + chars
            last = (part, conv, costs.ravel().tolist(), size)
            first = first or last
        found = [first] if first is last else [first, last]
        if first:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64()), strict=True)],
                                             names=["part", "conv_id", "costs", "chars"])
    cut = defaultdict(list)
    sized = ordered.select("part", "conv_id", "role", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    for r in sized.mapInArrow(edges, "part int, conv_id long, costs array<long>, chars long").collect():
        cut[r.conv_id].append((r.part, np.array(r.costs).reshape(4, 4), r.chars))
    # of each stretch of a conversation that was cut: the least costs of the states before it, its last state, and the characters before it
    ends: dict[tuple, tuple[np.ndarray, int | None, int]] = {}
    cut = {conv: sorted(stretches, key=lambda s: s[0]) for conv, stretches in cut.items() if len(stretches) > 1}
    for conv, stretches in cut.items():
        costs, before = BEGIN, 0
        for part, through, size in stretches:
            ends[part, conv] = (costs, None, before)
            costs, before = np.minimum((costs[:, None] + through).min(axis=0), NEVER), before + size

    def origins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, conv, rows in _stretches(batches):
            if (part, conv) in ends:
                ways = best_states([_own(role) for _, _, role in rows], ends[part, conv][0], [*range(4), None])
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "conv_id": pa.array([conv], pa.int64()), "first": [[w[0] for w in ways]],
                                       "last": [ways[-1][-1]]})
    if ends:  # the way back through all stretches of a conversation
        found = ordered.select("part", "conv_id", "role").mapInArrow(origins, "part int, conv_id long, first array<long>, last long").collect()
        came_from = {(r.part, r.conv_id): (r.first, r.last) for r in found}
        for conv, stretches in cut.items():
            end = came_from[stretches[-1][0], conv][1]
            for i in range(len(stretches) - 1, 0, -1):
                end = came_from[stretches[i][0], conv][0][end]
                key = stretches[i - 1][0], conv
                ends[key] = (ends[key][0], end, ends[key][2])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, conv, rows in _stretches(batches):
            rows = [(_own(role), text or "") for _, _, role, text in rows]
            for piece in _pieces(rows, *ends.get((part, conv), (BEGIN, None, 0)), PIECE_CHARS):
                found = (conv, *piece, part, (part, conv) in ends)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(found, types, strict=True)], names=names)
    counts = ["n_turns", "n_merged", "n_relabelled", "n_inserted", "cost"]
    names = ["conv_id", "piece", "transcript", *counts, "part", "cut"]
    types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 5, pa.int32(), pa.bool_()]
    found = ordered.mapInArrow(run, f"conv_id long, piece long, transcript string, {' long, '.join(counts)} long, part int, cut boolean")
    if not ends:
        return found.drop("part", "cut")
    found = stored(found)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "transcript"))), lambda x: x["transcript"]), "")
    joined = found.where("cut").groupBy("conv_id", "piece").agg(text.alias("transcript"), *(F.sum(c).alias(c) for c in counts))
    return found.where("not cut").drop("part", "cut").unionByName(joined)


def _pieces(rows: list[tuple[int, str]], costs: np.ndarray, end: int | None, before: int, length: int) -> Iterator[tuple]:
    """Number, text and counts of each piece of a stretch that has so many characters before it; a new piece begins after each `length` of them."""
    (state, *states), = best_states([own for own, _ in rows], costs, [end])
    out, number, counts = [], before // length, np.zeros(5, np.int64)
    for (own, text), role in zip(rows, states, strict=True):
        if before // length > number:
            if out:
                yield number, "".join(out), *counts.tolist()
            out, number, counts = [], before // length, np.zeros(5, np.int64)
        before += len(text)
        text = text.replace("<|", "< |")  # only turns of the transcript have marks
        merged, inserted = state == role, [] if state == role else INSERTED[state, role]
        for r in inserted:
            out.append(_opened(r, state != START))
            state = r
        out.append(f"\n{text}" if merged else _opened(role, state != START) + text)
        counts += (1, merged, own != role, len(inserted), MERGE * merged + INSERT * len(inserted) + (own != role) * (RELABEL if own else NAME))
        state = role
    if end is None:
        out += [_opened(r, True) for r in CLOSING[state]] + ["<|end|>\n"]
        counts += (0, 0, 0, len(CLOSING[state]), INSERT * len(CLOSING[state]))
    yield number, "".join(out), *counts.tolist()


def _opened(role: int, after_another: bool) -> str:
    return "<|end|>\n" * after_another + f"<|{ROLES[role]}|>\n"
