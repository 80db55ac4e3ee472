"""A word list as a minimal acyclic transducer: words in, their places out."""

from __future__ import annotations

from collections.abc import Iterable
from tempfile import TemporaryFile

import numpy as np


class Lexicon:
    """Gives each word of a sorted list its place in the list.

    Words that begin alike share their first arcs and words that end alike
    share their last ones. An arc also says how many words of the list come
    before those behind it; these numbers add up to a word's place. The arcs
    are one table, sorted by state and byte, and can be mapped from a file.
    """

    ARC = np.dtype([("key", "<i8"), ("target", "<i4"), ("before", "<i4")])

    def __init__(self, arcs: np.ndarray, final: np.ndarray, longest: int):
        self.arcs, self.final, self.longest = arcs, final, longest

    @classmethod
    def compiled(cls, words: Iterable[bytes]) -> Lexicon:
        """From distinct words in byte order."""
        states: dict[tuple, int] = {}
        path: list[list] = [[False, [], 0]]  # the last word's states: is a word, arcs, byte that leads here

        def close(depth: int) -> None:
            while len(path) > depth:
                is_word, arcs, byte = path.pop()
                path[-1][1].append((byte, states.setdefault((is_word, tuple(arcs)), len(states))))

        last, longest = b"", 0
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
            close(shared + 1)
            path += [[False, [], byte] for byte in word[shared:]]
            path[-1][0] = True
            last, longest = word, max(longest, len(word))
        close(1)
        states[path[0][0], tuple(path[0][1]), "start"] = len(states)
        sizes: list[int] = []  # words that end in or behind a state; a state's targets have smaller numbers
        table = []
        for number, (is_word, arcs, *_) in enumerate(states):
            size = int(is_word)
            for byte, target in arcs:
                table.append((number << 8 | byte, target, size))
                size += sizes[target]
            sizes.append(size)
        return cls(np.array(table, cls.ARC), np.array([s[0] for s in states]), longest)

    def mapped(self) -> Lexicon:
        """The same, with the arcs in an unnamed file that is mapped into memory."""
        if not len(self.arcs):
            return self
        with TemporaryFile() as file:
            self.arcs.tofile(file)
            return Lexicon(np.memmap(file, self.ARC, "r"), self.final, self.longest)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the list, -1 if it is not in it."""
        sizes = np.array([len(w) for w in words], np.int64)
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, place = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        state[sizes > self.longest] = -1
        keys = self.arcs["key"]
        for i in range(self.longest):
            on = np.flatnonzero((sizes > i) & (state >= 0))
            if not on.size:
                break
            key = state[on] << 8 | text[starts[on] + i]
            arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            there = keys[arc] == key
            state[on] = np.where(there, self.arcs["target"][arc], -1)
            place[on] += self.arcs["before"][arc]
        return np.where((state >= 0) & self.final[state], place, -1)
