"""Suffix trees of number sequences, and how far two of their suffixes agree."""

from __future__ import annotations

import numpy as np


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of values[first..last] for each pair, last included.

    Two overlapping stretches of 2**k values cover a range. The table of these
    stretches' minima is made for one k after another, and each answers the
    ranges that need it, so that only one of its rows is held at a time.
    """
    found = np.empty(len(first), values.dtype)
    power = np.frexp((last - first + 1).astype(float))[1] - 1
    order = np.argsort(power, kind="stable")
    cuts = np.searchsorted(power[order], np.arange(power.max(initial=-1) + 2))
    for k in range(len(cuts) - 1):
        here = order[cuts[k]:cuts[k + 1]]
        found[here] = np.minimum(values[first[here]], values[last[here] - (1 << k) + 1])
        if k < len(cuts) - 2:
            values = np.minimum(values[:len(values) - (1 << k)], values[1 << k:])
    return found


class SuffixTree:
    """The suffix tree of `word`, a sequence of positive numbers.

    order has the suffixes' starts in lexicographic order. There and in the
    opposite order, a suffix comes before those that it begins.
    """

    def __init__(self, word: list[int]):
        symbols = [*word, 0]  # the end is a symbol of its own, so that every suffix has a leaf
        start, depth, parent, leaf = _grown(symbols)
        first = np.array(symbols, np.int64)[np.array(start, np.int64)]
        parents = np.array(parent, np.int64)
        self.depths, self.place, self.order = _tour(_children(first, parents), depth, leaf)
        self._tree = first, parents, leaf

    def opposite(self) -> np.ndarray:
        """The suffixes' starts in the order that follows from reversed symbols."""
        first, parents, leaf = self._tree
        return _leaves(_children(np.where(first > 0, -first, -np.iinfo(np.int64).max), parents), leaf)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from a and from b have in common before they differ; a and b differ."""
        a, b = self.place[a], self.place[b]
        return range_minima(self.depths, np.minimum(a, b), np.maximum(a, b))


def _grown(symbols: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Ukkonen's construction: for each node where its edge begins, its depth in symbols, its parent, and its suffix (-1: not a leaf)."""
    width = max(symbols) + 1
    child: dict[int, int] = {}  # by parent * width + first symbol
    start, depth, parent, leaf, link = [0], [0], [0], [-1], [0]
    total, node, edge, length, waiting, leaves = len(symbols), 0, 0, 0, 0, 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                above = node
            else:
                span = depth[below] - depth[node]
                if length >= span:
                    node, length, edge = below, length - span, edge + span
                    continue
                at = start[below] + length
                if symbols[at] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                above = child[key] = len(start)  # a new node within the edge
                start.append(start[below])
                depth.append(depth[node] + length)
                parent.append(node)
                leaf.append(-1)
                link.append(0)
                start[below], parent[below] = at, above
                child[above * width + symbols[at]] = below
                child[above * width + symbol] = len(start)
            if unlinked:
                link[unlinked] = above
            unlinked = above if below is not None else 0
            start.append(i)
            depth.append(total - leaves)
            parent.append(above)
            leaf.append(leaves)
            link.append(0)
            leaves += 1
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, depth, parent, leaf


def _children(first: np.ndarray, parents: np.ndarray) -> tuple[list[int], list[int]]:
    """All nodes but the root, by parent and then by their edges' first symbols; and where each parent's begin."""
    below = 1 + np.lexsort((first[1:], parents[1:]))
    return below.tolist(), np.searchsorted(parents[below], np.arange(len(parents) + 1)).tolist()


def _tour(children: tuple[list[int], list[int]], depth: list[int], leaf: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An Euler tour that notes each leaf, and between two leaves the node where their ways part.

    Returns the depths along the tour, each suffix's place in it, and the suffixes in order."""
    nodes, cuts = children
    tour, stack = [], [0]
    while stack:
        node = stack.pop()
        if node < 0 or leaf[node] >= 0:
            tour.append(node)
        else:
            own = nodes[cuts[node]:cuts[node + 1]]
            both = [~node] * (2 * len(own) - 1)
            both[::2] = own[::-1]
            stack += both
    passed = np.array(tour, np.int64)
    suffixes = np.array(leaf, np.int64)[passed[::2]]
    place = np.empty(len(suffixes), np.int64)
    place[suffixes] = 2 * np.arange(len(suffixes))
    return np.array(depth, np.int64)[np.where(passed < 0, ~passed, passed)], place, suffixes


def _leaves(children: tuple[list[int], list[int]], leaf: list[int]) -> np.ndarray:
    """The suffixes in order."""
    nodes, cuts = children
    order, stack = [], [0]
    while stack:
        node = stack.pop()
        if leaf[node] >= 0:
            order.append(leaf[node])
        else:
            stack += nodes[cuts[node]:cuts[node + 1]][::-1]
    return np.array(order, np.int64)
