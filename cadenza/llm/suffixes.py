"""Sorting the suffixes of many short byte strings by hashed comparisons.

Two suffixes are compared by their longest common extension: a binary search
over hashes of blocks whose lengths halve, so a comparison takes a logarithmic
number of look-ups however long the common part is.  A bottom-up mergesort
uses only such comparisons, and merges all pairs of runs of one length at once
with numpy.
"""

from __future__ import annotations

import numpy as np

from cadenza.llm.hashing import PrefixHash


class _Extensions:
    """Longest common extensions between positions of one byte array."""

    def __init__(self, data: np.ndarray, longest: int):
        self.hashes = PrefixHash(data)
        self.steps = [1 << b for b in reversed(range(longest.bit_length()))]

    def __call__(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.int64)
        for step in self.steps:
            fits = np.flatnonzero(out + step <= most)
            a, b = i[fits] + out[fits], j[fits] + out[fits]
            out[fits[self.hashes.raw(a, a + step) == self.hashes.raw(b, b + step)]] += step
        return out


def sort_suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray,
                  group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings data[start : start + length] within their groups.

    ``group`` ascends.  Returns (order, common): the sorted row numbers, and
    for each the length of the prefix it shares with the row before it, or -1
    for the first of a group.
    """
    n = len(start)
    extension = _Extensions(data, int(length.max(initial=1)))

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether string a sorts before string b; ``ties`` decides equal ones."""
        most = np.minimum(length[a], length[b])
        same = extension(start[a], start[b], most)
        ends = same == most
        last = len(data) - 1
        x = data[np.minimum(start[a] + same, last)]
        y = data[np.minimum(start[b] + same, last)]
        return np.where(ends, np.where(length[a] == length[b], ties, length[a] < length[b]), x < y)

    first = np.searchsorted(group, group, "left")
    end = np.searchsorted(group, group, "right")
    order, run = np.arange(n), 1
    place = np.arange(n)
    while n and run < (end - first).max():
        # Row at place p belongs to a run; its partner run is the next or the last one.
        at = (place - first) // run
        left = at % 2 == 0
        low = first + (at + np.where(left, 1, -1)) * run
        low = np.minimum(low, end)
        high = np.minimum(low + run, end)
        base = low.copy()
        mine = first + at * run
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            # A row of the left run precedes equal rows of the right run.
            after = before(order[middle], order[active], ~left[active])
            low[active[after]] = middle[after] + 1
            high[active[~after]] = middle[~after]
            active = active[low[active] < high[active]]
        to = np.minimum(mine, np.where(base < end, base, mine)) + (place - mine) + (low - base)
        merged = np.empty(n, np.int64)
        merged[to] = order
        order, run = merged, 2 * run

    common = np.full(n, -1, np.int64)
    inner = np.flatnonzero(group[1:] == group[:-1]) + 1 if n else np.empty(0, np.int64)
    a, b = order[inner - 1], order[inner]
    most = np.minimum(length[a], length[b])
    # The bytes themselves, so that no hash collision passes as a common part.
    shared, open_ = np.zeros(len(inner), np.int64), np.flatnonzero(most > 0)
    while len(open_):
        at = shared[open_]
        open_ = open_[data[start[a[open_]] + at] == data[start[b[open_]] + at]]
        shared[open_] += 1
        open_ = open_[shared[open_] < most[open_]]
    common[inner] = shared
    return order, common
