"""How to fill sequences of a fixed capacity from a histogram of lengths.

The work depends on the capacity alone: documents of one length are
interchangeable, so a plan says how many sequences repeat the same pattern.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np

BINS = 64
MOST_IN_PATTERN = 4


def patterns(total: int, most: int) -> np.ndarray:
    """One column per multiset of up to ``most`` positive integers that sum to ``total``."""

    def parts(left: int, largest: int, n: int):
        if n == 1:
            if 1 <= left <= largest:
                yield (left,)
            return
        for first in range(min(largest, left - n + 1), 0, -1):
            yield from ((first, *rest) for rest in parts(left - first, first, n - 1))

    found = list(itertools.chain.from_iterable(parts(total, total, n) for n in range(1, most + 1)))
    table = np.zeros((total + 1, len(found)))
    for column, pattern in enumerate(found):
        np.add.at(table[:, column], list(pattern), 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by an active set of positive entries."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(4 * len(b)):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if best[active].min() > 0:
                break
            low = active & (best <= 0)
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x += step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                break
        x = best if active.any() else x
    return x


class _Plan:
    """Slots given out so far: documents of one length, by rank, to sequences in a row."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.rank, self.capacity = counts.copy(), np.zeros_like(counts), capacity
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: first sequence, how many

    def put(self, length: int, first: int, n: int, offset: int) -> None:
        self.slots.append((length, int(self.rank[length]), n, first, offset))
        self.rank[length] += n
        self.left[length] -= n

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` of which documents are left, or 0."""
        there = np.flatnonzero(self.left[1 : most + 1])
        return int(there[-1]) + 1 if len(there) else 0

    def repeat(self, limits: list[int], times: int) -> None:
        """Up to ``times`` full sequences with a document of at most each limit and a last one that fits best."""
        while times > 0:
            lengths, room = [], self.capacity
            for limit in [*limits, self.capacity]:
                length = self.longest(min(limit, room))
                if length and lengths.count(length) < self.left[length]:
                    lengths.append(length)
                    room -= length
            if room:
                return  # the rest packs closer without this pattern
            n = int(min(times, *(self.left[x] // lengths.count(x) for x in lengths)))
            offset = 0
            for length in lengths:
                self.put(length, self.sequences, n, offset)
                offset += length
            self.open[room].append((self.sequences, n))
            self.sequences += n
            times -= n

    def best_fit(self) -> None:
        """Puts what is left, longest first, into the fullest sequences that have room."""
        while length := self.longest(self.capacity):
            room = min((f for f, x in self.open.items() if f >= length and x), default=None)
            if room is None:
                room, new = self.capacity, -(-int(self.left[length]) // (self.capacity // length))
                self.open[room].append((self.sequences, new))
                self.sequences += new
            first, n = self.open[room].pop()
            used = min(n, int(self.left[length]))
            self.put(length, first, used, self.capacity - room)
            self.open[room - length].append((first, used))
            if used < n:
                self.open[room].append((first + used, n - used))


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots ``(length, first rank, how many, first sequence, offset)`` that hold every document once.

    ``counts[n]`` documents have length ``n``.  The document of rank ``r`` among
    those of its length goes to sequence ``first sequence + r - first rank``.
    """
    state = _Plan(np.asarray(counts, np.int64), capacity)
    bins = min(BINS, capacity)
    bin_of = -(-np.arange(capacity + 1) * bins // capacity)
    histogram = np.bincount(bin_of, state.left, bins + 1)
    table = patterns(bins, MOST_IN_PATTERN)
    times = np.floor(non_negative_least_squares(table, histogram) + 1e-9).astype(np.int64)
    for column in sorted(np.flatnonzero(times), key=lambda c: -int(np.flatnonzero(table[:, c])[-1])):
        members = [b for b in range(bins, 0, -1) for _ in range(int(table[b, column]))]
        state.repeat([b * capacity // bins for b in members[:-1]], int(times[column]))
    state.best_fit()
    return state.slots
