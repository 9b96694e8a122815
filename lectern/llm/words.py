"""Words of many texts at once: positions and 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


CODES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
CODES_LOWER = CODES.copy()
CODES_LOWER[65:91] = CODES[97:123]
FACTORS = mix(np.arange(1001, 1065, dtype=U64)) | U64(1)


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    up = down = np.ones(0, U64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(n, BASE, U64), np.full(n, pow(BASE, -1, 1 << 64), U64)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up, cls.down


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``most`` bytes of ``column`` each; a longer text comes alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


class Words:
    """Words of the texts in one string array.

    ``first[i]:first[i+1]`` are the words of text ``i``; ``hashes`` has one
    value per word.  Null texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.data = np.frombuffer(body, np.uint8)[at[0] : at[-1]] if body is not None else np.zeros(0, np.uint8)
        at = at - at[0]
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.start, at)
        up, down = _Powers.upto(n + 1)
        sums = np.zeros(n + 1, U64)
        np.cumsum((CODES_LOWER if lower else CODES)[self.data] * up[:n], out=sums[1:])
        self.hashes = mix((sums[self.end] - sums[self.start]) * down[self.start] + (self.end - self.start).astype(U64))

    def text_of(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``k`` words inside one text."""
        owner, n = self.text_of(), len(self.hashes)
        if n < k:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        start = np.flatnonzero(owner[: n - k + 1] == owner[k - 1 :])
        total = np.zeros(n - k + 1, U64)
        for j in range(k):
            total += self.hashes[j : n - k + 1 + j] * FACTORS[j]
        return start, mix(total[start])
