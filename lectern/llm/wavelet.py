"""A wavelet matrix: a sequence of ids as bit planes that answer access, count and lookup questions.

Plane ``l`` holds bit ``l`` (from the top) of every id, in an order where the
planes above have moved ids with a 0 bit before those with a 1 bit, each side
in its former order.  Counting ones up to a position then leads from plane to
plane, so a question touches one place per plane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

MAGIC = b"WVM1"
BLOCK = 4096  # bits between two stored counts of ones


class WaveletMatrix:
    """Bit planes of ``n`` ids with rank and select."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.marks = [
            np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), BLOCK // 8), dtype=np.int64))])
            if n
            else np.zeros(1, np.int64)
            for p in planes
        ]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, rest = [], ids
        for level in reversed(range(bits)):
            ones = (rest >> level & 1).astype(bool)
            planes.append(np.packbits(ones))
            # Arrow filters random bits faster than NumPy does.
            column = pa.array(rest)
            rest = np.concatenate([column.filter(pa.array(side)).to_numpy() for side in (~ones, ones)])
        return cls(len(ids), planes)

    def decode(self, dtype: np.dtype) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        ids = np.zeros(self.n, dtype)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n).astype(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | dtype.type(1 << level)
            ids = above
        return ids

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, plane = end // BLOCK, self.planes[level]
        tail = np.unpackbits(plane[block * BLOCK // 8 : -(-end // 8)], count=end - block * BLOCK) if end % BLOCK else []
        return int(self.marks[level][block]) + int(np.count_nonzero(tail))

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i // 8]) >> (7 - i % 8) & 1

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        found = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._ones(level, i)
            i = self.n - self._ones(level, self.n) + ones if bit else i - ones
            found = found << 1 | bit
        return found

    def _descend(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.n - self._ones(level, self.n)
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in ``start:end``."""
        if token >> len(self.planes):
            return 0
        a, b = self._descend(token, start, self.n if end is None else end)
        return b - a

    def _place(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a plane."""
        marks = self.marks[level]
        before = marks if bit else np.minimum(np.arange(len(marks)) * BLOCK, self.n) - marks
        block = int(np.searchsorted(before, k, side="right")) - 1
        part = self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8]
        bits = np.unpackbits(part, count=min(BLOCK, self.n - block * BLOCK))
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        i = self._descend(token, 0, self.n)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._place(level, bit, i - (self.n - self._ones(level, self.n)) * bit)
        return i


def to_bytes(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """One shard: header, document ids and lengths, then each plane; every part compressed by itself."""
    parts = [doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes()]
    parts += [p.tobytes() for p in WaveletMatrix.build(ids, bits).planes]
    packed = [zlib.compress(p, 1) for p in parts]
    sizes = struct.pack(f"<{len(packed)}q", *map(len, packed))
    return MAGIC + struct.pack("<qqB", len(doc_ids), len(ids), bits) + sizes + b"".join(packed)


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their lengths and the ids of one shard."""
    if data[:4] != MAGIC:
        raise ValueError("not a token shard")
    _, n, bits = struct.unpack_from("<qqB", data, 4)
    sizes = struct.unpack_from(f"<{bits + 2}q", data, 21)
    ends = np.cumsum([21 + 8 * (bits + 2), *sizes]).tolist()
    parts = [zlib.decompress(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    docs, lengths = (np.frombuffer(p, "<i8") for p in parts[:2])
    return docs, lengths, WaveletMatrix(n, [np.frombuffer(p, np.uint8) for p in parts[2:]])
