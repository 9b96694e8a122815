"""Token ids of whole texts with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.llm.words import SPACE

STEP_BYTES = 8 << 20
REMEMBERED_BYTES = 40 << 20
JOINED = 2000
PROBE = "It's 12 small\n  probes!!,\tDéjà, vu. \n"


def _among(characters: bytes) -> bytes:
    """A table for ``_found``: 1 for each of the characters."""
    return bytes(c in characters for c in range(256))


PRINTED = _among(bytes(range(0x21, 0x7F)))
LETTER = _among(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LATIN_LETTER = _among(bytes({*range(0x80, 0xC0)} - {0x97, 0xB7}))  # second bytes of À to ÿ, without × and ÷
MARK = _among(b".,;:!?*#$%&")
BLANK = SPACE.tobytes()


def _found(table: bytes, data: np.ndarray) -> np.ndarray:
    """For each byte, whether ``table`` has it; ``translate`` is much faster than indexing an array by bytes."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each starts and the last ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[at[0] : at[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def byte_strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """Adjoining parts of ``data`` as one Arrow array, without a copy."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a text may be cut before it: no token reaches over these places.

    Byte-pair vocabularies split a text where white space follows something else
    and where punctuation follows a letter, before they join characters.  Where
    this file can't tell letters or white space from other characters cheaply,
    which is so for those of three and more bytes, it doesn't cut.
    """
    last = np.concatenate([np.zeros(2, np.uint8), data])
    before, ahead = last[1:-1], last[:-2]
    solid = _found(PRINTED, before) | (before >= 0x80) & (ahead >= 0xC3) & (ahead < 0xE0)
    letter = _found(LETTER, before) | _found(LATIN_LETTER, before) & (ahead == 0xC3)
    return _found(BLANK, data) & solid | _found(MARK, data) & letter


class Encoder:
    """Encodes texts piece by piece and remembers the pieces.

    Texts are cut where no token reaches over (see ``safe_cuts``).  Equal pieces
    are encoded once, and those not met before go to the tokenizer in long
    joined strings, so a repeated word costs a lookup in Arrow's hash table.
    When what is remembered exceeds ``REMEMBERED_BYTES``, only the pieces of the
    present step stay.  Special tokens are found in texts as the tokenizer does
    by default.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.top = max(self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if self.top < 1 << 16 else "<u4")
        self._forget()
        if self.encode(pa.array([PROBE]))[0].tolist() != self._tokenizer.encode(PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{tokenizer_file} joins characters across words")

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._at, self._known = np.zeros(1, np.int64), np.zeros(0, self.dtype)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encodes new pieces; returns their places among the known ones."""
        data, at = string_bytes(pieces)
        # Words with a space before them can follow one another in one string.
        joins = (data[at[:-1]] == 0x20) & _found(LETTER, data[at[1:] - 1])
        alone, joined = np.flatnonzero(~joins), np.flatnonzero(joins)
        texts = [pieces.take(pa.array(x)).cast(pa.large_string()).to_pylist() for x in (alone, joined)]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts[0], add_special_tokens=False)]
        counts = [np.fromiter(map(len, found), np.int64, len(found))]
        ids = [self._known, np.fromiter(itertools.chain.from_iterable(found), self.dtype)]
        for a in range(0, len(joined), JOINED):
            part = texts[1][a : a + JOINED]
            encoded = self._tokenizer.encode("".join(part), add_special_tokens=False)
            starts = np.cumsum([0, *map(len, part)])
            places = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
            counts.append(np.diff(np.searchsorted(places, starts)))
            ids.append(np.array(encoded.ids, self.dtype))
        order, known = np.concatenate([alone, joined]), len(self._pieces)
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(pa.array(order))])
        self._at = np.concatenate([self._at, self._at[-1] + np.cumsum(np.concatenate(counts))])
        self._known = np.concatenate(ids)
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(known, known + len(order))
        return places

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Places of distinct, non-empty pieces among the known ones."""
        if self._pieces.nbytes + self._at.nbytes + self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        found = pc.index_in(pieces, value_set=self._pieces)
        new, places = found.is_null(), pc.fill_null(found, 0).to_numpy().astype(np.int64)
        if found.null_count:
            places[new.to_numpy(zero_copy_only=False)] = self._learn(pieces.filter(new))
        return places

    def _steps(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For parts of about ``STEP_BYTES``: the text of each piece and the piece's place among the known ones."""
        data, at = string_bytes(texts)
        cut = np.append(safe_cuts(data), True)
        cut[at] = True
        cuts = np.flatnonzero(cut)
        edges = [0, *(np.flatnonzero(np.diff(cuts // STEP_BYTES)) + 1), len(cuts) - 1]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a < b:
                own = cuts[a : b + 1]
                found = byte_strings(data[own[0] : own[-1]], own - own[0]).dictionary_encode()
                # Every text starts at a cut, so its pieces lie between two of them.
                owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(own[:-1], at)))
                yield owner, self._look_up(found.dictionary)[found.indices.to_numpy()]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; null texts have none."""
        total = np.zeros(len(texts), np.int64)
        for owner, places in self._steps(texts):
            total += np.bincount(owner, np.diff(self._at)[places], len(texts)).astype(np.int64)
        return total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids start and the last ones end."""
        total, ids = np.zeros(len(texts) + 1, np.int64), [np.zeros(0, self.dtype)]
        for owner, places in self._steps(texts):
            counts = np.diff(self._at)[places]
            shift = np.cumsum(counts) - counts
            ids.append(self._known[np.repeat(self._at[places] - shift, counts) + np.arange(counts.sum())])
            total[1:] += np.bincount(owner, counts, len(texts)).astype(np.int64)
        return np.concatenate(ids), np.cumsum(total)

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after the ids of each text."""
        ids, at = self.encode(texts)
        return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


@cache
def shared_encoder(tokenizer_file: str) -> Encoder:
    """One encoder per process: the tasks that a worker runs in turn share what it remembers."""
    return Encoder(tokenizer_file)
