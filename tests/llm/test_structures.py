"""Wavelet matrix, packing plan, loser tree and word hashes, against plain lists."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lectern.llm import encoding
from lectern.llm.packing_plan import plan
from lectern.llm.warc import merge_runs
from lectern.llm.wavelet import from_bytes, to_bytes
from lectern.llm.words import Words


@pytest.mark.parametrize("n", [0, 1, 9, 4096, 9000])
def test_wavelet_matrix(n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, 300, n).astype("<u2")
    docs, lengths, matrix = from_bytes(to_bytes(np.arange(2), np.array([n, 0]), ids, 9))
    assert docs.tolist() == [0, 1] and lengths.tolist() == [n, 0]
    assert (matrix.decode(np.dtype("<u2")) == ids).all()
    assert matrix.count(301) == 0
    for i in rng.integers(0, n, 20) if n else []:
        token = int(ids[i])
        assert matrix.access(int(i)) == token
        assert matrix.count(token, 0, int(i)) == np.count_nonzero(ids[:i] == token)
        assert matrix.select(token, matrix.count(token, 0, int(i))) == i


@pytest.mark.parametrize("lengths", [[], [5], [2048] * 3, range(1, 2049), [700] * 10 + [1300] * 9 + [40] * 50])
def test_plan_holds_every_document_once(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=2049)
    seen, ends = set(), {}
    for length, rank, n, first, offset in plan(counts, 2048):
        for k in range(n):
            assert (length, rank + k) not in seen
            seen.add((length, rank + k))
            ends.setdefault(first + k, []).append((offset, offset + length))
    assert seen == {(n, r) for n in range(2049) for r in range(counts[n])}
    for slots in ends.values():
        slots.sort()
        assert [a for a, _ in slots] == [0, *(b for _, b in slots[:-1])] and slots[-1][1] <= 2048
    assert len(ends) <= 1.02 * -(-sum(lengths) // 2048) + 1


def test_loser_tree_merges_runs():
    rng = random.Random(3)
    for k in range(40):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(6))) for _ in range(k % 9)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_words_and_hashes():
    texts = ["a b", None, "", " Aa\x0bbb\n", "a\x1cb é", "b a"]
    words, hashes = Words(pa.array(texts)), {}
    for i, text in enumerate(texts):
        own = slice(words.first[i], words.first[i + 1])
        found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start[own], words.end[own], strict=True)]
        assert found == re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for word, value in zip(found, words.hashes[own].tolist(), strict=True):
            assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(hashes)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    # Little room, so that the encoder forgets between steps.
    monkeypatch.setattr(encoding, "STEP_BYTES", 1000)
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    library, encoder, rng = Tokenizer.from_file(path), encoding.Encoder(path), random.Random(7)
    parts = [*"ab Zé\n\t .,!'日\u2003\xa0\u0301×ßΣ1²\x1c\x85<|>🙂", "  ", " don't", "<|endoftext|>", " Straße", "$$$"]
    texts = [None, "", "x" * 5000, *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000))]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, at = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == want
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, want))
    assert encoder.encode(pa.array([], pa.string()))[1].tolist() == [0]
