"""Importance resampling against the same sums in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from lectern.llm import importance

SCHEMA = "doc_id long, text string, rank string, weight int, _n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(w.encode()) % 10_000 for w in words]


def expected(docs: dict[int, str | None], target: list[str | None], percent: int) -> list[tuple]:
    s, t = [Counter(b for x in texts for b in buckets(x)) for texts in (docs.values(), target)]
    every, wanted, found = s.total() + 10_000, t.total() + 10_000, {}
    for i, text in docs.items():
        own = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * wanted))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-found[i][2], i))
    ranks = {i: r for r, i in enumerate(able[: percent * len(able) // 100], 1)}
    return [(i, *found[i], ranks.get(i)) for i in sorted(found)]


def test_draws(spark):
    rng = np.random.default_rng(1)
    words = np.array([*"abcdefghij", "É", "日本", "x1", "A-b", "don't", "\x1f", "UPPER", "ß¾"])
    docs = {i: " ".join(rng.choice(words[: 4 + i % 15], rng.integers(0, 90))) for i in range(300)}
    docs |= {300: None, 301: "", 302: "a " * 70_000, 303: " \n"}
    target = ["a b c É 日本", None, "UPPER upper " * 9]
    held = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in docs.items()], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(held, wanted, percent=30).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, found.collect())) == expected(docs, target, 30)


def test_odd_tables(spark):
    words = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(None, words, "x", 1, 2), (1, words, "x", 1, 2), (1, words, "x", 1, 2)], SCHEMA)
    none = spark.createDataFrame([], "text string")
    found = importance.resample(docs, none, percent=100).collect()
    assert sorted((r.doc_id or 0, r.score is None, r.rank or 0) for r in found) == [(0, True, 0), (1, False, 1), (1, False, 2)]
    assert importance.resample(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_sums_of_bit_planes():
    rng = np.random.default_rng(2)
    for n in (1, 64, 1000):
        counts = rng.integers(0, 9, (5, n)) * rng.integers(0, 2, (5, n)) * rng.integers(1, 5000)
        gains = rng.integers(-5000, 5000, n)
        planes = [importance.bit_planes(np.maximum(g, 0)[None]) for g in (gains, -gains)]
        assert (importance.dot(importance.bit_planes(counts), planes) == counts @ gains).all()
