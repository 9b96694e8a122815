"""Importance resampling: draws the documents that look most like a target collection.

Words fall into buckets.  A bucket's gain says how much more frequent it is in
the target than in the corpus, and a document's weight is the mean gain of its
words.  Weights are computed from bit planes: plane ``k`` of a document holds, for
every bucket, binary digit ``k`` of how often the document uses it, and the gains
have such planes too, one set for each sign.  The bits that two planes share,
times their power of two, add up to the exact sum.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.encoding import byte_strings, string_bytes
from lectern.llm.words import slices
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

BUCKETS = 10_000
SCALE = 1000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
STEP_BYTES = 4 << 20
STEP_ROWS = 256

# Letters and digits of ASCII, with A-Z as a-z, and all other characters beyond ASCII; 0 ends a word.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = 0
for first, last in (b"09", b"az"):
    LETTERS[first : last + 1] = np.arange(first, last + 1)
LETTERS[65:91] = LETTERS[97:123]


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word of the texts: which text it is in, and its bucket."""
    data, at = string_bytes(texts)
    data = LETTERS[data]
    inside = np.concatenate([[False], data > 0, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    # Each string runs from its word to the next one; zeros after the word are cut off.
    ends = np.append(start[1:], len(data)) if len(start) else start
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = byte_strings(data[start[0] : ends[-1]], np.append(start, ends[-1]) - start[0]).dictionary_encode()
    table = np.array([zlib.crc32(w.rstrip(b"\0")) % buckets for w in found.dictionary.to_pylist()], np.int64)
    return np.searchsorted(at, start, "right") - 1, table[found.indices.to_numpy()]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Binary digits of non-negative whole numbers, lowest first: rows of ``n`` give planes of rows of 64-bit words."""
    rows, n = values.shape
    width = -(-n // 64) * 64
    row, column = np.nonzero(values)
    place, value = row * width + column, values[row, column]
    planes = np.zeros((int(value.max(initial=0)).bit_length(), rows, width // 8), np.uint8)
    for k, plane in enumerate(planes):
        bits = np.zeros(rows * width, np.uint8)
        bits[place[value >> k & 1 > 0]] = 1
        plane[:] = np.packbits(bits).reshape(rows, -1)
    return planes.view(np.uint64)


def dot(counts: np.ndarray, gains: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each row of the planes of ``counts``, the sum of count times gain; ``gains`` has planes of either sign."""
    total = np.zeros(counts.shape[1], np.int64)
    for k, plane in enumerate(counts):
        # Few documents repeat a word so often that the high planes have a bit.
        rows = np.flatnonzero(plane.any(axis=1))
        own = plane[rows]
        for sign, planes in zip((1, -1), gains, strict=True):
            for j, gain in enumerate(planes):
                total[rows] += sign * (np.bitwise_count(own & gain).sum(axis=1, dtype=np.int64) << (k + j))
    return total


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of a table's ``text`` fall into each bucket; tasks send one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in slices(batch, "text", STEP_BYTES):
                total += np.bincount(word_buckets(rows["text"], buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``scale`` times the log ratio of smoothed frequencies in target and corpus, rounded down."""
    n, every, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(scale * math.log((t + 1) * (every + n) / ((s + 1) * (wanted + n))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: the number of words and their mean gain, rounded down; without words 0."""
    planes = bit_planes(np.maximum(gains, 0)[None]), bit_planes(np.maximum(-gains, 0)[None])
    buckets = len(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", STEP_BYTES):
                owner, bucket = word_buckets(rows["text"], buckets)
                n = np.bincount(owner, minlength=rows.num_rows)
                cuts = np.append(0, np.cumsum(n))
                total = np.zeros(rows.num_rows, np.int64)
                for a in range(0, rows.num_rows, STEP_ROWS):
                    b = min(a + STEP_ROWS, rows.num_rows)
                    own = slice(cuts[a], cuts[b])
                    counts = np.bincount((owner[own] - a) * buckets + bucket[own], minlength=(b - a) * buckets)
                    if own.start < own.stop:
                        total[a:b] = dot(bit_planes(counts.reshape(b - a, buckets)), planes)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_features", "weight"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")


def row_numbers(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank``, 1 for the first row in the given order.

    The rows are sorted over many tasks.  Each counts its own, and the counts of
    the tasks before it are added, so no task sees all rows.
    """
    place = F.monotonically_increasing_id()
    placed = materialize(rows.orderBy(*order).withColumn("_place", place))
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.withColumn("_part", part).join(before, "_part").withColumn("rank", F.col("_before") + inside + 1)
    return numbered.drop("_part", "_before", "_place")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``score`` is the weight plus Gumbel noise that follows from the seed and the
    id alone.  Taking the highest scores thus draws documents without
    replacement, each with odds that grow with its weight.  ``percent`` of the
    documents with at least ``least_words`` words are drawn and get a ``rank``,
    ties by the smaller id; the others have none.

    Null and empty texts have no words and weight 0.  Rows without an id get no
    score and are not drawn.  Rows that repeat an id are drawn one by one.  With
    an empty target all words count by how rare they are in the corpus.
    """
    gains = bucket_gains(bucket_totals(docs), bucket_totals(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(uniform)))
    scored = materialize(weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise))
    able = F.coalesce((F.col("n_features") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False))
    draw = scored.where(able).count() * percent // 100
    ranked = row_numbers(scored.where(able), F.desc("score"), "doc_id", "n_features")
    drawn = F.when(F.col("rank") <= draw, F.col("rank")).cast("long")
    return ranked.withColumn("rank", drawn).unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ``documents`` to draw so that they look like the texts of ``benchmark``."""
    docs, target = [spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")]
    return resample(docs, target)
