"""Text quality: an additive model of simple text statistics, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.additive_model import AdditiveModel, fit
from lectern.llm.words import Words, slices
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

MOST_LABELLED = 50_000
KEEP_FROM = 0.7

# Classes of bytes: lower case and non-ASCII letters, upper case, digits, sentence marks, white space, other signs.
CLASSES = np.full(256, 5)
CLASSES[97:123] = CLASSES[128:] = 0
CLASSES[65:91], CLASSES[48:58] = 1, 2
CLASSES[[ord(c) for c in ".,;:?'\"-()"]] = 3
CLASSES[[9, 10, 11, 12, 13, 32]] = 4
FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "same_as_before",
    "distinct_pairs",
    "lower",
    "upper",
    "digits",
    "marks",
    "spaces",
    "signs",
    "words_with_sign_end",
    "short_words",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares of nothing are 0."""
    words = Words(texts)
    n, owner = np.diff(words.first), words.text_of()
    count = len(n)
    spans = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cut = np.concatenate([[0], np.cumsum(spans)]).astype(np.int64)
    kinds = CLASSES[words.data]

    def distinct(of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, of))
        of, hashes = of[order], hashes[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
        return np.bincount(of[new], minlength=count)

    start, pairs = words.runs(2)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    length = words.end - words.start
    of_words = [
        np.bincount(owner, length, count),
        distinct(owner, words.hashes),
        np.bincount(owner[again], minlength=count),
        distinct(owner[start], pairs),
    ]
    of_bytes = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[cut]) for k in range(6)]
    last = [np.bincount(owner[kinds[words.end - 1] == 5], minlength=count), np.bincount(owner[length <= 3], minlength=count)]
    a, b = np.maximum(n, 1), np.maximum(spans, 1)
    return np.column_stack([np.log1p(n), *(x / a for x in of_words), *(x / b for x in of_bytes), *(x / a for x in last)])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` for every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = pa.array(list(text_features(part["text"])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], rows], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, features array<double>")


def learn(measured: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> AdditiveModel:
    """Fits the model to at most about ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id, quality``; rows with a null in either are left out.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "quality").dropna()
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = measured.join(chosen, "doc_id").select("features", "quality").toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(features, rows["quality"].to_numpy(float))


def score(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score``: how likely each document has label 1."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(features))], ["doc_id", "score"])

    return measured.mapInArrow(read, "doc_id long, score double")


def held_out(doc_id: str) -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns from ``labels`` outside the held-out quarter.  Null and empty texts
    are scored like any other, by statistics that are all 0.  Rows that repeat
    an id are scored each; a null id is never held out.
    """
    measured = materialize(measure(docs))
    model = learn(measured, labels.where(~held_out("doc_id")))
    return score(measured, model).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to have label 0, all columns unchanged.

    Every row is judged by its own text, whatever its id.
    """
    labels = labels.where(~held_out("doc_id"))
    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    model = learn(measure(labelled), labels)

    def accept(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        scores = [model.score(text_features(part["text"])) for part in parts]
        return pa.array(np.concatenate([np.zeros(0), *scores]) >= KEEP_FROM)

    return docs.where(F.arrow_udf(accept, "boolean")("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``."""
    return score_documents(*[spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")])
