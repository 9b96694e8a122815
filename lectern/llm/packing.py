"""Packing: documents as pieces of token ids in as few fixed-length sequences as possible."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.encoding import STEP_BYTES, shared_encoder
from lectern.llm.packing_plan import plan
from lectern.llm.words import slices
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

CAPACITY = 2048


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every whole text with ``end_id`` after them, cut where they exceed ``capacity``.

    Only longer documents are cut, into pieces of ``capacity``; what is left
    over makes a shorter first piece.  Null texts are empty and give one piece
    of one id.  Rows that repeat an id, or have none, are documents of their own.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit
    integers) and, for ``place_pieces``, the writing task ``part`` and the
    piece's ``rank`` among those of its length in that task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, "text", STEP_BYTES):
                ids, at = encoder.documents(rows["text"], end_id)
                n_ids = np.diff(at)
                n_pieces = -(-n_ids // capacity)
                doc = np.repeat(np.arange(len(n_ids)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = n_ids - (n_pieces - 1) * capacity
                length = np.where(piece == 0, first[doc], capacity)
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                # The rank of a piece among those of its length: its place in the sorted order within their run.
                order = np.argsort(length, kind="stable")
                lengths, runs, counts = np.unique(length[order], return_index=True, return_counts=True)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(runs - seen[lengths], counts)
                seen[lengths] += counts
                ends = pa.py_buffer(np.append(0, np.cumsum(length * 4)).astype(np.int32))
                columns = [
                    rows["doc_id"].take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length.astype(np.int32)),
                    pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, ends, pa.py_buffer(ids.astype("<u4"))]),
                    pa.array(np.full(len(doc), part, np.int32)),
                    pa.array(rank),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "part", "rank"])

    schema = "doc_id long, piece int, start long, length int, ids binary, part int, rank long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces; ``part`` and ``rank`` go, other columns stay.

    The driver sees the histogram of lengths, ``capacity`` numbers at most, and
    fits few-document patterns to it (see ``packing_plan``).  The plan's size
    follows the capacity, not the data, so it is broadcast.  A piece finds its
    slot by its rank among all pieces of its length.
    """
    spark = pieces.sparkSession
    by_task = materialize(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = spark.createDataFrame(
        [tuple(map(int, s)) for s in plan(counts, capacity)], "length int, from_rank long, n long, first long, offset long"
    ).withColumn("to_rank", F.col("from_rank") + F.col("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(by_task.select("part", "length", before.alias("before")), ["part", "length"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("before", "part")
    slot = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    return (
        ranked.alias("p")
        .join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & slot)
        .select("p.*", (F.col("first") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset")
        .drop("rank")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` of every piece of every document."""
    return place_pieces(materialize(cut_documents(docs, tokenizer_file, end_id, capacity)), capacity)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of ``documents`` lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = materialize(cut_documents(docs, vocabulary_file(), 0))
    # Checksums before placing, so that ids are not shuffled.
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
