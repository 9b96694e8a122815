"""Token ids of a corpus as compressed, searchable shard files in document order."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm import wavelet
from lectern.llm.encoding import STEP_BYTES, shared_encoder
from lectern.llm.words import slices
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize, run_dir

SHARD_TOKENS = 4 << 20
NO_ID = -(1 << 63)  # stands for a null document id in a file


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; a plain path is local."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encodes every whole text and writes shards under ``folder``; returns the list of files.

    Documents are range-partitioned and sorted by ``doc_id``, so files follow
    one another in document order.  Each holds the document ids, their lengths
    and a wavelet matrix of ``SHARD_TOKENS`` ids or somewhat more.  File names are new for
    every attempt of a task and only those of the attempt that succeeded are in
    the stored list, so a lost executor costs a retry and nothing else.

    Null texts are empty documents of one end id.  Rows without an id come
    first; equal ids are ordered by text.  Returns ``path, start, n_tokens``
    with ``start`` the number of ids in all files before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer_file), TaskContext.get().partitionId()
        bits = max(encoder.top, end_id).bit_length()
        store, root = open_uri(folder)
        store.create_dir(root, recursive=True)
        files, held = [], []

        def flush() -> None:
            path = f"{folder}/{part:06d}-{len(files):05d}-{uuid.uuid4().hex[:12]}.wvm"
            docs, lengths, ids = map(np.concatenate, zip(*held, strict=True))
            with store.open_output_stream(open_uri(path)[1]) as out:
                out.write(wavelet.to_bytes(docs, lengths, ids, bits))
            files.append({"part": part, "shard": len(files), "path": path, "n_tokens": len(ids)})
            held.clear()

        for batch in batches:
            for rows in slices(batch, "text", STEP_BYTES):
                ids, at = encoder.documents(rows["text"], end_id)
                held.append((pc.fill_null(rows["doc_id"], NO_ID).to_numpy(), np.diff(at), ids))
                if sum(len(x[2]) for x in held) >= SHARD_TOKENS:
                    flush()
        if held:
            flush()
        if files:
            yield pa.RecordBatch.from_pylist(files)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = materialize(
        ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "part long, shard long, path string, n_tokens long")
    )
    # Offsets in two steps, so that no task orders more than the tasks or one task's files.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    own = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    return files.join(parts, "part").select("path", (F.col("before") + own).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the listed files.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the ids
    of all documents before.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, inside = open_uri(path)
                with store.open_input_file(inside) as source:
                    docs, lengths, matrix = wavelet.from_bytes(source.read())
                ids = matrix.decode(np.dtype("<u4" if len(matrix.planes) > 16 else "<u2")).astype("<u4")
                ends = np.cumsum(lengths)
                at = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, mask=docs == NO_ID),
                        pa.array(start + ends - lengths),
                        pa.array(lengths),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(at * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, vocabulary, 2, run_dir(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
