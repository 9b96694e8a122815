"""Token counts: how many ids a vocabulary gives for each whole text, without keeping the ids."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.encoding import byte_strings, safe_cuts, shared_encoder, string_bytes
from lectern.llm.words import slices
from lectern.sources.tables import table_path

LIMIT = 1024
BATCH_BYTES = 8 << 20
PART_BYTES = 1 << 20


def split_long(texts: pa.Array, most: int = PART_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Texts in parts of about ``most`` bytes, and the text that each part belongs to.

    A text is cut only where no token reaches over.  One that has no such place
    for longer than ``most`` bytes keeps a longer part.
    """
    data, at = string_bytes(texts)
    if len(at) < 2 or np.diff(at).max() <= most:
        return texts, np.arange(len(texts))
    safe = np.flatnonzero(safe_cuts(data))
    # The first safe place after each multiple of the length.
    wanted = np.arange(most, len(data), most)
    after = np.searchsorted(safe, wanted)
    cuts = np.unique(np.concatenate([at, safe[after[after < len(safe)]]]))
    # Empty texts have no part.
    return byte_strings(data, cuts).cast(pa.large_string()), np.searchsorted(at, cuts[:-1], "right") - 1


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    Texts are encoded in batches of about equal size in bytes, whatever number of
    texts that takes, and long ones in parts.  Null and empty texts have no bytes
    and no tokens.  Every row is counted by itself, so repeated or missing ids are
    kept as they are; an empty table gives an empty result.  Other columns are
    ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            for rows in slices(batch, "text", BATCH_BYTES):
                parts, owner = split_long(rows["text"])
                counts = np.bincount(owner, encoder.count(parts), rows.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["n_bytes"], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each of ``documents`` in bytes and tokens, and whether it exceeds one context."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), vocabulary)
