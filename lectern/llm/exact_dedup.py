"""Exact duplicates: documents whose texts are equal apart from the case of A-Z."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.groups import attach_group_values
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: str) -> Column:
    """SHA-256 of the text with A-Z in lower case; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower()), 256)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the largest ``doc_id`` stays.  Only ids and digests travel;
    digests that very many documents share are resolved map-side (see
    ``attach_group_values``).

    Rows without an id rank below all others and stay only if no row of their
    group has one.  Rows that repeat the winning id all count as the document
    that stays.  An empty table gives an empty result; other columns are ignored.
    """
    digests = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"))
    )
    groups = {"keep_id": F.max("doc_id"), "group_size": F.count(F.lit(1))}
    return attach_group_values(digests, "digest", groups).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``mark_copies`` doesn't keep, all columns unchanged.

    Rows are told apart by id and text, so one that goes takes no other text with
    it that has the same id or none either.
    """
    marks = mark_copies(docs, doc_id, text).where(~F.col("kept"))
    dropped = marks.select(F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_digest"))
    same = docs[doc_id].eqNullSafe(dropped["_dropped"]) & (text_digest(text) == dropped["_digest"])
    return docs.join(dropped, same, "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents`` and the one that stays of each."""
    return mark_copies(spark.read.parquet(table_path(data_dir, "documents")))
