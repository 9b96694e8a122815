"""TF-IDF over tag terms, in long form.

The book x term matrix is the table ``id, term, weight``; it is never pivoted.

    idf(t)  = ln((1 + N) / (1 + df(t))) + 1          (N counts books without terms)
    w(b, t) = count(b, t) * idf(t) / || count(b, .) * idf(.) ||_2
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.catalog import book_terms


def tag_terms(clean: DataFrame) -> DataFrame:
    """``id, term, count``: occurrences of each word 1- to 3-gram per book."""
    return book_terms(clean).groupBy("id", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def book_count(clean: DataFrame) -> Column:
    """N, the number of cleaned books, as a scalar subquery column."""
    return clean.select(F.count(F.lit(1)).alias("n")).scalar()


def term_document_frequency(terms: DataFrame, n_books: Column) -> DataFrame:
    """``term, df, idf``: the vocabulary with smoothed inverse document frequency."""
    vocab = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return vocab.withColumn("idf", F.log((F.lit(1.0) + n_books) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def tfidf_weights(terms: DataFrame, vocab: DataFrame, keep_df: bool = False) -> DataFrame:
    """``id, term, weight``: count x idf, scaled to unit L2 length per book.

    The per-book norm is a window over one book's own terms, which is bounded
    by the length of that book's tag string.
    """
    raw = terms.join(vocab, "term").withColumn("w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    cols = [F.col("id"), F.col("term"), (F.col("w") / norm).alias("weight")]
    if keep_df:
        cols.append(F.col("df"))
    return raw.select(*cols)
