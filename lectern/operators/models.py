"""The two recommendation models, built from prepared tables.

* Content model: for every cleaned catalog book, its ``k`` most tag-similar
  other books (TF-IDF cosine), zero-score books filling short lists.
* Rating model: the long book x user matrix with per-book norms; its
  neighbour table ranks other books by cosine distance of rating vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.similarity import (
    RANK_DECIMALS,
    best_content_scores,
    content_pair_scores,
    nearest_distances,
    rank_neighbors,
)
from lectern.operators.text import book_count, tag_terms, term_document_frequency, tfidf_weights
from lectern.sources.workdir import materialize

# List lengths kept by the service: 98 content neighbours, 9 rating neighbours.
CONTENT_K = 98
KNN_K = 9


def content_weights(clean: DataFrame) -> DataFrame:
    """TF-IDF weights ``id, term, weight`` of a cleaned catalog."""
    terms = tag_terms(clean)
    vocab = term_document_frequency(terms, book_count(clean))
    return tfidf_weights(terms, vocab)


def content_neighbors(clean: DataFrame, k: int = CONTENT_K, queries: DataFrame | None = None) -> DataFrame:
    """``book_id, rank, rec_id, score``: each book's ``k`` best other books.

    Scores are never negative, so no present pair ranks behind the zero pad
    and the pad pool is just the ``k + 1`` smallest ids.  The books and their
    weights feed several branches (vocabulary, book count, pad pool), so each
    is written once to the checkpoint folder rather than recomputed per branch.
    """
    books = materialize(clean.select("id", "tags"))
    weights = materialize(content_weights(books))
    scores = best_content_scores(weights, k) if queries is None else content_pair_scores(weights, queries=queries)
    owners = None if queries is None else queries.select(F.col("id").alias("book_id"))
    return rank_neighbors(
        scores, books, k, "score", descending=True, pad_value=0.0, item="id", queries=owners, behind_pads=False
    )


def rankable_distances(pairs: DataFrame, k: int) -> DataFrame:
    """Stores what ranking needs of ``book_id, rec_id, distance``: each book's ``k`` nearest and all beyond distance 1."""
    rounded = F.round("distance", RANK_DECIMALS)
    order = Window.partitionBy("book_id").orderBy(rounded, "rec_id")
    pairs = pairs.select("book_id", "rec_id", "distance")
    # Two branches over one grouped shuffle: the plain rank filter lets Spark cut each book's pairs before they travel.
    near = pairs.where(rounded <= 1).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return materialize(near.drop("place").unionByName(pairs.where(rounded > 1)))


def knn_neighbors(
    matrix: DataFrame, k: int = KNN_K, queries: DataFrame | None = None, materialized: bool = False
) -> DataFrame:
    """``book_id, rank, rec_id, distance``: each book's ``k`` nearest other books.

    Of the pair distances, only each book's ``k`` nearest and the few beyond
    distance 1 are stored: the first feed the ranking, the others are left out of
    its padding.  The matrix feeds the pairs and the list of books.  Pass
    ``materialized=True`` when ``matrix`` is already stored.
    """
    if not materialized:
        matrix = materialize(matrix)
    pairs = rankable_distances(nearest_distances(matrix, k, queries), k)
    books = matrix.select("book_id").distinct()
    return rank_neighbors(pairs, books, k, "distance", descending=False, pad_value=1.0, queries=queries)
