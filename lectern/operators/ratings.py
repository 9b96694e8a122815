"""Rating preparation: unrated marks, exact repeats and the book x user matrix.

The matrix stays in long form, ``book_id, user_id, rating``: an absent cell is
0.  It is never pivoted, so its size follows the number of marks, not
books x users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.parse import nan_to_null

CONFLICT_POLICIES = ("max", "last", "error")
NORM_COPIES = 16
# So many marks are deduplicated or summed up in one task.
MARKS_PER_TASK = 500_000


def task_count(marks: DataFrame) -> int:
    """The number of tasks to deal ``marks`` over, so that the memory of one doesn't grow with the table.

    It follows the rows of the Parquet files behind ``marks``, which their footers give.
    """
    files = marks.inputFiles()
    rows = marks.sparkSession.read.parquet(*files) if files else marks
    return 1 + rows.count() // MARKS_PER_TASK


def filter_rated(marks: DataFrame) -> DataFrame:
    """Read NaN ratings as null and drop rating 0; null and negative ratings stay."""
    typed = marks.withColumn("rating", nan_to_null(F.col("rating")))
    return typed.where(~F.col("rating").eqNullSafe(F.lit(0.0)))


def matrix_books(marks: DataFrame) -> DataFrame:
    """``book_id`` of every book present in the rating matrix, without building it.

    A book is present when it keeps at least one rated mark with both keys.
    """
    rated = filter_rated(marks).where(F.col("book_id").isNotNull() & F.col("user_id").isNotNull())
    return rated.select("book_id").distinct()


def distinct_ratings(marks: DataFrame) -> DataFrame:
    """Rated marks without ``status``, one row per distinct triple (nulls equal)."""
    return filter_rated(marks).select("book_id", "user_id", "rating").distinct()


def rating_conflicts(marks: DataFrame) -> DataFrame:
    """Book-user pairs holding two or more different surviving ratings.

    Null counts as a value of its own.  Runs on the distinct triples, so the
    pair aggregation sees each value once.  Both steps work on marks dealt by pair.
    """
    rows = filter_rated(marks).where(F.col("book_id").isNotNull() & F.col("user_id").isNotNull())
    dealt = rows.select("book_id", "user_id", "rating").repartition(task_count(marks), "book_id", "user_id")
    per_pair = dealt.distinct().groupBy("book_id", "user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_values"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.max(F.col("rating").isNull()).alias("has_null"),
    )
    return per_pair.where(F.col("n_values") > 1)


def resolve_cells(
    ratings: DataFrame, on_conflict: str = "max", order_by: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One rating per (book_id, user_id) of rated triples, which must be distinct for ``error``.

    ``max`` keeps the largest non-null rating; ``last`` keeps the rating at the
    greatest ``order_by`` position, preferring a real rating to a null (and
    the larger rating among equal positions); a cell
    whose ratings are all null becomes 0.0 either way.  ``error`` raises when
    any cell holds two values, as the strict pivot does.  ``keep`` names columns
    that are the same throughout a cell.
    """
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(f"on_conflict must be one of {CONFLICT_POLICIES}")
    keyed = ratings.where(F.col("book_id").isNotNull() & F.col("user_id").isNotNull())
    if on_conflict == "last":
        if order_by is None:
            raise ValueError("on_conflict='last' needs an order_by column")
        # Ties in position fall back to the larger rating, as under ``max``.
        rank = F.struct(
            F.col("rating").isNotNull().alias("real"), F.col(order_by).alias("pos"), F.col("rating").alias("value")
        )
        value = F.max_by("rating", rank)
    else:
        value = F.max("rating")
    # Of distinct triples, the row count of a cell is its number of distinct
    # values, null included.
    cells = keyed.groupBy("book_id", "user_id", *keep).agg(
        F.coalesce(value, F.lit(0.0)).alias("rating"),
        F.count(F.lit(1)).alias("n_values"),
    )
    if on_conflict == "error":
        bad = cells.where(F.col("n_values") > 1).limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"conflicting ratings for book {row['book_id']} and user {row['user_id']}")
    return cells.select("book_id", "user_id", "rating", *keep)


def rating_matrix(
    marks: DataFrame, on_conflict: str = "max", order_by: str | None = None
) -> DataFrame:
    """``book_id, user_id, rating, book_norm``: the rating model.

    Rated marks without status are deduplicated, null keys dropped and each
    cell resolved by ``on_conflict``.  ``book_norm`` is the L2 norm of the
    book's whole rating vector: a partial aggregate per book, joined back on
    ``book_id``.

    The marks are shuffled once.  Each book's are spread over NORM_COPIES keys, and its
    norm is repeated for each, so that no task gets a very popular book alone.  The
    cells of a part are in order of books, which takes less room where they are
    stored or shuffled again.
    """
    # Never null, so the join needs no filter for it and both branches can read the same shuffled marks.
    copy = F.coalesce(F.pmod(F.xxhash64("user_id"), F.lit(NORM_COPIES)), F.lit(0))
    rated = filter_rated(marks).where(F.col("book_id").isNotNull() & F.col("user_id").isNotNull())
    rated = rated.select("book_id", "user_id", "rating", copy.alias("copy"), *([order_by] if order_by else []))
    dealt = rated.repartition(task_count(marks), "book_id", "copy")
    cells = resolve_cells(dealt.distinct() if on_conflict == "error" else dealt, on_conflict, order_by, keep=("copy",))
    norms = cells.groupBy("book_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("book_norm"))
    copies = norms.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(NORM_COPIES - 1)).cast("array<bigint>")))
    matrix = cells.join(copies, ["book_id", "copy"]).select("book_id", "user_id", "rating", "book_norm")
    return matrix.sortWithinPartitions("book_id", "user_id")


def pivot_users(matrix: DataFrame, users: list[int]) -> DataFrame:
    """Wide book x user view for a given, short list of users (absent cells 0.0).

    The model itself stays long; this is for inspecting a handful of users.
    The user list is explicit, so Spark never has to discover pivot values.
    """
    wide = matrix.where(F.col("user_id").isin(users)).groupBy("book_id").pivot("user_id", users).agg(F.first("rating"))
    return wide.fillna(0.0)
