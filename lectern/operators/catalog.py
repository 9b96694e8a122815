"""Catalog preparation: tag normalisation, incomplete rows, repeated ids.

A catalog is a DataFrame ``id, title, tags`` plus an order column (``line_no``
for the stored file) that says which line came later.  Spark tables carry no
order, so every rule that depends on "first" or "last" takes it explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import normalize_tags, ngrams, tokens


def normalize_catalog_tags(catalog: DataFrame) -> DataFrame:
    """Replace ``tags`` by its normalised form."""
    return catalog.withColumn("tags", normalize_tags(F.col("tags")))


def drop_incomplete(catalog: DataFrame) -> DataFrame:
    """Drop rows with a null id, title or tags; an empty tag string survives."""
    return catalog.dropna(subset=["id", "title", "tags"])


def resolve_catalog(catalog: DataFrame, order_by: str = "line_no") -> DataFrame:
    """One row per id: the title of its first line and the tags of its last.

    ``min_by``/``max_by`` are partial aggregates, so a very frequent id is
    combined map-side before the shuffle.
    """
    return catalog.groupBy("id").agg(
        F.min_by("title", F.col(order_by)).alias("title"),
        F.max_by("tags", F.col(order_by)).alias("tags"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    )


def clean_catalog(catalog: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Normalise tags, drop incomplete rows, resolve repeated ids.

    Returns ``id, title, tags, n_rows``: one row per book, the input of both
    the text model and every title lookup.
    """
    return resolve_catalog(drop_incomplete(normalize_catalog_tags(catalog)), order_by)


def first_n_lines(catalog: DataFrame, n: int, order_by: str = "line_no") -> DataFrame:
    """The first ``n`` cleaned lines in file order; ``n <= 0`` keeps all.

    Repeated ids are not resolved.  A positive ``n`` plans as a distributed
    top-n (``TakeOrderedAndProject``), never a global sort.
    """
    cleaned = drop_incomplete(normalize_catalog_tags(catalog)).select(order_by, "id", "title", "tags")
    if n <= 0:
        return cleaned
    return cleaned.orderBy(order_by).limit(n)


def id_conflicts(catalog: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Ids whose raw rows disagree in title or tags, with what the resolve rule picks.

    Distinct counts treat null as a value of its own.  Two aggregations over
    the raw table, both partial, joined on id.
    """
    rows = catalog.where(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("title") + F.max(F.col("title").isNull().cast("int"))).alias("n_titles"),
        (F.countDistinct("tags") + F.max(F.col("tags").isNull().cast("int"))).alias("n_tag_strings"),
        F.min_by("title", F.col(order_by)).alias("first_title"),
        F.max_by("tags", F.col(order_by)).alias("last_tags"),
    )
    pairs = rows.select("id", "title", "tags").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_pairs"))
    return (
        per_id.join(pairs.where(F.col("n_pairs") > 1), "id", "left_semi")
        .select(
            "id",
            "n_rows",
            F.col("n_titles").cast("bigint").alias("n_titles"),
            F.col("n_tag_strings").cast("bigint").alias("n_tag_strings"),
            "first_title",
            "last_tags",
        )
    )


def duplicate_books_by_tags(clean: DataFrame) -> DataFrame:
    """Books whose cleaned tags give the same token sequence, grouped.

    The group key is the token string, so grouping is one partial aggregation
    and one join back; no group is ever collected into a list.
    """
    books = clean.select("id", F.array_join(tokens(F.col("tags")), " ").alias("tokens")).where(
        F.col("tokens") != ""
    )
    groups = (
        books.groupBy("tokens")
        .agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return books.join(groups, "tokens").select("id", "group_id", "group_size", "tokens")


def book_terms(clean: DataFrame) -> DataFrame:
    """Exploded ``id, term`` occurrences of a cleaned catalog (helper for counts).

    The words leave through a one-row ``inline`` generator: without it, Spark
    would tokenise the whole tag string again for every n-gram.
    """
    words = clean.select("id", F.inline(F.array(F.struct(tokens(F.col("tags")).alias("words")))))
    return words.select("id", F.explode(ngrams(F.col("words"))).alias("term"))
