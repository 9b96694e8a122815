"""Rating jobs: cleaned marks, the rating model and its neighbour tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.operators import catalog as cat
from lectern.operators import messages as msg
from lectern.operators import ratings as rt
from lectern.operators.approx import approx_knn_neighbors as approx_knn
from lectern.operators.blocks import best_pairs
from lectern.operators.models import CONTENT_K, KNN_K, content_neighbors, content_weights, knn_neighbors
from lectern.operators.requests import attach_titles
from lectern.operators.similarity import RANK_DECIMALS, numbered_weights, rating_pair_distances as pair_distances, unit_ratings
from lectern.operators.text import tag_terms
from lectern.sources import store
from lectern.sources.tables import read_catalog, read_marks, read_messages
from lectern.sources.workdir import materialize

# So many pairs of a term and a reader are deduplicated in one task.
READERS_PER_TASK = 2_000_000


def rated_marks_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks without rating 0 and exact repeats, status dropped."""
    return rt.distinct_ratings(read_marks(spark, data_dir))


def rating_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-user pairs that hold more than one surviving rating value."""
    return rt.rating_conflicts(read_marks(spark, data_dir))


def build_knn_model(marks: DataFrame, source: str, store_dir: str) -> DataFrame:
    """Compute the rating matrix with norms, store it as a committed version, return it."""
    spark = marks.sparkSession
    vdir, _ = store.new_version(spark, store_dir, "knn_model")
    rt.rating_matrix(marks, on_conflict="max").write.parquet(f"{vdir}/matrix")
    store.commit(spark, vdir, {"source_version": source})
    return spark.read.parquet(f"{vdir}/matrix")


def knn_model_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the rating model: long book x user matrix with per-book norms."""
    marks = read_marks(spark, data_dir)
    return build_knn_model(marks, store.source_version(marks), store_dir or store.default_store(spark, data_dir))


def knn_model_load_or_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Serve the stored rating model if it was built from the current ratings."""
    root = store_dir or store.default_store(spark, data_dir)
    marks = read_marks(spark, data_dir)
    source = store.source_version(marks)
    if not force:
        for v in reversed(store.versions(spark, root, "knn_model")):
            if v.meta.get("source_version") == source:
                return spark.read.parquet(f"{v.path}/matrix")
    return build_knn_model(marks, source, root)


def rating_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance of every ordered pair of books with a common user."""
    return pair_distances(materialize(rt.rating_matrix(read_marks(spark, data_dir))))


def knn_all_books(spark: SparkSession, data_dir: str, k: int = KNN_K) -> DataFrame:
    """The nine nearest other books of every book in the rating matrix."""
    return knn_neighbors(rt.rating_matrix(read_marks(spark, data_dir)), k)


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: marks, distinct users, real ratings and their mean, catalog membership."""
    marks = read_marks(spark, data_dir).where(F.col("book_id").isNotNull())
    real = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.col("rating") != 0)
    per_book = marks.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_marks"),
        F.countDistinct("user_id").alias("n_users"),
        F.count(F.when(real, 1)).alias("n_rated"),
        F.avg(F.when(real, F.col("rating"))).alias("avg_rating"),
    )
    known = read_catalog(spark, data_dir).where(F.col("id").isNotNull()).select(F.col("id").alias("book_id")).distinct()
    flagged = known.withColumn("in_catalog", F.lit(True))
    return per_book.join(flagged, "book_id", "left").select(
        "book_id", "n_marks", "n_users", "n_rated", "avg_rating", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct books marked and rated, and the mean of distinct ratings.

    Status never matters here, so one distinct on (user, book, real rating)
    replaces deduplicating whole rows; the mean runs over distinct (book, rating)
    pairs.  The marks are dealt by user once, and every step works on those parts.
    """
    marks = read_marks(spark, data_dir)
    parts = rt.task_count(marks)
    marks = marks.where(F.col("user_id").isNotNull())
    real = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.col("rating") != 0)
    rows = marks.select("user_id", "book_id", F.when(real, F.col("rating")).alias("real_rating"))
    books = rows.repartition(parts, "user_id").distinct().groupBy("user_id", "book_id").agg(
        F.count("real_rating").alias("n"), F.sum("real_rating").alias("total")
    )
    known = F.col("book_id").isNotNull()
    return books.groupBy("user_id").agg(
        F.count("book_id").alias("n_books"),
        F.count(F.when(known & (F.col("n") > 0), 1)).alias("n_rated"),
        F.try_divide(F.sum(F.when(known, F.col("total"))), F.sum(F.when(known, F.col("n")))).alias("avg_rating"),
    )


def rating_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value, zero, null and NaN occurs, per stored status."""
    marks = read_marks(spark, data_dir)
    r = F.col("rating")
    rating_class = (
        F.when(r.isNull(), "null")
        .when(F.isnan(r), "nan")
        .when(r == 0, "zero")
        .when(r < 0, "negative")
        .when(r != F.floor(r), "fraction")
        .otherwise("whole")
    )
    classed = marks.select("status", rating_class.alias("rating_class"), "rating")
    shown = F.when(F.col("rating_class").isin("negative", "fraction", "whole"), F.col("rating"))
    return classed.select("status", "rating_class", shown.alias("rating")).groupBy(
        "status", "rating_class", "rating"
    ).agg(F.count(F.lit(1)).alias("rows"))


def marks_without_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated book ids the catalog does not know, with mark and user counts."""
    marks = read_marks(spark, data_dir).where(F.col("book_id").isNotNull())
    known = read_catalog(spark, data_dir).where(F.col("id").isNotNull()).select(F.col("id").alias("book_id"))
    return (
        marks.join(known, "book_id", "left_anti")
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("n_marks"), F.countDistinct("user_id").alias("n_users"))
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per book, a HyperLogLog++ estimate of its distinct raters.

    A sketch takes 13 KB, so each is made in one task, which has few books.  The users
    of very popular books are dealt over several sketches, whose estimates add up.
    """
    marks = read_marks(spark, data_dir).where(F.col("book_id").isNotNull()).select("book_id", "user_id")
    sizes = marks.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    popular = sizes.where(F.col("n") > rt.MARKS_PER_TASK).select("book_id", F.lit(True).alias("popular"))
    copy = F.when(F.col("popular"), F.pmod(F.xxhash64("user_id"), F.lit(rt.NORM_COPIES))).otherwise(0)
    dealt = marks.join(F.broadcast(popular), "book_id", "left").select("book_id", "user_id", copy.alias("copy"))
    sketches = dealt.repartition(rt.task_count(marks), "book_id", "copy").groupBy("book_id", "copy").agg(
        F.approx_count_distinct("user_id", rsd).alias("n")
    )
    return sketches.groupBy("book_id").agg(F.sum("n").cast("double").alias("users_est"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per book, exact count and approximate median and 90th percentile of real ratings."""
    marks = read_marks(spark, data_dir)
    real = F.col("book_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating") & (F.col("rating") != 0)
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        marks.where(real)
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("book_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_knn_neighbors(spark: SparkSession, data_dir: str, k: int = KNN_K) -> DataFrame:
    """Approximately the nine nearest books per rated book, with exact distances."""
    return approx_knn(materialize(rt.rating_matrix(read_marks(spark, data_dir))), k)


def rating_matrix_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating matrix in which a user's latest rating of a book replaces earlier ones.

    The ratings are the stored marks followed by the rating messages in arrival
    order; a message is later than every stored mark.  Cells take the rating
    at the latest position (a real rating beats a null), then norms as usual.
    """
    stored = read_marks(spark, data_dir).select(
        "book_id", "user_id", "rating", "status", F.lit(0).cast("bigint").alias("pos")
    )
    arrival = F.coalesce(F.unix_micros("received_at"), F.lit(2**62))
    fresh = msg.rating_rows(msg.decode_messages(read_messages(spark, data_dir))).select(
        "book_id", "user_id", "rating", "status", (arrival + F.lit(1)).alias("pos")
    )
    return rt.rating_matrix(stored.unionByName(fresh), on_conflict="last", order_by="pos")


def tag_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag term: books, rated books, readers, ratings and their mean.

    Counts and means come from one row per book.  Only readers need single
    ratings, and only for terms of two or more rated books: a single book has as
    many readers as ratings.
    """
    terms = materialize(tag_terms(cat.clean_catalog(read_catalog(spark, data_dir))).select("id", "term"))
    rated = rt.rating_matrix(read_marks(spark, data_dir)).where(F.col("rating") != 0)
    rated = materialize(rated.select(F.col("book_id").alias("id"), "user_id", "rating"))
    per_book = rated.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    per_term = materialize(
        terms.join(per_book, "id", "left").groupBy("term").agg(
            F.count(F.lit(1)).alias("books"),
            F.count("n").alias("rated_books"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )
    several = per_term.where(F.col("rated_books") > 1)
    parts = 1 + (several.agg(F.sum("ratings")).first()[0] or 0) // READERS_PER_TASK
    shared = terms.join(several.select("term"), "term", "left_semi")
    pairs = shared.join(rated.select("id", "user_id"), "id").select("term", "user_id").repartition(parts, "term", "user_id")
    readers = pairs.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("readers"))
    return per_term.join(readers, "term", "left").select(
        "term", "books", "rated_books", F.coalesce("readers", "ratings").alias("readers"), "ratings", "avg_rating"
    )


def user_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per user, the ``n`` unmarked books that lie nearest to the books the user rated."""
    marks = read_marks(spark, data_dir)
    matrix = materialize(rt.rating_matrix(marks))
    lists = knn_neighbors(matrix, KNN_K, materialized=True).select("book_id", "rec_id", "distance")
    rec = F.struct("rec_id", (1 - F.col("distance")).alias("likeness"))
    whole = materialize(lists.groupBy("book_id").agg(F.collect_list(rec).alias("recs")))
    liked = matrix.where(F.col("rating") > 0).join(whole, "book_id").select("user_id", "rating", "recs")
    own = F.array(F.struct(F.col("book_id").alias("rec_id"), F.lit(None).cast("double").alias("likeness")))
    marked = marks.where(F.col("user_id").isNotNull()).select("user_id", F.lit(None).cast("double").alias("rating"), own.alias("recs"))
    # Whole lists travel to the users; rows of one book stand together and have the same list, so they compress well.
    dealt = liked.unionByName(marked).repartition(rt.task_count(marks), "user_id")
    unmarked = dealt.select("user_id", "rating", F.inline("recs")).groupBy("user_id", "rec_id").agg(
        F.sum(F.col("rating") * F.col("likeness")).alias("score"),
        F.count("rating").cast("int").alias("because_of"),
        F.max(F.col("rating").isNull()).alias("marked"),
    ).where(~F.col("marked"))
    key = F.round("score", RANK_DECIMALS)
    order = Window.partitionBy("user_id").orderBy(key.desc(), "rec_id")
    ranked = unmarked.where(key > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "rec_id", "score", "because_of")


def combined_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per catalog book, the ``n`` best other books by the mean of tag similarity and rating similarity.

    A book without ratings is listed by its tags alone, at half their score.
    """
    clean = materialize(cat.clean_catalog(read_catalog(spark, data_dir)).select("id", "title", "tags"))
    known = clean.select(F.col("id").alias("book_id"))
    matrix = materialize(rt.rating_matrix(read_marks(spark, data_dir)).join(known, "book_id", "left_semi"))
    by_tags = numbered_weights(materialize(content_weights(clean))).withColumn("layer", F.lit(0))
    vectors = materialize(by_tags.unionByName(unit_ratings(matrix).withColumn("layer", F.lit(1))))
    pairs = best_pairs(vectors, n, names=("content_score", "rating_score")).withColumnsRenamed({"a": "book_id", "b": "rec_id"})
    scored = pairs.withColumn("score", (F.col("content_score") + F.col("rating_score")) / 2)
    key = F.round("score", RANK_DECIMALS)
    order = Window.partitionBy("book_id").orderBy(key.desc(), "rec_id")
    ranked = scored.where(key > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return attach_titles(ranked, clean).select(
        "book_id", F.col("rank").cast("int").alias("rank"), "rec_id", "title", "score", "content_score", "rating_score"
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early each model lists the books that users went on to rate, by best rank."""
    marks = read_marks(spark, data_dir)
    matrix = materialize(rt.rating_matrix(marks))
    liked = matrix.where(F.col("rating") > 0).select("user_id", F.col("book_id").alias("liked"))
    later = msg.rating_rows(msg.decode_messages(read_messages(spark, data_dir))).where(F.col("rating") > 0)
    pairs = materialize(
        later.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .select("user_id", "book_id")
        .distinct()
        .join(liked, "user_id", "left_semi")
        .join(marks, ["user_id", "book_id"], "left_anti")
    )
    content = content_neighbors(cat.clean_catalog(read_catalog(spark, data_dir)), CONTENT_K)
    knn = knn_neighbors(matrix, KNN_K, materialized=True)
    lists = [
        df.select(F.lit(model).alias("model"), F.col("book_id").alias("liked"), F.col("rec_id").alias("book_id"), "rank")
        for model, df in (("content", content), ("knn", knn))
    ]
    best = (
        pairs.join(lists[0].unionByName(lists[1]), "book_id")
        .join(liked, ["user_id", "liked"], "left_semi")
        .groupBy("model", "user_id", "book_id")
        .agg(F.min("rank").alias("rank"))
    )
    so_far = Window.partitionBy("model").orderBy("rank")
    total = pairs.select(F.count(F.lit(1))).scalar()
    hits = best.groupBy("model", "rank").agg(F.count(F.lit(1)).alias("hits")).withColumn("pairs", total)
    return hits.withColumn("hit_rate", F.sum("hits").over(so_far) / F.col("pairs"))


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each model's lists is real signal rather than padding.

    One row per model (``content``, ``knn``): books with a list, books whose
    list holds at least one padding entry (score 0 / distance 1), books whose
    list is nothing but padding, and the mean number of real entries per list.
    Lists that are only padding are books the model cannot really serve.
    """
    content = content_neighbors(cat.clean_catalog(read_catalog(spark, data_dir)), CONTENT_K).select(
        F.lit("content").alias("model"), "book_id", (F.round("score", 6) > 0).alias("real")
    )
    knn = knn_neighbors(rt.rating_matrix(read_marks(spark, data_dir)), KNN_K).select(
        F.lit("knn").alias("model"), "book_id", (F.round("distance", 6) != 1.0).alias("real")
    )
    per_book = content.unionByName(knn).groupBy("model", "book_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("real"), 1)).alias("n_real")
    )
    return per_book.groupBy("model").agg(
        F.count(F.lit(1)).alias("books"),
        F.count(F.when(F.col("n_real") < F.col("n"), 1)).alias("padded_books"),
        F.count(F.when(F.col("n_real") == 0, 1)).alias("padding_only_books"),
        F.avg("n_real").alias("mean_real_entries"),
    )
