"""Similarity joins and exact per-book top-k.

Both models compare sparse vectors held in long form (``item, dim, value``).
A sparse dot product is a self equi-join on the dimension followed by a
grouped sum on the item pair; pairs that share no dimension are never
produced, so the work is proportional to sum(df(dim)^2), never to N^2.

The ranking still contains the pairs that share nothing (score 0,
distance 1).  ``rank_neighbors`` adds them back exactly as padding drawn from
the smallest ids, see its docstring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.blocks import RANK_DECIMALS, all_pairs, best_pairs
from lectern.sources.workdir import materialize

# A dimension (user or term) with more entries than the hot threshold is split
# across several join tasks.  The threshold is HOT_DIMENSION, raised to
# entries / MAX_HOT_DIMENSIONS on very large inputs, so at most
# MAX_HOT_DIMENSIONS dimensions are ever hot: that bounds the broadcast list.
HOT_DIMENSION = 5000
MAX_HOT_DIMENSIONS = 100_000

# With a term of more books, the pairs of a catalog are too many to be joined.
CROWDED_TERM = 1000


def _salted_sides(vectors: DataFrame, dim: str, hot: int) -> tuple[DataFrame, DataFrame]:
    """Both join sides with a ``salt`` column that splits hot dimensions.

    With threshold t = max(``hot``, entries / MAX_HOT_DIMENSIONS), a dimension
    with n > t entries gets s = ceil(n / t) salts: each left row takes one salt
    by a hash of its row, each right row is repeated under every salt, so the
    n x n pairs of that dimension are produced by s tasks instead of one.
    Other dimensions keep salt 0 and are not repeated.  At most
    MAX_HOT_DIMENSIONS dimensions exceed t, which bounds the broadcast.
    """
    entries = vectors.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(hot), F.ceil(entries / F.lit(MAX_HOT_DIMENSIONS)))
    counts = vectors.groupBy(dim).agg(F.count(F.lit(1)).alias("_n"))
    hot_dims = counts.where(F.col("_n") > threshold).select(
        dim, F.ceil(F.col("_n") / threshold).cast("int").alias("_s")
    )
    tagged = vectors.join(F.broadcast(hot_dims), dim, "left").withColumn("_s", F.coalesce("_s", F.lit(1)))
    left = tagged.withColumn("_salt", F.pmod(F.xxhash64(*vectors.columns), F.col("_s")).cast("int"))
    right = tagged.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
    return left.drop("_s"), right.drop("_s")


def sparse_pair_dots(
    vectors: DataFrame,
    item: str,
    dim: str,
    value: str,
    carry: str | None = None,
    queries: DataFrame | None = None,
    hot: int = HOT_DIMENSION,
) -> DataFrame:
    """``a, b, dot, common[, carry_a, carry_b]`` for every ordered pair sharing a dim.

    ``queries`` (one column named like ``item``) restricts the left side with a
    semi-join before the self-join, so answering a few books never scores all.
    ``carry`` is a per-item constant (such as a norm) brought along so that no
    join back to a per-item table is needed.

    Without ``queries`` the dot product is symmetric, so only pairs with
    ``a < b`` are joined and summed, and each result is emitted in both
    orders: half the join output and half the aggregation work.

    Dimensions with more than ``hot`` entries are split across tasks by
    salting (see ``_salted_sides``); the partial sums of a pair from different
    salts meet in the grouped sum.

    Both sides are hash-partitioned on (dim, salt) into the session's shuffle
    partition count.  The join emits far more rows than it reads, so adaptive
    coalescing of its small inputs would starve it of tasks; an explicit
    partition count is kept as set.
    """
    cols = [item, dim, value] + ([carry] if carry else [])
    left_side, right_side = _salted_sides(vectors.select(*cols), dim, hot)
    left_cols = [F.col(item).alias("a"), F.col(dim).alias("d"), F.col(value).alias("va"), "_salt"]
    right_cols = [F.col(item).alias("b"), F.col(dim).alias("d"), F.col(value).alias("vb"), "_salt"]
    if carry:
        left_cols.append(F.col(carry).alias("ca"))
        right_cols.append(F.col(carry).alias("cb"))
    if queries is not None:
        left_side = left_side.join(queries.select(item).distinct(), item, "left_semi")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left_side.select(*left_cols).repartition(parts, "d", "_salt")
    right = right_side.select(*right_cols).repartition(parts, "d", "_salt")
    aggs = [F.sum(F.col("va") * F.col("vb")).alias("dot"), F.count(F.lit(1)).alias("common")]
    if carry:
        aggs += [F.first("ca").alias("carry_a"), F.first("cb").alias("carry_b")]
    joined = left.join(right, ["d", "_salt"])
    if queries is not None:
        return joined.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(*aggs)
    half = joined.where(F.col("a") < F.col("b")).groupBy("a", "b").agg(*aggs)
    fields = ["dot", "common"]
    forward = [F.col("a").alias("a"), F.col("b").alias("b"), *[F.col(f).alias(f) for f in fields]]
    backward = [F.col("b").alias("a"), F.col("a").alias("b"), *[F.col(f).alias(f) for f in fields]]
    if carry:
        forward += [F.col("carry_a").alias("carry_a"), F.col("carry_b").alias("carry_b")]
        backward += [F.col("carry_b").alias("carry_a"), F.col("carry_a").alias("carry_b")]
    both = F.explode(F.array(F.struct(*forward), F.struct(*backward))).alias("p")
    return half.select(both).select("p.*")


def content_pair_scores(weights: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """``book_id, rec_id, score``: cosine similarity of books sharing a term.

    Weights are unit length, so the cosine is the plain dot product.  Terms
    held by a single book cannot pair and are dropped before the join; this is
    exact, and removes most of the vocabulary.
    """
    df = weights.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    shared = weights.join(df.where(F.col("df") > 1), "term", "left_semi")
    pairs = sparse_pair_dots(shared, "id", "term", "weight", queries=queries)
    return pairs.select(F.col("a").alias("book_id"), F.col("b").alias("rec_id"), F.col("dot").alias("score"))


def dots_of_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``a, b, dot`` over ``vectors`` (``item, dim, value``) for the given pairs that share a dimension."""
    left = vectors.select(F.col("item").alias("a"), "dim", F.col("value").alias("va"))
    right = vectors.select(F.col("item").alias("b"), "dim", F.col("value").alias("vb"))
    shared = pairs.select("a", "b").join(left, "a").join(right, ["b", "dim"])
    return shared.groupBy("a", "b").agg(F.sum(F.col("va") * F.col("vb")).alias("dot"))


def promising_pair_dots(vectors: DataFrame, crowd: Column, k: int, trust: float = 1.0) -> DataFrame:
    """``a, b, dot, complete``: dot products of the pairs that can be among the ``k`` best of ``a``.

    ``vectors`` is ``item, dim, value`` with non-negative values of unit length
    per item.  Dimensions with more than ``crowd`` items are crowded, and only the
    others are joined.  That gives each pair a partial dot product; what the
    crowded ones could add is at most the product of both vectors' lengths in
    them.  A pair is promising if its partial product plus the share ``trust`` of
    that bound reaches the item's ``k``-th best partial product.  Promising pairs
    are then scored over all dimensions.

    ``complete`` says that no pair which shares crowded dimensions only can reach
    that product either: with ``trust=1`` such an item has all of its ``k`` best
    pairs here.  Items with fewer than ``k`` partial products are left out.
    """
    sizes = vectors.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    sized = materialize(vectors.join(sizes.withColumn("crowded", F.col("n") > crowd), "dim").drop("n"))
    crowded = sized.where("crowded")
    reach = crowded.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("reach"))
    light = sized.where(~F.col("crowded")).join(reach, "item", "left").fillna(0.0, ["reach"])
    pairs = sparse_pair_dots(light, "item", "dim", "value", carry="reach")
    best_first = Window.partitionBy("a").orderBy(F.desc("dot")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Values that round to the same rank as the k-th one count as reaching it.
    wanted = F.nth_value("dot", k).over(best_first) - 2 * 10**-RANK_DECIMALS
    possible = F.col("dot") + F.lit(trust) * F.col("carry_a") * F.col("carry_b")
    found = pairs.withColumn("wanted", wanted).where(possible >= F.col("wanted"))
    found = materialize(found.select("a", "b", "dot", (F.col("carry_a") < F.col("wanted")).alias("complete")))
    rest = dots_of_pairs(found, crowded).withColumnRenamed("dot", "rest")
    return found.join(rest, ["a", "b"], "left").select(
        "a", "b", (F.col("dot") + F.coalesce("rest", F.lit(0.0))).alias("dot"), "complete"
    )


def numbered_weights(weights: DataFrame) -> DataFrame:
    """``item, dim, value``: ``weights`` (``id, term, weight``) of shared terms, with a number for each term."""
    shared = weights.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    terms = materialize(shared.select("term", F.monotonically_increasing_id().alias("dim")))
    return materialize(weights.join(terms, "term").select(F.col("id").alias("item"), "dim", F.col("weight").alias("value")))


def _most_books(weights: DataFrame) -> int:
    """The number of books that hold the most common term."""
    return weights.groupBy("term").count().agg(F.max("count")).first()[0] or 0


def all_content_scores(weights: DataFrame, crowd: int = CROWDED_TERM) -> DataFrame:
    """What ``content_pair_scores`` returns for all books; ``weights`` should be stored.

    If a term has more than ``crowd`` books, the pairs are computed block by block and
    none are shuffled.
    """
    if _most_books(weights) <= crowd:
        return content_pair_scores(weights)
    pairs = all_pairs(numbered_weights(weights))
    return pairs.select(F.col("a").alias("book_id"), F.col("b").alias("rec_id"), F.col("dot").alias("score"))


def best_content_scores(weights: DataFrame, k: int, crowd: int = CROWDED_TERM) -> DataFrame:
    """As ``content_pair_scores``, without most pairs that can't be among the ``k`` best of ``book_id``.

    If no term has more than ``crowd`` books, all pairs are cheap and come back.
    Otherwise they are computed block by block, and only each book's best leave a
    task.  ``weights`` is read several times and should be stored.
    """
    if _most_books(weights) <= crowd:
        return content_pair_scores(weights)
    # Ranking reads the pairs twice; stored, they are computed once.
    pairs = materialize(best_pairs(numbered_weights(weights), k))
    return pairs.select(F.col("a").alias("book_id"), F.col("b").alias("rec_id"), F.col("dot").alias("score"))


def similar_pairs(vectors: DataFrame, least: float) -> DataFrame:
    """``a, b, dot`` with ``a < b`` for all pairs whose dot product is at least ``least`` (above 0).

    ``vectors`` is ``item, dim, value``, of unit length per item, and stored.
    Dimensions are ordered from rare to common.  Leaving out an item's last ones
    while their length stays under ``least`` loses no pair: what two vectors share
    there alone can't reach it.  Only the dimensions before are joined.
    """
    sizes = vectors.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
    common_first = Window.partitionBy("item").orderBy(F.desc("n"), "dim").rowsBetween(Window.unboundedPreceding, 0)
    length = F.sqrt(F.sum(F.col("value") * F.col("value")).over(common_first))
    kept = vectors.join(sizes, "dim").withColumn("length", length).where(F.col("length") >= least - 1e-9)
    candidates = sparse_pair_dots(kept.where("n > 1").select("item", "dim", "value"), "item", "dim", "value")
    return dots_of_pairs(candidates.where("a < b"), vectors).where(F.col("dot") >= least)


def cosine_distance(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """1 - cos, clipped to [0, 2]; 1 when either vector is zero."""
    raw = F.lit(1.0) - dot / (norm_a * norm_b)
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(2.0))
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(1.0)).otherwise(clipped)


def unit_ratings(matrix: DataFrame) -> DataFrame:
    """``item, dim, value``: the books of a rating matrix as vectors of length 1 (or 0)."""
    value = F.when(F.col("book_norm") > 0, F.col("rating") / F.col("book_norm")).otherwise(0.0)
    return matrix.select(F.col("book_id").alias("item"), F.col("user_id").alias("dim"), value.alias("value"))


def rating_pair_distances(matrix: DataFrame) -> DataFrame:
    """``book_id, rec_id, distance, common_users`` for books with a common user.

    ``matrix`` is ``book_id, user_id, rating, book_norm`` (the rating model);
    norms are over all of a book's entries, not just the shared users.
    """
    one = F.lit(1.0)
    return all_pairs(unit_ratings(matrix)).select(
        F.col("a").alias("book_id"),
        F.col("b").alias("rec_id"),
        cosine_distance(F.col("dot"), one, one).alias("distance"),
        F.col("common").alias("common_users"),
    )


def nearest_distances(
    matrix: DataFrame, k: int, queries: DataFrame | None = None, partners: DataFrame | None = None
) -> DataFrame:
    """Stores ``book_id, rec_id, distance``: the pairs that ranking the ``k`` nearest books of each book needs.

    ``queries`` restricts the books with a list, ``partners`` those listed (both ``book_id``).
    """
    only = [df if df is None else df.select(F.col("book_id").alias("item")) for df in (queries, partners)]
    pairs = materialize(best_pairs(unit_ratings(matrix), k, distances=True, queries=only[0], partners=only[1]))
    distance = cosine_distance(F.col("dot"), F.lit(1.0), F.lit(1.0))
    return pairs.select(F.col("a").alias("book_id"), F.col("b").alias("rec_id"), distance.alias("distance"))


def _numbered(items: DataFrame, item: str) -> DataFrame:
    """``rec_id, position``: all ids with their places from 1 in ascending order.

    Ids are numbered range by range; only the sizes of the ranges, one row per
    shuffle partition, are summed up in one task.
    """
    ranges = items.select(F.col(item).alias("rec_id")).repartitionByRange("rec_id")
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("rec_id"))
    return ranges.withColumn("place", place).join(F.broadcast(before), "range").select(
        "rec_id", (F.col("before") + F.col("place")).alias("position")
    )


def _smallest_free_ids(owners: DataFrame, taken: DataFrame, items: DataFrame, item: str, n: int) -> DataFrame:
    """``book_id, rec_id``: per owner the ``n`` smallest ids of ``items`` that ``taken`` doesn't list for it.

    The places of an owner's taken ids leave gaps in the order of all ids, and
    the first gaps with ``n`` places in total are the answer.  The first ``n``
    places are wanted by nearly every owner, so those ids are broadcast.
    """
    numbered = materialize(_numbered(items, item))
    used = taken.join(owners, "book_id", "left_semi").join(numbered, "rec_id").select("book_id", "position")
    end = owners.select("book_id", F.lit(1 << 62).alias("position"))
    order = Window.partitionBy("book_id").orderBy("position")
    gaps = used.unionByName(end).select(
        "book_id",
        (F.lag("position", 1, 0).over(order) + 1).alias("first"),
        (F.col("position") - 1).alias("last"),
        (F.row_number().over(order) - 1).alias("used"),
    )
    # Before a gap lie first - 1 places, of which ``used`` are taken.
    last = F.least("last", F.lit(n) + F.col("used"))
    wanted = gaps.where(F.col("first") <= last).select("book_id", F.explode(F.sequence("first", last)).alias("position"))
    early, late = F.col("position") <= n, F.col("position") > n
    found = wanted.where(early).join(F.broadcast(numbered.where(early)), "position")
    return found.unionByName(wanted.where(late).join(numbered.where(late), "position")).select("book_id", "rec_id")


def rank_neighbors(
    pairs: DataFrame,
    items: DataFrame,
    k: int,
    value: str,
    descending: bool,
    pad_value: float,
    item: str = "book_id",
    queries: DataFrame | None = None,
    behind_pads: bool = True,
) -> DataFrame:
    """Exact top-``k`` other items per item, counting pairs absent from ``pairs``.

    ``pairs`` holds ``book_id, rec_id, <value>`` for the pairs that share a
    dimension; every other pair has ``pad_value``.  Items rank by the value
    rounded to ``RANK_DECIMALS`` (descending or ascending), ties by ``rec_id``.

    Absent pairs all carry the same value, so among them only the smallest ids
    can ever be chosen.  Leaving out an item's present pairs that rank strictly
    behind the pad value, the ``k + 1`` smallest ids always hold enough absent
    pairs to fill its list (items whose k best present pairs already beat the
    pad value need no padding at all).  A present pair replaces its pad.  The
    result equals ranking the full item x item table, with at most ``k + 1``
    pads per item.

    Pass ``behind_pads=False`` if no present pair can rank behind the pad value
    (similarity scores are never negative); the pads are then the same few ids
    for every item.  Otherwise ``pairs`` is read twice and should be stored.
    """
    sign = -1.0 if descending else 1.0
    pad_key = sign * round(pad_value, RANK_DECIMALS)

    ids = items.select(F.col(item).alias("book_id"))
    owners = ids if queries is None else ids.join(queries.select("book_id").distinct(), "book_id", "left_semi")
    keyed = pairs.select("book_id", "rec_id", F.col(value).alias("v")).withColumn("key", F.lit(sign) * F.round("v", RANK_DECIMALS))
    if queries is not None:
        keyed = keyed.join(queries.select("book_id").distinct(), "book_id", "left_semi")

    order = Window.partitionBy("book_id").orderBy("key", "rec_id")
    best = keyed.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r")

    full = best.where(F.col("key") < F.lit(pad_key)).groupBy("book_id").agg(F.count(F.lit(1)).alias("a"))
    full = full.where(F.col("a") >= k).select("book_id")
    needy = owners.join(full, "book_id", "left_anti")

    if behind_pads:
        behind = keyed.where(F.col("key") > F.lit(pad_key)).select("book_id", "rec_id")
        pads = _smallest_free_ids(needy, behind, ids, "book_id", k + 1)
    else:
        smallest = ids.orderBy("book_id").limit(k + 1).agg(F.collect_list("book_id")).scalar()
        pads = needy.select("book_id", F.explode(smallest).alias("rec_id"))
    pads = pads.where(F.col("rec_id") != F.col("book_id")).select(
        "book_id", "rec_id", F.lit(float(pad_value)).alias("v"), F.lit(pad_key).alias("key"), F.lit(1).alias("is_pad")
    )
    candidates = best.withColumn("is_pad", F.lit(0)).unionByName(pads)
    merged = candidates.groupBy("book_id", "rec_id").agg(
        F.min_by(F.struct("key", "v"), F.col("is_pad")).alias("kv")
    )
    final = Window.partitionBy("book_id").orderBy(F.col("kv.key"), F.col("rec_id"))
    return (
        merged.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("book_id", F.col("rank").cast("int").alias("rank"), "rec_id", F.col("kv.v").alias(value))
    )
