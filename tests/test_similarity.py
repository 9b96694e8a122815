"""Pruned similarity searches against all pairs, on made-up vectors with very common dimensions."""

import random
from collections import defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from lectern.operators import models
from lectern.operators.similarity import best_content_scores, content_pair_scores, rank_neighbors, similar_pairs
from lectern.sources.workdir import materialize


@pytest.fixture(scope="module")
def vectors(spark):
    rng, rows = random.Random(3), []
    for i in range(300):
        own = {f"rare{i // 10}-{rng.randrange(6)}": rng.uniform(1, 4) for _ in range(rng.randrange(1, 5))}
        own |= {f"common{c}": rng.uniform(0.1, 0.6) for c in range(3) if rng.random() < 0.8}
        if i % 50 == 7:
            own = {"common0": 1.0, "common1": 0.5}
        length = sqrt(sum(x * x for x in own.values()))
        rows += [(i, t, x / length) for t, x in own.items()]
    return materialize(spark.createDataFrame(rows, "id long, term string, weight double"))


def lists(scores, books, k):
    ranked = rank_neighbors(scores, books, k, "score", descending=True, pad_value=0.0, item="id", behind_pads=False)
    return sorted((r.book_id, r.rank, r.rec_id, round(r.score, 9)) for r in ranked.collect())


@pytest.mark.parametrize("k", [1, 5, 40])
def test_best_scores_give_the_same_lists(vectors, k):
    books = vectors.select("id").distinct()
    pruned, every = materialize(best_content_scores(vectors, k, crowd=50)), content_pair_scores(vectors)
    assert lists(pruned, books, k) == lists(every, books, k)
    if k == 1:
        assert pruned.count() < every.count() / 5


def test_similar_pairs(vectors):
    own = defaultdict(dict)
    for r in vectors.collect():
        own[r.id][r.term] = r.weight
    dots = {(a, b): sum(x * own[b].get(t, 0) for t, x in own[a].items()) for a in own for b in own if a < b}
    given = vectors.select(F.col("id").alias("item"), F.col("term").alias("dim"), F.col("weight").alias("value"))
    for least in (0.2, 0.7, 0.95):
        found = {(r.a, r.b): r.dot for r in similar_pairs(given, least).collect()}
        assert found == pytest.approx({p: d for p, d in dots.items() if d >= least})
        assert found


def test_rating_lists_cut_pairs_before_the_shuffle(spark, monkeypatch):
    # Made-up ratings, some negative, so that some distances exceed 1.
    rows = [(b, u, float((b * u) % 7 - 2), 3.0) for b in range(30) for u in range(b % 4, 20, 3)]
    matrix, plans = spark.createDataFrame(rows, "book_id long, user_id long, rating double, book_norm double"), []

    def store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(models, "materialize", store)
    models.knn_neighbors(matrix, 3)
    assert any("WindowGroupLimit" in plan for plan in plans)
