"""Block products against brute force, on made-up vectors dealt over several small blocks."""

import random
from collections import defaultdict

import pytest

from lectern.operators import blocks
from lectern.operators.ratings import rating_matrix
from lectern.operators.similarity import all_content_scores, content_pair_scores, rating_pair_distances
from lectern.sources.workdir import materialize


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(5)
    rows = [(i, d, rng.choice([-1.0, 1.0, 2.0, 3.0]) / 8) for i in range(60) for d in range(40) if rng.random() < 0.15]
    return materialize(spark.createDataFrame(rows, "item long, dim long, value double"))


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ITEMS", 25)


def dots(vectors):
    own = defaultdict(dict)
    for r in vectors.collect():
        own[r.item][r.dim] = r.value
    return {
        (a, b): (sum(x * own[b][d] for d, x in own[a].items() if d in own[b]), len(own[a].keys() & own[b].keys()))
        for a in own for b in own if a != b and own[a].keys() & own[b].keys()
    }


def test_all_pairs_come_once_in_both_orders(vectors, small_blocks):
    rows = blocks.all_pairs(vectors).collect()
    assert {(r.a, r.b): (r.dot, r.common) for r in rows} == dots(vectors)
    assert len(rows) == len(dots(vectors))


def test_best_pairs_hold_the_best_of_each_item(vectors, small_blocks):
    found, k = defaultdict(dict), 4
    for r in blocks.best_pairs(vectors, k).collect():
        found[r.a][r.b] = r.dot
    wanted = defaultdict(list)
    for (a, b), (dot, _) in dots(vectors).items():
        wanted[a].append((-round(dot, 6), b))
    for a, pairs in wanted.items():
        best = sorted(p for p in pairs if p[0] < 0)[:k]
        assert sorted((-round(dot, 6), b) for b, dot in found[a].items() if dot > 0)[:k] == best
        if len(best) < k:
            assert {b for b, dot in found[a].items() if dot < 0} == {b for key, b in pairs if key > 0}


def test_no_more_than_the_best_leave_a_task(vectors, small_blocks):
    positive = blocks.best_pairs(vectors, 4).where("dot > 0").groupBy("a").count()
    assert positive.agg({"count": "max"}).first()[0] == 4


def test_pair_distances_shuffle_no_pairs(spark):
    marks = spark.createDataFrame([(b, u, 5.0, "read") for b in range(20) for u in range(9)], "book_id long, user_id long, rating double, status string")
    plan = rating_pair_distances(materialize(rating_matrix(marks)))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_content_scores_of_crowded_terms_shuffle_no_pairs(spark, small_blocks):
    rows = [(i, f"t{d}", (1 + (i * d) % 5) / 8) for i in range(60) for d in range(12) if (i + d) % 3]
    weights = materialize(spark.createDataFrame(rows, "id long, term string, weight double"))
    found = all_content_scores(weights, crowd=10)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, content_pair_scores(weights).collect()))
