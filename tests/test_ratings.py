"""Rating matrix, distances and exact kNN lists, against hand results and brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.operators import ratings as rt
from lectern.operators.models import knn_neighbors
from lectern.operators.similarity import rank_neighbors, rating_pair_distances

# Made-up ratings for the test: repeats, zero, negative, null and NaN values.
MARKS = [
    (1, 10, 5.0, "read"),
    (1, 10, 5.0, "planned"),
    (1, 11, 3.0, "read"),
    (2, 10, 10.0, "read"),
    (2, 11, 6.0, "read"),
    (3, 11, 4.0, "read"),
    (3, 12, 3.0, "read"),
    (4, 13, 7.0, "read"),
    (5, 10, 0.0, "planned"),
    (6, 10, -2.0, "read"),
    (7, 12, None, "planned"),
    (None, 12, 4.0, "read"),
    (8, 14, float("nan"), "read"),
]
SCHEMA = "book_id bigint, user_id bigint, rating double, status string"


def test_matrix_rules(spark):
    m = {(r.book_id, r.user_id): (r.rating, r.book_norm) for r in rt.rating_matrix(spark.createDataFrame(MARKS, SCHEMA)).collect()}
    assert (5, 10) not in m
    assert m[(7, 12)] == (0.0, 0.0)
    assert m[(8, 14)] == (0.0, 0.0)
    assert m[(1, 10)][1] == pytest.approx(np.sqrt(34))
    assert not any(k[0] is None for k in m)


def test_norms_and_cells_read_the_same_marks(spark):
    plan = rt.rating_matrix(spark.createDataFrame(MARKS, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("xxhash64" in line for line in filters)


def test_tasks_follow_the_number_of_marks(spark, monkeypatch):
    monkeypatch.setattr(rt, "MARKS_PER_TASK", 100)
    marks = [(i % 7, i % 300, float(i % 5 + 1), "read") for i in range(2050)]
    marks = spark.createDataFrame(marks, SCHEMA)
    matrix = rt.rating_matrix(marks)
    assert matrix.rdd.getNumPartitions() == rt.rating_conflicts(marks).rdd.getNumPartitions() == 21
    assert matrix.count() == marks.select("book_id", "user_id").distinct().count()


def test_distances_and_neighbors(spark):
    matrix = rt.rating_matrix(spark.createDataFrame(MARKS, SCHEMA))
    d = {(r.book_id, r.rec_id): r.distance for r in rating_pair_distances(matrix).collect()}
    assert d[(1, 2)] == pytest.approx(0.0, abs=1e-9)
    assert d[(1, 3)] == pytest.approx(0.588403, abs=1e-6)
    assert d[(1, 6)] == pytest.approx(1.857493, abs=1e-6)
    assert d[(3, 7)] == 1.0
    lists = {}
    for r in sorted(knn_neighbors(matrix).collect(), key=lambda r: (r.book_id, r.rank)):
        lists.setdefault(r.book_id, []).append(r.rec_id)
    assert lists[1] == [2, 3, 4, 7, 8, 6]


def test_conflict_policies(spark):
    extra = MARKS + [(1, 10, 9.0, "read")]
    df = spark.createDataFrame(extra, SCHEMA)
    with pytest.raises(ValueError):
        rt.rating_matrix(df, on_conflict="error")
    cell = rt.rating_matrix(df, on_conflict="max").where("book_id = 1 and user_id = 10").first()
    assert cell.rating == 9.0
    ordered = spark.createDataFrame(
        [(1, 10, 5.0, "a", 1), (1, 10, 9.0, "a", 2), (1, 10, 5.0, "a", 3), (1, 10, None, "a", 4)],
        SCHEMA + ", pos bigint",
    )
    last = rt.rating_matrix(ordered, on_conflict="last", order_by="pos").first()
    assert last.rating == 5.0
    conflicts = rt.rating_conflicts(df).collect()
    assert [(r.book_id, r.user_id, r.n_values, r.min_rating, r.max_rating, r.has_null) for r in conflicts] == [
        (1, 10, 2, 5.0, 9.0, False)
    ]


def test_cap_of_nine(spark):
    rows = [(b, u, float((b * u) % 7 + 1), "read") for b in range(1, 13) for u in range(1, 4)]
    matrix = rt.rating_matrix(spark.createDataFrame(rows, SCHEMA))
    counts = {r.book_id: r["count"] for r in knn_neighbors(matrix).groupBy("book_id").count().collect()}
    assert set(counts.values()) == {9} and len(counts) == 12


def brute_force(values, k, descending, pad):
    n = values.shape[0]
    out = {}
    for b in range(n):
        cand = []
        for r in range(n):
            if r == b:
                continue
            v = values[b, r]
            v = pad if np.isnan(v) else v
            key = -round(v, 6) if descending else round(v, 6)
            cand.append((key, r, v))
        cand.sort()
        out[b] = [(r, v) for _, r, v in cand[:k]]
    return out


@settings(max_examples=12, deadline=None)
@given(
    st.integers(min_value=2, max_value=14),
    st.integers(min_value=1, max_value=6),
    st.lists(st.floats(min_value=0.0, max_value=2.0), min_size=200, max_size=200),
    st.lists(st.booleans(), min_size=200, max_size=200),
)
def test_padding_equals_full_ranking(spark, n, k, vals, present):
    """Padded top-k over present pairs equals ranking the full n x n table."""
    values = np.full((n, n), np.nan)
    pairs = []
    i = 0
    for b in range(n):
        for r in range(n):
            if b != r and present[i % 200]:
                v = round(vals[i % 200], 3)
                values[b, r] = v
                pairs.append((b, r, v))
            i += 1
    books = spark.createDataFrame([(b,) for b in range(n)], "book_id bigint")
    df = spark.createDataFrame(pairs, "book_id bigint, rec_id bigint, distance double")
    got = {}
    for row in sorted(rank_neighbors(df, books, k, "distance", False, 1.0).collect(), key=lambda r: (r.book_id, r.rank)):
        got.setdefault(row.book_id, []).append((row.rec_id, row.distance))
    want = brute_force(values, k, descending=False, pad=1.0)
    assert got == {b: lst for b, lst in want.items() if lst}


def test_salted_join_equals_plain(spark):
    """Splitting hot users across tasks gives the same pair sums."""
    from lectern.operators.similarity import sparse_pair_dots

    rows = [(b, u, float((b + 2 * u) % 5 - 1), "read") for b in range(1, 30) for u in range(1, 6) if (b * u) % 3]
    matrix = rt.rating_matrix(spark.createDataFrame(rows, SCHEMA))
    plain = sparse_pair_dots(matrix, "book_id", "user_id", "rating", carry="book_norm", hot=10_000)
    salted = sparse_pair_dots(matrix, "book_id", "user_id", "rating", carry="book_norm", hot=3)
    got = sorted(((r.a, r.b, round(r.dot, 9), r.common, r.carry_a, r.carry_b) for r in salted.collect()), key=str)
    want = sorted(((r.a, r.b, round(r.dot, 9), r.common, r.carry_a, r.carry_b) for r in plain.collect()), key=str)
    assert got == want and len(got) > 0


def test_list_coverage_counts_padding(spark, data_root):
    from lectern.plans.ratings import list_coverage

    rows = {r.model: r for r in list_coverage(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"content", "knn"}
    for r in rows.values():
        assert 0 <= r.padding_only_books <= r.padded_books <= r.books
        assert r.mean_real_entries >= 0


def test_pivot_for_a_few_users(spark):
    matrix = rt.rating_matrix(spark.createDataFrame(MARKS, SCHEMA))
    wide = {r.book_id: r for r in rt.pivot_users(matrix, [10, 11]).collect()}
    assert (wide[1]["10"], wide[1]["11"]) == (5.0, 3.0)
    assert (wide[2]["10"], wide[2]["11"]) == (10.0, 6.0)
    assert (wide[6]["10"], wide[6]["11"]) == (-2.0, 0.0)


def test_stored_rating_model_is_reused_until_its_source_changes(spark, scratch_dir):
    from lectern.plans.ratings import knn_model_load_or_build
    from lectern.sources import store

    marks, models = f"{scratch_dir}/shelf_marks.parquet", f"{scratch_dir}/models"

    def served(rating, force=False):
        if rating:
            rows = [(1, 7, rating, "read"), (2, 7, 3.0, None)]
            table = "book_id bigint, user_id bigint, rating double, status string"
            spark.createDataFrame(rows, table).write.mode("overwrite").parquet(marks)
        model = knn_model_load_or_build(spark, scratch_dir, models, force)
        return {(r.book_id, r.rating) for r in model.collect()}, len(store.versions(spark, models, "knn_model"))

    assert served(5.0) == ({(1, 5.0), (2, 3.0)}, 1)
    assert served(None) == ({(1, 5.0), (2, 3.0)}, 1)
    assert served(None, force=True) == ({(1, 5.0), (2, 3.0)}, 2)
    assert served(8.0) == ({(1, 8.0), (2, 3.0)}, 3)
