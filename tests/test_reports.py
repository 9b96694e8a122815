"""Reports over calls, ratings and models on small tables with known answers."""

import datetime as dt
import os

import pytest

from lectern.operators import ratings as rt
from lectern.plans import calls, ratings

# All rows are made up for the tests.
SCHEMAS = {
    "book_catalog": "id bigint, title string, tags string, line_no bigint",
    "shelf_marks": "book_id bigint, user_id bigint, rating double, status string",
    "queue_messages": "message_id string, queue string, frame string, headers map<string,string>, body string, received_at timestamp",
    "rec_requests": "request_id bigint, endpoint string, book_id string, num_recs string, requested_at timestamp",
    "maintenance_calls": "call_id bigint, route string, clean_up string, called_at timestamp, finished_at timestamp, outcome string",
}


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def message(name, queue, received, body="M{element=7}"):
    return (name, queue, "MESSAGE", {}, body, received)


def store(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def queue_dir(spark, scratch_dir):
    return store(
        spark,
        scratch_dir,
        queue_messages=[
            message("lost", "element", at(1, 10)),
            message("sent again", "element", at(1, 10, 30)),
            message("sent again", "element", at(1, 12, 30)),
            message("merged", "activities", at(1, 12)),
            message("late", "element", at(3, 9)),
            message("undated", "activities", None),
            message("broken", "element", at(1, 9), "no fields"),
        ],
        maintenance_calls=[
            (1, "message_checker", "true", at(1, 11), at(1, 11), "ok"),
            (2, "csv_updater", "True", at(1, 13), at(1, 13), "ok"),
            (3, "message_checker", "true", at(2, 8), at(2, 8), "ok"),
            (4, "csv_updater", "true", at(3, 10), at(3, 10), "error"),
        ],
    )


def test_backlog_counts_quiet_days(spark, queue_dir):
    rows = calls.queue_backlog_daily(spark, queue_dir).collect()
    assert sorted((r.queue, r.day.day, r.landed, r.drained, r.backlog) for r in rows) == [
        ("activities", 1, 1, 0, 1), ("activities", 2, 0, 1, 0), ("activities", 3, 0, 0, 0),
        ("element", 1, 3, 2, 1), ("element", 2, 0, 1, 0), ("element", 3, 1, 0, 1),
    ]


def test_waiting_and_lost_messages(spark, queue_dir):
    waiting = calls.waiting_messages(spark, queue_dir).collect()
    assert sorted((r.message_id, r.merged) for r in waiting) == [("late", False), ("undated", False)]
    lost = calls.lost_update_messages(spark, queue_dir).collect()
    assert [(r.message_id, r.fields, r.discarded_by, r.discarded_at) for r in lost] == [("lost", {"element": "7"}, 1, at(1, 11))]


def test_model_age_takes_the_latest_finished_rebuild(spark, scratch_dir):
    folder = store(
        spark,
        scratch_dir,
        book_catalog=[(1, "One", "aa", 1)],
        rec_requests=[
            (1, "content_filter", "1", "5", at(1, 10)),
            (2, "content_filter", "1", "5", at(1, 13)),
            (3, "content_filter", "ten", "5", at(1, 14)),
        ],
        maintenance_calls=[
            (1, "model_updater", None, at(1, 8), at(1, 12, 30), "ok"),
            (2, "model_updater", None, at(1, 9), at(1, 12), "ok"),
            (3, "model_updater", None, at(1, 9), at(1, 12, 50), "error"),
        ],
    )
    rows = calls.request_latency_vs_model_age(spark, folder).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 3, 1), 2, 1, 1, 1800.0, 1800.0)]


@pytest.fixture()
def small_shop(spark, scratch_dir):
    return store(
        spark,
        scratch_dir,
        book_catalog=[(1, "One", "aa,bb", 1), (2, "Two", "aa", 2)],
        shelf_marks=[(1, 1, 10.0, "read"), (1, 2, 10.0, "read"), (2, 2, 10.0, "read"), (2, 2, 10.0, "read")],
        queue_messages=[
            message("a", "activities", at(1, 9), "Rated{element=2, userId=1, weight=7}"),
            message("b", "element", at(1, 9), "Book{element=3, name=Three, tagsString=bb,aa}"),
        ],
    )


def test_tag_ratings(spark, small_shop):
    rows = ratings.tag_rating_summary(spark, small_shop).collect()
    assert sorted(map(tuple, rows)) == [
        ("aa", 2, 2, 2, 3, 10.0), ("aa bb", 1, 1, 2, 2, 10.0), ("bb", 1, 1, 2, 2, 10.0),
    ]


def test_readers_are_counted_in_tasks_sized_by_the_data(spark, small_shop, monkeypatch):
    monkeypatch.setattr(ratings, "READERS_PER_TASK", 1)
    rows = ratings.tag_rating_summary(spark, small_shop)
    assert "REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()
    assert {r.term: r.readers for r in rows.collect()} == {"aa": 2, "aa bb": 2, "bb": 2}


def test_sketches_of_popular_books_add_up(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rt, "MARKS_PER_TASK", 500)
    marks = [(1, i % 4000, 5.0, "read") for i in range(5000)] + [(2, i, 5.0, "read") for i in range(3)] + [(1, None, 5.0, "read")]
    found = ratings.approx_distinct_raters(spark, store(spark, scratch_dir, shelf_marks=marks))
    users = {r.book_id: r.users_est for r in found.collect()}
    assert users[1] == pytest.approx(4000, rel=0.03) and users[2] == 3


def test_user_recommendations_skip_marked_books(spark, small_shop):
    found = ratings.user_recommendations(spark, small_shop)
    assert found._jdf.queryExecution().executedPlan().toString().count("- Exchange ") == 1
    rows = found.collect()
    assert [(r.user_id, r.rank, r.rec_id, round(r.score, 4), r.because_of) for r in rows] == [(1, 1, 2, 7.0711, 1)]


def test_hit_rate(spark, small_shop):
    rows = ratings.recommendation_hit_rate(spark, small_shop).collect()
    assert sorted(map(tuple, rows)) == [("content", 1, 1, 1, 1.0), ("knn", 1, 1, 1, 1.0)]


def test_user_activity_deals_the_marks_once(spark, scratch_dir):
    marks = [(1, 7, 4.0, "read"), (1, 7, 4.0, "planned"), (1, 7, 2.0, "read"), (2, 7, 0.0, "read"), (None, 7, 9.0, "read"), (3, 8, None, "read")]
    found = ratings.user_activity_summary(spark, store(spark, scratch_dir, shelf_marks=marks))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(r) for r in found.collect()} == {(7, 2, 1, 3.0), (8, 1, 0, None)}
