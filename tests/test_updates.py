"""Lists after merges, recovered messages and the history of the catalog."""

import random

import pytest
from test_reports import at, message, store

from lectern.operators.messages import decode_messages, repair_fields
from lectern.operators.models import knn_neighbors
from lectern.operators.ratings import rating_matrix
from lectern.plans import files, ratings
from lectern.sources import store as versions

MARKS = "book_id bigint, user_id bigint, rating double, status string"


def listed(df):
    return sorted((r.book_id, r["rank"], r.rec_id, round(r.distance, 6)) for r in df.collect())


@pytest.fixture()
def shop(spark, scratch_dir):
    return store(
        spark,
        scratch_dir,
        book_catalog=[(1, "One", "aa,bb", 1), (2, "Two", "aa", 2), (2, "Two", "cc", 3), (4, None, "aa", 4)],
        shelf_marks=[(1, 1, 10.0, "read"), (1, 2, 10.0, "read"), (2, 2, 10.0, "read")],
        queue_messages=[
            message("a", "activities", at(1, 9), "Rated{element=3, userId=1, weight=7}"),
            message("b", "element", at(1, 9), "Book{element=2, name=Two, tagsString=dd}"),
            message("c", "element", at(1, 10), "Book{element=2, name=Two, tagsString=ee}"),
            message("b", "element", at(1, 11), "Book{element=2, name=Two, tagsString=dd}"),
            message("d", "element", at(1, 12), "Book{element=7, name=x=y, tagsString=a, b, element=8}"),
            message("e", "element", at(1, 13), "Book{new, element=9}"),
            message("f", "activities", at(1, 14), "Rated{element=1, userId=one, two}"),
        ],
        rec_requests=[
            (1, "content_filter", "1", "5", at(1, 9)), (2, "content_filter", " 1 ", "1", at(1, 9)),
            (3, "content_filter", "1", "0", at(1, 9)), (4, "knn_recommender", "2", "3", at(1, 9)),
            (5, "knn_recommender", "77", "3", at(1, 9)),
        ],
    )


def test_repaired_fields(spark):
    bodies = {
        "T{element=5, tagsString=a, b}": {"element": "5", "tagsString": "a, b"},
        "T{name=x=y}": {"name": "x=y"},
        "T{a=1, a= 2 , , b==}": {"a": "2 ,", "b": "="},
        "T{}": None,
        "T{a, b=1}": None,
    }
    rows = [(body, "element", "MESSAGE", None, body) for body in [*bodies, "T{a=1}", "none"]]
    landed = spark.createDataFrame(rows, "message_id string, queue string, frame string, received_at timestamp, body string")
    repaired = repair_fields(decode_messages(landed, keep=("body",))).collect()
    assert {r.body: r.fields for r in repaired} == bodies
    assert all((r.title, r.reason) == (("T", None) if r.ok else (None, "bad_field")) for r in repaired)


def test_combined_lists(spark, scratch_dir):
    folder = store(
        spark,
        scratch_dir,
        book_catalog=[(1, "One", "aa", 1), (2, "Two", "aa", 2), (3, "Three", "bb", 3), (4, "Four", "cc", 4)],
        shelf_marks=[(1, 1, 5.0, None), (2, 1, 5.0, None), (3, 1, 5.0, None), (3, 2, 5.0, None), (9, 1, 5.0, None)] * 2,
    )
    rows = [(r.book_id, r["rank"], r.rec_id, r.title, round(r.score, 4)) for r in ratings.combined_recommendations(spark, folder).collect()]
    assert sorted(rows) == [
        (1, 1, 2, "Two", 1.0), (1, 2, 3, "Three", 0.3536), (2, 1, 1, "One", 1.0), (2, 2, 3, "Three", 0.3536),
        (3, 1, 1, "One", 0.3536), (3, 2, 2, "Two", 0.3536),
    ]


def test_upload_changes_count_every_book(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = files.upload_catalog_changes(spark, folder).collect()
    new = {r.id: r for r in files._clean_upload(files.read_uploads(spark, folder)).collect()}
    old = {r.id: r for r in files.cat.clean_catalog(files.read_catalog(spark, folder)).collect()}
    assert len(rows) == len(old.keys() | new.keys())
    for r in rows:
        a, b = old.get(r.id), new.get(r.id)
        kinds = "added" if a is None else "dropped" if b is None else "same" if (a.title, a.tags) == (b.title, b.tags) else "changed"
        assert r.change == kinds
        assert (r.old_title, r.new_tags) == (a and a.title, b and b.tags)
