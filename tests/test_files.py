"""Uploaded CSV lines, rejects, and the snapshot round trip."""

import time

from lectern.sources import store
from lectern.sources.csv_lines import read_uploaded_catalog, read_uploaded_ratings, upload_rejects

# Made-up upload lines for the test, deliberately malformed in places.
LINES = [
    (1, "d/book_names.csv", 1, "﻿id;title;tags"),
    (2, "d/book_names.csv", 2, '1;"A; B";"x,y"'),
    (3, "d/book_names.csv", 3, ""),
    (4, "d/book_names.csv", 4, "2;NA;tags"),
    (5, "d/book_names.csv", 5, "3;a;b;c"),
    (6, "d/book_names.csv", 6, "x4;t;g"),
    (7, "d/book_names.csv", 7, '5.0;"say ""hi"""'),
    (8, "e/bookmarks.csv", 1, "1;2;3;4"),
    (9, "e/bookmarks.csv", 2, "1;10;7,5;read"),
    (10, "e/bookmarks.csv", 3, "1;10;-2.5;#N/A"),
    (11, "e/bookmarks.csv", 4, "1;10.0;8"),
    (12, "e/notes.txt", 1, "hello"),
]
SCHEMA = "line_id bigint, file_name string, line_no int, text string"


def test_readers_and_rejects(spark):
    up = spark.createDataFrame(LINES, SCHEMA)
    cat = {r.line_no: (r.id, r.title, r.tags) for r in read_uploaded_catalog(up).collect()}
    assert cat == {2: (1, "A; B", "x,y"), 4: (2, None, "tags"), 6: (None, "t", "g"), 7: (5, 'say "hi"', None)}
    rat = {r.line_no: (r.book_id, r.user_id, r.rating, r.status) for r in read_uploaded_ratings(up).collect()}
    assert rat == {2: (1, 10, None, "read"), 3: (1, 10, -2.5, None), 4: (1, 10, 8.0, None)}
    rej = {(r.file_name, r.line_no): r.reason for r in upload_rejects(up).collect()}
    assert rej == {
        ("d/book_names.csv", 1): "header", ("d/book_names.csv", 3): "blank",
        ("d/book_names.csv", 5): "too_many_fields", ("d/book_names.csv", 6): "bad_number",
        ("e/bookmarks.csv", 1): "header", ("e/bookmarks.csv", 2): "bad_number", ("e/notes.txt", 1): "unknown_file",
    }


def test_quotes_in_fields(spark):
    # Made-up lines: many doubled quotes, and quotes that close late, twice or never.
    many = '""' * 50_000
    lines = [f'1;"{many}";"{many}x', '2;"a;b""c"d;"e', '3;"a""b;c""', '4;"a;b""', '5;a"b;""']
    up = spark.createDataFrame([(i, "d/book_names.csv", i + 2, t) for i, t in enumerate(lines)], SCHEMA)
    assert {r.id: (r.title, r.tags) for r in read_uploaded_catalog(up).collect()} == {
        1: ('"' * 50_000, '"' * 50_000 + "x"),
        2: ('a;b"cd', '"e'),
        3: ('a"b;c"', None),
        4: ('a;b"', None),
        5: ('a"b', None),
    }


def test_uncommitted_version_is_invisible(spark, scratch_dir):
    vdir, _ = store.new_version(spark, scratch_dir, "thing")
    spark.range(3).write.parquet(f"{vdir}/data")
    assert store.latest(spark, scratch_dir, "thing") is None
    store.commit(spark, vdir, {"source_version": "s"})
    assert store.latest(spark, scratch_dir, "thing").meta["source_version"] == "s"
