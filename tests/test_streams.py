"""Streaming jobs: restart from a checkpoint, replay, and equality with batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lectern.operators import messages as msg
from lectern.plans.messages import queue_status_peek
from lectern.streaming import jobs
from lectern.streaming.runner import landing_stream, run_available

MSG_SCHEMA = "message_id string, queue string, frame string, headers map<string,string>, body string, received_at timestamp"
CAT_SCHEMA = "id bigint, title string, tags string, line_no bigint"
MARK_SCHEMA = "book_id bigint, user_id bigint, rating double, status string"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def message_rows(start, n):
    # Made-up queue traffic for the test, shaped like catalog and activity updates.
    rows = []
    for i in range(start, start + n):
        ts = {"timestamp": str(1772323200000 + i * 60_000)}
        if i % 2:
            body = f"Shelf{{name=book{i % 4}, tagsString=sea wind{i % 2}, element={100 + i % 3}}}"
            rows.append((f"id-{i}", "element", "MESSAGE", ts, body, T0 + dt.timedelta(minutes=i)))
        else:
            body = f"Mark{{weight={i % 10}, element={100 + i % 5}, userId={i % 3}}}"
            rows.append((f"id-{i}", "activities", "MESSAGE", ts, body, T0 + dt.timedelta(minutes=i + 15)))
    rows.append((f"id-{start}", rows[0][1], "MESSAGE", rows[0][3], rows[0][4], None))
    rows.append((None, "element", "ERROR", {}, "broken", T0))
    return rows


def land(spark, folder, name, rows, schema, table):
    """Land one file ``<table>-<name>.parquet`` in the landing folder ``folder/landing``."""
    staging = os.path.join(folder, "staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(folder, "landing", f"{table}-{name}.parquet"))
    return os.path.join(folder, "landing")


def base_tables(spark, folder):
    landing = os.path.join(folder, "landing")
    spark.createDataFrame([(100, "Old", "foo", 1), (101, "Older", "baz", 2)], CAT_SCHEMA).write.parquet(
        os.path.join(landing, "book_catalog.parquet"))
    spark.createDataFrame([(100, 1, 5.0, "read")], MARK_SCHEMA).write.parquet(os.path.join(landing, "shelf_marks.parquet"))
    return landing


def landed_messages(spark, landing):
    return spark.read.parquet(*[os.path.join(landing, f) for f in os.listdir(landing) if f.startswith("queue_messages")])


def test_dedup_restart_equals_batch(spark, scratch_dir):
    landing = land(spark, scratch_dir, "a", message_rows(0, 10), MSG_SCHEMA, "queue_messages")
    work = os.path.join(scratch_dir, "work")
    jobs.message_redelivery_dedup(spark, landing, work_dir=work)
    land(spark, scratch_dir, "b", message_rows(10, 10) + message_rows(0, 2), MSG_SCHEMA, "queue_messages")
    resumed = {r.message_id: (r.queue, r.body, r.deliveries) for r in jobs.message_redelivery_dedup(spark, landing, work_dir=work).collect()}
    again = {r.message_id: (r.queue, r.body, r.deliveries) for r in jobs.message_redelivery_dedup(spark, landing, work_dir=work).collect()}
    everything = landed_messages(spark, landing)
    batch = everything.where("frame = 'MESSAGE' and message_id is not null").groupBy("message_id").agg(F.count(F.lit(1)).alias("n"))
    assert resumed == again
    assert {k: v[2] for k, v in resumed.items()} == {r.message_id: r.n for r in batch.collect()}


def test_windows_and_activity_counts(spark, scratch_dir):
    landing = land(spark, scratch_dir, "a", message_rows(0, 30), MSG_SCHEMA, "queue_messages")
    work = os.path.join(scratch_dir, "w1")
    windows = {(r.queue, r.window_start): (r.messages, r.late) for r in jobs.queue_arrival_windows(spark, landing, work_dir=work).collect()}
    assert sum(m for m, _ in windows.values()) == 31
    assert sum(late for _, late in windows.values()) == 15
    counts = jobs.activity_stream_book_counts(spark, landing, work_dir=os.path.join(scratch_dir, "w2"))
    landed = landed_messages(spark, landing)
    rows = msg.rating_rows(msg.decode_messages(landed)).where("book_id is not null")
    want = rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"), F.avg("rating").alias("r"))
    assert {r.book_id: (r.activities, r.users, round(r.avg_rating, 9)) for r in counts.collect()} == {
        r.book_id: (r.n, r.u, round(r.r, 9)) for r in want.collect()
    }


def table_sizes(df):
    return {r.table_name: r.row_count for r in df.collect()}


def late_updates():
    """Made-up catalog updates; later files bring earlier, repeated and anonymous ones."""
    def update(message_id, minute, body):
        at = None if minute is None else T0 + dt.timedelta(minutes=minute)
        return message_id, "element", "MESSAGE", {}, f"Shelf{{{body}}}", at

    return [
        [update("b", 5, "element=1, name=A, tagsString=sea"), update("c", 9, "element=1, name=B, tagsString=salt wind")],
        [update("a", 3, "element=1, name=B, tagsString=salt wind"), update("d", 4, "element=2, name=C, tagsString=sea")],
        [update(None, 9, "element=2, name=D, tagsString=wind"), update("z", 9, "element=2, name=D, tagsString=salt wind")],
        [update("y", None, "element=3, name=E, tagsString=sea"), update("y", None, "element=3, name=E, tagsString=a sea")],
        [update("b", 5, "element=1, name=A, tagsString=sea")],
    ]


def test_ingest_fills_arrival_time(spark, scratch_dir):
    landing = land(spark, scratch_dir, "a", message_rows(0, 4), MSG_SCHEMA, "queue_messages")
    work = os.path.join(scratch_dir, "ing")
    out = jobs.message_ingest_stream(spark, landing, work_dir=work)
    assert out.count() == 5
    assert out.where("received_at is null").count() == 0
    letters = jobs.ingested_dead_letters(spark, work).collect()
    assert [(r.frame, r.reason) for r in letters] == [("ERROR", "error_frame")]


def test_backlog_is_split_into_batches(spark, scratch_dir):
    for n, name in enumerate("abc"):
        landing = land(spark, scratch_dir, name, message_rows(10 * n, 2), MSG_SCHEMA, "queue_messages")
    sizes = []
    stream = landing_stream(spark, landing, "queue_messages", max_files=1)
    run_available(stream, os.path.join(scratch_dir, "checkpoint"), lambda df, _: sizes.append(df.count()))
    assert sizes == [4, 4, 4]
