"""Jobs without a SQL statement, against brute-force computations in pandas."""

import math
import os

import numpy as np
import pandas as pd

from lectern.operators.messages import delivery_latency
from lectern.plans import  messages, ratings
from lectern.sources.tables import read_messages
from lectern.streaming import jobs


def data(data_root):
    return os.path.join(data_root, "sf0.01")


def rank_ok(values, got, q, tolerance=0.01):
    """``got`` is a member of ``values`` whose rank lies within 1% of n of ceil(q * n)."""
    ordered = np.sort(np.asarray(values, dtype=float))
    n = len(ordered)
    target = math.ceil(q * n)
    lo = np.searchsorted(ordered, got, side="left") + 1
    hi = np.searchsorted(ordered, got, side="right")
    return lo <= hi and lo - tolerance * n <= target <= hi + tolerance * n


def test_key_profile_counts(spark, data_root):
    d = data(data_root)
    decoded = messages.message_decode(spark, d).where("ok").toPandas()
    rows = [(q, k, v) for q, f in zip(decoded.queue, decoded.fields) for k, v in dict(f).items()]
    frame = pd.DataFrame(rows, columns=["queue", "key", "value"])
    frame["numeric"] = frame.value.str.fullmatch(r"[+-]?[0-9]+")
    want = frame.groupby(["queue", "key"]).agg(messages=("value", "size"), numeric=("numeric", "sum"))
    got = messages.message_key_profile(spark, d).toPandas().set_index(["queue", "key"])
    assert set(got.index) == set(want.index)
    for idx, row in want.iterrows():
        assert (got.loc[idx, "messages"], got.loc[idx, "numeric"]) == (row.messages, row.numeric)
        values = set(frame[(frame.queue == idx[0]) & (frame.key == idx[1])].value)
        assert got.loc[idx, "example"] in values


def test_approx_distinct_raters_error(spark, data_root):
    d = data(data_root)
    marks = spark.read.parquet(os.path.join(d, "shelf_marks.parquet")).where("book_id is not null").toPandas()
    exact = marks.dropna(subset=["user_id"]).groupby("book_id").user_id.nunique()
    got = {r.book_id: r.users_est for r in ratings.approx_distinct_raters(spark, d).collect()}
    assert set(got) == set(marks.book_id.unique())
    errors = [abs(got[b] - exact.get(b, 0)) / max(exact.get(b, 0), 1) for b in got]
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95 and max(errors) <= 0.15


def test_approx_rating_quantiles_ranks(spark, data_root):
    d = data(data_root)
    marks = spark.read.parquet(os.path.join(d, "shelf_marks.parquet")).toPandas()
    real = marks[marks.book_id.notna() & marks.rating.notna() & (marks.rating != 0)]
    groups = real.groupby("book_id").rating.apply(list)
    got = ratings.approx_rating_quantiles(spark, d).toPandas()
    assert set(got.book_id) == set(groups.index)
    for b, n, p50, p90 in zip(got.book_id, got.n, got.p50, got.p90):
        assert n == len(groups[b])
        assert rank_ok(groups[b], p50, 0.5) and rank_ok(groups[b], p90, 0.9)


def test_delivery_latency_percentiles(spark, data_root):
    d = data(data_root)
    rows = delivery_latency(read_messages(spark, d)).select("queue", "received_at", "latency_seconds").toPandas()
    rows["day"] = pd.to_datetime(rows.received_at, utc=True).dt.date
    groups = rows.groupby(["queue", "day"]).latency_seconds.apply(list)
    got = messages.delivery_latency_daily(spark, d).toPandas()
    assert len(got) == len(groups)
    for q, day, n, p50, p95 in zip(got.queue, got.day, got.messages, got.p50_seconds, got.p95_seconds):
        values = groups[(q, day)]
        assert n == len(values) and rank_ok(values, p50, 0.5) and rank_ok(values, p95, 0.95)


def test_latest_wins_matrix(spark, data_root):
    d = data(data_root)
    got = {(r.book_id, r.user_id): r.rating for r in ratings.rating_matrix_latest_wins(spark, d).collect()}
    stored = spark.read.parquet(os.path.join(d, "shelf_marks.parquet")).toPandas()
    stored["pos"] = 0
    fresh = messages.rating_rows_from_messages(spark, d).toPandas()
    arrival = pd.to_datetime(fresh.received_at, utc=True)
    fresh["pos"] = [(t.value // 1000 if pd.notna(t) else 2**62) + 1 for t in arrival]
    allrows = pd.concat([stored[["book_id", "user_id", "rating", "pos"]], fresh[["book_id", "user_id", "rating", "pos"]]])
    allrows = allrows[allrows.book_id.notna() & allrows.user_id.notna()]
    allrows["rating"] = allrows.rating.where(~allrows.rating.isna(), None)
    allrows = allrows[~(allrows.rating == 0)]
    want = {}
    for (b, u), g in allrows.groupby(["book_id", "user_id"]):
        real = g[g.rating.notna()]
        if real.empty:
            want[(b, u)] = 0.0
        else:
            top = real[real.pos == real.pos.max()]
            want[(b, u)] = float(top.rating.max())
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_ingest_stream_equals_decoded_rows(spark, data_root, scratch_dir):
    d = data(data_root)
    streamed = jobs.message_ingest_stream(spark, d, work_dir=os.path.join(scratch_dir, "ingest"))
    batch = messages.message_decode(spark, d).where("ok")
    key = ["message_id", "queue", "title"]
    assert streamed.count() == batch.count()
    assert streamed.groupBy(*key).count().exceptAll(batch.groupBy(*key).count()).count() == 0
