"""Matching rows with the event that lies next to them in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 600


def _bucket(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(BUCKET_SECONDS * 1_000_000))


def nearest_event(rows: DataFrame, at: str, events: DataFrame, event_at: str, later: bool) -> DataFrame:
    """``rows`` with a struct ``event``: the first event at or after ``at``, or the last at or before it.

    ``later`` chooses the first.  The struct starts with ``at`` (the event's
    time) and has the other columns of ``events`` in their order, which also
    breaks ties of time.  It is null where there is no such event, and for rows
    without a time.

    Time is cut into buckets of ten minutes.  One row per bucket holds the
    events inside it and the nearest one beyond it, so the only sequential step
    runs over buckets, whose number follows the time covered and not the rows.
    """
    others = [c for c in events.columns if c != event_at]
    event = F.struct(F.col(event_at).alias("at"), *others)
    inside = events.where(F.col(event_at).isNotNull()).groupBy(_bucket(F.col(event_at)).alias("_bucket")).agg(
        F.collect_set(event).alias("_inside")
    )
    buckets = rows.where(F.col(at).isNotNull()).select(_bucket(F.col(at)).alias("_bucket")).distinct()
    order = F.desc("_bucket") if later else F.asc("_bucket")
    passed = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    nearest = F.min(F.array_min("_inside")) if later else F.max(F.array_max("_inside"))
    timeline = buckets.join(inside, "_bucket", "full").withColumn("_beyond", nearest.over(passed))

    def fits(e: Column) -> Column:
        return e["at"] >= F.col(at) if later else e["at"] <= F.col(at)

    candidates = F.filter("_inside", fits)
    found = F.array_min(candidates) if later else F.array_max(candidates)
    return (
        rows.withColumn("_bucket", _bucket(F.col(at)))
        .join(timeline, "_bucket", "left")
        .withColumn("event", F.coalesce(found, F.col("_beyond")))
        .drop("_bucket", "_inside", "_beyond")
    )
