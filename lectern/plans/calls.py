"""Reports that set the log of maintenance calls against messages and requests.

A ``csv_updater`` call merges the waiting messages of both queues, a
``message_checker`` call only reports them; either empties the queues when its
``clean_up`` is exactly ``true``.  A ``model_updater`` call publishes new models
when it finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.parse import seconds_between, utc_day
from lectern.operators.events import nearest_event
from lectern.operators.messages import QUEUES
from lectern.plans.messages import decoded
from lectern.plans.requests import validated_requests
from lectern.sources.tables import read_calls
from lectern.sources.workdir import materialize

MERGE, REPORT, REBUILD = "csv_updater", "message_checker", "model_updater"
MESSAGE_COLUMNS = ("message_id", "queue", "title", "fields", "received_at")


def _queue_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished calls on the queues, with ``empties``: whether they took the messages away."""
    calls = read_calls(spark, data_dir).where((F.col("outcome") == "ok") & F.col("route").isin(MERGE, REPORT))
    return calls.select("called_at", "call_id", "route", F.col("clean_up").eqNullSafe("true").alias("empties"))


def queue_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC day: messages landed, drained, and still waiting when the day ended."""
    messages = decoded(spark, data_dir).where(F.col("ok") & F.col("received_at").isNotNull())
    drains = _queue_calls(spark, data_dir).where("empties").select("called_at")
    landed = materialize(messages.select("queue", "received_at"))
    taken = nearest_event(landed, "received_at", drains, "called_at", later=True)
    per_day = (
        taken.groupBy("queue", utc_day(F.col("received_at")).alias("day"), utc_day(F.col("event.at")).alias("taken_on"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "queue",
            F.inline(
                F.array(
                    F.struct(F.col("day"), F.col("n").alias("landed"), F.lit(0).cast("bigint").alias("drained")),
                    F.struct(F.col("taken_on").alias("day"), F.lit(0).cast("bigint").alias("landed"), F.col("n").alias("drained")),
                )
            ),
        )
        .groupBy("queue", "day")
        .agg(F.sum("landed").alias("landed"), F.sum("drained").alias("drained"))
    )
    span = landed.select(utc_day(F.col("received_at")).alias("day")).agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    every = days.select(F.explode(F.array(*map(F.lit, QUEUES))).alias("queue"), "day")
    so_far = Window.partitionBy("queue").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        every.join(per_day, ["queue", "day"], "left")
        .fillna(0, ["landed", "drained"])
        .withColumn("backlog", F.sum(F.col("landed") - F.col("drained")).over(so_far))
    )


def waiting_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that no logged call has taken from the queues, and whether a merge has stored them already."""
    calls = _queue_calls(spark, data_dir)
    last_drain = calls.where("empties").select(F.max("called_at")).scalar()
    last_merge = calls.where(F.col("route") == MERGE).select(F.max("called_at")).scalar()
    is_taken = F.coalesce(F.col("received_at") <= last_drain, F.lit(False))
    return (
        decoded(spark, data_dir)
        .where(F.col("ok") & ~is_taken)
        .select(*MESSAGE_COLUMNS, F.coalesce(F.col("received_at") <= last_merge, F.lit(False)).alias("merged"))
    )


def lost_update_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that a status call discarded before any merge had stored them, to be sent again.

    The first call that either merges or discards a message decides its fate.
    A message is not lost when a redelivered copy of it was merged.
    """
    messages = decoded(spark, data_dir).where(F.col("ok") & F.col("received_at").isNotNull()).select(*MESSAGE_COLUMNS)
    deciding = _queue_calls(spark, data_dir).where((F.col("route") == MERGE) | F.col("empties")).drop("empties")
    fate = materialize(nearest_event(messages, "received_at", deciding, "called_at", later=True))
    merged = fate.where(F.col("event.route") == MERGE).select("message_id").distinct()
    lost = fate.where(F.col("event.route") == REPORT).join(merged, "message_id", "left_anti")
    return lost.select(
        *MESSAGE_COLUMNS, F.col("event.call_id").alias("discarded_by"), F.col("event.at").alias("discarded_at")
    )


def request_latency_vs_model_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: answered requests and how old the models were that answered them."""
    answered = validated_requests(spark, data_dir, keep=("requested_at",)).where("valid").select("requested_at")
    rebuilds = read_calls(spark, data_dir).where((F.col("route") == REBUILD) & (F.col("outcome") == "ok"))
    served = nearest_event(materialize(answered), "requested_at", rebuilds.select("finished_at"), "finished_at", later=False)
    age = seconds_between(F.col("requested_at"), F.col("event.at"))
    return served.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("event").isNull(), 1)).alias("no_version"),
        F.countDistinct("event.at").alias("versions"),
        F.avg(age).alias("avg_age_seconds"),
        F.max(age).alias("max_age_seconds"),
    )
