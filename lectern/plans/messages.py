"""Batch jobs over the queue landing log: decoding, rows, dead letters, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.parse import utc_day
from lectern.operators import messages as msg
from lectern.sources.tables import MESSAGES, read_messages
from lectern.streaming.runner import landing_folder, read_batches, read_landed

PERCENTILE_ACCURACY = 10_000

# Folders in which a drain's work folder lists the landed rows it took.
DRAINED = "drained"
DISCARDED = "discarded"


def decoded(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return msg.decode_messages(read_messages(spark, data_dir), keep)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with its title, field map, and why it failed to decode."""
    return decoded(spark, data_dir)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error frames, undecodable bodies and non-numeric values, each with a reason."""
    return msg.dead_letters(decoded(spark, data_dir, keep=("body",)))


def catalog_rows_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows carried by decoded catalog-queue messages."""
    return msg.catalog_rows(decoded(spark, data_dir))


def rating_rows_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows carried by decoded activity-queue messages."""
    return msg.rating_rows(decoded(spark, data_dir))


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which field keys decoded messages carry per queue, and how often they are numeric."""
    return msg.key_profile(decoded(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived more than ten minutes after the broker sent them."""
    return msg.late_messages(read_messages(spark, data_dir))


def delivery_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC day: message count and approximate latency percentiles."""
    rows = msg.delivery_latency(read_messages(spark, data_dir))
    q = F.percentile_approx("latency_seconds", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        rows.groupBy("queue", utc_day(F.col("received_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("queue", "day", "messages", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-lettered rows per queue, UTC day of arrival and reason."""
    letters = message_dead_letters(spark, data_dir)
    return letters.groupBy("queue", utc_day(F.col("received_at")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("message_id").alias("distinct_ids")
    )


def _by_rank(x, y):
    return F.when(x["_r"] < y["_r"], -1).when(x["_r"] > y["_r"], 1).otherwise(0)


def pending_status(pending: DataFrame, sample: int = 0) -> DataFrame:
    """Per queue (both always present): pending rows and their arrival range.

    ``sample > 0`` adds ``oldest``, the titles and fields of that many of the
    oldest pending messages per queue (a bounded top-n, never the whole queue).
    """
    spark = pending.sparkSession
    names = spark.createDataFrame([(q,) for q in msg.QUEUES], "queue string")
    stats = pending.groupBy("queue").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("received_at").alias("oldest_received_at"),
        F.max("received_at").alias("newest_received_at"),
    )
    out = names.join(stats, "queue", "left").select(
        "queue",
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
        "oldest_received_at",
        "newest_received_at",
    )
    if sample > 0:
        order = Window.partitionBy("queue").orderBy(F.col("received_at").asc_nulls_last(), "message_id")
        first = (
            pending.withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= sample)
            .groupBy("queue")
            .agg(F.array_sort(F.collect_list(F.struct("_r", "title", "fields")), _by_rank).alias("_s"))
            .select("queue", F.transform("_s", lambda e: e.dropFields("_r")).alias("oldest"))
        )
        out = out.join(first, "queue", "left")
    return out


def _taken(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, folder, "landed_file string, landed_row bigint")


def discarded_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Landed rows (file, row) that were discarded unmerged."""
    return _taken(spark, f"{work_dir}/{DISCARDED}")


def waiting_rows(spark: SparkSession, data_dir: str, work_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages that no drain or discard recorded in ``work_dir`` has taken."""
    landed = read_landed(spark, landing_folder(data_dir), MESSAGES)
    decoded_rows = msg.decode_messages(landed, ("landed_file", "landed_row", *keep)).where(F.col("ok"))
    taken = _taken(spark, f"{work_dir}/{DRAINED}").unionByName(discarded_rows(spark, work_dir))
    return decoded_rows.join(taken, ["landed_file", "landed_row"], "left_anti")


def queue_status_peek(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """How many decoded messages wait in each queue; reading changes nothing.

    ``work_dir`` is the folder in which drains and discards record what they
    took; without it, none has run and every message waits.
    """
    if work_dir is None:
        return pending_status(decoded(spark, data_dir).where(F.col("ok")))
    return pending_status(waiting_rows(spark, data_dir, work_dir))
