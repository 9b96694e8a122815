"""Streaming jobs over the landing log of the queues and the request log.

Every job takes ``(spark, data_dir)``: the table files in ``data_dir`` are the
landing folder.  Outputs and checkpoints go to a new run folder beneath the
session's checkpoint folder unless ``work_dir`` is given; passing the same
``work_dir`` again resumes the stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.parse import epoch_ms_to_timestamp, seconds_between
from lectern.operators import messages as msg
from lectern.operators.requests import parse_requests
from lectern.sources.tables import MESSAGES, REQUESTS
from lectern.sources.workdir import run_dir
from lectern.streaming.runner import landing_folder, landing_stream, read_batches, run_available, write_batch

_LAST = 2**63 - 1

DECODED_SCHEMA = "message_id string, queue string, title string, fields map<string,string>, received_at timestamp"
LETTERS_SCHEMA = "message_id string, queue string, frame string, body string, received_at timestamp, reason string"


def _work(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir or run_dir(spark, job)


def message_ingest_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decode the landing log as a stream; decoded rows and dead letters apart.

    A null arrival time is filled with the time the batch took the row in.
    """
    work = _work(spark, "message_ingest_stream", work_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_messages(df, keep=("body",))
        good = decoded.where(F.col("ok")).select(
            "message_id", "queue", "title", "fields", F.coalesce("received_at", F.current_timestamp()).alias("received_at")
        )
        write_batch(good, f"{work}/decoded", batch_id)
        letters = decoded.where(~F.col("ok")).select("message_id", "queue", "frame", "body", "received_at", "reason")
        write_batch(letters, f"{work}/dead_letters", batch_id)

    run_available(landing_stream(spark, landing_folder(data_dir), MESSAGES), f"{work}/checkpoint", batch)
    return read_batches(spark, f"{work}/decoded", DECODED_SCHEMA)


def ingested_dead_letters(spark: SparkSession, work_dir: str) -> DataFrame:
    """The dead-letter table written by ``message_ingest_stream`` under ``work_dir``."""
    return read_batches(spark, f"{work_dir}/dead_letters", LETTERS_SCHEMA)


def message_redelivery_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row per broker message id: earliest delivery's queue and body, delivery count."""
    work = _work(spark, "message_redelivery_dedup", work_dir)
    first_key = F.coalesce(F.unix_micros("received_at"), F.lit(_LAST))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.where((F.col("frame") == "MESSAGE") & F.col("message_id").isNotNull())
        part = rows.groupBy("message_id").agg(
            F.min_by(F.struct("queue", "body"), first_key).alias("first"),
            F.min(first_key).alias("first_key"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        write_batch(part, f"{work}/partials", batch_id)

    run_available(landing_stream(spark, landing_folder(data_dir), MESSAGES), f"{work}/checkpoint", batch)
    parts = read_batches(
        spark,
        f"{work}/partials",
        "message_id string, first struct<queue:string,body:string>, first_key bigint, "
        "first_received_at timestamp, deliveries bigint",
    )
    combined = parts.groupBy("message_id").agg(
        F.min_by("first", F.col("first_key")).alias("first"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    return combined.select(
        "message_id", F.col("first.queue").alias("queue"), F.col("first.body").alias("body"), "first_received_at", "deliveries"
    )


def queue_arrival_windows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages per queue in ten-minute windows of broker send time, late ones counted."""
    work = _work(spark, "queue_arrival_windows", work_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        sent = epoch_ms_to_timestamp(F.col("headers").getItem("timestamp"))
        rows = df.where(F.col("frame") == "MESSAGE").select("queue", "received_at", sent.alias("sent_at"))
        rows = rows.where(F.col("sent_at").isNotNull())
        late = F.coalesce(seconds_between(F.col("received_at"), F.col("sent_at")) > msg.LATE_SECONDS, F.lit(False))
        part = rows.groupBy("queue", F.window("sent_at", "10 minutes").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("messages"), F.count(F.when(late, 1)).alias("late")
        )
        write_batch(part, f"{work}/partials", batch_id)

    run_available(landing_stream(spark, landing_folder(data_dir), MESSAGES), f"{work}/checkpoint", batch)
    parts = read_batches(spark, f"{work}/partials", "queue string, window_start timestamp, messages bigint, late bigint")
    return parts.groupBy("queue", "window_start").agg(
        F.sum("messages").alias("messages"), F.sum("late").alias("late")
    )


def request_traffic_windows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Requests per endpoint per hour, malformed ones counted apart."""
    work = _work(spark, "request_traffic_windows", work_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_requests(df.select("request_id", "endpoint", "book_id", "num_recs", "requested_at"))
        bad = F.col("book_id").isNull() | F.col("num_recs").isNull()
        part = parsed.groupBy("endpoint", F.window("requested_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"), F.count(F.when(bad, 1)).alias("malformed")
        )
        write_batch(part, f"{work}/partials", batch_id)

    run_available(landing_stream(spark, landing_folder(data_dir), REQUESTS), f"{work}/checkpoint", batch)
    parts = read_batches(spark, f"{work}/partials", "endpoint string, window_start timestamp, requests bigint, malformed bigint")
    return parts.groupBy("endpoint", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("malformed").alias("malformed")
    )


def activity_stream_book_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running per-book activity counts, distinct users and mean weight of rating messages.

    Partials are kept per (book, user), so distinct users combine exactly
    across batches.
    """
    work = _work(spark, "activity_stream_book_counts", work_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = msg.rating_rows(msg.decode_messages(df)).where(F.col("book_id").isNotNull())
        part = rows.groupBy("book_id", "user_id").agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            F.max("received_at").alias("last_received_at"),
        )
        write_batch(part, f"{work}/partials", batch_id)

    run_available(landing_stream(spark, landing_folder(data_dir), MESSAGES), f"{work}/checkpoint", batch)
    parts = read_batches(
        spark,
        f"{work}/partials",
        "book_id bigint, user_id bigint, activities bigint, rating_sum double, rating_n bigint, last_received_at timestamp",
    )
    return parts.groupBy("book_id").agg(
        F.sum("activities").alias("activities"),
        F.countDistinct("user_id").alias("users"),
        F.when(F.sum("rating_n") > 0, F.sum("rating_sum") / F.sum("rating_n")).alias("avg_rating"),
        F.max("last_received_at").alias("last_received_at"),
    )
