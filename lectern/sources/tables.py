"""Readers for the service's stored tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers only
select and type columns, so Catalyst can prune columns and push filters into
the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG = "book_catalog"
MARKS = "shelf_marks"
MESSAGES = "queue_messages"
REQUESTS = "rec_requests"
UPLOADS = "upload_lines"
CALLS = "maintenance_calls"

_COLUMNS = {
    CATALOG: [("id", "bigint"), ("title", "string"), ("tags", "string"), ("line_no", "bigint")],
    MARKS: [("book_id", "bigint"), ("user_id", "bigint"), ("rating", "double"), ("status", "string")],
    MESSAGES: [
        ("message_id", "string"),
        ("queue", "string"),
        ("frame", "string"),
        ("headers", "map<string,string>"),
        ("body", "string"),
        ("received_at", "timestamp"),
    ],
    REQUESTS: [
        ("request_id", "bigint"),
        ("endpoint", "string"),
        ("book_id", "string"),
        ("num_recs", "string"),
        ("requested_at", "timestamp"),
    ],
    UPLOADS: [("line_id", "bigint"), ("file_name", "string"), ("line_no", "int"), ("text", "string")],
    CALLS: [
        ("call_id", "bigint"),
        ("route", "string"),
        ("clean_up", "string"),
        ("called_at", "timestamp"),
        ("finished_at", "timestamp"),
        ("outcome", "string"),
    ],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_ddl(name: str) -> str:
    """DDL schema string of a stored table, e.g. for streaming reads."""
    return ", ".join(f"{c} {t}" for c, t in _COLUMNS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in _COLUMNS[name]])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return typed(spark.read.parquet(table_path(data_dir, name)), name)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def read_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CALLS)
