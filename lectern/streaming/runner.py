"""Running Structured Streaming jobs over a landing folder, exactly once.

Each job reads its landing folder with ``readStream`` (files matching the
table's name), runs ``foreachBatch`` with a checkpoint, and writes every
micro-batch's output into a fresh attempt folder under ``batch_id=<n>``.  A
batch whose output was already committed (Spark's ``_SUCCESS`` marker) is not
written again, readers take exactly one committed attempt per batch, and a
half-written attempt is ignored, so replays after a failure change nothing and
nothing is ever deleted.  The checkpoint makes a restart resume after the last
committed batch.

Aggregating jobs append per-batch partial aggregates and combine them when
read; no state store grows with the number of keys.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.store import exists, list_names
from lectern.sources.tables import schema_ddl, typed

MAX_FILES = 1000


def landed_path(folder: str, table: str, glob: str | None) -> str:
    """Matches single files as well as folders of part files."""
    return f"{folder}/{glob or f'{table}*.parquet'}"


def landing_stream(
    spark: SparkSession, folder: str, table: str, glob: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Streaming read of the Parquet files, and folders of part files, of ``table`` landing in ``folder``.

    Adds ``landed_file`` and ``landed_row``, which identify a landed row for
    good (a redelivered copy is another row).  A batch takes in at most
    ``max_files`` files, so a long backlog is worked off in several.
    """
    reader = spark.readStream.schema(schema_ddl(table)).option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(landed_path(folder, table, glob))
    return typed(raw, table).select(
        "*",
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.row_index").alias("landed_row"),
    )


def read_landed(spark: SparkSession, folder: str, table: str, glob: str | None = None) -> DataFrame:
    """Batch read of the same landed files a ``landing_stream`` takes in."""
    raw = spark.read.schema(schema_ddl(table)).parquet(landed_path(folder, table, glob))
    return typed(raw, table).select(
        "*",
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.row_index").alias("landed_row"),
    )


def landing_folder(table_path_or_folder: str) -> str:
    """The folder a table file lands in (a folder is returned as is)."""
    p = table_path_or_folder.rstrip("/")
    return os.path.dirname(p) if p.endswith(".parquet") else p


def run_available(stream: DataFrame, checkpoint: str, batch_fn, name: str | None = None) -> None:
    """Process everything that has landed, then stop; resumes from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _committed_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    return [
        f"{batch_dir}/{name}"
        for name in list_names(spark, batch_dir)
        if name.startswith("attempt-") and exists(spark, f"{batch_dir}/{name}/_SUCCESS")
    ]


def write_batch(df: DataFrame, out: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``out/batch_id=<n>``, once; returns the folder that holds them."""
    batch_dir = f"{out}/batch_id={batch_id}"
    for written in _committed_attempts(df.sparkSession, batch_dir):
        return written
    path = f"{batch_dir}/attempt-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """One committed attempt of every micro-batch output under ``out`` (empty when none)."""
    paths = []
    for name in list_names(spark, out):
        if name.startswith("batch_id="):
            attempts = _committed_attempts(spark, f"{out}/{name}")
            if attempts:
                paths.append(attempts[0])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
