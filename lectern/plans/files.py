"""File jobs: reading uploaded CSV files, quarantining bad lines, CSV snapshots.

Uploaded files arrive as a table of raw lines (``upload_lines``); the start-up
path builds both models straight from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import catalog as cat
from lectern.operators import ratings as rt
from lectern.operators.models import CONTENT_K, content_neighbors
from lectern.sources import store
from lectern.sources.csv_lines import read_uploaded_catalog, read_uploaded_ratings, upload_rejects
from lectern.sources.snapshots import CATALOG_EXPORT, RATINGS_EXPORT, read_snapshot, write_snapshot
from lectern.sources.tables import read_catalog, read_marks, read_uploads


def catalog_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows of every kept line of the uploaded catalog files."""
    return read_uploaded_catalog(read_uploads(spark, data_dir))


def ratings_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows of every kept line of the uploaded rating files."""
    return read_uploaded_ratings(read_uploads(spark, data_dir))


def upload_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line that the readers skip or cannot type, with the reason."""
    return upload_rejects(read_uploads(spark, data_dir))


def catalog_snapshot_write(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the catalog as a new CSV snapshot version and return what reads back."""
    raw = read_catalog(spark, data_dir)
    version = write_snapshot(
        raw.select("id", "title", "tags"), store_dir or store.default_store(spark, data_dir), CATALOG_EXPORT,
        {"source_version": store.source_version(raw)},
    )
    return read_snapshot(spark, version, CATALOG_EXPORT)


def ratings_snapshot_write(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the ratings as a new CSV snapshot version and return what reads back."""
    marks = read_marks(spark, data_dir)
    version = write_snapshot(
        marks, store_dir or store.default_store(spark, data_dir), RATINGS_EXPORT, {"source_version": store.source_version(marks)}
    )
    return read_snapshot(spark, version, RATINGS_EXPORT)


def _quarantine(uploads: DataFrame, vdir: str) -> None:
    upload_rejects(uploads).write.parquet(f"{vdir}/rejects")


def _clean_upload(uploads: DataFrame) -> DataFrame:
    """The cleaned catalog of all uploaded catalog files."""
    rows = read_uploaded_catalog(uploads).withColumn("ord", F.struct("file_name", "line_no"))
    return cat.clean_catalog(rows, order_by="ord")


def upload_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the uploaded catalog files would add to, drop from or change in the stored catalog; nothing is stored."""
    old, new = [
        clean.select("id", F.col("title").alias(f"{age}_title"), F.col("tags").alias(f"{age}_tags"))
        for age, clean in (
            ("old", cat.clean_catalog(read_catalog(spark, data_dir))),
            ("new", _clean_upload(read_uploads(spark, data_dir))),
        )
    ]
    differs = (F.col("old_title") != F.col("new_title")) | (F.col("old_tags") != F.col("new_tags"))
    change = (
        F.when(F.col("old_title").isNull(), "added")
        .when(F.col("new_title").isNull(), "dropped")
        .when(differs, "changed")
        .otherwise("same")
    )
    return old.join(new, "id", "full").select("id", change.alias("change"), "old_title", "new_title", "old_tags", "new_tags")


def upload_content_model_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Start-up path: the content model built straight from the uploaded catalog files.

    All catalog files read as one file in (file name, line) order; rejected
    lines are stored beside the model, which records the upload version.
    """
    root = store_dir or store.default_store(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    clean = _clean_upload(uploads)
    vdir, _ = store.new_version(spark, root, "upload_content_model")
    _quarantine(uploads, vdir)
    content_neighbors(clean, CONTENT_K).write.parquet(f"{vdir}/neighbors")
    store.commit(spark, vdir, {"source_version": store.source_version(uploads), "k": CONTENT_K})
    return spark.read.parquet(f"{vdir}/neighbors")


def upload_knn_model_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Start-up path: the rating matrix built straight from the uploaded rating files."""
    root = store_dir or store.default_store(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    marks = read_uploaded_ratings(uploads).select("book_id", "user_id", "rating", "status")
    vdir, _ = store.new_version(spark, root, "upload_knn_model")
    _quarantine(uploads, vdir)
    rt.rating_matrix(marks, on_conflict="max").write.parquet(f"{vdir}/matrix")
    store.commit(spark, vdir, {"source_version": store.source_version(uploads)})
    return spark.read.parquet(f"{vdir}/matrix")
