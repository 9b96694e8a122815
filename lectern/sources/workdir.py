"""Shared working storage: the checkpoint folder and run folders beneath it.

Jobs that cut lineage, checkpoint streams or store versions of tables write
under the folder named by the session's ``spark.checkpoint.dir``, which on a
cluster must be shared storage visible to every executor.  Only a local-mode
session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders made for local-mode sessions that have no checkpoint setting.
_local_roots: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``checkpoint()``.

    Reads ``spark.checkpoint.dir``; when it is unset and Spark runs in local
    mode, a new folder is made once per context.  On a cluster an
    unset value is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = _local_roots.get(id(sc))
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="lectern-ckpt-")
        _local_roots[id(sc)] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Used where an expensive intermediate feeds several consumers (and a small
    driver-side aggregate), so it is computed exactly once, lineage is cut, and
    the result survives the loss of executors.  Parquet keeps later reads
    column-pruned.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stages")
    df.write.parquet(path)
    return spark.read.parquet(path)
