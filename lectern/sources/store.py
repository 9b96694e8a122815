"""Versioned folders with atomic commit, for stored tables and models.

A stored item ``<root>/<name>`` holds version folders ``v-<seq>-<tag>``.  A
writer fills a new version folder with Spark writes, then writes ``_meta.json``
and finally the empty ``_COMMITTED`` marker.  Readers only ever open the newest
committed version, so a half-written version is invisible and the version a
reader holds is never overwritten.  All file access goes through the Hadoop
FileSystem of the session, so the same code works on local disk, HDFS or an
object store.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.workdir import checkpoint_root

COMMIT_MARKER = "_COMMITTED"
META_FILE = "_meta.json"
_VERSION_RE = re.compile(r"^v-(\d{10})-([0-9a-f]+)$")


@dataclass(frozen=True)
class Version:
    path: str
    seq: int
    meta: dict


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def default_store(spark: SparkSession, data_dir: str) -> str:
    """Store root used when a job is not given one: beneath the checkpoint folder.

    One root per input folder, so jobs over different inputs never share
    versions.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/store/{key}"


def versions(spark: SparkSession, root: str, name: str) -> list[Version]:
    """Committed versions of ``name``, oldest first."""
    return list(_newest_first(spark, root, name))[::-1]


def _newest_first(spark: SparkSession, root: str, name: str) -> Iterator[Version]:
    """Opens each version's files only when it is asked for."""
    base = f"{root.rstrip('/')}/{name}"
    for entry in reversed(list_names(spark, base)):
        m = _VERSION_RE.match(entry)
        vdir = f"{base}/{entry}"
        if m and exists(spark, f"{vdir}/{COMMIT_MARKER}"):
            yield Version(vdir, int(m.group(1)), json.loads(read_text(spark, f"{vdir}/{META_FILE}")))


def latest(spark: SparkSession, root: str, name: str) -> Version | None:
    return next(_newest_first(spark, root, name), None)


def new_version(spark: SparkSession, root: str, name: str) -> tuple[str, int]:
    """Path and sequence number for a fresh, not yet committed version folder."""
    base = f"{root.rstrip('/')}/{name}"
    seqs = [int(m.group(1)) for m in (_VERSION_RE.match(e) for e in list_names(spark, base)) if m]
    seq = (max(seqs) + 1) if seqs else 1
    return f"{base}/v-{seq:010d}-{uuid.uuid4().hex[:8]}", seq


def commit(spark: SparkSession, vdir: str, meta: dict) -> Version:
    """Record ``meta`` and make the version visible to readers."""
    meta = dict(meta, committed_at=time.time())
    write_text(spark, f"{vdir}/{META_FILE}", json.dumps(meta, sort_keys=True))
    write_text(spark, f"{vdir}/{COMMIT_MARKER}", "")
    m = _VERSION_RE.match(vdir.rstrip("/").rsplit("/", 1)[-1])
    return Version(vdir, int(m.group(1)) if m else 0, meta)


def source_version(df: DataFrame) -> str:
    """Fingerprint of the files a DataFrame reads: paths, sizes and modification times.

    Two reads of unchanged files give the same value; any rewrite changes it.
    Listing is metadata only, no data is scanned.
    """
    spark = df.sparkSession
    parts = []
    for f in sorted(df.inputFiles()):
        fs, jpath = _fs(spark, f)
        st = fs.getFileStatus(jpath)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()
