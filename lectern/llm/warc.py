"""Web archives: pages as WARC files, and one index of all captures in URL and time order.

Every archive file comes with its captures sorted, a run.  The runs of all
files are then merged by URL key and time with a tree of losers, one task per
range of keys, into capture histories that are ordered across the whole corpus.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.groups import attach_group_values
from lectern.llm.token_files import open_uri
from lectern.llm.url_filter import host_of, path_of
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize, run_dir

RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)
ARCHIVE_BYTES = 64 << 20
RANGE_CAPTURES = 100_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "run string, place long, url_key string, captured string, page_id long, path string, at long, size long"


INDEX_KINDS = {
    name: pa.string() if kind == "string" else pa.int64() for name, kind in (column.split() for column in INDEX.split(", "))
}


def record_bytes(page: dict, captured: str) -> bytes:
    """One WARC record of a page, compressed by itself."""
    payload = b"" if page["revisit"] else page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": captured,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    if page["revisit"]:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{page['response_id']}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict:
    """What ``record_bytes`` wrote; the digest of a stored payload is checked."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        page = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(page) if page else None

    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def merge_runs(runs: list[list]) -> Iterator:
    """Merges sorted lists with a tree of losers: after each output, one path to the root is played again."""
    k = len(runs)
    heads = [0] * k
    losers = [-1] * k

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` comes before ``b``; an exhausted run comes last."""
        if heads[b] == len(runs[b]) or heads[a] == len(runs[a]):
            return heads[a] < len(runs[a])
        return runs[a][heads[a]] <= runs[b][heads[b]]

    def play(run: int) -> int:
        """Sends a run up from its leaf; it stays where it loses and the other goes on."""
        node = (run + k) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = run
                return -1
            if not beats(run, other):
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and heads[winner] < len(runs[winner]):
        yield runs[winner][heads[winner]]
        heads[winner] += 1
        winner = play(winner) if k > 1 else winner


def url_key(url: str) -> Column:
    """Sorts URLs by domain from the top down, then by path."""
    return F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), path_of(url))


def write_archives(pages: DataFrame, folder: str, captured: str, least_bytes: int = 0) -> DataFrame:
    """Writes a WARC record per row of ``pages`` and returns the sorted runs of their index.

    Of equal payloads of at least ``least_bytes``, the largest ``page_id`` is
    stored and the others refer to it.  Null html is an empty payload.  Rows
    without an id are stored, unless a row with an id has the same payload.
    ``captured`` is the time of the crawl.  Files of failed attempts are in no run.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        url_key("url").alias("url_key"),
        html.cast("binary").alias("payload"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("bytes"),
    )
    marked = attach_group_values(rows, "digest", {"response_id": F.max("page_id")})
    revisit = (F.col("bytes") >= least_bytes) & F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, at, run = None, "", 0, []

        def close() -> pa.RecordBatch:
            out.close()
            run.sort()
            rows = [
                dict(zip(INDEX_KINDS, (path, n, key, date, None if page < 0 else page, path, *where), strict=True))
                for n, (key, date, page, *where) in enumerate(run)
            ]
            return pa.RecordBatch.from_pylist(rows, pa.schema(INDEX_KINDS))

        for batch in batches:
            for i in range(batch.num_rows):
                page = batch.slice(i, 1).to_pylist()[0]
                if out is None:
                    path, at, run = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                    out = store.open_output_stream(open_uri(path)[1], compression=None)
                data = record_bytes(page, captured)
                out.write(data)
                run.append((page["url_key"] or ")", captured, -1 if page["page_id"] is None else page["page_id"], at, len(data)))
                at += len(data)
                if at >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return materialize(marked.withColumn("revisit", revisit).mapInArrow(write, INDEX))


def capture_histories(runs: DataFrame) -> DataFrame:
    """The captures of all runs ordered by URL key, time and page, partition after partition.

    A task merges about ``RANGE_CAPTURES`` captures, however many there are.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for run, *entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key, captured, page_id, *where = entry[1:]
                held.setdefault(run, []).append((key, captured, -1 if page_id is None else page_id, *where))
        kinds = {name: kind for name, kind in INDEX_KINDS.items() if name not in ("run", "place")}
        for part in batched(merge_runs(list(held.values())), 10_000):
            rows = [
                dict(zip(kinds, (key, date, None if page < 0 else page, *where), strict=True)) for key, date, page, *where in part
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    # The page is part of the range, so one much captured URL is spread as well.
    count = runs.count() // RANGE_CAPTURES + 1
    ranges = runs.repartitionByRange(count, "url_key", "captured", "page_id").sortWithinPartitions("run", "place")
    return ranges.mapInArrow(merge, INDEX.split(", ", 2)[2])


def read_records(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of the listed captures.

    Each archive is read by one task, and there are as many tasks as archives.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            found = []
            for path, at, size in zip(*(batch[c].to_pylist() for c in ("path", "at", "size")), strict=True):
                if path != opened:
                    store, inside = open_uri(path)
                    opened, source = path, store.open_input_file(inside)
                source.seek(at)
                found.append(parse_record(source.read(size)))
            yield pa.RecordBatch.from_pylist(found, RECORD)

    places = materialize(captures.select("path", "at", "size"))
    archives = places.select("path").distinct().count()
    by_file = places.repartition(max(archives, 1), "path").sortWithinPartitions("path", "at")
    return by_file.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives ``pages`` and reads every record back through the merged index."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    runs = write_archives(pages, run_dir(spark, "archives"), "1970-01-01T00:00:00Z")
    return read_records(capture_histories(runs))
