"""Near duplicates: documents linked through chains of at least 85 % equal word shingles.

b-bit MinHash finds the candidates and full shingle sets decide:

1. Each text gives its set of distinct 3-word shingles, 192 minima, 32 band
   keys of 6 minima each, and a signature of the low 2 bits of each minimum.
   Other limits than 85 % have other numbers of bands and minima (``banding``).
2. Documents with equal sets form a class that one of them stands for.
3. Classes that share a band key fall into the same cluster.  A linked pair
   shares none with a probability below one in a million.
4. Inside a cluster, signatures rule out most pairs by counting equal bits,
   corrected for chance, and the full sets confirm the others.  Pairs that are
   already connected are not compared, so a large group of near copies yields
   about one link per document, not all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.groups import attach_group_values
from lectern.llm.words import FACTORS, U64, Words, mix, slices
from lectern.operators.graph import connected_components
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

SHINGLE = 3
PERCENT = 85
MINIMA = 192
MOST_MISSED = 1e-6
# Estimates that are more standard deviations under the limit rule a pair out.
DEVIATIONS = 6.5
CHUNK_SHINGLES = 1 << 20


@cache
def banding(percent: int) -> tuple[int, int]:
    """Number of bands, and of minima in each, that miss a pair at the limit with less than ``MOST_MISSED``.

    The longest bands that 192 minima allow, since long ones bring the fewest
    unlike texts together; limits under 7 % take more minima.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    for rows in range(32, 0, -1):
        hit = (percent / 100) ** rows
        needed = math.ceil(math.log(MOST_MISSED) / math.log1p(-hit)) if hit < 1 else 1
        if needed * rows <= MINIMA:
            return MINIMA // rows, rows
    return needed, 1


@cache
def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands, one row per function."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=U64) * U64(0xD1342543DE82EF95)).astype(np.uint32)
    return (seeds[:count] | np.uint32(1))[:, None], seeds[count:, None]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; A-Z count as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    start, runs = words.runs(size)
    cuts = np.searchsorted(start, words.first)
    sets = []
    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        if a < b or not len(own):
            sets.append(np.unique(runs[a:b]))
        else:
            sets.append(mix(np.array([(own * FACTORS[-len(own) :]).sum()], U64)))
    return sets


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a non-empty set under each of ``count`` hash functions."""
    scale, shift = hash_functions(count)
    low = (shingles >> U64(32)).astype(np.uint32)
    parts = [(low[a : a + 2048] * scale + shift).min(axis=1) for a in range(0, len(low), 2048)]
    return np.min(parts, axis=0) if len(parts) > 1 else parts[0]


def signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size and digest, band keys and packed low bits of every text."""
    bands, rows = banding(percent)
    count = bands * rows
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part["text"], size)
            found = np.array([minima(s, count) if len(s) else np.zeros(count, np.uint32) for s in sets], np.uint32)
            grouped = found.reshape(-1, bands, rows).astype(U64)
            keys = mix((grouped * FACTORS[:rows]).sum(axis=2) + np.arange(bands, dtype=U64) * FACTORS[rows])
            low = (found * np.uint32(0x9E3779B1)) >> np.uint32(30)
            planes = np.concatenate([np.packbits(low & 1, axis=1), np.packbits(low >> 1, axis=1)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["text_digest"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).hexdigest() for s in sets]),
                    pa.ListArray.from_arrays(np.arange(0, bands * len(sets) + 1, bands, dtype=np.int32), keys.view(np.int64).ravel()),
                    pa.array([p.tobytes() for p in planes], pa.binary()),
                ],
                names=["doc_id", "text_digest", "n_shingles", "set_digest", "bands", "bits"],
            )


def links(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], bits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among the members of one cluster, as pairs of ids.

    ``side`` is 0 or 1 for members of two different parts of a cluster, of which
    only pairs across are wanted, and all 0 otherwise.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    half, count = bits.shape[1] // 2, math.prod(banding(percent))
    # Two bits are equal by chance in a quarter of the minima that differ.
    limit = 0.25 + 0.75 * percent / 100
    limit -= DEVIATIONS * math.sqrt(limit * (1 - limit) / count)
    across, label, found = side.any(), np.arange(n), []
    for i in range(n):
        other = label != label[i]
        if across:
            other &= side != side[i]
        other &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(other)
        if len(near):
            differ = bits[near] ^ bits[i]
            equal = 1 - np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1) / count
            near = near[equal >= limit]
        if not len(near):
            continue
        a, b = np.searchsorted(every, sets[i], "left"), np.searchsorted(every, sets[i], "right")
        at = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
        common = np.bincount(owner[at], minlength=n)[near]
        near = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
        for group in np.unique(label[near]):
            found.append((int(ids[i]), int(ids[near[label[near] == group][0]])))
            label[label == group] = label[i]
    return found


def link_clusters(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Runs ``links`` on each run of rows of the same unit, which may span batches; a class counts once."""
    unit, rows = None, []

    def close() -> pa.RecordBatch:
        ids, side, sets, bits = zip(*rows, strict=True)
        sets = [np.frombuffer(s, U64) for s in sets]
        pairs = links(np.array(ids), np.array(side), sets, np.frombuffer(b"".join(bits), np.uint8).reshape(len(ids), -1), percent)
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["src", "dst"])

    for batch in batches:
        units = zip(*(batch[c].to_pylist() for c in ("cluster", "a", "b")), strict=True)
        values = zip(*(batch[c].to_pylist() for c in ("class_id", "side", "shingles", "bits")), strict=True)
        for key, row in zip(units, values, strict=True):
            if key != unit:
                if len(rows) > 1:
                    yield close()
                unit, rows = key, []
            if not rows or rows[-1][0] != row[0]:
                rows.append(row)
    if len(rows) > 1:
        yield close()


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """``node, component``: classes connected through shared band keys."""
    keys = classes.select("class_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("class_id").alias("leader"), F.max("class_id").alias("last"))
    shared = materialize(shared.where("leader < last").select("band", "leader"))
    # A class hangs on the first of its leaders, and so do its other leaders, which are the same for many classes.
    leaders = keys.join(shared, "band").groupBy("class_id").agg(F.array_sort(F.collect_set("leader")).alias("leaders"))
    dst = F.col("leaders")[0].alias("dst")
    edges = leaders.select(F.col("class_id").alias("src"), dst)
    edges = edges.unionByName(leaders.select(F.explode("leaders").alias("src"), dst).distinct())
    return connected_components(edges.where("src != dst"))


def mark_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_digest, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles share at
    least ``percent`` of their union; a component is everything connected by
    links, named after its smallest id, which is the document that stays.

    Texts without words, or null, are linked with nothing and stay.  Rows that
    share an id, or have none, are documents of their own, told apart by their
    texts: of a component's rows with the smallest id the one with the smallest
    text digest stays, and rows without an id go before those with one.  Rows equal
    in id and text stay or go together.  An empty table gives an empty result.
    A cluster with more than a million shingles is compared in parts, every
    part with every other, so no task holds a whole large cluster.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_digest")
    texts = docs.select(F.col("doc_id").cast("long"), "text", digest)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return signatures(batches, size, percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                packed = pa.array([s.tobytes() for s in shingle_sets(part["text"], size)], pa.binary())
                kept = [part.column(c) for c in ("class_id", "cluster", "parts", "bits")]
                yield pa.RecordBatch.from_arrays([*kept, packed], ["class_id", "cluster", "parts", "bits", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return link_clusters(batches, percent)

    signed = texts.mapInArrow(
        sign, "doc_id long, text_digest string, n_shingles long, set_digest string, bands array<long>, bits binary"
    )
    signed = materialize(signed.withColumn("row", F.monotonically_increasing_id()))
    usable = F.col("n_shingles") > 0
    members = materialize(attach_group_values(signed.where(usable), "set_digest", {"class_id": F.min("row")}))
    classes = members.where("row = class_id")
    clusters = candidate_clusters(classes).select(F.col("node").alias("class_id"), F.col("component").alias("cluster"))
    clustered = classes.join(clusters, "class_id").select("class_id", "doc_id", "text_digest", "cluster", "n_shingles", "bits")
    sizes = clustered.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("parts"))
    wanted = materialize(clustered.join(sizes, "cluster").drop("n_shingles"))
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_digest"] == wanted["text_digest"])
    full = texts.join(wanted, same).select("class_id", "cluster", "parts", "bits", "text")
    full = full.mapInArrow(sets, "class_id long, cluster long, parts int, bits binary, shingles binary")
    own = F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int")
    pairs = (
        full.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("a", F.least("own", "other"))
        .withColumn("b", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") > F.col("a")).cast("int"))
        .repartition("cluster", "a", "b")
        .sortWithinPartitions("cluster", "a", "b", "class_id")
        .select("cluster", "a", "b", "class_id", "side", "shingles", "bits")
        .mapInArrow(link, "src long, dst long")
    )
    components = connected_components(materialize(pairs)).select(F.col("node").alias("class_id"), "component")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_digest")
    placed = members.join(components, "class_id", "left").select(
        "doc_id", "text_digest", "n_shingles", F.coalesce("component", "class_id").alias("component"), place.alias("place")
    )
    placed = attach_group_values(materialize(placed), "component", {"first": F.min("place")}).select(
        "doc_id", "text_digest", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("place") == F.col("first")).alias("kept")
    )
    alone = signed.where(~usable).select("doc_id", "text_digest", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return placed.unionByName(alone)


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row; see ``mark_near_duplicates``."""
    return mark_near_duplicates(docs, size, percent).drop("text_digest")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    Null texts, repeated rows, ties and empty tables are treated as
    ``mark_near_duplicates`` says.
    """
    gone = mark_near_duplicates(docs, size, percent).where(~F.col("kept"))
    gone = gone.select(F.col("doc_id").alias("_dropped"), F.col("text_digest").alias("_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["_dropped"]) & (F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == gone["_digest"])
    return docs.join(gone, same, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates in ``documents`` and the one that stays of each."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
