"""Repeated passages: words of a document that an earlier document already has in a run of 13.

Hashing every 13-word window of a corpus would mean shuffling one hash per
word.  A difference cover avoids that: 7-word anchors are hashed only where
the word position modulo 7 is 1, 2 or 4.  For any two positions some shift
below 7 brings both onto the cover, so two equal windows share an anchor that
starts at most 6 words in.  Only windows around anchors that another document
has as well are then hashed whole and compared.

Hashes travel packed, one row per task buffer and bucket.  What a buffer can
settle on its own never leaves it: of a passage that is everywhere, each buffer
sends one hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import FACTORS, U64, Words, mix, slices
from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

WINDOW = 13
PERIOD, COVER = 7, (1, 2, 4)
ANCHOR = WINDOW - PERIOD + 1
BUFFER = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]
FOUND = "doc_id long, hashes binary"
PACKED = "kind int, bucket int, hashes binary, docs binary"
PACKED_KINDS = pa.schema({"kind": pa.int32(), "bucket": pa.int32(), "hashes": pa.binary(), "docs": pa.binary()})
ASK, TELL, FOUND_HERE = range(3)


def anchors(words: Words) -> Pairs:
    """First words and hashes of the runs that start on the cover."""
    start, hashes = words.runs(ANCHOR)
    place = start - words.first[:-1][words.text_of()[start]]
    on_cover = np.isin(place % PERIOD, COVER)
    return start[on_cover], hashes[on_cover]


def spread(values: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each value."""
    return (mix(values.view(U64) ^ FACTORS[40]) % U64(buckets)).astype(np.int64)


def pack(kind: int, to: np.ndarray, hashes: np.ndarray, docs: np.ndarray, short: bool) -> list[dict]:
    """A row of ``PACKED`` for each bucket; ``short`` sends only half of each hash."""
    hashes = hashes.astype(np.uint32) if short else hashes
    order = np.lexsort((docs, to))
    to, hashes, docs = to[order], hashes[order], docs[order]
    cuts = [0, *(np.flatnonzero(np.diff(to)) + 1), len(to)]
    return [
        {"kind": kind, "bucket": int(to[a]), "hashes": hashes[a:b].tobytes(), "docs": docs[a:b].tobytes()}
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        if a < b
    ]


def settle(hashes: np.ndarray, docs: np.ndarray, buckets: int, earlier: bool) -> list[dict]:
    """Rows of ``PACKED`` for one buffer of hashes and their documents.

    ``FOUND_HERE`` are documents whose hash is known to be wanted: with
    ``earlier``, because the buffer holds a smaller document with the same hash;
    otherwise because it holds any other.  The smallest document of each hash
    goes to the hash's bucket, to ``ASK`` or, if it is settled as well, to ``TELL``.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[fresh], docs[fresh]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    known = np.zeros(len(hashes), bool)
    if not earlier:
        known[:-1] = first[:-1] & ~first[1:]
    here, ask, tell = ~first | known, first & ~known, first & known
    return [
        *pack(FOUND_HERE, spread(docs[here], buckets), hashes[here], docs[here], not earlier),
        *pack(ASK, spread(hashes[ask], buckets), hashes[ask], docs[ask], not earlier),
        *pack(TELL, spread(hashes[tell], buckets), hashes[tell], docs[tell], not earlier),
    ]


def by_document(hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Rows of ``FOUND``."""
    order = np.argsort(docs, kind="stable")
    hashes, docs = hashes[order], docs[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(docs)) + 1]) if len(docs) else np.zeros(0, int)
    lists = [x.tobytes() for x in np.split(hashes, cuts[1:])] if len(docs) else []
    return pa.RecordBatch.from_arrays([pa.array(docs[cuts], pa.int64()), pa.array(lists, pa.binary())], ["doc_id", "hashes"])


def _match(docs: DataFrame, find: Callable[[pa.RecordBatch], Pairs], earlier: bool) -> DataFrame:
    """``FOUND``: per document, its hashes that another (or with ``earlier``, a smaller) document has.

    ``find`` gives the hashes in a batch and the id of each one's document.
    Without ``earlier`` only half of each hash travels.  Together with the
    bucket that tells nearly all apart, and the few that it doesn't only add
    windows for the exact second pass to compare.
    """
    kind_of = U64 if earlier else np.uint32
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Pairs] = []

        def flush() -> pa.RecordBatch:
            rows = settle(*(np.concatenate(x) for x in zip(*held, strict=True)), buckets, earlier)
            held.clear()
            return pa.RecordBatch.from_pylist(rows, PACKED_KINDS)

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(find(part))
                if sum(len(h) for h, _ in held) >= BUFFER:
                    yield flush()
        if held:
            yield flush()

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = table["hashes"].to_pylist()
        kind = np.repeat(table["kind"].to_numpy(), [len(x) // np.dtype(kind_of).itemsize for x in lists])
        return kind, np.frombuffer(b"".join(lists), kind_of), np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)

    def answer(table: pa.Table) -> pa.Table:
        kind, hashes, docs = unpack(table)
        order = np.lexsort((docs, hashes, kind == FOUND_HERE))
        kind, hashes, docs = kind[order], hashes[order], docs[order]
        wanted, n = kind == FOUND_HERE, np.count_nonzero(kind != FOUND_HERE)
        if n:
            first = np.flatnonzero(np.concatenate([[True], hashes[1:n] != hashes[: n - 1]]))
            sizes = np.diff([*first, n])
            if earlier:
                wanted[:n] = docs[:n] > np.repeat(docs[first], sizes)
            else:
                several = (docs[first] != docs[first + sizes - 1]) | np.logical_or.reduceat(kind[:n] == TELL, first)
                wanted[:n] = np.repeat(several, sizes) & (kind[:n] == ASK)
        hashes, docs = hashes[wanted], docs[wanted]
        return pa.Table.from_pylist(pack(FOUND_HERE, spread(docs, buckets), hashes, docs, False), PACKED_KINDS)

    def gather(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([by_document(*unpack(table)[1:])])

    answered = docs.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(answer, PACKED)
    # Stored, so that the space of the large shuffles before can be reused.
    return materialize(answered.groupBy("bucket").applyInArrow(gather, FOUND))


def _listed(part: pa.RecordBatch, words: Words, start: np.ndarray, hashes: np.ndarray, kind: type = U64) -> np.ndarray:
    """The entries of ``start`` whose hash is listed for their own document in the column ``hashes``."""
    hashes = hashes.astype(kind)
    cuts, found = np.searchsorted(start, words.first), [np.zeros(0, np.int64)]
    for i, listed in enumerate(part["hashes"].to_pylist()):
        if listed:
            own = slice(cuts[i], cuts[i + 1])
            found.append(start[own][np.isin(hashes[own], np.frombuffer(listed, kind))])
    return np.concatenate(found)


def _owners(part: pa.RecordBatch, words: Words, start: np.ndarray) -> np.ndarray:
    return part["doc_id"].to_numpy()[words.text_of()[start]]


def _anchors_in(part: pa.RecordBatch) -> Pairs:
    words = Words(part["text"])
    start, hashes = anchors(words)
    return hashes, _owners(part, words, start)


def _windows_around(part: pa.RecordBatch) -> Pairs:
    """Whole windows that contain an anchor listed for their document."""
    words = Words(part["text"])
    near = np.zeros(len(words.hashes) + PERIOD, bool)
    shared = _listed(part, words, *anchors(words), np.uint32)
    for shift in range(PERIOD):
        near[np.maximum(shared - shift, 0)] = True
    start, hashes = words.runs(WINDOW)
    wanted = near[start]
    return hashes[wanted], _owners(part, words, start[wanted])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each text without the passages that a smaller ``doc_id`` has.

    A word goes if one of the 13-word windows over it also starts in a document
    with a smaller id, judged on the texts as given.  The words that stay are
    joined by single spaces.  Null, empty and short texts lose nothing; neither
    do rows without an id, which no other row is compared with.  Rows that
    repeat an id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.where("doc_id is not null")
    shared = _match(known, _anchors_in, earlier=False)
    repeated = _match(known.join(shared, "doc_id"), _windows_around, earlier=True)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"])
                gone = np.zeros(len(words.hashes) + 1, np.int64)
                start = _listed(part, words, *words.runs(WINDOW))
                np.add.at(gone, start, 1)
                np.add.at(gone, start + WINDOW, -1)
                gone = np.cumsum(gone)[:-1] > 0
                before = np.concatenate([[0], np.cumsum(gone)])[words.first]
                left = []
                for i, text in enumerate(part["text"].to_pylist()):
                    own = (text or "").encode().split()
                    if before[i] < before[i + 1]:
                        own = [w for w, g in zip(own, gone[words.first[i] : words.first[i + 1]].tolist(), strict=True) if not g]
                    left.append(b" ".join(own).decode())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(left, pa.string()), pa.array(np.diff(words.first)), pa.array(np.diff(before))],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    listed = texts.join(repeated, "doc_id", "left")
    return listed.mapInArrow(clean, "doc_id long, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats earlier documents, and a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
