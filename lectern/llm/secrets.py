"""Secrets in texts: assigned passwords and keys, access keys, long hex strings, and random-looking strings.

Ordinary words take few tokens of a byte-pair vocabulary for their length;
random strings fall apart into many.  A string with few characters per token is
therefore reported as ``random``, whatever characters it is made of, unless it
has the form of a digest or joins words, dates and short numbers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import table_path

KINDS = ("assign", "access", "hex", "random")
NAMES = re.compile("passw|secret|token|api_?key", re.IGNORECASE)
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# A greedy run that is too short has no longer one inside, so the length is part of the pattern.
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
LEAST_VALUE = 6

STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests (MD5, SHA-1, SHA-2) and UUIDs.
DIGEST = re.compile(
    "[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    "|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
)
# Years, dates and numbers of one or two digits.
NUMBER = re.compile("(19|20)[0-9]{2}([0-9]{4})?|[0-9]{1,2}")
CHARACTERS_PER_TOKEN = 2.2
CHARACTERS_PER_WORD_TOKEN = 2.5
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str):
    """A ``tiktoken`` encoding from a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the patterns find; kinds are places in ``KINDS``."""
    found = []
    if NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def is_word(part: str, encoding) -> bool:
    """Whether letters of any case read as a word: one token, or few for their number."""
    tokens = len(encoding.encode_ordinary(f" {part.lower()}"))
    return part.isalpha() and (tokens == 1 or len(part) >= CHARACTERS_PER_WORD_TOKEN * tokens)


def is_name(string: str, encoding) -> bool:
    """Whether ``string`` joins two or more parts, all of them words, dates or short numbers."""
    parts = [part for part in re.split("[+/_=-]", string) if part]
    return len(parts) > 1 and all(NUMBER.fullmatch(part) or is_word(part, encoding) for part in parts)


def random_spans(text: str, encoding, least: float = CHARACTERS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Long strings with fewer than ``least`` characters per token that are no digest and no name."""
    found = []
    for m in STRING.finditer(text):
        string = m[0]
        if not DIGEST.fullmatch(string):
            # In parts, since one very long string takes the tokenizer more than its share of time.
            tokens = sum(len(encoding.encode_ordinary(string[a : a + 512])) for a in range(0, len(string), 512))
            if len(string) < least * tokens and not is_name(string, encoding):
                found.append((m.start(), 3, m.end()))
    return found


def find_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind, start, end`` by start and kind, for every document.

    Places count code points, ends are exclusive.  Null and empty texts have no
    spans; every row is judged by itself, whatever its id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks_file)
        for batch in batches:
            spans = []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = sorted(pattern_spans(text) + random_spans(text, encoding))
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each of ``documents``: counts by pattern, all spans, and a digest of the patterns' spans."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")), ranks)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
