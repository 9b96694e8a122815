"""Benchmark decontamination: documents that hold a benchmark item, give or take a few edits.

An item may differ from a document's passage in up to ``k`` characters.  Split
into ``k + 1`` pieces, at least one piece must then be there unchanged.  One
automaton finds all pieces in one pass over a text; Myers' bit-parallel edit
distance decides around each hit.  ``k`` follows from the item's length alone, and
a passage begins and ends where words do.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import table_path

ERROR_RATE = 0.05
# Letters, digits and underscores, but for scripts that put no spaces between words.
JOINED = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")
BLOCK_CHARS = 4 << 20


def normalise(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(length: int, errors: int) -> list[tuple[int, int]]:
    """``errors + 1`` adjoining ranges that cover ``length`` characters."""
    cuts = [i * length // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def on_border(text: str, at: int) -> bool:
    """Whether place ``at`` of ``text`` isn't inside a word."""
    return not (0 < at < len(text) and JOINED.match(text, at - 1) and JOINED.match(text, at))


def passage_distance(item: str, text: str, reach: int) -> int:
    """The least edit distance between ``item`` and a beginning of ``text``, ``reach`` characters at most, that ends no word midway."""
    masks = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = full, 0, len(item)
    least = distance
    for end, c in enumerate(text[:reach], 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = (minus | ~(across | plus)) & full, plus & across
        distance += (up & top > 0) - (down & top > 0)
        if distance < least and on_border(text, end):
            least = distance
        up, down = (up << 1 | 1) & full, down << 1 & full
        plus, minus = (down | ~(vertical | up)) & full, up & vertical
    return least


class Finder:
    """Finds benchmark items in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items = [(i, text, int(len(text) * error_rate)) for i, text in items]
        places = defaultdict(list)
        for n, (_, text, errors) in enumerate(self.items):
            for a, b in pieces(len(text), errors):
                places[text[a:b]].append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """``item_id, distance`` of each item that ``text`` holds."""
        begins = defaultdict(set)
        for end, (length, where) in self.automaton.iter(text):
            for n, offset in where:
                begins[n].add(end + 1 - length - offset)
        found = []
        for n, starts in begins.items():
            item_id, item, errors = self.items[n]
            least, reach, checked = errors + 1, len(item) + errors, 0
            # Passages that repeat within the text are compared once.
            seen = set()
            for start in sorted(starts):
                for at in range(max(checked, start - errors), min(start + errors, len(text)) + 1):
                    passage = text[at : at + reach + 1]
                    if on_border(text, at) and passage not in seen:
                        seen.add(passage)
                        least = min(least, passage_distance(item, passage, reach))
                checked = max(checked, start + errors + 1)
                if not least:
                    break
            if least <= errors:
                found.append((item_id, least))
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, distance``: every benchmark item that a document's text holds.

    Case and white space don't count.  ``distance`` is the number of characters
    that differ, up to ``error_rate`` of the item's length, between the item and a
    passage of whole words.  Null and
    empty items are nowhere, null and empty texts hold nothing; repeated rows are
    reported each time.

    Items are taken in blocks of about four million characters, one pass over
    the documents each, so a task never holds more of the benchmark than that.
    """
    return _find(docs, benchmark, error_rate).select("doc_id", "item_id", "distance")


def _find(docs: DataFrame, benchmark: DataFrame, error_rate: float) -> DataFrame:
    """What ``find_benchmark_items`` returns, and the ``text_sha256`` of each document."""
    text = F.col("text")
    usable = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    total = usable.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    found = None
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r["item_id"], t) for r in rows if (t := normalise(r["text"]))]
        hits = _scan(docs, items, error_rate)
        found = hits if found is None else found.unionByName(hits)
    return found


def _scan(docs: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items, error_rate) if items else None
        for batch in batches if finder else ():
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                hits = finder.find(normalise(text.as_py()))
                digest = hashlib.sha256(text.as_py().encode()).hexdigest() if hits else None
                rows += [(doc_id.as_py(), digest, *hit) for hit in hits]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_sha256", "item_id", "distance"])

    schema = "doc_id long, text_sha256 string, item_id long, distance long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns unchanged.

    Rows are told apart by id and text, so one that goes takes no other text with
    it that has the same id or none either.
    """
    hits = _find(docs, benchmark, ERROR_RATE)
    hits = hits.select(F.col("doc_id").alias("_hit"), F.col("text_sha256").alias("_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(hits["_hit"]) & (F.sha2(docs["text"], 256) == hits["_digest"])
    return docs.join(hits, same, "left_anti")


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    tables = [spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")]
    return find_benchmark_items(*tables)
