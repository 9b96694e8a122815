"""Operators on documents, against plain computations over small, awkward rows made up for the tests."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lectern.llm import (
    decontaminate,
    exact_dedup,
    near_dedup,
    packing,
    passages,
    quality,
    secrets,
    token_counts,
    token_files,
)

SCHEMA = "doc_id long, text string, kept string, bits int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{i}" for i in range(40))
# A made-up string in the form of an assigned secret.
INVENTED = 'token = "0123456789abcdef01234567"'


def texts() -> dict[int, str | None]:
    near = PASSAGE + " " + " ".join(f"n{i}" for i in range(60))
    return {
        1: "Same text, ÀÉ",
        2: "SAME TEXT, ÀÉ",
        3: "same text, àé",
        4: None,
        5: "",
        6: " \t\n",
        7: "one",
        8: "ONE",
        9: near,
        10: near + " tail",
        11: f"before {PASSAGE} after",
        12: f"x {PASSAGE[:60]} y",
        13: "long " * 3000,
        14: f"日本語 {INVENTED} é\x1cq " + "z" * 3000,
        15: near,
        16: "a  <|endoftext|>\n\n<|startoftext|> b",
    }


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_equal_texts(docs, nothing):
    groups = collections.defaultdict(list)
    for i, t in texts().items():
        groups[(t or "").translate(LOWER)].append(i)
    want = [
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    ]
    assert rows(exact_dedup.mark_copies(docs)) == sorted(want)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_equal_texts_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (3, "b"), (3, "b")], "doc_id long, text string")
    kept = exact_dedup.mark_copies(docs).where("kept").groupBy("doc_id").count()
    assert {tuple(r) for r in kept.collect()} == {(None, 2), (3, 2)}


def test_rows_without_ids_are_dropped_by_their_own_text(spark, data_root):
    def left(found) -> list[tuple]:
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    table = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (3, "A"), (4, "c"), (4, "d"), (5, "C")], table)
    assert left(exact_dedup.drop_copies(docs)) == [(3, "A"), (4, "d"), (5, "C"), (None, "b")]

    item = "the quick brown fox jumps over the lazy dog while seven wizards boil soup"
    docs = spark.createDataFrame([(None, f"a {item}"), (None, "clean"), (None, None), (4, item), (4, "clean")], table)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert left(decontaminate.drop_contaminated(docs, items)) == [(4, "clean"), (None, "clean"), (None, None)]

    known, labels = [spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")) for t in ("documents", "labels")]
    judged = quality.score_documents(known, labels).join(known, "doc_id").orderBy("doc_id")
    low, good = [judged.where(f"predicted = {p}").first()["text"] for p in (0, 1)]
    docs = known.select("doc_id", "text").union(spark.createDataFrame([(None, low), (None, good)], table))
    assert left(quality.drop_low_quality(docs, labels).where("doc_id is null")) == [(None, good)]


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, nothing, size, percent):
    sets = {i: shingles(t, size) for i, t in texts().items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    want = sorted((i, len(sets[i]), g, g == i) for i, g in group.items())
    assert rows(near_dedup.near_duplicates(docs, size, percent)) == want
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_bands_miss_less_than_one_pair_in_a_million():
    for percent in range(1, 101):
        bands, length = near_dedup.banding(percent)
        assert (1 - (percent / 100) ** length) ** bands <= 1e-6


def test_near_duplicates_at_half_of_all_shingles(spark):
    # 40 pairs that share 100 of 190 words each.
    pairs = [(2 * p + k, " ".join(f"p{p}w{i}" for i in range(45 * k, 45 * k + 145))) for p in range(40) for k in (0, 1)]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 1, 50).select("doc_id", "component_id")
    assert rows(found) == [(i, i - i % 2) for i in range(80)]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    words = [" ".join(f"{t}{i}" for i in range(60)) for t in "abc"]
    held = [
        (5, words[0] + " x"), (5, words[1]), (4, words[0]), (None, words[1] + " y"), (None, words[2]),
        (None, words[0] + " z"), (7, words[2]), (7, words[2]), (8, None), (8, ""), (9, "own text"),
    ]
    docs = spark.createDataFrame(held, "doc_id long, text string")
    left = [(4, words[0]), (5, words[1]), (7, words[2]), (7, words[2]), (8, None), (8, ""), (9, "own text")]
    assert sorted(map(tuple, near_dedup.drop_near_duplicates(docs).collect()), key=str) == sorted(left, key=str)
    found = near_dedup.near_duplicates(docs, 5, 80).select("component_id").collect()
    assert sorted(r.component_id for r in found) == [4, 4, 4, 5, 5, 7, 7, 7, 8, 8, 9]
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_across_two_parts_of_a_cluster():
    sets = [np.arange(100, dtype=np.uint64) + shift for shift in (0, 3, 6, 500)]
    bits = np.zeros((4, 48), np.uint8)
    ids = np.arange(4)
    assert near_dedup.links(ids, np.array([0, 0, 1, 1]), sets, bits, 85) == [(0, 2), (1, 2)]
    assert near_dedup.links(ids, np.zeros(4, int), sets, bits, 99) == []


def test_repeated_passages(docs, nothing):
    first, want = {}, []
    for i, t in sorted(texts().items()):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone[k : k + 13] = [True] * 13
        want.append((i, " ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone)))
    assert rows(passages.remove_repeated_passages(docs)) == want
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_token_files_read_back(docs, nothing, scratch_dir):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted(texts().items()):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), ids.tobytes()))
        start += len(ids)
    found = token_files.read_token_files(token_files.write_token_files(docs, path, 2, scratch_dir))
    assert [(*r[:3], bytes(r[3])) for r in rows(found)] == want
    assert token_files.write_token_files(nothing, path, 2, scratch_dir).count() == 0


def test_token_counts(docs, nothing):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    tokenizer, want = Tokenizer.from_file(path), []
    for i, t in sorted(texts().items()):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 100))
    assert rows(token_counts.count_tokens(docs, path, 100)) == want
    assert token_counts.count_tokens(nothing, path).count() == 0
    long = pa.array([None, "ab cd é, " * 50, "", "x" * 999, "a\u3000b " * 40])
    parts, owner = token_counts.split_long(long, 64)
    joined = ["".join(p for p, o in zip(parts.to_pylist(), owner, strict=True) if o == i) for i in range(5)]
    assert joined == [t or "" for t in long.to_pylist()]
    assert max(len(p.encode()) for p, o in zip(parts.to_pylist(), owner, strict=True) if o != 3) < 80


def test_packed_sequences(docs, nothing):
    from tokenizers import Tokenizer

    path, capacity = vocabulary("byte_bpe_50k.json"), 256
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path, 0, capacity).collect():
        pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts().items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i])
        assert b"".join(p[2] for p in own) == ids.tobytes()
        assert all(len(p[2]) == 4 * capacity for p in own[1:])
    for slots in sequences.values():
        ends = [0]
        for offset, length in sorted(slots):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    assert packing.pack_documents(nothing, path).count() == 0


def test_secrets(docs):
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, vocabulary("byte_bpe_50k.tiktoken")).collect()}
    start = texts()[14].index("token")
    value = start + INVENTED.index("0")
    assert found[14][:2] == [("assign", start, start + len(INVENTED) - 1), ("hex", value, value + 24)]
    assert set(found) == set(texts()) and not any(found[i] for i in found if i != 14)


def test_random_strings_but_no_names_or_digests():
    encoding = secrets.load_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    # The first string is made up.
    text = "q7Zx9Kp2Lm4Vt8Rw3Yb6Nc1 read_user_settings_from_file_2 d41d8cd98f00b204e9800998ecf8427e"
    assert secrets.random_spans(text, encoding) == [(0, 3, 23)]
    assert secrets.random_spans("a1" * 20_000 + "!", encoding) is not None


def test_random_strings_of_few_kinds_of_characters():
    encoding = secrets.load_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    rng = np.random.default_rng(3)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # All keys are made up.
    for characters in (upper + lower, upper, upper + "234567", lower + "0123456789"):
        for length in (24, 33):
            for _ in range(50):
                key = "".join(rng.choice(list(characters), length))
                assert secrets.random_spans(f"key {key}.", encoding) == [(4, 3, 4 + length)]
    assert secrets.random_spans("getHttpResponseCodeFromUrl org/apache/spark/sql/catalyst", encoding) == []
    assert secrets.random_spans("MAX_RETRY_COUNT_PER_HOST 2026-03-01/2026-04-15 20260301_20260415-v", encoding) == []


def edit_distance(item: str, text: str) -> int:
    """To the nearest beginning of ``text`` that is followed by a space or the end, or ends with one."""
    row = list(range(len(text) + 1))
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(n for j, n in enumerate(row) if j in (0, len(text)) or " " in text[j - 1 : j + 1])


def test_benchmark_items_with_edits(spark, docs, nothing):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil a pot of soup"
    changed = item.replace("brown", "brwn").replace("seven", "sevxn").upper().replace(" ", "\n ")
    broken = item.replace("o", "00")
    held = spark.createDataFrame([(1, f"a {item} b"), (2, f"c{changed}d"), (3, broken), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    assert rows(decontaminate.find_benchmark_items(held, items)) == [(1, 7, 0), (2, 7, 4)]
    assert rows(decontaminate.drop_contaminated(held, items).select("doc_id")) == [(3,), (4,)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_items(docs, none).count() == 0
    assert decontaminate.find_benchmark_items(nothing, items).count() == 0
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = ("".join(rng.choice(list("ab "), n)) for n in (rng.integers(1, 12), rng.integers(0, 20)))
        assert decontaminate.passage_distance(a, b, len(b)) == edit_distance(a, b)


def test_short_benchmark_items_as_whole_words(spark):
    texts = ["So: WHO  wrote\nFaust? He", "who wrote fausts", "xwho wrote faust", "who wrot faust", "他问谁写了浮士德吗", "who wrote faust"]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "Who wrote Faust?"), (2, "who wrote faust"), (3, "谁写了浮士德"), (4, " "), (5, ""), (6, None)]
    found = decontaminate.find_benchmark_items(held, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == [(0, 1, 0), (0, 2, 0), (4, 3, 0), (5, 2, 0)]


def test_edits_follow_from_the_length(spark):
    """Items around every length at which one more edit is allowed, against plain edit distance."""
    text = " ".join(f"word{i}" for i in range(20))
    for length in (19, 20, 39, 40, 41, 60):
        finder = decontaminate.Finder([(1, text[:length].strip())], decontaminate.ERROR_RATE)
        item = finder.items[0][1]
        for edits in range(4):
            broken = item[:3] + "#" * edits + item[3 + edits :]
            assert finder.find(f"so: {broken}, yes") == ([(1, edits)] if edits <= len(item) // 20 else [])


def test_quality_on_held_out_labels(spark, data_root, nothing):
    tables = [spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels")]
    found = quality.score_documents(*tables).join(tables[1], "doc_id").toPandas()
    unseen = found[found.held_out]
    assert (unseen.predicted == unseen.quality).mean() > 0.95
    assert all(found.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.doc_id])
    assert quality.score_documents(nothing, tables[1]).count() == 0


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, none).collect()} == {0.5}
