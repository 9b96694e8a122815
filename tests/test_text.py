"""Tag cleaning, terms, TF-IDF and content neighbours on small hand-made catalogs."""

import pytest
from pyspark.sql import functions as F

from lectern.functions.text import ngrams, normalize_tags, tokens
from lectern.operators import catalog as cat
from lectern.operators.models import content_neighbors, content_weights
from lectern.operators.similarity import content_pair_scores

# Made-up catalog rows for the test, including incomplete ones.
CATALOG = [
    (1, "Alpha", "Fantasy,Magic", 1),
    (2, "Beta", "fantasy, magic", 2),
    (3, "Gamma", "Fantasy,Dragons2", 3),
    (4, "Дельта", "Война и мир,или,Fantasy", 4),
    (5, "Epsilon", "Poetry", 5),
    (6, "Zeta", "1984", 6),
    (7, "Eta", None, 7),
    (8, None, "history", 8),
]
SCHEMA = "id bigint, title string, tags string, line_no bigint"


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_rules(spark):
    assert one(spark, normalize_tags, "A,B") == "a b"
    assert one(spark, normalize_tags, "a,    b") == "a   b"
    assert one(spark, normalize_tags, "b2b²x") == "bbx"
    assert one(spark, normalize_tags, "Sci-Fi,٣Ünïcode") == "sci-fi ünïcode"
    assert one(spark, normalize_tags, None) is None


def test_tokens_and_ngrams(spark):
    toks = spark.createDataFrame([("sci-fi и или war peace a",)], "v string").select(tokens(F.col("v")).alias("t"))
    assert toks.first()["t"] == ["sci", "fi", "war", "peace"]
    grams = toks.select(ngrams(F.col("t")).alias("g")).first()["g"]
    assert sorted(grams) == sorted(
        ["sci", "fi", "war", "peace", "sci fi", "fi war", "war peace", "sci fi war", "fi war peace"]
    )
    empty = spark.createDataFrame([([],)], "t array<string>").select(ngrams(F.col("t")).alias("g")).first()["g"]
    assert empty == []


def test_weights_and_scores(spark):
    clean = cat.clean_catalog(spark.createDataFrame(CATALOG, SCHEMA))
    assert sorted(r.id for r in clean.collect()) == [1, 2, 3, 4, 5, 6]
    w = {(r.id, r.term): r.weight for r in content_weights(clean).collect()}
    assert w[(1, "fantasy")] == pytest.approx(0.455437, abs=1e-6)
    assert w[(1, "fantasy magic")] == pytest.approx(0.629514, abs=1e-6)
    assert w[(3, "dragons")] == pytest.approx(0.652057, abs=1e-6)
    assert w[(4, "война мир fantasy")] == pytest.approx(0.432259, abs=1e-6)
    assert w[(5, "poetry")] == pytest.approx(1.0)
    assert not any(k[0] == 6 for k in w)
    s = {(r.book_id, r.rec_id): r.score for r in content_pair_scores(content_weights(clean)).collect()}
    assert s[(1, 2)] == pytest.approx(1.0)
    assert s[(1, 3)] == pytest.approx(0.176181, abs=1e-6)
    assert s[(2, 4)] == pytest.approx(0.116793, abs=1e-6)
    assert s[(3, 4)] == pytest.approx(0.099201, abs=1e-6)
    assert (1, 5) not in s and s[(1, 2)] == s[(2, 1)]


def test_neighbors_fill_with_zero_scores(spark):
    clean = cat.clean_catalog(spark.createDataFrame(CATALOG, SCHEMA))
    rows = content_neighbors(clean).collect()
    lists = {}
    for r in sorted(rows, key=lambda r: (r.book_id, r.rank)):
        lists.setdefault(r.book_id, []).append(r.rec_id)
    assert lists[1] == [2, 3, 4, 5, 6]
    assert lists[3] == [1, 2, 4, 5, 6]
    assert lists[6] == [1, 2, 3, 4, 5]


def test_cap_and_repeated_ids(spark):
    rows = [(i, f"t{i}", "shared,tag" if i % 2 else f"own{i}x", i) for i in range(1, 121)]
    # A later line repeats id 1 with new title and tags: first title, last tags win.
    rows.append((1, "Renamed", "other", 500))
    clean = cat.clean_catalog(spark.createDataFrame(rows, SCHEMA))
    one = clean.where("id = 1").first()
    assert (one.title, one.tags, one.n_rows) == ("t1", "other", 2)
    nb = content_neighbors(clean)
    counts = {r.book_id: r["count"] for r in nb.groupBy("book_id").count().collect()}
    assert set(counts.values()) == {98}
    assert nb.where("book_id = rec_id").count() == 0


def test_first_n_and_conflicts(spark):
    raw = spark.createDataFrame(CATALOG + [(1, "Alpha", "Other", 9)], SCHEMA)
    assert [r.line_no for r in cat.first_n_lines(raw, 3).collect()] == [1, 2, 3]
    assert cat.first_n_lines(raw, 0).count() == 7
    conflicts = cat.id_conflicts(raw).collect()
    assert [(r.id, r.n_rows, r.n_titles, r.n_tag_strings, r.first_title, r.last_tags) for r in conflicts] == [
        (1, 2, 1, 2, "Alpha", "Other")
    ]
