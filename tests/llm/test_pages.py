"""URL verdicts and web archives, on pages made up for the tests."""

import base64
import hashlib

import pytest

from lectern.llm import url_filter, warc

PAGES = [
    (1, "https://a.example.net/en/1?x=/de/", "<p>é</p>"),
    (2, "http://A.Example.NET/fr/2#top", "<p>é</p>"),
    (3, "http://example.com/de/3", None),
    (4, "http://x.org/fr/4", ""),
    (5, None, "<p>é</p>"),
    (6, "no scheme", "other"),
    (7, "http://notexample.com/de", "line\r\n\r\nline"),
    (8, "http://example.com/de/3", "x" * 100_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_rules_and_model(pages):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("a.example.net", "/fr/2", "net/", "block")
    assert found[3] == found[8] == ("example.com", "/de/3", "example.com/de/", "block")
    assert found[4] == ("x.org", "/fr/4", "org/fr/", "allow")
    assert found[5][:3] == found[6][:3] == ("", "", None)
    assert found[7][:3] == ("notexample.com", "/de", None)
    assert {v[3] for v in found.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_model_separates_unseen_urls(spark):
    good = [(i, f"http://ok.org/fr/news{i}", "") for i in range(60)]
    bad = [(100 + i, f"http://spam.net/win{i}", "") for i in range(60)]
    new = [(200, "http://ok.com/news7", ""), (201, "http://spam.com/win7", "")]
    found = url_filter.judge_urls(spark.createDataFrame(good + bad + new, "page_id long, url string, html string"))
    assert {r.page_id: r.verdict for r in found.where("page_id >= 200").collect()} == {200: "allow", 201: "block"}


def test_model_reads_what_follows_the_path(spark):
    good = [(i, f"http://ok{i}.org/fr/a?topic=news", "") for i in range(60)]
    bad = [(100 + i, f"http://ok{i}.net/fr/a?win=casino", "") for i in range(60)]
    new = [(200, "http://ok.com/fr/a?topic=news", ""), (201, "http://ok.com/fr/a?win=casino", "")]
    found = url_filter.judge_urls(spark.createDataFrame(good + bad + new, "page_id long, url string, html string"))
    assert {r.page_id: r.verdict for r in found.where("page_id >= 200").collect()} == {200: "allow", 201: "block"}


def test_archives_read_back(pages, scratch_dir):
    runs = warc.write_archives(pages.repartition(3), scratch_dir, "2026-03-01T00:00:00Z")
    history = warc.capture_histories(runs)
    keys = [(r.url_key, r.page_id) for r in history.collect()]
    assert keys == sorted(keys) and len(keys) == len(PAGES)
    largest = {}
    for i, _, html in PAGES:
        largest[html or ""] = max(i, largest.get(html or "", i))
    want = []
    for i, _, html in PAGES:
        payload, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), digest, "response" if first == i else "revisit", None if first == i else first))
    assert sorted(map(tuple, warc.read_records(history).collect())) == want
    assert warc.write_archives(pages.limit(0), scratch_dir, "2026-03-01T00:00:00Z").count() == 0
