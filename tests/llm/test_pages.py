"""The page archive and the URL filter against plain versions."""

from __future__ import annotations

import os
import re
import tempfile

import plain
from samples import by_id

from cardwatch.llm import url_filter, warc_store

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URLS = [
    None, "", "no scheme", "://", "http://", "http://EXAMPLE.net/en/a?b#c", "https://www.example.net/en", "https://a.b.net/x", "http://net/",
    "http://net", "http://example.com/de/1", "http://badexample.com/de/1", "http://x.example.com/DE/1", "http://a.org/fr/", "http://a.org/fr?x=/fr/",
    "http://user@a.net:80/", "x://y://z.net/", "http://.net/", "http://a.net\n/b", "http://\u00c4.net/\u00e4",
]
PAGES = "page_id long, url string, html string, key string, payload string, host string, path string, rule string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in rows], PAGES)


def test_urls_match_a_plain_rule_search(spark):
    pages = _pages(spark, [(k, u, None) for k, u in enumerate(URLS)])
    got = url_filter.match_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert by_id(got, "page_id", "host", "path", "rule", "verdict") == {k: plain.url_verdict(u, RULES) for k, u in enumerate(URLS)}


def test_a_long_list_blocks_exactly_its_entries(spark):
    rules = spark.range(3000).selectExpr("concat('h', id * 2, '.test') AS host", "'/p/' AS path", "'block' AS verdict")
    pages = spark.range(6000).selectExpr("id AS page_id", "concat('http://h', id, '.test/p/q') AS url")
    blocked = url_filter.match_urls(pages, rules).where("verdict = 'block'").select("page_id").collect()
    assert sorted(r[0] for r in blocked) == list(range(0, 6000, 2))


def test_no_rules_no_pages_and_repeated_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = _pages(spark, [(1, "http://a.net/", "x")] * 3 + [(None, None, None)])
    assert url_filter.match_urls(pages, rules).count() == 4
    assert url_filter.match_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.match_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_archive_gives_back_every_payload_and_type(spark):
    long, wide = "a" * 1000, "\u00e9" * 500
    html = [None, "", "short", "short", long, long, long, "a" * 999, "a" * 999, wide, wide, "<p>\r\n\r\nWARC/1.1\r\n", "z" * 3_000_000]
    rows = list(enumerate(html))
    folder = os.path.join(tempfile.mkdtemp(prefix="archive-"), "a")
    warc_store.write_archive(_pages(spark, [(k, "http://a/\r\nWARC-Type: none", h) for k, h in rows]), folder)
    records = warc_store.read_archive(spark, folder)
    got = by_id(warc_store.describe_records(records), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == plain.archived_pages(rows)
    assert spark.read.parquet(folder + "/payloads").count() == len({h or "" for h in html})
    sample = records.where("header LIKE '%page:4>%revisit%'").select(warc_store.record_bytes()).first()[0]
    assert sample.endswith(b"Content-Length: 1000\r\n\r\n\r\n\r\n")
    for record, in records.where("length(payload) < 5000").select(warc_store.record_bytes()).collect():
        head, block = bytes(record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(block) == int(fields[b"Content-Length"]) + 4 and block.startswith(b"HTTP/1.1 200 OK\r\n")
        assert re.fullmatch(rb"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields[b"WARC-Date"])


def test_empty_archive(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="archive-"), "a")
    warc_store.write_archive(_pages(spark, []), folder)
    assert warc_store.describe_records(warc_store.read_archive(spark, folder)).count() == 0
