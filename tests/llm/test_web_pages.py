"""Archives, address rules and boilerplate lines over small page tables."""

import gzip
import hashlib
import time
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from velomart.llm import line_dedup, url_filter, warc
from velomart.llm.storage import open_storage
from velomart.session import new_work_dir

SCHEMA = "page_id long, url string, html string"


def expected_records(pages):
    rows = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        first = max((p for p, _, h in pages if (h or "").encode() == payload and p is not None), default=None) if len(payload) >= 1000 else page_id
        rows.append((page_id, url, len(payload), hashlib.sha1(payload).hexdigest(),
                     "response" if first == page_id else "revisit", None if first == page_id else first))
    return sorted(rows, key=str)


def test_pages_survive_the_archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 3)
    long = "é\r\n\r\n<p>text</p>" * 100
    pages = [(1, "http://A.example.com/x?y=1", long), (2, "http://b.example.com/", long), (3, None, long), (4, "no address", None), (5, "http://a.example.com/x y\nz", ""),
             (6, "http://b.example.com/", "short"), (7, "http://b.example.com/", "short"), (2 ** 60 + 1, "http://b.example.com/", long), (9, "https://ü.example/é#f", "x" * 999)]
    pages += [(n, f"http://h{n % 7}.example.org/{n}", f"page {n % 9}" * 200) for n in range(20, 60)]
    pages += [(None, "http://b.example.com/", long), (None, "http://b.example.com/", "short"), (None, None, None)] + [(None, "http://c.example.com/", "y" * 2000)] * 2
    df = spark.createDataFrame(pages, SCHEMA).withColumn("payload", F.lit(1))
    found = sorted((tuple(r) for r in warc.archive_round_trip(df).collect()), key=str)
    assert found == sorted([(i, u and u.replace("\n", "%0A"), *rest) for i, u, *rest in expected_records(pages)], key=str)
    assert warc.archive_round_trip(df.limit(0)).count() == 0


def test_repeated_rows_and_unknown_keys(spark):
    df = spark.createDataFrame([(1, "http://a.b/", "x")] * 3 + [(2, "http://a.b/", "x")], SCHEMA)
    folder = new_work_dir(spark, "archive-test")
    captures = warc.write_archives(df, folder)
    shards = warc.write_index(captures, folder)
    assert warc.read_captures(captures, folder, shards).count() == 4
    assert warc.read_captures(spark.createDataFrame([("b,a)/ 9",), ("",), ("zz",)], "key string"), folder, shards).count() == 0
    storage, root = open_storage(folder)
    place = captures.first()
    with storage.open_input_file(f"{root}/{place.file}") as archive:
        assert gzip.decompress(archive.read_at(place.length, place.offset)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


URLS = ["http://Example.NET/en/1", "http://a.example.net/de/1", "http://example.net", "http://example.net?/en/", "https://x.org/fr/", "https://x.org/FR/", "http://org/fr/a",
        "http://example.com/de/?q", "http://notexample.com/de/", "http://m.example.com/de/x#y", "http://internet/x", "ftp://u:p@net/x", "http://net:80/", None, "", "net/x", "a://b://net/",
        "http://shop.example.com/cart/1", "http://shop.example.com/cartoon/1", "http://shop.example.com/x?sessionid=3", "http://x.net/cart/", "http://é.net/\n/x"]


def plain_verdict(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:].partition("#")[0].partition("?")[0]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_site_rules_match_a_plain_version(spark):
    assert urlsplit(URLS[0]).hostname == plain_verdict(URLS[0])[0]
    df = spark.createDataFrame([(n, url, None) for n, url in enumerate(URLS + URLS)], SCHEMA).withColumn("rule", F.lit("mine"))
    rows = url_filter.judge(df).collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        host, path, rule, verdict = plain_verdict(url := (URLS + URLS)[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == (verdict or ("block" if "/cart/" in url or "?sessionid=" in url else "allow") if url else "allow"), url
    assert url_filter.judge(df.limit(0)).count() == 0


def test_rules_are_filed_under_their_rarest_word(spark):
    addresses = spark.createDataFrame([("http://a.example.net/en/",), ("http://b.example.net/de/",)], "address string")
    filed = {r.rule: r.word for r in url_filter.file_rules(addresses, url_filter.SITE_RULES).collect()}
    assert filed["example.net/en/"] == "en" and filed["example.com/de/"] == "com"
    with pytest.raises(ValueError):
        url_filter.Rule("block", "*part*", False).words()


def test_common_lines_of_a_host_go(spark):
    page = lambda n, host, body: (n, f"http://{host}/{n}", f"<html><script>var a='<p>x'</script><ul><li>Home</li></ul><p>{body} &amp;lt; <b>bold</b></p></html>")
    pages = [page(n, "a.example", f"text {n}") for n in range(10)] + [page(n, "b.example", "same") for n in range(10, 13)] + [(99, None, None)]
    rows = {r.page_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, SCHEMA).withColumn("host", F.lit(1))).collect()}
    assert len(rows) == 14
    assert all(rows[n].text == f"text {n} &lt; bold" and rows[n].lines_dropped == 1 for n in range(10))
    assert rows[10].text == "" and rows[10].lines_dropped == 2 and rows[99].text == "" and rows[99].lines == 0
    assert line_dedup.drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_of_unclosed_tags_take_linear_time(spark):
    pages = [(n, f"http://h.example/{n}", f"<p>text {n}</p>" + part * (1_000_000 // len(part))) for n, part in enumerate(["<!-- ", "<p ", "<script>", "<b", "</script ", "<style "])]
    start = time.monotonic()
    rows = {r.page_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert time.monotonic() - start < 60
    assert all(rows[n].text.startswith(f"text {n}") for n in range(6)) and rows[0].text == "text 0" and rows[2].text == "text 2"


def test_the_share_decides_on_small_hosts_too(spark):
    page = lambda n, host, *lines: (n, f"http://{host}/{n}", "".join(f"<p>{line}</p>" for line in lines))
    pages = [page(n, "three.example", *["menu"] * (n < 2), f"text {n}") for n in range(3)]
    pages += [page(n, "eight.example", *["menu"] * (n < 14), *["pair"] * (n < 12), f"text {n}") for n in range(10, 18)]
    pages += [page(20, "one.example", "menu", "menu")]
    texts = {r.page_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert texts == {n: f"text {n}" for n in (*range(3), *range(10, 18))} | {20: "menu\nmenu"}


def test_pattern_rules_ignore_case_and_site_paths_do_not(spark):
    urls = ["http://shop.example/x?PHPSESSID=1", "http://shop.example/x?a=1&PhpSessId=1", "http://shop.example/Cart/1", "http://example.com/DE/"]
    df = spark.createDataFrame([(n, url, None) for n, url in enumerate(urls)], SCHEMA)
    assert {r.page_id: r.pattern for r in url_filter.judge(df).collect()} == {0: "?phpsessid=", 1: "&phpsessid=", 2: "/cart/", 3: None}
