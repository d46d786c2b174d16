"""Edge cases of the column expressions: hosts, buckets, links, meta rules,
titles, XML records, stamps and body decoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from webframes import functions as W

HOSTS = [
    # url, legacy_host, legacy bucket of 3, host
    ("http://a.example/x", "a.example", 1, "a.example"),
    ("http://c.example/x", "c.example", 2, "c.example"),
    ("https://a.example/x", "https:", 1, "a.example"),
    ("https://b.example/y", "https:", 1, "b.example"),
    ("HTTP://a.example/x", "HTTP:", 0, "a.example"),
    ("http://A.example:8080/x", "A.example:8080", 2, "a.example"),
    ("http://u:p@a.example/x", "u:p@a.example", 0, "a.example"),
    ("http://a.example?q=1", "a.example?q=1", 1, "a.example"),
    ("http://a.example/De%%%", "a.example", 1, "a.example"),
    ("\thttp://a.example/", "\ta.example", None, None),
    ("http://[::1]:80/a", "[::1]:80", None, "[::1]"),
    ("ftp://a.example/", "ftp:", None, None),
]


def java_hash_bucket(s: str, n: int = 3) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
    return (h & 0x7FFFFFFF) % n


def test_hosts_and_legacy_buckets(spark):
    df = spark.createDataFrame([(u,) for u, *_ in HOSTS], "url string")
    got = {r.url: r for r in df.select(
        "url", W.legacy_host("url").alias("lh"), W.legacy_bucket("url").alias("b"),
        W.url_host("url").alias("h")).collect()}
    for url, lh, bucket, host in HOSTS:
        r = got[url]
        assert r.lh == lh and r.h == host
        assert r.b == (bucket if bucket is not None else java_hash_bucket(lh))


def test_bucket_matches_string_hash_on_unicode(spark):
    samples = ["", "é.example", "日本.example", "😀.test", "a" * 300]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = dict(df.select("s", (W.java_string_hash("s").bitwiseAND(F.lit(0x7FFFFFFF)) % 3)
                         .alias("b")).collect())
    for s in samples:
        assert got[s] == java_hash_bucket(s)


BASE = "http://a.example/d/e/p.html"
LINKS = [
    ('<a href="http://b.example/x#top">', ["http://b.example/x#top"]),
    ("<A HREF='/b'>", ["http://a.example/b"]),
    ('<a class="k" href=/c>', ["http://a.example/c"]),
    ('<a\nhref="/n">', ["http://a.example/n"]),
    ('<a href="//b.example/y">', ["http://b.example/y"]),
    ('<a href="q.html">', ["http://a.example/d/e/q.html"]),
    ('<a href="../q.html">', ["http://a.example/d/q.html"]),
    ('<a href="?x=1&amp;y=2">', ["http://a.example/d/e/p.html?x=1&y=2"]),
    ('<a href="/b"><a href="http://a.example/b">', ["http://a.example/b"]),
    ('<a href="#top"><a href=""><a href="mailto:x@a.example">', []),
    ('<a data-href="/no"><link href="/no">', []),
    ('<!-- <a href="/no"> --><script>\'<a href="/no">\'</script>', []),
    ('<a title="x>y" href="/t">', ["http://a.example/t"]),
    ('<a href="../../../g">', ["http://a.example/g"]),
    ('<a href=".">', ["http://a.example/d/e/"]),
    ('<a href="HTTP://X.example/a/../B">', ["HTTP://X.example/B"]),
    ('<a href="javascript:void(0)"><a href="ftp://x/">', []),
    ('<a href="https://cut.example/unfinished', []),
    ('<a href="/b">x</a><a href="/a">', ["http://a.example/a", "http://a.example/b"]),
]


@pytest.mark.parametrize("page,expected", LINKS)
def test_link_cases(spark, page, expected):
    df = spark.createDataFrame([(page, BASE)], "html string, url string")
    assert df.select(W.extract_links("html", "url")).first()[0] == expected


def test_null_page_has_no_links(spark):
    df = spark.createDataFrame([(None, BASE)], "html string, url string")
    assert df.select(W.extract_links("html", "url")).first()[0] == []


META = [
    # html, legacy, literal index, literal follow, robots index, robots follow
    ("<p>x</p>", False, False, False, True, True),
    ('<meta charset="utf-8">', False, False, False, True, True),
    ('<meta charset="utf-8"><br/>', True, False, False, True, True),
    ('<meta name="robots" content="index"/>', True, True, False, True, True),
    ('<meta name="robots" content="follow"/>', True, False, True, True, True),
    ('<meta name="robots" content="index,follow"/>', True, False, False, True, True),
    ('<meta name="robots" content="noindex,nofollow"/>', True, False, False, False, False),
    ('<meta name="robots" content="noindex">', False, False, False, False, True),
    ('<meta name="robots" content="none"/>', True, False, False, False, False),
    ('<META NAME="ROBOTS" CONTENT="NOFOLLOW"/>', False, False, False, True, False),
    ('<meta name="description" content="noindex">', False, False, False, True, True),
]


@pytest.mark.parametrize("page,legacy,li,lf,ri,rf", META)
def test_meta_modes(spark, page, legacy, li, lf, ri, rf):
    df = spark.createDataFrame([(page,)], "html string")
    r = df.select(W.meta_legacy("html"), W.meta_literal("html", "index"),
                  W.meta_literal("html", "follow"), W.robots_allows("html", "index"),
                  W.robots_allows("html", "follow")).first()
    assert tuple(r) == (legacy, li, lf, ri, rf)


def test_titles_and_xml(spark):
    pages = ["<title>a &amp; b</title><title>c</title>", "<title></title>", "<TITLE>x</TITLE>",
             "<ti\r\ntle>y</title>", "<title>a b</title>", "<title>1 < 2 \x01</title>", None]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    rows = df.select(W.extract_title("html").alias("t"),
                     W.page_xml(F.lit("u?a=1&b=2"), W.extract_title("html")).alias("x")).collect()
    assert [r.t for r in rows] == ["a &amp; b", "", None, "y", None, "1 < 2 \x01", None]
    assert rows[0].x == "<page><url>u?a=1&amp;b=2</url><title>a &amp;amp; b</title></page>"
    assert rows[2].x == "<page><url>u?a=1&amp;b=2</url></page>"
    assert rows[5].x == "<page><url>u?a=1&amp;b=2</url><title>1 &lt; 2 </title></page>"


STAMPS = [
    (dt.datetime(2024, 3, 5, 14, 27, 9), 20240305142709, 20240305020309),
    (dt.datetime(2024, 3, 5, 2, 59, 9), 20240305025909, 20240305020309),
    (dt.datetime(2024, 12, 31, 0, 5, 0), 20241231000500, 20241231121200),
    (dt.datetime(2026, 3, 27, 15, 4, 5), 20260327150405, 20260327030305),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_stamps_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(t.replace(tzinfo=dt.timezone.utc),) for t, *_ in STAMPS], "t timestamp")
        got = [tuple(r) for r in df.select(W.parse_stamp("t"), W.legacy_stamp("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(p, lg) for _, p, lg in STAMPS]


def test_clean_line(spark):
    lines = ["\thttp://a.example/ \r", "  ", "x\ty", "\x00\x1fz\x20"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert [r[0] for r in df.select(W.clean_line("line")).collect()] == [
        "http://a.example/", "", "x\ty", "z"]
