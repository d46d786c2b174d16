"""Live fetch with an injected transport: one row per distinct URL whatever
the transport does, failures as error rows, and a per-host delay between
requests to the same host.  No network, server or port is involved."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from webframes.operators.fetch import live_fetch


def fake_transport(url, timeout, max_bytes):
    # Made-up responses for the test: one page, one 404, one transport error.
    if url.endswith("/boom"):
        raise ConnectionError("refused")
    if url.endswith("/missing"):
        return 404, b"not here", "HTTP Error 404"
    return 200, b"<a href=/x>\xff</a>", None


def test_final_url_after_a_redirect(spark):
    urls = spark.createDataFrame([("http://a.example/old",)], "url string")
    got = live_fetch(urls, 1, lambda url, *_: (200, b"moved", None, "http://b.example/new")).first()
    assert (got.redirect_from, got.url, got.html) == ("http://a.example/old", "http://b.example/new", "moved")


def test_live_fetch_rows(spark):
    urls = spark.createDataFrame(
        [("http://a.example/ok",), ("http://a.example/missing",), ("http://b.example/boom",),
         ("not a url",)], "url string")
    rows = {r.url: r for r in live_fetch(urls, 4, fake_transport, host_delay=0.0).collect()}
    assert set(rows) == {"http://a.example/ok", "http://a.example/missing",
                         "http://b.example/boom", "not a url"}
    ok = rows["http://a.example/ok"]
    assert ok.status == 200 and ok.html == "<a href=/x>�</a>" and ok.error is None
    assert ok.crawl_round == 4 and ok.redirect_from == ok.url
    assert rows["http://a.example/missing"].status == 404
    boom = rows["http://b.example/boom"]
    assert boom.status is None and boom.html is None and "refused" in boom.error


def test_live_fetch_waits_between_requests_to_one_host(spark):
    def clock_transport(url, timeout, max_bytes):
        return 200, str(time.monotonic()).encode(), None

    urls = spark.createDataFrame([(f"http://h.example/{i}",) for i in range(3)], "url string")
    got = live_fetch(urls, 1, clock_transport, host_delay=0.3).select(F.col("html").cast("double")).collect()
    times = sorted(r[0] for r in got)
    assert all(b - a >= 0.29 for a, b in zip(times, times[1:]))
