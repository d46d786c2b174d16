"""Per-page queries over whole stored tables against plain-Python
statements: meta modes, XML records, stamps, indexability, link records,
leaf flags, link-graph edges and the frontier text round trip."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root, norm, rows_of
from tests.plain_python import links
from tests.test_brute_force import host, title, winners
from webframes.queries import documents, jobs, links as link_queries

LINE = "\n\r\u0085\u2028\u2029"
META_TAG = re.compile(r"(?i)<meta\s[^>]*>")
ROBOTS = re.compile(r"(?i)\sname\s*=\s*[\"']?robots[\"'\s/>]")
CONTENT = re.compile(r"(?i)\scontent\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")


def tdir(scale):
    return os.path.join(data_root(), scale)


def table(name, scale):
    return pq.read_table(f"{tdir(scale)}/{name}.parquet").to_pylist()


def flat(page):
    return page.replace("\r", "").replace("\n", "")


def legacy(page):
    return re.search(r"<meta[^" + LINE + r"]*?/>", flat(page)) is not None


def literal(page, word):
    spans = re.findall(r"<meta[^" + LINE + r"]*?/>", flat(page))
    return any(f'content="{word}"' in s for s in spans)


def robots(page, word):
    if page is None:
        return None
    pattern = re.compile(r"(?i)\b(no" + word + r"|none)\b")
    for tag in META_TAG.findall(page):
        if ROBOTS.search(tag):
            m = CONTENT.search(tag)
            if m and pattern.search(m.group(1)):
                return False
    return True


def xml_text(v):
    v = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "", v)
    return v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("word", ["index", "follow"])
def test_meta_modes(spark, scale, word):
    query = documents.meta_index if word == "index" else documents.meta_follow
    want = [(r["url"], r["crawl_round"], legacy(r["html"]), literal(r["html"], word), robots(r["html"], word))
            for r in table("crawl_docs", scale) if r["html"] is not None]
    assert rows_of(query(spark, tdir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_html_to_xml(spark, scale):
    want = []
    for r in table("crawl_docs", scale):
        if r["html"] is None:
            continue
        t = title(r["html"])
        x = "<page><url>" + xml_text(r["url"]) + "</url>"
        x += ("<title>" + xml_text(t) + "</title>" if t is not None else "") + "</page>"
        want.append((r["url"], x))
    assert rows_of(documents.html_to_xml(spark, tdir(scale))) == sorted(want, key=repr)


def stamps(t):
    t = t.astimezone(dt.timezone.utc)
    h12 = (t.hour + 11) % 12 + 1
    return (int(t.strftime("%Y%m%d%H%M%S")),
            int(t.strftime("%Y%m%d") + f"{h12:02d}{t.month:02d}{t.second:02d}"))


@pytest.mark.parametrize("scale", SCALES)
def test_stamp_parse_time(spark, scale):
    times = {r["fetched_at"] for r in table("crawl_docs", scale) if r["fetched_at"] is not None}
    want = sorted(((norm(t),) + stamps(t) for t in times), key=repr)
    assert rows_of(documents.stamp_parse_time(spark, tdir(scale))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_indexable_pages(spark, scale):
    want = [(u, r["status"], robots(r["html"], "index"), robots(r["html"], "follow"))
            for u, r in winners(table("crawl_docs", scale)).items()]
    assert rows_of(documents.indexable_pages(spark, tdir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_link_records_and_leaf_flags(spark, scale):
    docs = table("crawl_docs", scale)
    recs, leaves = [], []
    for r in docs:
        ls = links(r["html"], r["url"])
        kind = 1 if len(ls) <= 1 else 0
        st = stamps(r["fetched_at"]) if r["fetched_at"] is not None else (None, None)
        recs.append((r["redirect_from"], tuple(ls), kind) + st + (r["crawl_round"],))
        leaves.append((r["url"], r["crawl_round"], len(ls), kind))
    assert rows_of(documents.build_link_records(spark, tdir(scale))) == sorted(recs, key=repr)
    assert rows_of(documents.classify_outlinks(spark, tdir(scale))) == sorted(leaves, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_link_graph_edges(spark, scale):
    want = [(u, d, host(u), host(d)) for u, r in winners(table("crawl_docs", scale)).items()
            for d in links(r["html"], u)]
    assert rows_of(documents.link_graph_edges(spark, tdir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_write_frontier_round_trip(spark, scale):
    recs = [r for r in table("link_records", scale) if r["crawl_round"] == 2]
    sources = {r["url"] for r in recs if r["url"] is not None}
    targets = {x for r in recs for x in r["outlinks"]} - sources
    cleaned = {re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", t) for t in targets
               if "\r" not in t and "\n" not in t}
    cleaned.discard("")
    got = [r.url for r in jobs.write_frontier(spark, tdir(scale)).collect()]
    assert sorted(got) == sorted(cleaned)
    assert len(got) == len(set(got))


@pytest.mark.parametrize("scale", SCALES)
def test_frontier_round(spark, scale):
    recs = [r for r in table("link_records", scale) if r["crawl_round"] == 4]
    sources = {r["url"] for r in recs if r["url"] is not None}
    want = sorted((t, 5) for t in {x for r in recs for x in r["outlinks"]} - sources)
    assert sorted(tuple(r) for r in jobs.frontier_round(spark, tdir(scale)).collect()) == want


def test_merge_is_idempotent_and_order_free(spark):
    from webframes.operators.documents import DOC_COLUMNS, merge_documents
    from webframes.sources.tables import crawl_docs
    docs = crawl_docs(spark, tdir("odd"))
    once = merge_documents(docs).select(*DOC_COLUMNS)
    twice = merge_documents(once).select(*DOC_COLUMNS)
    shuffled = merge_documents(docs.orderBy("fetched_at", "html").repartition(5)).select(*DOC_COLUMNS)
    assert rows_of(once) == rows_of(twice) == rows_of(shuffled)


def test_frontier_laws(spark):
    fr = {r.url for r in link_queries.next_frontier(spark, tdir("odd")).collect()}
    seen = {r.url for r in link_queries.frontier_with_seen(spark, tdir("odd")).collect()}
    status = {r.url: r.crawled for r in link_queries.url_status(spark, tdir("odd")).collect()}
    assert seen <= fr
    assert fr == {u for u, c in status.items() if not c}
    counts = collections.Counter(r.crawled for r in link_queries.tag_urls(spark, tdir("odd")).collect())
    recs = table("link_records", "odd")
    assert counts[True] == sum(r["url"] is not None for r in recs)
    assert counts[False] == sum(len(r["outlinks"]) for r in recs)


@pytest.mark.parametrize("scale", SCALES)
def test_robots_blocked_links(spark, scale):
    followed, blocked = set(), collections.Counter()
    for u, r in winners(table("crawl_docs", scale)).items():
        if r["status"] != 200:
            continue
        ok = robots(r["html"], "follow")
        for link in links(r["html"], u):
            if ok:
                followed.add(link)
            else:
                blocked[link] += 1
    want = sorted(((x, n) for x, n in blocked.items() if x not in followed), key=repr)
    assert rows_of(link_queries.robots_blocked_links(spark, tdir(scale))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_host_politeness_schedule(spark, scale):
    from webframes.queries.seeds import host_politeness_schedule
    urls = {re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", r["line"]) for r in table("seed_lines", scale)}
    by_host = collections.defaultdict(list)
    for u in urls:
        h = host(u)
        if h:
            by_host[h].append(u)
    want = []
    for h, us in by_host.items():
        for i, u in enumerate(sorted(us, key=lambda s: s.encode("utf-8"))):
            want.append((u, h, i + 1, float(i)))
    assert rows_of(host_politeness_schedule(spark, tdir(scale))) == sorted(want, key=repr)


def test_reports_over_a_merged_store(spark):
    from webframes.operators import reports as R
    from webframes.operators.documents import merge_documents
    from webframes.sources.tables import crawl_docs, link_records
    docs = crawl_docs(spark, tdir("odd"))
    store = merge_documents(docs)
    recs = link_records(spark, tdir("odd"))
    assert rows_of(R.indexable_pages(store, merged=True)) == rows_of(R.indexable_pages(docs))
    assert rows_of(R.exact_duplicate_pages(store, merged=True)) == rows_of(R.exact_duplicate_pages(docs))
    assert rows_of(R.broken_links(store, recs, merged=True)) == rows_of(R.broken_links(docs, recs))
