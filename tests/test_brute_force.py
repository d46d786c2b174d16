"""Queries without reference SQL, checked against brute-force Python over
the same small tables (or against the batch query they must equal)."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, norm, rows_of
from tests.plain_python import links
from webframes.operators.sketches import approx_top_linked_urls
from webframes.queries import documents, jobs, links as link_queries, replies, seeds, streams

SCALE = "sf0.01"
EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")
HOST = re.compile(r"^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)")


def tdir(scale=SCALE):
    return os.path.join(data_root(), scale)


def table(name, scale=SCALE):
    return pq.read_table(f"{tdir(scale)}/{name}.parquet").to_pylist()


def host(u):
    if u is None or not re.match(r"^(?i:https?)://", u):
        return None
    return HOST.match(u).group(1).lower()


def winner_key(r):
    def k(v):
        return (v is not None, v if v is not None else 0)
    return (r["html"] is not None, r["crawl_round"], k(r["html"]), k(r["status"]), k(r["error"]),
            k(r["redirect_from"]), k(r["fetched_at"]))


def winners(docs):
    best = {}
    for r in docs:
        if r["url"] not in best or winner_key(r) > winner_key(best[r["url"]]):
            best[r["url"]] = r
    return best


def latest_replies(reps):
    best = {}
    for r in reps:
        key = (r["requested_at"], r["reply_id"])
        if r["url"] not in best or key > (best[r["url"]]["requested_at"], best[r["url"]]["reply_id"]):
            best[r["url"]] = r
    return best


def clean(s):
    return EDGE.sub("", s)


@pytest.mark.parametrize("scale,per_bucket", [(SCALE, None), ("odd", None), ("odd", 10)])
def test_crawl_to_completion(spark, scale, per_bucket, monkeypatch):
    if per_bucket:
        # Small buckets, so rounds with few URLs read only their snapshot buckets.
        from webframes.plans import crawl as crawl_plan
        monkeypatch.setattr(crawl_plan, "SNAPSHOT_URLS_PER_BUCKET", per_bucket)
    latest = latest_replies(table("http_replies", scale))
    frontier = sorted({clean(r["line"]) for r in table("seed_lines", scale)} - {""})
    attempted, expected, rnd = set(), {}, 1
    while frontier and rnd <= 30:
        found = set()
        for u in frontier:
            attempted.add(u)
            rep = latest.get(u)
            status = rep["status"] if rep else 404
            body = rep["body"] if rep else None
            page = body.decode("utf-8", "replace") if body is not None else None
            expected[u] = (u, rnd, status)
            found.update(links(page, u))
        frontier = sorted(found - attempted)
        rnd += 1
    got = rows_of(jobs.crawl_to_completion(spark, tdir(scale)))
    assert got == sorted(expected.values(), key=repr)


def test_crawl_depth(spark):
    starts = {clean(r["line"]) for r in table("seed_lines")} - {""}
    adj = collections.defaultdict(set)
    for r in table("link_records"):
        if r["url"] is not None:
            adj[r["url"]].update(r["outlinks"])
    depth = {u: 0 for u in starts}
    level = set(starts)
    d = 0
    while level:
        d += 1
        nxt = {v for u in level for v in adj.get(u, ())} - depth.keys()
        for v in nxt:
            depth[v] = d
        level = nxt
    got = dict(link_queries.crawl_depth(spark, tdir()).collect())
    assert got == depth


def test_link_rank(spark):
    recs = table("link_records")
    nodes = {r["url"] for r in recs if r["url"] is not None} | {x for r in recs for x in r["outlinks"]}
    edges = {(r["url"], x) for r in recs if r["url"] is not None for x in r["outlinks"] if x != r["url"]}
    out = collections.Counter(u for u, _ in edges)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for u, v in edges:
            new[v] += 0.85 * rank[u] / out[u]
        delta = max(abs(new[v] - rank[v]) / new[v] for v in nodes)
        rank = new
        if delta < 1e-13:
            break
    got = dict(link_queries.link_rank(spark, tdir()).collect())
    assert got.keys() == rank.keys()
    assert all(abs(got[v] - rank[v]) <= 1e-4 * rank[v] for v in rank)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_host_components(spark):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in table("link_records"):
        if r["url"] is None:
            continue
        a = host(r["url"])
        if a is not None:
            find(a)
        for x in r["outlinks"]:
            b = host(x)
            if b is not None:
                find(b)
                if a is not None:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for h in parent:
        groups[find(h)].append(h)
    want = {h: min(g) for g in groups.values() for h in g}
    got = dict(link_queries.host_components(spark, tdir()).collect())
    assert got == want


def test_approx_distinct_urls_by_host(spark):
    exact = collections.defaultdict(set)
    for r in table("crawl_docs"):
        exact[host(r["url"])].add(r["url"])
    got = dict(documents.approx_distinct_urls_by_host(spark, tdir()).collect())
    assert got.keys() == exact.keys()
    for h, urls in exact.items():
        if len(urls) < 100:
            assert got[h] == len(urls)
        else:
            assert abs(got[h] - len(urls)) <= 0.05 * len(urls)


def test_approx_top_linked_urls(spark):
    counts = collections.Counter(x for r in table("link_records") for x in set(r["outlinks"]))
    ordered = sorted(counts.values(), reverse=True)
    c = ordered[min(99, len(ordered) - 1)]
    got = dict(link_queries.approx_top_linked_urls(spark, tdir()).collect())
    assert len(got) <= 100
    for x, n in counts.items():
        if n >= 1.1 * c:
            assert x in got
    for x, est in got.items():
        assert counts[x] >= 0.9 * c
        assert abs(est - counts[x]) <= 0.1 * counts[x]


def test_top_linked_urls_among_many_of_similar_frequency(spark):
    links = spark.sql("""SELECT transform(sequence(0, 2999), i -> if(i % 600 = 7 OR r < 10, concat('u', i), 'v')) AS outlinks
                         FROM (SELECT id AS r FROM range(13))""")
    got = dict(approx_top_linked_urls(links, 5, max_items_tracked=200).collect())
    assert got == {f"u{i}": 13 for i in range(7, 3000, 600)}


def test_near_duplicate_pages(spark):
    pages = [r for r in winners(table("crawl_docs")).values() if r["status"] == 200]
    sets = {}
    for r in pages:
        words = re.findall(r"[^\W_]+", re.sub(r"<[^>]*>", " ", r["html"] or "").lower())
        if len(words) >= 5:
            sets[r["url"]] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    urls = sorted(sets)
    got = set(map(tuple, documents.near_duplicate_pages(spark, tdir()).collect()))
    for i, a in enumerate(urls):
        for b in urls[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                assert (a, b) in got
            if j < 0.7:
                assert (a, b) not in got


def test_fetch_pages_and_round(spark):
    latest = latest_replies(table("http_replies"))

    def fetched(u):
        rep = latest.get(u)
        if rep is None:
            return (404, None, True)
        body = rep["body"].decode("utf-8", "replace") if rep["body"] is not None else None
        return (rep["status"], body, rep["status"] is None or rep["error"] is not None)

    got = {r.url: (r.status, r.html, r.error is not None)
           for r in replies.fetch_pages(spark, tdir()).collect()}
    want = {u: fetched(u) for u in {r["url"] for r in table("crawl_docs")}}
    assert got == want
    rows = jobs.fetch_round(spark, tdir()).collect()
    seeds_clean = {clean(r["line"]) for r in table("seed_lines")} - {""}
    assert sorted(r.url for r in rows) == sorted(seeds_clean)
    assert all(r.crawl_round == 1 and r.redirect_from == r.url for r in rows)
    assert {r.url: (r.status, r.html, r.error is not None) for r in rows} == \
        {u: fetched(u) for u in seeds_clean}


def test_flatten_bodies(spark):
    want = {r["reply_id"]: (r["body"].decode("utf-8", "replace").replace("\r", "").replace("\n", "")
                            if r["body"] is not None else None) for r in table("http_replies")}
    assert dict(replies.flatten_bodies(spark, tdir()).collect()) == want


def java_bucket(s):
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) % (1 << 32)
    return (h & 0x7FFFFFFF) % 3


def legacy(u):
    return u.replace("http://", "").split("/", 1)[0]


def test_partition_and_sort_by_legacy_bucket(spark):
    urls = {clean(r["line"]) for r in table("seed_lines")} - {""}
    df = seeds.partition_by_host(spark, tdir())
    per_part = df.select("legacy_bucket", F.spark_partition_id().alias("p")).distinct().collect()
    assert len({r.p for r in per_part}) == len(per_part)
    got = {r.url: (r.host, r.legacy_host, r.legacy_bucket) for r in df.collect()}
    assert got == {u: (host(u), legacy(u), java_bucket(legacy(u))) for u in urls}
    by_bucket = collections.defaultdict(list)
    for u in urls:
        by_bucket[java_bucket(legacy(u))].append(u)
    want = {}
    for b, us in by_bucket.items():
        for i, u in enumerate(sorted(us, key=lambda s: s.encode("utf-8"))):
            want[u] = (b, i + 1)
    got = {r.url: (r.legacy_bucket, r.position) for r in seeds.sort_within_partitions(spark, tdir()).collect()}
    assert got == want


def test_streams_equal_batch(spark):
    assert rows_of(streams.stream_document_upsert(spark, tdir())) == \
        rows_of(jobs.merge_document_store(spark, tdir()))
    assert rows_of(streams.stream_frontier_update(spark, tdir())) == \
        rows_of(link_queries.next_frontier(spark, tdir()))
    counts = collections.Counter()
    for r in table("crawl_docs"):
        if r["fetched_at"] is not None:
            t = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            start = t.replace(hour=t.hour // 6 * 6, minute=0, second=0, microsecond=0)
            counts[(host(r["url"]), start)] += 1
    got = {(r.host, norm(r.window_start)): (r.window_end - r.window_start, r.fetches)
           for r in streams.stream_host_fetch_windows(spark, tdir()).collect()}
    assert got == {k: (dt.timedelta(hours=6), n) for k, n in counts.items()}


def test_export_pages_xml_round_trip(spark):
    from webframes.session import scratch_dir
    from webframes.plans.jobs import export_pages_xml
    from webframes.sources.tables import crawl_docs
    from webframes.sources.xml_pages import read_pages_xml
    out = scratch_dir(spark, "xml-test")
    pages = export_pages_xml(spark, crawl_docs(spark, tdir()), out)
    back = rows_of(read_pages_xml(spark, out))
    want = rows_of(pages.select("url", F.regexp_replace("title", r"[\x00-\x08\x0B\x0C\x0E-\x1F]", "")))
    assert back == want


def test_recluster_laws(spark):
    from webframes.session import scratch_dir
    from webframes.plans.jobs import recluster_document_store
    from webframes.sources.tables import crawl_docs
    out = scratch_dir(spark, "recluster-test")
    docs = crawl_docs(spark, tdir())
    stored = recluster_document_store(spark, docs, out)
    assert rows_of(stored.drop("bucket")) == rows_of(docs)
    by_host = collections.defaultdict(set)
    for r in stored.collect():
        by_host[host(r.url)].add(r.bucket)
    assert all(len(b) == 1 for b in by_host.values())
    files = stored.select("bucket", "url", F.input_file_name().alias("f")).collect()
    per_file = collections.defaultdict(list)
    for r in files:
        per_file[r.f].append((r.bucket, r.url.encode("utf-8")))
    for rows in per_file.values():
        assert rows == sorted(rows)


def test_validate_documents(spark):
    docs = table("crawl_docs")

    def valid(u):
        return u is not None and bool(host(u)) and not re.search(r"[\x00-\x20]", u)

    want = []
    seen = collections.Counter()
    for r in docs:
        if not valid(r["url"]):
            want.append((r["url"], r["crawl_round"], r["fetched_at"], "url"))
        elif not valid(r["redirect_from"]):
            want.append((r["url"], r["crawl_round"], r["fetched_at"], "redirect_from"))
        else:
            key = tuple(r[c] for c in ("url", "redirect_from", "html", "status", "error", "crawl_round", "fetched_at"))
            if seen[key]:
                want.append((r["url"], r["crawl_round"], r["fetched_at"], "duplicate"))
            seen[key] += 1
    got = rows_of(documents.validate_documents(spark, tdir()))
    assert got == sorted((tuple(norm(x) for x in w) for w in want), key=repr)


TITLE = re.compile(r"<title>([^\n\r\u0085\u2028\u2029]*?)</title>")


def title(page):
    if page is None:
        return None
    m = TITLE.search(page.replace("\r", "").replace("\n", ""))
    return m.group(1) if m else None


def test_titles_and_duplicate_titles(spark):
    docs = table("crawl_docs")
    got = rows_of(documents.extract_title(spark, tdir()))
    assert got == sorted(((r["url"], r["crawl_round"], title(r["html"])) for r in docs), key=repr)
    groups = collections.Counter()
    for r in winners(docs).values():
        t, h = title(r["html"]), host(r["url"])
        if r["status"] == 200 and t and h is not None:
            groups[(h, t)] += 1
    want = sorted(((h, t, n) for (h, t), n in groups.items() if n >= 2), key=repr)
    assert rows_of(documents.duplicate_titles(spark, tdir())) == want


def test_parse_round(spark):
    docs = [r for r in table("crawl_docs") if r["crawl_round"] == 3]
    got = rows_of(jobs.parse_round(spark, tdir()))
    want = []
    for r in docs:
        ls = links(r["html"], r["url"])
        want.append((r["redirect_from"], tuple(ls), 1 if len(ls) <= 1 else 0,
                     20260327150405, 20260327030305, 3))
    assert got == sorted(want, key=repr)


def test_followable_frontier(spark):
    docs = table("crawl_docs")
    robots = re.compile(r"(?i)<meta\s[^>]*>")
    seen = {r["url"] for r in docs} | {r["redirect_from"] for r in docs if r["redirect_from"]}

    def follow_ok(page):
        for tag in robots.findall(page):
            if re.search(r"(?i)\sname\s*=\s*[\"']?robots[\"'\s/>]", tag):
                m = re.search(r"(?i)\scontent\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", tag)
                if m and re.search(r"(?i)\b(nofollow|none)\b", m.group(1)):
                    return False
        return True

    found = set()
    for r in winners(docs).values():
        if r["status"] == 200 and r["html"] is not None and follow_ok(r["html"]):
            found.update(links(r["html"], r["url"]))
    got = {r.url for r in link_queries.followable_frontier(spark, tdir()).collect()}
    assert got == found - seen


def test_crawl_frontier_by_host(spark):
    crawled = jobs.crawl_to_completion(spark, tdir()).collect()
    want = collections.Counter((r.crawl_round, host(r.url)) for r in crawled)
    got = {(r.crawl_round, r.host): r.urls for r in jobs.crawl_frontier_by_host(spark, tdir()).collect()}
    assert got == dict(want)


def test_crawl_round_report(spark):
    latest = latest_replies(table("http_replies"))
    frontier = sorted({clean(r["line"]) for r in table("seed_lines")} - {""})
    attempted, want, rnd = set(), [], 1
    while frontier and rnd <= 30:
        found, found_count, ok, failed = set(), 0, 0, 0
        for u in frontier:
            attempted.add(u)
            rep = latest.get(u)
            status = rep["status"] if rep else 404
            body = rep["body"] if rep else None
            page = body.decode("utf-8", "replace") if body is not None else None
            ls = links(page, u)
            found.update(ls)
            found_count += len(ls)
            ok += status == 200
            failed += status is None or status >= 400
        nxt = sorted(found - attempted)
        want.append((rnd, len(frontier), ok, failed, found_count, len(nxt)))
        frontier = nxt
        rnd += 1
    got = sorted(tuple(r) for r in jobs.crawl_round_report(spark, tdir()).collect())
    assert got == want
