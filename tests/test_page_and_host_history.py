"""Redirects, page versions, outages, the search index, anchor texts, takedown
and migration against plain Python, on regular tables and on odd ones."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests import plain_python as P
from tests.conftest import norm, rows_of
from tests.test_brute_force import clean, host, table, tdir, winners
from webframes.operators.history import host_outages, page_versions, successful_fetches
from webframes.operators.search_index import look_up
from webframes.plans import jobs as J
from webframes.queries import documents, jobs
from webframes.session import scratch_dir
from webframes.sources.tables import crawl_docs, http_replies, link_records, seed_lines

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
SCHEME = re.compile(r"(https?):", re.I)


def rows(expected):
    """Plain rows in the form that ``rows_of`` gives."""
    return sorted((tuple(norm(x) for x in r) for r in expected), key=repr)


def followed(url, answers, most=20):
    """(url, hops, status, body) at the end of a chain of redirects."""
    at, hops = url, 0
    while True:
        answer = answers.get(at)
        if answer is None:
            return at, hops, 404, None
        scheme = SCHEME.match(at)
        if answer["location"] is not None and scheme:
            target = P.resolve(clean(answer["location"]), at)
            onward = SCHEME.match(target)
            if onward and onward[1].lower() == scheme[1].lower():
                at, hops = target, hops + 1
                if hops == most:
                    return url, most, None, None
                continue
        return at, hops, answer["status"], answer["body"]


@SCALES
def test_fetch_with_redirects(spark, scale):
    answers = {}
    every = [(r["url"], (r["requested_at"], 0, r["reply_id"]), {**r, "location": None}) for r in table("http_replies", scale)]
    every += [(r["url"], (r["requested_at"], 1, r["hop_id"]), {**r, "body": None}) for r in table("redirect_hops", scale)]
    for url, _, answer in sorted(every, key=lambda x: x[1]):
        answers[url] = answer
    want = []
    for url in {clean(r["line"]) for r in table("seed_lines", scale)} - {""}:
        at, hops, status, body = followed(url, answers)
        want.append((url, at, hops, status, None if body is None else body.decode("utf-8", "replace")))
    assert rows_of(jobs.fetch_with_redirects(spark, tdir(scale))) == rows(want)


@SCALES
@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_page_versions(spark, scale, block_rows):
    fetched = {}
    for r in table("crawl_docs", scale):
        if r["status"] == 200 and r["html"] is not None and r["fetched_at"] is not None:
            key = (r["url"], r["fetched_at"])
            fetched[key] = max(fetched.get(key, ""), r["html"])
    want = []
    for url, own in groupby(sorted(fetched), key=lambda k: k[0]):
        runs = [list(run) for _, run in groupby(own, key=fetched.__getitem__)]
        for i, run in enumerate(runs):
            end = runs[i + 1][0][1] if i + 1 < len(runs) else None
            want.append((url, i + 1, run[0][1], end, len(run), fetched[run[0]]))
    got = page_versions(successful_fetches(crawl_docs(spark, tdir(scale))), block_rows)
    assert rows_of(got) == rows(want)


@SCALES
@pytest.mark.parametrize("block_rows", [5, 100_000])
def test_host_outages(spark, scale, block_rows):
    asked = defaultdict(list)
    for r in table("http_replies", scale):
        if host(r["url"]) is not None:
            asked[host(r["url"])].append(r)
    want = []
    for name, own in asked.items():
        own.sort(key=lambda r: (r["requested_at"], r["reply_id"]))
        runs = [(silent, list(run)) for silent, run in groupby(own, key=lambda r: r["status"] is None)]
        for i, (silent, run) in enumerate(runs):
            if silent:
                end = runs[i + 1][1][0]["requested_at"] if i + 1 < len(runs) else None
                want.append((name, run[0]["reply_id"], run[0]["requested_at"], end, len(run), len({r["url"] for r in run})))
    assert want
    assert rows_of(host_outages(http_replies(spark, tdir(scale)), block_rows)) == rows(want)


def without_markup(page: str) -> str:
    """The page with markup as spaces, read from left to right."""
    out, at = [], 0
    while (start := page.find("<", at)) >= 0:
        out += [page[at:start], " "]
        name = re.match(r"<(script|style)(?=[\s/>])", page[start:], re.I)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        end = page.find(">", start)
        if name and end >= 0:
            closing = re.compile(rf"</{name[1]}(?=[\s/>])", re.I).search(page, end + 1)
            end = page.find(">", closing.start()) if closing else -1
        at = end + 1 if end >= 0 else len(page)
    return "".join(out) + page[at:]


@SCALES
def test_search_index(spark, scale):
    want, some = [], None
    for url, r in winners(table("crawl_docs", scale)).items():
        if r["status"] != 200 or r["html"] is None or not may_be_indexed(r["html"]):
            continue
        text = re.sub("&(?:amp|lt|gt|quot|nbsp);", " ", without_markup(r["html"])).lower()
        places = defaultdict(list)
        for i, term in enumerate(re.findall(r"[^\W_]+", text)):
            places[term].append(i + 1)
        want += [(term, url, len(p), tuple(p)) for term, p in places.items()]
        some = some or next(iter(places), None)
    index_dir = scratch_dir(spark, "test-index")
    got = rows_of(J.build_search_index(spark, crawl_docs(spark, tdir(scale)), index_dir))
    assert got == rows(want)
    assert rows_of(look_up(spark, index_dir, some)) == rows(r for r in want if r[0] == some)


def may_be_indexed(page: str) -> bool:
    """Whether no robots meta tag forbids indexing."""
    for tag in re.findall(r"<meta\s[^>]*>", page, re.I):
        values = {k.lower(): v.strip("\"'") for k, v in re.findall(r"([a-zA-Z]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", tag)}
        if values.get("name", "").lower() == "robots" and re.search(r"\b(noindex|none)\b", values.get("content", ""), re.I):
            return False
    return True


@SCALES
def test_anchor_texts(spark, scale):
    piece = re.compile(r"<!--.*?(?:-->|\Z)|<script\b[^>]*>.*?(?:</script\s*>|\Z)|</?[a-z](?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*?>", re.I | re.S)
    want = Counter()
    for url, r in winners(table("crawl_docs", scale)).items():
        found, tag, text, at = set(), None, [], 0
        page = r["html"] or ""
        for m in [*piece.finditer(page), None]:
            text.append(page[at:m.start() if m else len(page)])
            if m is None or re.match(r"</?a[\s/>]", m[0], re.I):
                words = " ".join(re.split(r"[\t\n\f\r ]+", "".join(text).strip("\t\n\f\r ")))
                if tag and words:
                    found |= {(dst, words) for dst in P.links(tag, url) if dst != url}
                tag, text = m and m[0], []
            else:
                text.append(" ")
            at = m.end() if m else at
        want.update(found)
    assert rows_of(documents.anchor_text_index(spark, tdir(scale))) == rows((*k, n) for k, n in want.items())


@SCALES
def test_takedown_removes_one_host_and_nothing_else(spark, scale):
    gone, out = jobs.REMOVED_HOST, scratch_dir(spark, "test-takedown")

    def of_host(url):
        return url is not None and host(clean(url)) == gone

    want, links_left = Counter(), []
    docs, links, seeds = (table(n, scale) for n in ("crawl_docs", "link_records", "seed_lines"))
    want.update(("crawl_docs", r["url"]) for r in docs if of_host(r["url"]) or of_host(r["redirect_from"]))
    want.update(("seed_lines", r["line"]) for r in seeds if of_host(r["line"]))
    for r in links:
        if of_host(r["url"]):
            want["link_records", r["url"]] += 1
        else:
            want.update(("outlinks", x) for x in r["outlinks"] if of_host(x))
            links_left.append((r["url"], tuple(x for x in r["outlinks"] if not of_host(x)), r["parse_stamp"]))
    removed = J.take_down_host(spark, crawl_docs(spark, tdir(scale)), link_records(spark, tdir(scale)),
                               seed_lines(spark, tdir(scale)), gone, out, [tdir(scale)])
    assert rows_of(removed) == rows((*k, n) for k, n in want.items())
    left = spark.read.parquet(f"{out}/link_records").select("url", "outlinks", "parse_stamp")
    assert rows_of(left) == rows(links_left)
    assert spark.read.parquet(f"{out}/crawl_docs").count() == len(docs) - sum(n for k, n in want.items() if k[0] == "crawl_docs")
    assert spark.read.parquet(f"{out}/seed_lines").count() == len(seeds) - sum(n for k, n in want.items() if k[0] == "seed_lines")


@SCALES
def test_upgraded_link_records(spark, scale):
    want = []
    for r in table("link_records", scale):
        if r["url"] is None:
            continue
        page, links = clean(r["url"]), set()
        for v in filter(None, (clean(x) for x in r["outlinks"] if x is not None)):
            scheme = re.match(r"([A-Za-z][A-Za-z0-9+.\-]*):", v)
            if not v.startswith("#") and (SCHEME.match(v) if scheme else SCHEME.match(page)):
                links.add(P.resolve(v, page))
        stamp = str(r["parse_stamp"])
        try:
            day = dt.datetime.strptime(stamp[:8], "%Y%m%d").date() if re.fullmatch(r"\d{14}", stamp) else None
        except ValueError:
            day = None
        want.append((r["url"], tuple(sorted(links)), int(len(links) <= 1), day, r["crawl_round"]))
    assert rows_of(jobs.upgrade_link_records(spark, tdir(scale))) == rows(want)
