"""Crawl-health reports over the document store and the replay snapshot.

Distinct counts per group are planned by Spark as a two-level aggregate
(group and distinct key first, then group), so a host holding a third of
the rows is spread over many tasks in the first level and pre-aggregated
map-side in the second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webframes.functions.html import extract_title, robots_allows
from webframes.functions.urls import url_host
from webframes.operators.documents import current_values
from webframes.operators.joins import join_small
from webframes.operators.ranking import with_rank_within


def host_fetch_summary(docs: DataFrame) -> DataFrame:
    """Per host: attempts, distinct urls, 200s, no-response rows, HTTP
    errors (400 or more), page bytes and first/last fetch time."""
    return (docs.withColumn("host", url_host("url"))
            .groupBy("host").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("url").alias("urls"),
                F.count(F.when(F.col("status") == 200, 1)).alias("ok_rows"),
                F.count(F.when(F.col("status").isNull(), 1)).alias("failed_rows"),
                F.count(F.when(F.col("status") >= 400, 1)).alias("error_rows"),
                F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long").alias("html_bytes"),
                F.min("fetched_at").alias("first_fetch"),
                F.max("fetched_at").alias("last_fetch")))


def round_status_summary(docs: DataFrame) -> DataFrame:
    """Per (crawl_round, status), null status included: rows, distinct urls
    and rows with an error."""
    return docs.groupBy("crawl_round", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("urls"),
        F.count("error").alias("with_error"))


def crawl_growth_by_round(docs: DataFrame) -> DataFrame:
    """Per round: rows, distinct urls, urls new in the round, urls with a 200
    in the round and the running total of distinct urls."""
    per_url_round = docs.groupBy("crawl_round", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.coalesce(F.col("status") == 200, F.lit(False))).alias("ok"))
    first_round = docs.groupBy("url").agg(F.min("crawl_round").alias("crawl_round"))
    new = first_round.groupBy("crawl_round").agg(F.count(F.lit(1)).alias("new_urls"))
    per_round = per_url_round.groupBy("crawl_round").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("ok"), 1)).alias("ok_urls"))
    # One row per round: the running total's window is bounded by the rounds.
    running = Window.orderBy("crawl_round").rowsBetween(Window.unboundedPreceding, 0)
    return (per_round.join(new, "crawl_round", "left")
            .withColumn("new_urls", F.coalesce("new_urls", F.lit(0)).cast("long"))
            .withColumn("total_urls", F.sum("new_urls").over(running).cast("long"))
            .select("crawl_round", "rows", "urls", "new_urls", "ok_urls", "total_urls"))


def redirect_pairs(docs: DataFrame) -> DataFrame:
    """Requested URLs that ended at a different URL: fetches, first and last round."""
    moved = docs.filter(F.col("redirect_from").isNotNull() & (F.col("redirect_from") != F.col("url")))
    return moved.groupBy("redirect_from", "url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("crawl_round").alias("first_round"),
        F.max("crawl_round").alias("last_round"))


def _digest(html: str = "html"):
    # SHA-256 of the page: bodies are compared through a fixed-size key.
    return F.sha2(F.col(html), 256)


def changed_pages(docs: DataFrame) -> DataFrame:
    """Per url with a successful fetch: rounds with a 200, distinct bodies,
    and whether the body changed."""
    ok = docs.filter((F.col("status") == 200) & F.col("html").isNotNull())
    return (ok.groupBy("url").agg(
        F.count_distinct("crawl_round").alias("ok_rounds"),
        F.count_distinct(_digest()).alias("versions"))
        .withColumn("changed", F.col("versions") > 1))


def _current(docs: DataFrame, merged: bool, **values: Column) -> DataFrame:
    """Url and ``values`` of the current page of each URL.  ``docs`` may be a
    merged store already (one row per URL, e.g. written by the merge job)."""
    if merged:
        return docs.select("url", *(v.alias(c) for c, v in values.items()))
    return current_values(docs, **values)


def exact_duplicate_pages(docs: DataFrame, merged: bool = False) -> DataFrame:
    """Groups of urls whose current page is the identical non-empty body.

    The group key is the body's SHA-256, so bodies are never shuffled; the url
    list of a group is the result itself.
    """
    digest = F.when((F.col("status") == 200) & (F.col("html") != ""), _digest())
    pages = _current(docs, merged, digest=digest).filter(F.col("digest").isNotNull())
    groups = pages.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.array_sort(F.collect_list("url")).alias("urls"))
    return (groups.filter(F.col("n_urls") >= 2)
            .select(F.col("urls")[0].alias("first_url"), "n_urls", "urls"))


def duplicate_titles(docs: DataFrame, merged: bool = False) -> DataFrame:
    """(host, title) pairs held by two or more current 200 pages."""
    pages = _current(docs, merged, title=F.when(F.col("status") == 200, extract_title("html")))
    titled = pages.select(url_host("url").alias("host"), "title")
    kept = titled.filter(F.col("host").isNotNull() & F.col("title").isNotNull() & (F.col("title") != ""))
    return (kept.groupBy("host", "title").agg(F.count(F.lit(1)).alias("n_urls"))
            .filter(F.col("n_urls") >= 2))


def indexable_pages(docs: DataFrame, merged: bool = False) -> DataFrame:
    """Robots meta verdicts of each url's current page."""
    return _current(docs, merged, status=F.col("status"), index_ok=robots_allows("html", "index"),
                    follow_ok=robots_allows("html", "follow"))


def fetch_staleness(docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per url: last fetch, last successful fetch and its age in whole hours
    at ``as_of`` (an aware datetime)."""
    t_micros = int(as_of.timestamp() * 1_000_000)
    agg = docs.groupBy("url").agg(
        F.max("fetched_at").alias("last_try"),
        F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_ok"))
    age = F.floor((F.lit(t_micros) - F.unix_micros("last_ok")) / F.lit(3_600_000_000))
    return agg.withColumn("age_hours", F.when(F.col("last_ok").isNotNull(), age.cast("long")))


def host_recrawl_interval(docs: DataFrame) -> DataFrame:
    """Per host: how many times a url was successfully fetched again, and the
    exact median of the seconds between such fetches.

    Rows with the same url and fetch time count as one fetch.  The median is
    read off positions in a distributed ranking, so no host's intervals are
    gathered into one task.
    """
    fetches = (docs.filter((F.col("status") == 200) & F.col("fetched_at").isNotNull())
               .select("url", F.unix_micros("fetched_at").alias("at")).distinct())
    before = F.lag("at").over(Window.partitionBy("url").orderBy("at"))
    gaps = (fetches.withColumn("gap", F.col("at") - before).filter(F.col("gap").isNotNull())
            .withColumn("host", url_host("url")))
    ranked = with_rank_within(gaps, "host", [F.col("gap"), F.col("url"), F.col("at")])
    counts = ranked.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("intervals"))
    middle = (2 * F.col("position")).between(F.col("intervals"), F.col("intervals") + 2)
    return (ranked.join(counts, F.col("host").eqNullSafe(F.col("_host"))).filter(middle)
            .groupBy("host", "intervals").agg((F.avg("gap") / 1_000_000).alias("median_seconds")))


def orphan_pages(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Fetched-with-200 urls that no link record points to."""
    ok = docs.filter(F.col("status") == 200).groupBy("url").agg(
        F.count(F.lit(1)).alias("ok_fetches"))
    # Distinct first: partial aggregation collapses a hub target linked from
    # a third of all records before the anti join's shuffle.
    targets = links.select(F.explode("outlinks").alias("url")).distinct()
    return (ok.join(targets, "url", "left_anti")
            .select("url", url_host("url").alias("host"), "ok_fetches"))


def broken_links(docs: DataFrame, links: DataFrame, merged: bool = False) -> DataFrame:
    """Distinct stored edges whose target's current fetch failed (no status)
    or returned 400 or more.  The broken pages (one row per URL) are
    broadcast when they measure small, so the edges are never shuffled for
    the join; otherwise adaptive skew handling splits a hot target."""
    broken = _current(docs, merged, status=F.col("status")).filter(F.col("status").isNull() | (F.col("status") >= 400)).select(
        F.col("url").alias("dst"), "status")
    edges = (links.filter(F.col("url").isNotNull())
             .select(F.col("url").alias("src"), F.explode(F.array_distinct("outlinks")).alias("dst"))
             .distinct())
    return join_small(edges, broken, "dst", "inner").select("src", "dst", "status")
