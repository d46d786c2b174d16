"""Fetching: replay from stored HTTP replies, or live over HTTP.

Replay answers each distinct URL from the snapshot: its most recent reply
(ties to the greater reply id), or a 404 row when there is none.  Live fetch
runs inside ``mapInPandas`` over host-grouped partitions with an injected
transport, so per-host politeness holds within a task and no server or
port is needed to test it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.functions.bodies import decode_body
from webframes.functions.urls import url_host
from webframes.operators.joins import fits_broadcast


def latest_replies(replies: DataFrame, with_body: bool = True) -> DataFrame:
    """One row per url: the reply with the latest requested_at, ties to the
    greater reply_id, plus ``replies`` (how many the url has).

    ``max_by`` is pre-aggregated map-side, so a URL with millions of replies
    carries one candidate body per task into the shuffle.
    """
    fields = ["reply_id", "requested_at", "status", "error"] + (["body"] if with_body else [])
    best = F.max_by(F.struct(*fields), F.struct("requested_at", "reply_id"))
    agg = replies.groupBy("url").agg(best.alias("r"), F.count(F.lit(1)).alias("replies"))
    return agg.select("url", *[F.col("r." + f).alias(f) for f in fields], "replies")


def replay_fetch(urls: DataFrame, replies: DataFrame, crawl_round: int | None = None,
                 snapshot: DataFrame | None = None, urls_small: bool | None = None) -> DataFrame:
    """Fetch every row of ``urls`` (one column ``url``, distinct) from the
    replay snapshot.

    Returns url, redirect_from (= url), html, status, error, reply_id and,
    when given, crawl_round.  A missing reply gives status 404, null html
    and an error; a reply without status keeps a null status and an error.
    ``urls_small`` passes a size verdict the caller already measured.
    """
    latest = snapshot if snapshot is not None else latest_replies(replies)
    wanted = urls.select("url")
    if urls_small if urls_small is not None else fits_broadcast(wanted):
        # The URL list is measured small: pick its replies out of the
        # snapshot with a broadcast semi join, so only the replies needed
        # (not the whole snapshot) reach the shuffle of the outer join.
        latest = latest.join(F.broadcast(wanted), "url", "left_semi")
    joined = wanted.join(latest, "url", "left")
    no_reply = F.col("reply_id").isNull()
    out = joined.select(
        "url",
        F.col("url").alias("redirect_from"),
        decode_body("body").alias("html"),
        F.when(no_reply, F.lit(404)).otherwise(F.col("status")).alias("status"),
        F.when(no_reply, F.lit("no stored reply"))
        .when(F.col("status").isNull(), F.coalesce("error", F.lit("no response")))
        .otherwise(F.col("error")).alias("error"),
        "reply_id",
    )
    if crawl_round is not None:
        out = out.withColumn("crawl_round", F.lit(int(crawl_round)))
    return out


def polite_layout(urls: DataFrame, partitions: int | None = None) -> DataFrame:
    """Group URLs by host and order them by url for polite fetching.

    Range partitioning on (host, url) keeps each host's URLs contiguous and
    in byte order; a host with a third of all URLs is spread over several
    consecutive tasks instead of one.
    """
    n = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_host = urls.withColumn("_host", url_host("url"))
    return (with_host.repartitionByRange(n, "_host", "url")
            .sortWithinPartitions("_host", "url").drop("_host"))


class Reply(NamedTuple):
    """What a transport returns.  ``url`` is the final one after redirects, or
    where a redirect leads if the transport doesn't follow it."""

    status: int | None
    body: bytes | None
    error: str | None = None
    url: str | None = None


#: A function of (url, seconds to wait, most bytes to read).
Transport = Callable[[str, float, int], Reply | tuple]


def http_transport(user_agent: str, follow: bool = True) -> Transport:
    """Requests over http and https, after redirects too: no local files or
    other schemes."""
    import urllib.error
    import urllib.parse
    import urllib.request

    opener = urllib.request.OpenerDirector()
    for handler in ["HTTPHandler", "HTTPSHandler", "HTTPDefaultErrorHandler", "HTTPErrorProcessor", "UnknownHandler",
                    *(["HTTPRedirectHandler"] if follow else [])]:
        opener.add_handler(getattr(urllib.request, handler)())

    def fetch(url: str, timeout: float, max_bytes: int) -> Reply:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with opener.open(req, timeout=timeout) as resp:
                body = resp.read(max_bytes + 1)
                err = "truncated at size cap" if len(body) > max_bytes else None
                return Reply(resp.status, body[:max_bytes], err, resp.url)
        except urllib.error.HTTPError as e:
            if not follow and e.code in (301, 302, 303, 307, 308) and e.headers.get("Location"):
                return Reply(e.code, None, None, urllib.parse.urljoin(url, e.headers["Location"].strip()))
            body = e.read(max_bytes + 1) if e.fp else None
            cut = "; truncated at size cap" if body and len(body) > max_bytes else ""
            return Reply(e.code, body and body[:max_bytes], str(e) + cut, e.url)
        except Exception as e:
            return Reply(None, None, f"{type(e).__name__}: {e}")

    return fetch


def request_politely(urls: DataFrame, send: Transport, timeout: float = 10.0, max_bytes: int = 1 << 20,
                     host_delay: float = 1.0) -> DataFrame:
    """Request each row of ``urls`` (url, distinct) once: (url, status, html,
    error, final_url), one row per URL whatever happens.

    All URLs of a host go to one task and are requested in url order with
    ``host_delay`` seconds between them; those without a host need no delay and
    are spread.  The result has side effects: store it once before any use.
    """
    n = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (urls.select("url", url_host("url").alias("host"))
               .repartition(n, F.coalesce("host", "url")).sortWithinPartitions("host", "url"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_hit: dict[str, float] = {}
        for pdf in batches:
            rows = []
            for url, host in zip(pdf["url"], pdf["host"]):
                if host is not None:
                    wait = last_hit.get(host, 0.0) + host_delay - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                try:
                    reply = Reply(*send(url, timeout, max_bytes))
                except Exception as e:
                    reply = Reply(None, None, f"{type(e).__name__}: {e}")
                if host is not None:
                    last_hit[host] = time.monotonic()
                error = "no response" if reply.status is None and reply.error is None else reply.error
                rows.append((url, reply.status, reply.body, error, reply.url or url))
            yield pd.DataFrame(rows, columns=["url", "status", "body", "error", "final_url"]).astype({"status": "Int32"})

    answered = grouped.mapInPandas(run, "url string, status int, body binary, error string, final_url string")
    return answered.select("url", "status", decode_body("body").alias("html"), "error", "final_url")


def live_fetch(urls: DataFrame, crawl_round: int, transport: Transport | None = None,
               timeout: float = 10.0, max_bytes: int = 1 << 20, host_delay: float = 1.0,
               user_agent: str = "Mozilla/4.0 (compatible; MSIE 7.0)") -> DataFrame:
    """Documents of one round, fetched live by ``request_politely``: ``url`` is
    the final URL after redirects, ``redirect_from`` the one requested.  A
    failure gives null html and an ``error``."""
    answered = request_politely(urls, transport or http_transport(user_agent), timeout, max_bytes, host_delay)
    return answered.select(F.col("final_url").alias("url"), F.col("url").alias("redirect_from"), "html",
                           "status", "error", F.lit(int(crawl_round)).alias("crawl_round"))


def politeness_schedule(urls: DataFrame, host_delay_seconds: float = 1.0) -> DataFrame:
    """Plan a polite fetch: each URL's 1-based ``position`` among its host's
    URLs in byte order and its earliest start, ``start_offset`` seconds
    after the round begins, when one host is sent at most one request every
    ``host_delay_seconds``.  URLs without a host (not http(s)) get no slot.

    Positions come from a range-partitioned numbering, so a host holding a
    third of all URLs is numbered by many tasks, not gathered into one.
    """
    from webframes.operators.ranking import with_rank_within
    hosted = (urls.select("url", url_host("url").alias("host"))
              .filter(F.col("host").isNotNull() & (F.col("host") != "")))
    ranked = with_rank_within(hosted, "host", [F.col("url").asc()], "position")
    return ranked.withColumn(
        "start_offset", ((F.col("position") - 1) * F.lit(float(host_delay_seconds))).cast("double"))
