"""What happened to pages and hosts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.functions.urls import url_host
from webframes.operators.ranking import with_rank_within
from webframes.operators.runs import BLOCK_ROWS, with_runs


def host_outages(replies: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Periods in which a host gave no response at all.

    An outage is a run of successive replies of one host without a status, by
    request time and reply id.  Returns host, first_reply, started_at, ended_at
    (when the host was next asked; null if it was not), failures and urls (how
    many different ones failed).  Replies to URLs without a host are left out.
    """
    asked = (replies.select(url_host("url").alias("host"), "requested_at", "reply_id", "url",
                            F.col("status").isNull().alias("silent")).filter(F.col("host").isNotNull()))
    runs = (with_runs(asked, "host", [F.col("requested_at"), F.col("reply_id")], "silent", block_rows)
            .groupBy("run", "host", "silent").agg(
                F.count(F.lit(1)).alias("failures"), F.count_distinct(F.when(F.col("silent"), F.col("url"))).alias("urls"),
                F.min(F.when(F.col("at") == F.col("run"), F.struct("requested_at", "reply_id"))).alias("first")))
    # The next run of all begins right behind the last row of this one.
    following = runs.select(F.col("run").alias("next"), F.col("host").alias("next_host"), F.col("first.requested_at").alias("next_at"))
    return (runs.filter("silent").withColumn("next", F.col("run") + F.col("failures")).join(following, "next", "left")
            .select("host", F.col("first.reply_id").alias("first_reply"), F.col("first.requested_at").alias("started_at"),
                    F.when(F.col("next_host") == F.col("host"), F.col("next_at")).alias("ended_at"), "failures", "urls"))


def successful_fetches(docs: DataFrame) -> DataFrame:
    """(url, fetched_at, html) of pages fetched with status 200; of several at
    one time, the greatest html by code point."""
    fetched = docs.filter((F.col("status") == 200) & F.col("html").isNotNull() & F.col("fetched_at").isNotNull())
    return fetched.groupBy("url", "fetched_at").agg(F.max("html").alias("html"))


def page_versions(fetches: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The successive versions of each page from ``successful_fetches``.

    A version is a run of fetches with equal html; a page that changes back
    starts a new one.  Returns url, version (from 1), valid_from, valid_to (when
    the next version begins; null for the last), fetches and html.  Pages are
    told apart by their SHA-256, so their text is moved only once, to its
    version.  ``fetches`` is read twice and should be stored.
    """
    small = fetches.select("url", "fetched_at", F.sha2("html", 256).alias("digest"))
    runs = (with_runs(small, "url", [F.col("fetched_at")], "digest", block_rows)
            .groupBy("url", "run").agg(F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("valid_from")))
    following = runs.select(F.col("url").alias("next_url"), F.col("run").alias("next"), F.col("valid_from").alias("next_from"))
    spans = (with_rank_within(runs, "url", [F.col("run")], "version").withColumn("next", F.col("run") + F.col("fetches"))
             .join(following, "next", "left")
             .withColumn("valid_to", F.when(F.col("next_url") == F.col("url"), F.col("next_from"))))
    pages = fetches.select("url", F.col("fetched_at").alias("valid_from"), "html")
    return spans.join(pages, ["url", "valid_from"]).select("url", "version", "valid_from", "valid_to", "fetches", "html")
