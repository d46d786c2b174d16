"""Queries over the replay snapshot of HTTP replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webframes.functions.bodies import flatten_body
from webframes.operators.fetch import latest_replies, replay_fetch
from webframes.operators.history import host_outages as outages
from webframes.session import scratch_dir
from webframes.sources.tables import crawl_docs, http_replies


def latest_reply_per_url(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reply a replayed fetch uses for each URL, and how many it has."""
    return latest_replies(http_replies(spark, table_dir), with_body=False).select(
        "url", "reply_id", "requested_at", "status", "replies")


def flatten_bodies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reply body decoded as UTF-8 with line ends deleted."""
    return http_replies(spark, table_dir, spread=True).select("reply_id", flatten_body("body").alias("html"))


def fetch_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Refetch every distinct stored document URL from the replies; the
    fetched rows are stored before they are returned."""
    urls = crawl_docs(spark, table_dir).select("url").distinct()
    fetched = replay_fetch(urls, http_replies(spark, table_dir)).select(
        "url", "reply_id", "status", "html", "error")
    out = scratch_dir(spark, "fetch-pages")
    fetched.write.parquet(out)
    return spark.read.schema(fetched.schema).parquet(out)


def host_outages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Periods in which a host gave no response at all."""
    return outages(http_replies(spark, table_dir))
