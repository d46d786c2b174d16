"""Streaming queries over the stored tables, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webframes.session import scratch_dir
from webframes.streaming import jobs as S


def stream_document_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert the document stream into a best-document-per-URL table."""
    out = scratch_dir(spark, "stream-upsert")
    stream = S.table_stream(spark, table_dir, "crawl_docs")
    return S.upsert_documents(spark, stream, f"{out}/target", f"{out}/checkpoint")


def stream_frontier_update(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain the frontier from a stream of link records."""
    out = scratch_dir(spark, "stream-frontier")
    stream = S.table_stream(spark, table_dir, "link_records")
    return S.maintain_frontier(spark, stream, f"{out}/log", f"{out}/checkpoint")


def stream_host_fetch_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fetches per host in six-hour windows, late rows up to 7 days accepted."""
    out = scratch_dir(spark, "stream-windows")
    stream = S.table_stream(spark, table_dir, "crawl_docs")
    return S.host_fetch_windows(spark, stream, f"{out}/log", f"{out}/checkpoint")
