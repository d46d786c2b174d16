"""Queries over seed lines: dedup, hosts, legacy buckets, validation, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webframes.functions.urls import legacy_host, url_host
from webframes.operators import seeds as S
from webframes.sources.tables import crawl_docs, seed_lines
from webframes.session import scratch_dir


def dedup_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct cleaned seed URLs to fetch."""
    return S.dedup_urls(seed_lines(spark, table_dir))


def url_host_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """True host and legacy host of every distinct stored document URL."""
    urls = crawl_docs(spark, table_dir).select("url").distinct()
    return urls.select("url", url_host("url").alias("host"), legacy_host("url").alias("legacy_host"))


def partition_by_host(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct seed URLs with hosts and their legacy fetch bucket (of three),
    laid out one bucket per partition."""
    return S.partition_by_host(S.dedup_urls(seed_lines(spark, table_dir)), 3).select(
        "url", "host", "legacy_host", "legacy_bucket")


def sort_within_partitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct seed URL's position inside its legacy bucket, in byte order."""
    return S.bucket_positions(S.dedup_urls(seed_lines(spark, table_dir)), 3).select(
        "url", "legacy_bucket", "position")


def validate_seed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seed lines that cannot be fetched as web URLs, with a reason.

    The quarantine is stored (and usable lines are passed on) before the
    quarantined rows are returned.
    """
    good, bad = S.validate_seed_lines(seed_lines(spark, table_dir))
    out = scratch_dir(spark, "seed-quarantine")
    bad.write.parquet(f"{out}/quarantine")
    good.select("seed_file", "line_offset", "cleaned").write.parquet(f"{out}/usable")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


def seed_file_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per seed file: lines, blank, unusable, distinct, repeats and bytes."""
    return S.seed_file_report(seed_lines(spark, table_dir))


def host_politeness_schedule(spark: SparkSession, table_dir: str,
                             host_delay_seconds: float = 1.0) -> DataFrame:
    """For the distinct seed URLs: host, position within the host in byte
    order and earliest start offset under a fixed per-host delay."""
    from webframes.operators.fetch import politeness_schedule
    return politeness_schedule(S.dedup_urls(seed_lines(spark, table_dir)), host_delay_seconds).select(
        "url", "host", "position", "start_offset")


__all__ = ["host_politeness_schedule", "dedup_urls", "url_host_query", "partition_by_host", "sort_within_partitions",
           "validate_seed_lines", "seed_file_report"]
