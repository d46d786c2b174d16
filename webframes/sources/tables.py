"""Read the crawl tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webframes.schemas import TABLES


def read_table(spark: SparkSession, table_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` with its declared schema.

    ``spread`` is for CPU-heavy per-row work (regexes over whole pages): when
    the files give fewer scan splits than the cluster has cores (a small
    table in one row group), the rows are dealt round-robin over one
    partition per core.  A large table already has more splits than cores
    and is left as scanned.
    """
    df = spark.read.schema(TABLES[name]).parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
    if spread:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:
            return df
        if splits < cores:
            df = df.repartition(cores)
    return df


def seed_lines(spark, table_dir):
    """The seed_lines table."""
    return read_table(spark, table_dir, "seed_lines")


def http_replies(spark, table_dir, spread: bool = False):
    """The http_replies table (the replay snapshot)."""
    return read_table(spark, table_dir, "http_replies", spread)


def redirect_hops(spark, table_dir):
    """The redirect_hops table: stored redirects, one row for each."""
    return read_table(spark, table_dir, "redirect_hops")


def crawl_docs(spark, table_dir, spread: bool = False):
    """The crawl_docs table (the document store)."""
    return read_table(spark, table_dir, "crawl_docs", spread)


def link_records(spark, table_dir):
    """The link_records table."""
    return read_table(spark, table_dir, "link_records")
