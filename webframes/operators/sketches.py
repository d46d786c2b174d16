"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Each is a mergeable sketch aggregated map-side, so memory per task is fixed
by the sketch size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.functions.urls import url_host


def approx_distinct_urls_by_host(docs: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct urls per host.

    Below 2^lg_nom_entries distinct values a theta sketch keeps every hash
    and is exact; above it the relative standard error is about
    1/sqrt(2^lg_nom_entries) (under 1% at the default).  Sketches skip empty
    strings, so every url gets a letter in front.
    """
    return (docs.withColumn("host", url_host("url"))
            .groupBy("host")
            .agg(F.theta_sketch_agg(F.concat(F.lit("u"), "url"), lg_nom_entries).alias("sketch"))
            .select("host", F.theta_sketch_estimate("sketch").cast("double").alias("est_urls")))


def approx_page_size_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per round: page count and approximate p50/p90/p99 of the UTF-8 page
    size.  The rank error is at most pages/accuracy, and summaries of fewer
    rows than the buffer are exact."""
    sized = docs.filter(F.col("html").isNotNull()).select(
        "crawl_round", F.octet_length("html").cast("long").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("crawl_round")
            .agg(F.count(F.lit(1)).alias("pages"), q.alias("q"))
            .select("crawl_round", "pages",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_linked_urls(links: DataFrame, k: int = 100,
                           max_items_tracked: int = 10_000) -> DataFrame:
    """Heavy hitters among link targets, counted once per record, from
    frequent-items sketches.

    Targets are dealt by hash into buckets, each with a sketch of its own.
    Their number grows with the distinct targets, so that a sketch has room for
    about twice the targets it meets and its error does not grow with the table.
    """
    per_record = links.select(F.explode(F.array_distinct("outlinks")).alias("target"))
    targets = per_record.agg(F.approx_count_distinct("target")).first()[0]
    buckets = 2 * targets // max_items_tracked + 1
    top = (per_record.groupBy(F.pmod(F.xxhash64("target"), F.lit(buckets)).alias("bucket"))
           .agg(F.expr(f"approx_top_k(target, {int(k)}, {int(max_items_tracked)})").alias("top")))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("url"), F.col("t.count").cast("double").alias("est_records"))
            .orderBy(F.desc("est_records"), "url").limit(k))
