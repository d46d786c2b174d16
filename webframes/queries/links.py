"""Queries over stored link records: edges, tags, frontiers, degrees, graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webframes.functions.html import robots_allows
from webframes.operators import frontier as FR
from webframes.operators import graph as G
from webframes.operators import reports as R
from webframes.operators.documents import current_pages
from webframes.operators.links import with_outlinks
from webframes.operators.seeds import dedup_urls
from webframes.operators.sketches import approx_top_linked_urls as approx_top
from webframes.session import scratch_dir
from webframes.sources.tables import crawl_docs, link_records, seed_lines


def explode_outlinks(spark: SparkSession, table_dir: str) -> DataFrame:
    """One edge row per stored link."""
    return FR.explode_outlinks(link_records(spark, table_dir))


def tag_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Record URLs tagged crawled and link targets tagged not crawled."""
    return FR.tag_urls(link_records(spark, table_dir))


def url_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """One crawled flag per tagged URL."""
    return FR.url_status(link_records(spark, table_dir))


def next_frontier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Link targets that are not the URL of any record."""
    return FR.next_frontier(link_records(spark, table_dir))


def attempted_urls(docs: DataFrame) -> DataFrame:
    """Every url and redirect_from of the document store, non-null."""
    return (docs.select("url").unionByName(docs.select(F.col("redirect_from").alias("url")))
            .filter(F.col("url").isNotNull()))


def frontier_with_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next frontier that also skips every URL the document store attempted."""
    return FR.next_frontier(link_records(spark, table_dir),
                            seen=attempted_urls(crawl_docs(spark, table_dir)))


def followable_frontier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links of current 200 pages whose robots rules allow following, minus
    every URL already attempted."""
    docs = crawl_docs(spark, table_dir)
    pages = (current_pages(docs)
             .filter((F.col("status") == 200) & robots_allows("html", "follow")))
    found = with_outlinks(pages).select(F.explode("outlinks").alias("url"))
    tags = (found.select("url", F.lit(False).alias("seen"))
            .unionByName(attempted_urls(docs).select("url", F.lit(True).alias("seen"))))
    return (tags.groupBy("url").agg(F.bool_or("seen").alias("seen"))
            .filter(~F.col("seen")).select("url"))


def frontier_priority(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frontier URLs ranked by distinct linking pages, then URL."""
    return FR.frontier_priority(link_records(spark, table_dir))


def validate_link_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Link records without a key and link strings that are not absolute web
    URLs, with a reason; clean links are stored for the frontier."""
    clean, bad = FR.validate_link_records(link_records(spark, table_dir))
    out = scratch_dir(spark, "link-quarantine")
    bad.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


def url_in_degree(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct linking pages and containing records per link target."""
    return G.url_in_degree(link_records(spark, table_dir))


def top_linked_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 100 targets with most distinct linking pages."""
    return G.top_linked_urls(link_records(spark, table_dir), 100)


def approx_top_linked_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heavy-hitter link targets from a frequent-items sketch."""
    return approx_top(link_records(spark, table_dir), 100)


def host_link_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links and distinct pairs between hosts."""
    return G.host_link_matrix(link_records(spark, table_dir))


def orphan_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fetched-with-200 URLs that no link record points to."""
    return R.orphan_pages(crawl_docs(spark, table_dir), link_records(spark, table_dir))


def broken_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored links to pages whose current fetch failed or errored."""
    return R.broken_links(crawl_docs(spark, table_dir), link_records(spark, table_dir))


def crawl_depth(spark: SparkSession, table_dir: str) -> DataFrame:
    """BFS distance from the cleaned seeds over the stored links."""
    starts = dedup_urls(seed_lines(spark, table_dir))
    return G.crawl_depth(starts, link_records(spark, table_dir))


def link_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """PageRank of every URL in the stored link graph."""
    return G.link_rank(link_records(spark, table_dir))


def host_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Connected components of the host graph, labelled by least host."""
    return G.host_components(link_records(spark, table_dir))


def robots_blocked_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links a robots-respecting crawler gives up: resolved links found on
    current 200 pages whose robots rule forbids following, and on no current
    200 page that allows it.  ``pages`` counts the blocking pages."""
    pages = current_pages(crawl_docs(spark, table_dir)).filter(F.col("status") == 200)
    found = (with_outlinks(pages)
             .select("url", robots_allows("html", "follow").alias("follow"),
                     F.explode("outlinks").alias("link")))
    return (found.groupBy("link")
            .agg(F.bool_or("follow").alias("followed"),
                 F.count(F.when(~F.col("follow"), 1)).alias("pages"))
            .filter(~F.col("followed"))
            .select(F.col("link").alias("url"), "pages"))
