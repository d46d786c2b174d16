"""Queries over the document store: merge, metadata, export, duplicates, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webframes.functions.html import extract_title as title_of
from webframes.functions.html import meta_legacy, meta_literal, page_xml, robots_allows
from webframes.functions.stamps import legacy_stamp, parse_stamp
from webframes.operators import reports as R
from webframes.operators.documents import current_pages, merge_documents as merge
from webframes.operators.documents import validate_documents as validate
from webframes.operators.links import build_link_records as build_records
from webframes.operators.links import link_graph_edges as graph_edges
from webframes.operators.links import outlink_type, with_outlinks
from webframes.operators.near_duplicates import near_duplicate_pairs
from webframes.operators.search_index import anchor_text_index as anchors
from webframes.operators.sketches import approx_distinct_urls_by_host as approx_hosts
from webframes.operators.sketches import approx_page_size_quantiles as approx_sizes
from webframes.session import scratch_dir
from webframes.sources.tables import crawl_docs

# End of the crawl span, the reference time of staleness.
CRAWL_SPAN_END = dt.datetime(2026, 3, 26, tzinfo=dt.timezone.utc)


def merge_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """One preferred document per URL with the number of fetches seen."""
    return merge(crawl_docs(spark, table_dir), count_fetches=True).select(
        "url", "crawl_round", "status", "html", "fetches")


def extract_outlinks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each stored row's distinct resolved links, sorted."""
    return with_outlinks(crawl_docs(spark, table_dir, spread=True)).select("url", "crawl_round", "outlinks")


def classify_outlinks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Leaf flag (at most one distinct link) of each stored row."""
    docs = with_outlinks(crawl_docs(spark, table_dir, spread=True))
    return docs.select("url", "crawl_round", F.size("outlinks").alias("n_links"),
                       outlink_type(F.col("outlinks")).alias("outlink_type"))


def build_link_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """One link record per stored row, keyed by the requested URL, parsed
    at the row's fetch time."""
    return build_records(crawl_docs(spark, table_dir, spread=True)).select(
        "url", "outlinks", "outlink_type", "parse_stamp", "legacy_stamp", "crawl_round")


def stamp_parse_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both numeric stamp forms of every distinct fetch time."""
    times = (crawl_docs(spark, table_dir).select(F.col("fetched_at").alias("parsed_at"))
             .filter(F.col("parsed_at").isNotNull()).distinct())
    return times.select("parsed_at", parse_stamp("parsed_at").alias("parse_stamp"),
                        legacy_stamp("parsed_at").alias("legacy_stamp"))


def extract_title(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title of each stored row as the export defines it."""
    return crawl_docs(spark, table_dir, spread=True).select("url", "crawl_round", title_of("html").alias("title"))


def _meta(spark: SparkSession, table_dir: str, directive: str) -> DataFrame:
    docs = crawl_docs(spark, table_dir, spread=True).filter(F.col("html").isNotNull())
    return docs.select("url", "crawl_round",
                       meta_legacy("html").alias("legacy"),
                       meta_literal("html", directive).alias("literal"),
                       robots_allows("html", directive).alias("robots"))


def meta_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """May each page be indexed: legacy predicate, literal intent, robots rule."""
    return _meta(spark, table_dir, "index")


def meta_follow(spark: SparkSession, table_dir: str) -> DataFrame:
    """May each page's links be followed, in the same three modes."""
    return _meta(spark, table_dir, "follow")


def html_to_xml(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-line XML page record of each stored page."""
    docs = crawl_docs(spark, table_dir, spread=True).filter(F.col("html").isNotNull())
    return docs.select("url", page_xml("url", title_of("html")).alias("xml"))


def validate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Document rows that cannot be keyed or stored cleanly, with a reason.

    The quarantine and the passed rows are stored; the quarantine is returned.
    """
    passed, bad = validate(crawl_docs(spark, table_dir))
    out = scratch_dir(spark, "document-quarantine")
    bad.write.parquet(f"{out}/quarantine")
    passed.write.parquet(f"{out}/passed")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


def indexable_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Robots index/follow verdicts of each URL's current page."""
    return R.indexable_pages(crawl_docs(spark, table_dir))


def exact_duplicate_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of URLs whose current 200 pages are byte-for-byte identical."""
    return R.exact_duplicate_pages(crawl_docs(spark, table_dir))


def duplicate_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """(host, title) pairs shared by two or more current 200 pages."""
    return R.duplicate_titles(crawl_docs(spark, table_dir))


def changed_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per URL with successful fetches: rounds, distinct bodies, changed flag."""
    return R.changed_pages(crawl_docs(spark, table_dir))


def host_fetch_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fetch outcomes, bytes and time range per host."""
    return R.host_fetch_summary(crawl_docs(spark, table_dir))


def round_status_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Attempts, distinct URLs and errors per round and status."""
    return R.round_status_summary(crawl_docs(spark, table_dir))


def crawl_growth_by_round(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per round: attempts, URLs, new URLs, successes, running total."""
    return R.crawl_growth_by_round(crawl_docs(spark, table_dir))


def redirect_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requested URLs that ended at a different URL, with counts and rounds."""
    return R.redirect_pairs(crawl_docs(spark, table_dir))


def fetch_staleness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Last fetch, last success and its age in hours at the span's end."""
    return R.fetch_staleness(crawl_docs(spark, table_dir), CRAWL_SPAN_END)


def host_recrawl_interval(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median time between successful fetches of the same URL, per host."""
    return R.host_recrawl_interval(crawl_docs(spark, table_dir))


def approx_distinct_urls_by_host(spark: SparkSession, table_dir: str) -> DataFrame:
    """Theta-sketch estimate of distinct URLs per host."""
    return approx_hosts(crawl_docs(spark, table_dir))


def approx_page_size_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page count and approximate p50/p90/p99 page size per round."""
    return approx_sizes(crawl_docs(spark, table_dir))


def near_duplicate_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of current 200 pages with nearly the same text."""
    pages = current_pages(crawl_docs(spark, table_dir)).filter(F.col("status") == 200)
    return near_duplicate_pairs(pages)


def link_graph_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resolved link graph of the current pages, with both hosts."""
    return graph_edges(current_pages(crawl_docs(spark, table_dir)))


def anchor_text_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """The words with which current pages link to each URL."""
    return anchors(crawl_docs(spark, table_dir))
