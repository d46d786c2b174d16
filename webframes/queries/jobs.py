"""The crawl's jobs run over the stored tables, each writing under the
session's checkpoint folder and returning what it stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webframes import schemas
from webframes.operators.seeds import dedup_urls
from webframes.plans import crawl as C
from webframes.plans import jobs as J
from webframes.plans.live_crawl import LiveCrawl, from_stored
from webframes.session import scratch_dir
from webframes.sources import text_forms as TF
from webframes.sources.storage import read_rounds, write_rounds
from webframes.sources.tables import crawl_docs, http_replies, link_records, redirect_hops, seed_lines

# The host that the takedown query removes.
REMOVED_HOST = "www.hubport.example"
# Parse time used by the parse job query.
PARSE_TIME = dt.datetime(2026, 3, 27, 15, 4, 5, tzinfo=dt.timezone.utc)


def fetch_round(spark: SparkSession, table_dir: str) -> DataFrame:
    """Round 1 of a fetch from the seed lines over the stored replies."""
    out = scratch_dir(spark, "fetch-round")
    return J.fetch_round(spark, seed_lines(spark, table_dir), http_replies(spark, table_dir),
                         f"{out}/documents", 1, inputs=[table_dir])


def parse_round(spark: SparkSession, table_dir: str, crawl_round: int = 3) -> DataFrame:
    """Parse job of one round of the document store, stored as link records."""
    out = scratch_dir(spark, "parse-round")
    wanted = crawl_docs(spark, table_dir).filter(F.col("crawl_round") == crawl_round)
    store = write_rounds(wanted, f"{out}/documents", [table_dir])
    return J.parse_round(spark, store, crawl_round, PARSE_TIME, f"{out}/links").select(
        "url", "outlinks", "outlink_type", "parse_stamp", "legacy_stamp", "crawl_round")


def frontier_round(spark: SparkSession, table_dir: str, crawl_round: int = 4) -> DataFrame:
    """Frontier job of one round's link records, written as next round's seeds."""
    out = scratch_dir(spark, "frontier-round")
    return J.frontier_round(spark, link_records(spark, table_dir), crawl_round,
                            f"{out}/frontier", inputs=[table_dir])


def merge_document_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merge job: one preferred document per URL, written to a new store."""
    out = scratch_dir(spark, "merged-store")
    return J.merge_document_store(spark, crawl_docs(spark, table_dir), out, inputs=[table_dir])


def export_pages_xml(spark: SparkSession, table_dir: str) -> DataFrame:
    """The XML export job: (url, title, xml) per document, written as XML files."""
    out = scratch_dir(spark, "pages-xml")
    return J.export_pages_xml(spark, crawl_docs(spark, table_dir), out, inputs=[table_dir])


def recluster_document_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The store rewritten by host bucket, URL-ordered within each bucket."""
    out = scratch_dir(spark, "reclustered-store")
    return J.recluster_document_store(spark, crawl_docs(spark, table_dir), out, 3, inputs=[table_dir])


def crawl_to_completion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Breadth-first crawl from the seed lines over the stored replies."""
    out = scratch_dir(spark, "crawl")
    return C.crawl(spark, seed_lines(spark, table_dir), http_replies(spark, table_dir), out, 30)


def crawl_frontier_by_host(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawl to completion, then count per round and host the URLs each
    round attempted, read back from the crawl's stored frontiers."""
    out = scratch_dir(spark, "crawl-hosts")
    C.crawl(spark, seed_lines(spark, table_dir), http_replies(spark, table_dir), out, 30)
    return C.frontier_by_host(spark, out)


def crawl_round_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawl to completion, then summarise each stored round: attempts,
    successes, failures, links found and next frontier size."""
    out = scratch_dir(spark, "crawl-report")
    C.crawl(spark, seed_lines(spark, table_dir), http_replies(spark, table_dir), out, 30)
    return C.round_report(spark, out)


def scan_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store documents by round, then read them back with the declared schema."""
    out = scratch_dir(spark, "documents")
    write_rounds(crawl_docs(spark, table_dir), out, [table_dir])
    return read_rounds(spark, out, schemas.DOCUMENTS)


def scan_outlinks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store link records by round, then read them back with the declared schema."""
    out = scratch_dir(spark, "link-records")
    write_rounds(link_records(spark, table_dir), out, [table_dir])
    return read_rounds(spark, out, schemas.LINK_RECORDS)


def write_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write documents in the text form; return the lines written."""
    out = scratch_dir(spark, "document-lines")
    lines, quarantine = TF.document_lines(crawl_docs(spark, table_dir))
    TF.write_document_rounds(lines, f"{out}/lines", [table_dir])
    quarantine.write.parquet(f"{out}/quarantine")
    return TF.read_lines(spark, f"{out}/lines").select("line")


def write_outlinks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write link records as ``url TAB json`` lines and parse them back."""
    out = scratch_dir(spark, "link-lines")
    lines, quarantine = TF.link_record_lines(link_records(spark, table_dir))
    TF.write_lines(lines, f"{out}/lines", [table_dir])
    quarantine.write.parquet(f"{out}/quarantine")
    return TF.parse_link_record_lines(TF.read_lines(spark, f"{out}/lines"))


def write_frontier(spark: SparkSession, table_dir: str, crawl_round: int = 2) -> DataFrame:
    """Write round R's frontier as round R+1's seed folder and scan it back."""
    out = scratch_dir(spark, "frontier-text")
    records = link_records(spark, table_dir).filter(F.col("crawl_round") == crawl_round)
    from webframes.operators.frontier import next_frontier
    folder, _ = TF.write_frontier(next_frontier(records), out, crawl_round + 1, [table_dir])
    return TF.scan_seed_urls(spark, folder)


def fetch_with_redirects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every seed URL fetched over stored replies and redirects, under its
    final URL."""
    return J.fetch_with_redirects(spark, seed_lines(spark, table_dir), http_replies(spark, table_dir),
                                  redirect_hops(spark, table_dir), scratch_dir(spark, "redirected"), [table_dir])


def build_search_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every term of the indexable current pages, the pages that hold it
    and where."""
    return J.build_search_index(spark, crawl_docs(spark, table_dir), scratch_dir(spark, "search-index"), [table_dir])


def page_version_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's successive versions with the time each was current."""
    return J.page_version_history(spark, crawl_docs(spark, table_dir), scratch_dir(spark, "page-history"), [table_dir])


def remove_host(spark: SparkSession, table_dir: str) -> DataFrame:
    """What was removed when the busiest host was taken down from all stores."""
    return J.take_down_host(spark, crawl_docs(spark, table_dir), link_records(spark, table_dir), seed_lines(spark, table_dir),
                            REMOVED_HOST, scratch_dir(spark, "takedown"), [table_dir])


def upgrade_link_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """The old parser's link records in the new form, with resolved links and
    the day of the parse."""
    return J.upgrade_link_record_store(spark, link_records(spark, table_dir), scratch_dir(spark, "upgraded-links"), [table_dir])


def live_crawl(spark: SparkSession, table_dir: str) -> DataFrame:
    """When each URL that the seeds lead to is requested by a live crawl, with
    stored responses in place of the network."""
    fetch = from_stored(http_replies(spark, table_dir), redirect_hops(spark, table_dir))
    return LiveCrawl(spark, scratch_dir(spark, "live-crawl"), fetch).run(dedup_urls(seed_lines(spark, table_dir)))


def resolve_url_aliases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The canonical address of every URL that was fetched or asked for."""
    return J.resolve_url_aliases(spark, crawl_docs(spark, table_dir), link_records(spark, table_dir),
                                 scratch_dir(spark, "aliases"), [table_dir])
