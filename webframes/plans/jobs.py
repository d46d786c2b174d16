"""The crawl's batch jobs: fetch, parse, frontier, merge, export, recluster.

Each job reads stored inputs, writes its output under its own location and
returns the stored result read back.  Writing before any further use has
two purposes: a fetch is never repeated by a second action, and later jobs
start from files instead of a growing lineage.  Round outputs replace only
their own ``crawl_round=N`` folder; outputs overlapping an input are
rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webframes import schemas
from webframes.functions.html import ANY_TITLE, extract_title, page_xml
from webframes.operators.aliases import canonical_links, resolve_aliases
from webframes.operators.documents import merge_documents, recluster
from webframes.operators.fetch import polite_layout, replay_fetch
from webframes.operators.frontier import next_frontier
from webframes.operators.history import page_versions, successful_fetches
from webframes.operators.links import build_link_records, upgrade_link_records
from webframes.operators.redirects import fetch_following
from webframes.operators.search_index import index_terms, write_index
from webframes.operators.seeds import dedup_urls
from webframes.operators.takedown import remove_host
from webframes.session import checkpoint_root, shuffle_partitions
from webframes.sources.storage import check_no_overlap, read_rounds, write_round, write_rounds
from webframes.sources.text_forms import write_frontier
from webframes.sources.xml_pages import write_pages_xml

#: Bytes of pages whose terms a task sorts in memory, and of shuffled rows that small partitions are merged up to.
INDEXED_BYTES, MERGED_BYTES = 16 << 20, 8 << 20
DOC_OUT = ["url", "redirect_from", "html", "status", "error", "crawl_round"]


def fetch_round(spark: SparkSession, seed_lines: DataFrame, replies: DataFrame,
                docs_dir: str, crawl_round: int = 1, inputs=()) -> DataFrame:
    """Fetch job: each distinct cleaned seed URL once, from the replay
    snapshot, stored under ``crawl_round`` and read back.

    ``seed_lines`` has a ``line`` column (from ``read_seed_folder`` or a
    table of seed lines).  Rows are written host-grouped and in url order.
    """
    urls = dedup_urls(seed_lines)
    fetched = replay_fetch(urls, replies, crawl_round).select(*DOC_OUT)
    write_round(polite_layout(fetched), docs_dir, crawl_round, inputs)
    return read_rounds(spark, docs_dir, schemas.FETCHED_DOCUMENTS, [crawl_round])


def parse_round(spark: SparkSession, docs_dir: str, crawl_round: int, parsed_at: dt.datetime,
                links_dir: str) -> DataFrame:
    """Parse job: link records of one stored round, keyed by requested URL.

    Reads only that round (partition pruning) and writes only that round of
    the link-record table.  Map-only: no shuffle.
    """
    docs = read_rounds(spark, docs_dir, schemas.DOCUMENTS, [crawl_round])
    records = build_link_records(docs, F.lit(parsed_at).cast("timestamp"))
    write_round(records, links_dir, crawl_round, [docs_dir])
    return read_rounds(spark, links_dir, schemas.PARSED_LINK_RECORDS, [crawl_round])


def frontier_round(spark: SparkSession, links: DataFrame, crawl_round: int,
                   frontier_dir: str, inputs=()) -> DataFrame:
    """Frontier job: targets of one round's records that are not themselves
    records of that round, written as the seed folder of the next round.

    Returns the frontier as (url, crawl_round = R + 1) before text cleaning.
    """
    checkpoint_root(links.sparkSession)
    records = links.filter(F.col("crawl_round") == crawl_round)
    frontier = next_frontier(records).checkpoint()
    write_frontier(frontier, frontier_dir, crawl_round + 1, inputs)
    return frontier.withColumn("crawl_round", F.lit(crawl_round + 1))


def merge_document_store(spark: SparkSession, docs: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """Merge job: one preferred document per URL, written to a new location."""
    check_no_overlap(out_dir, inputs)
    merged = merge_documents(docs).select(*[f.name for f in schemas.DOCUMENTS.fields])
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.DOCUMENTS).parquet(out_dir)


def export_pages_xml(spark: SparkSession, docs: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """XML export job: (url, title, xml) per document; the page records are
    written as XML files to a new folder."""
    pages = docs.select("url", extract_title("html", ANY_TITLE).alias("title"))
    pages = pages.withColumn("xml", page_xml("url", "title"))
    write_pages_xml(pages.select("url", "title"), out_dir, inputs)
    return pages


def recluster_document_store(spark: SparkSession, docs: DataFrame, out_dir: str,
                             buckets: int = 3, inputs=()) -> DataFrame:
    """Rewrite the store grouped by host bucket, url-ordered inside each
    bucket, every row kept, into a new folder."""
    check_no_overlap(out_dir, inputs)
    laid_out = recluster(docs, buckets)
    laid_out.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(schemas.RECLUSTERED_DOCUMENTS).parquet(out_dir)


def fetch_with_redirects(spark: SparkSession, seed_lines: DataFrame, replies: DataFrame, hops: DataFrame,
                         out_dir: str, inputs=()) -> DataFrame:
    """Fetch job that follows redirects: each distinct seed URL once, stored
    under its final URL beside the one requested."""
    check_no_overlap(out_dir, inputs)
    fetched = fetch_following(dedup_urls(seed_lines), replies, hops)
    fetched.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(fetched.schema).parquet(out_dir)


def build_search_index(spark: SparkSession, docs: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """Index job: the terms of the current pages, stored for single look-ups.

    The shuffle partitions grow with the pages, so that a task sorts its terms
    in memory instead of on disk."""
    size = docs.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffle_partitions(spark, max(configured, -(-size // INDEXED_BYTES)), MERGED_BYTES):
        return write_index(index_terms(docs), out_dir, inputs)


def page_version_history(spark: SparkSession, docs: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """Archive job: every page's versions with the time each was current, in
    a new table.  The fetches it works on are stored beside it."""
    check_no_overlap(out_dir, inputs)
    successful_fetches(docs).write.mode("errorifexists").parquet(f"{out_dir}/fetches")
    fetches = spark.read.schema("url string, fetched_at timestamp, html string").parquet(f"{out_dir}/fetches")
    versions = page_versions(fetches)
    versions.write.mode("errorifexists").parquet(f"{out_dir}/versions")
    return spark.read.schema(versions.schema).parquet(f"{out_dir}/versions")


def take_down_host(spark: SparkSession, docs: DataFrame, links: DataFrame, seeds: DataFrame, host: str,
                   out_dir: str, inputs=()) -> DataFrame:
    """Takedown job: write what remains of all stores without ``host`` to new
    folders, and the record of what was removed, which is returned."""
    check_no_overlap(out_dir, inputs)
    remaining, removed = remove_host(docs, links, seeds, host)
    for name, rows in remaining.items():
        if "crawl_round" in rows.columns:
            write_rounds(rows, f"{out_dir}/{name}", inputs)
        else:
            rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    removed.write.mode("errorifexists").parquet(f"{out_dir}/removed")
    return spark.read.schema(removed.schema).parquet(f"{out_dir}/removed")


def upgrade_link_record_store(spark: SparkSession, records: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """Migration job: old link records in the new form, stored by round in a
    new place; records without a url go to a quarantine."""
    check_no_overlap(out_dir, inputs)
    write_rounds(upgrade_link_records(records), f"{out_dir}/link_records", inputs)
    records.filter(F.col("url").isNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return read_rounds(spark, f"{out_dir}/link_records", schemas.UPGRADED_LINK_RECORDS)


def resolve_url_aliases(spark: SparkSession, docs: DataFrame, records: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """Alias job: the canonical address of every URL, and the link graph of the
    old parser's ``records`` between canonical addresses."""
    check_no_overlap(out_dir, inputs)
    resolve_aliases(docs).write.mode("errorifexists").parquet(f"{out_dir}/aliases")
    aliases = spark.read.schema("url string, canonical string").parquet(f"{out_dir}/aliases")
    canonical_links(upgrade_link_records(records), aliases).write.mode("errorifexists").parquet(f"{out_dir}/links")
    return aliases
