"""Plan shapes: parsing is a single map-only stage, the frontier needs one
exchange, filters and column pruning reach the scan, and no query outside
the live fetch runs Python on the executors."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from webframes.operators.documents import _narrow_winners
from webframes.plans.crawl import attempted_table
from webframes.queries import documents, links, replies, seeds
from webframes.session import scratch_dir
from webframes.sources.tables import crawl_docs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tdir():
    return os.path.join(data_root(), "sf0.01")


def test_frontier_has_one_exchange_and_pruned_scans(spark):
    text = plan(links.frontier_with_seen(spark, tdir()))
    assert text.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<url:string>" in text


def test_filters_reach_the_scan(spark):
    text = plan(documents.changed_pages(spark, tdir()))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(html)]" in text


@pytest.mark.parametrize("query", [
    documents.extract_outlinks, documents.meta_index, documents.html_to_xml,
    documents.merge_documents, documents.near_duplicate_pages, documents.exact_duplicate_pages,
    links.frontier_priority, links.url_in_degree, links.broken_links, links.followable_frontier,
    seeds.sort_within_partitions, seeds.partition_by_host, replies.latest_reply_per_url,
    replies.flatten_bodies,
])
def test_no_python_on_executors(spark, query):
    text = plan(query(spark, tdir()))
    assert not any(node in text for node in PYTHON_NODES)


def test_no_page_is_shuffled_for_a_status(spark):
    winners = _narrow_winners(crawl_docs(spark, tdir()), {"status": F.col("status")})
    # One exchange, of partial maxima of the columns here; none is the page.
    assert plan(winners).count("Exchange") == 1
    assert "html:string" not in winners.schema.simpleString()


def test_attempted_urls_are_not_shuffled(spark):
    name = attempted_table(spark, scratch_dir(spark, "test-attempted"), 8)
    urls = spark.createDataFrame([(f"http://a.example/{i}",) for i in range(50)], "url string")
    urls.repartition(8, "url").write.insertInto(name)
    urls.repartition(8, "url").write.insertInto(name)
    new = spark.range(100).select(F.concat(F.lit("http://a.example/"), "id").alias("url"))
    left = new.join(spark.table(name).hint("merge"), "url", "left_anti")
    assert plan(left).count("Exchange hashpartitioning") == 1
    assert left.count() == 50


def test_anchor_links_are_resolved_row_by_row(spark):
    from webframes.operators.search_index import anchor_text_index
    # A made-up page that repeats a link.
    html = "<a href='../x?a&amp;b'> one\n <b>word</b></a> <A HREF=/x?a&amp;b>one word</A> <a href='#top'>top</a> <a href=y> </a> <a name=z>z</a>"
    docs = spark.createDataFrame([("http://h.example/d/p", None, html, 200, None, 1, None)],
                                 "url string, redirect_from string, html string, status int, error string, crawl_round int, fetched_at timestamp")
    index = anchor_text_index(docs)
    assert [tuple(r) for r in index.collect()] == [("http://h.example/x?a&b", "one word", 1)]
    plan = index._jdf.queryExecution().optimizedPlan().toString().splitlines()
    in_arrays = sum(line.count("href") for line in plan if "Generate explode" in line)
    assert in_arrays == 0
