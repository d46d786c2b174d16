"""Link ranks when urls share a hash, and on few nodes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from webframes.operators import graph

SCHEMA = "url string, outlinks array<string>"


def test_urls_that_share_a_hash_are_told_apart(spark, monkeypatch):
    # Made-up records; with the first seed every url has the same number.
    links = spark.createDataFrame([("a", ["b", "b", "a"]), ("b", ["c"]), ("c", ["a", "b"]), (None, ["d"])], SCHEMA)
    plainly = {r.url: r["rank"] for r in graph.link_rank(links).collect()}
    numbered = graph._node_id
    monkeypatch.setattr(graph, "_node_id", lambda url, seed: F.length(url).cast("long") if seed == 0 else numbered(url, seed))
    found = {r.url: r["rank"] for r in graph.link_rank(links).collect()}
    assert set(found) == set("abcd") and found == pytest.approx(plainly)
    assert sum(found.values()) == pytest.approx(1)


def test_no_nodes(spark):
    assert graph.link_rank(spark.createDataFrame([], SCHEMA)).collect() == []
