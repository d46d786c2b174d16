"""Link extraction over whole stored tables agrees with a plain-Python
statement built on the standard library's HTML tokenizer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.plain_python import links
from webframes.functions.links import extract_links
from webframes.sources.tables import crawl_docs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_links_of_every_stored_page(spark, scale):
    docs = crawl_docs(spark, os.path.join(data_root(), scale))
    rows = docs.select("url", "html", extract_links(F.col("html"), F.col("url")).alias("l")).collect()
    bad = [r.url for r in rows if list(r.l) != links(r.html, r.url)]
    assert not bad
