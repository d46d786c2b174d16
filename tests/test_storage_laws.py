"""Storage laws: round rewrites touch only their round, outputs may not
overlap inputs, and the text forms split back into their fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from webframes import schemas
from webframes.session import scratch_dir
from webframes.sources.storage import check_no_overlap, read_rounds, write_round, write_rounds
from webframes.sources.text_forms import (document_lines, link_record_lines, parse_document_lines,
                                          parse_link_record_lines)


def docs_df(spark):
    # Made-up documents for the test, with a TAB, CR and LF inside pages.
    rows = [("http://a.example/", "http://a.example/", "<p>x\ty</p>\r\n", 200, None, 1, None),
            ("http://b.example/", "http://b.example/", None, None, "timeout", 1, None),
            ("http://c.example/", "http://c.example/\t", "<p>c</p>", 200, None, 2, None),
            ("http://d.example/", "http://d.example/", "<p>d</p>", 404, None, 3, None)]
    return spark.createDataFrame(rows, schemas.DOCUMENTS)


def test_round_rewrites_touch_only_their_round(spark):
    store = scratch_dir(spark, "rounds-test")
    docs = docs_df(spark)
    write_rounds(docs, store)
    write_round(docs.filter(F.lit(False)), store, 2)
    write_round(docs.filter(F.col("crawl_round") == 3).withColumn("status", F.lit(500)), store, 3)
    back = {(r.url, r.crawl_round, r.status) for r in read_rounds(spark, store, schemas.DOCUMENTS).collect()}
    assert back == {("http://a.example/", 1, 200), ("http://b.example/", 1, None),
                    ("http://d.example/", 3, 500)}
    assert read_rounds(spark, store, schemas.DOCUMENTS, [2]).count() == 0


def test_outputs_may_not_overlap_inputs():
    check_no_overlap("/x/out", ["/x/in"])
    with pytest.raises(ValueError):
        check_no_overlap("/x/in/round=2", ["/x/in"])
    with pytest.raises(ValueError):
        check_no_overlap("/x", ["/x/in"])


def test_document_lines_split_back(spark):
    lines, quarantine = document_lines(docs_df(spark))
    back = rows_of(parse_document_lines(lines))
    assert back == [("http://a.example/", "http://a.example/", "<p>x\ty</p>"),
                    ("http://d.example/", "http://d.example/", "<p>d</p>")]
    assert {r.url for r in quarantine.collect()} == {"http://b.example/", "http://c.example/"}


def test_link_record_lines_round_trip(spark):
    # Made-up link records for the test: empty strings, spaces, non-ASCII, order kept.
    recs = spark.createDataFrame(
        [("http://a.example/", ["b", "", " c", "é", "b"], 20260101120000, 0, 1),
         (None, [], 1, 1, 1), ("http://x\t.example/", ["y"], 2, 1, 2)],
        schemas.LINK_RECORDS)
    lines, quarantine = link_record_lines(recs)
    back = rows_of(parse_link_record_lines(lines))
    assert back == [("http://a.example/", ("b", "", " c", "é", "b"), 20260101120000, 0)]
    assert quarantine.count() == 2
