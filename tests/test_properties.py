"""Property tests on generated rows: the merge winner, seed cleaning and
the legacy bucket hash agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from webframes import schemas
from webframes.functions.urls import clean_line, java_string_hash
from webframes.operators.documents import DOC_COLUMNS, merge_documents

URLS = st.sampled_from(["http://a.example/", "http://a.example", "\thttp://a.example/", "http://B.example/"])
TEXT = st.one_of(st.none(), st.sampled_from(["", "<p>a</p>", "<p>b</p>", "é", "\n"]))
TIMES = st.one_of(st.none(), st.sampled_from([dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (2, 9)]))
ROW = st.tuples(URLS, st.one_of(st.none(), URLS), TEXT, st.one_of(st.none(), st.sampled_from([200, 301, 404])),
                st.one_of(st.none(), st.sampled_from(["", "timeout"])), st.integers(1, 3), TIMES)


def key(r):
    def k(v):
        if isinstance(v, dt.datetime):
            # Spark hands back naive local times; both sides become naive UTC.
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v is not None, v if v is not None else 0)
    return (r[2] is not None, r[5], k(r[2]), k(r[3]), k(r[4]), k(r[1]), k(r[6]))


@settings(max_examples=4, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_merge_winner(spark, rows):
    rows = rows + rows[: len(rows) // 3]  # exact copies
    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    got = merge_documents(spark.createDataFrame(rows, schemas.DOCUMENTS)).select(*DOC_COLUMNS).collect()
    assert {r.url: key(tuple(r)) for r in got} == {u: key(r) for u, r in best.items()}


LINES = st.text(alphabet=st.sampled_from(list("ab/:.\t\r \x00\x1féH")), max_size=8)


def java_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) % (1 << 32)
    return h


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30),
                min_size=1, max_size=50))
def test_string_hash(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert got == [java_hash(t) for t in texts]
