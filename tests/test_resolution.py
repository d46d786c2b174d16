"""Reference resolution: the worked examples of RFC 3986 section 5.4, and
generated references compared with the plain-Python statement."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plain_python import resolve
from webframes.functions.links import resolve_reference

BASE = "http://a/b/c/d;p?q"
# RFC 3986 section 5.4.1 (normal) and 5.4.2 (abnormal) examples, in order.
RFC_EXAMPLES = [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"),
    ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"),
    ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"),
    ("g?y#s", "http://a/b/c/g?y#s"), (";x", "http://a/b/c/;x"), ("g;x", "http://a/b/c/g;x"),
    ("g;x?y#s", "http://a/b/c/g;x?y#s"), ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"),
    ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../", "http://a/b/"), ("../g", "http://a/b/g"),
    ("../..", "http://a/"), ("../../", "http://a/"), ("../../g", "http://a/g"),
    ("../../../g", "http://a/g"), ("../../../../g", "http://a/g"), ("/./g", "http://a/g"),
    ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), (".g", "http://a/b/c/.g"),
    ("g..", "http://a/b/c/g.."), ("..g", "http://a/b/c/..g"), ("./../g", "http://a/b/g"),
    ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"), ("g/../h", "http://a/b/c/h"),
    ("g;x=1/./y", "http://a/b/c/g;x=1/y"), ("g;x=1/../y", "http://a/b/c/y"),
    ("g?y/./x", "http://a/b/c/g?y/./x"), ("g?y/../x", "http://a/b/c/g?y/../x"),
    ("g#s/./x", "http://a/b/c/g#s/./x"), ("g#s/../x", "http://a/b/c/g#s/../x"), ("http:g", "http:g"),
]


def test_rfc_examples(spark):
    df = spark.createDataFrame([(r, BASE) for r, _ in RFC_EXAMPLES], "ref string, base string")
    got = [r[0] for r in df.select(resolve_reference("ref", "base")).collect()]
    assert got == [want for _, want in RFC_EXAMPLES]
    assert [resolve(r, BASE) for r, _ in RFC_EXAMPLES] == [want for _, want in RFC_EXAMPLES]


segment = st.sampled_from(["", ".", "..", "a", "b.c", "..x", "%2e", "é", " "])
paths = st.lists(segment, max_size=6).map("/".join)
refs = st.builds(
    lambda lead, path, q, f: lead + path + (f"?{q}" if q is not None else "") + (f"#{f}" if f is not None else ""),
    st.sampled_from(["", "/", "//h.example/", "http://H.example/", "HTTPS://x.example", "./", "../"]),
    paths,
    st.one_of(st.none(), st.sampled_from(["", "a=1&b=2", "../x"])),
    st.one_of(st.none(), st.sampled_from(["", "top", "/./x"])),
)
bases = st.sampled_from(["http://a.example/d/e/p.html", "https://b.example", "http://c.example/x/?q=1#f",
                         "HTTP://u@d.example:8080/a/b/"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(refs, bases), min_size=200, max_size=200))
def test_generated_references(spark, pairs):
    df = spark.createDataFrame(pairs, "ref string, base string")
    got = [r[0] for r in df.select(resolve_reference(F.col("ref"), F.col("base"))).collect()]
    assert got == [resolve(r, b) for r, b in pairs]
