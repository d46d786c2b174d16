"""Link extraction and RFC 3986 reference resolution as column expressions.

A link is the value of an ``href`` attribute on an ``<a>`` tag (tag and
attribute names in any case; value double-quoted, single-quoted or bare)
outside HTML comments and script elements, with ``&amp;`` decoded.  Empty
values, fragment-only values and values with a scheme other than http or
https are dropped; the rest are resolved against the page URL by RFC 3986
section 5, dot segments removed, and otherwise kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webframes.functions.tags import attribute, tags
from webframes.functions.urls import SCHEME, clean_line

# Generic URI split of RFC 3986 appendix B, applied to the base URL.
URI_PARTS = r"^(?s)(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"
# Parts of a reference once its scheme (if any) is removed.
AUTHORITY = r"^//([^/?#]*)"
PATH_AFTER_AUTHORITY = r"^(?s)(?://[^/?#]*)?([^?#]*)"
QUERY = r"^(?s)[^?#]*\?([^#]*)"
FRAGMENT = r"(?s)#(.*)$"
DOT_SEGMENT = r"(^|/)\.\.?(/|$)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 over a path column, with a fast path for paths
    that have no '.' or '..' segment."""
    is_abs = path.startswith("/")
    segs = F.split(path, "/", -1)
    body = F.when(is_abs, F.slice(segs, 2, F.size(segs) - 1)).otherwise(segs)
    last = F.size(body) - 1
    empty = F.array().cast("array<string>")
    trailing = F.array(F.lit(""))

    def step(acc, e):
        popped = F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        tail = F.when(e["i"] == last, trailing).otherwise(empty)
        return (F.when(e["s"] == "..", F.concat(popped, tail))
                .when(e["s"] == ".", F.concat(acc, tail))
                .otherwise(F.concat(acc, F.array(e["s"]))))

    indexed = F.transform(body, lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    stack = F.aggregate(indexed, empty, step)
    joined = F.array_join(stack, "/")
    rebuilt = F.when(is_abs, F.concat(F.lit("/"), joined)).otherwise(joined)
    return F.when(path.rlike(DOT_SEGMENT), rebuilt).otherwise(path)


def base_parts(base: Column) -> Column:
    """The parts of a base URL as a struct."""
    return F.struct(
        F.regexp_extract(base, URI_PARTS, 1).alias("scheme"),
        base.rlike(r"^(?s)(?:[^:/?#]+:)?//").alias("has_authority"),
        F.regexp_extract(base, URI_PARTS, 2).alias("authority"),
        F.regexp_extract(base, URI_PARTS, 3).alias("path"),
        base.rlike(r"^(?s)[^?#]*\?").alias("has_query"),
        F.regexp_extract(base, URI_PARTS, 4).alias("query"))


def resolve_parts(ref: Column, b: Column) -> Column:
    """Resolve one reference against the parts of a base URL."""
    scheme = F.regexp_extract(ref, SCHEME, 1)
    has_scheme = scheme != ""
    rest = F.when(has_scheme, F.substr(ref, F.length(scheme) + 2)).otherwise(ref)
    has_auth = rest.startswith("//")
    auth = F.regexp_extract(rest, AUTHORITY, 1)
    path = F.regexp_extract(rest, PATH_AFTER_AUTHORITY, 1)
    has_query = rest.rlike(r"^(?s)[^?#]*\?")
    query = F.regexp_extract(rest, QUERY, 1)
    has_frag = F.instr(rest, "#") > 0
    frag = F.regexp_extract(rest, FRAGMENT, 1)

    merged = (F.when(b["has_authority"] & (b["path"] == ""), F.concat(F.lit("/"), path))
              .otherwise(F.concat(F.regexp_extract(b["path"], r"^(?s)(.*/)", 1), path)))
    own_path = has_scheme | has_auth
    t_path = (F.when(~own_path & (path == ""), b["path"])
              .otherwise(remove_dot_segments(
                  F.when(own_path | path.startswith("/"), path).otherwise(merged))))
    t_has_query = F.when(own_path | (path != ""), has_query).otherwise(has_query | b["has_query"])
    t_query = F.when(own_path | (path != "") | has_query, query).otherwise(b["query"])
    t_scheme = F.when(has_scheme, scheme).otherwise(b["scheme"])
    t_has_auth = F.when(has_scheme | has_auth, has_auth).otherwise(b["has_authority"])
    t_auth = F.when(has_scheme | has_auth, auth).otherwise(b["authority"])
    return F.concat(
        F.when(t_scheme != "", F.concat(t_scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(t_has_auth, F.concat(F.lit("//"), t_auth)).otherwise(F.lit("")),
        t_path,
        F.when(t_has_query, F.concat(F.lit("?"), t_query)).otherwise(F.lit("")),
        F.when(has_frag, F.concat(F.lit("#"), frag)).otherwise(F.lit("")),
    )


def resolve_reference(ref, base) -> Column:
    """Resolve one reference string against one base URL (RFC 3986 s. 5.2)."""
    return resolve_parts(_col(ref), base_parts(_col(base)))


def resolve_all(refs: Column, base: Column) -> Column:
    """Resolve an array of references against one base URL."""
    # The inner function sees the parts as a variable that is worked out once.
    return F.transform(F.array(base_parts(base)), lambda parts: F.transform(refs, lambda r: resolve_parts(r, parts)))[0]


def raw_hrefs(html) -> Column:
    """href values of <a> tags outside comments and scripts, unquoted and
    with '&amp;' decoded, in document order (repeats kept)."""
    return F.transform(tags(_col(html), "a"), lambda t: F.replace(attribute(t, "href"), F.lit("&amp;"), F.lit("&")))


def is_followable_href(v: Column) -> Column:
    """Keep non-empty values that are not fragment-only and that have no
    scheme, or an http(s) scheme in any case."""
    scheme = F.lower(F.regexp_extract(v, SCHEME, 1))
    return (v != "") & ~v.startswith("#") & scheme.isin("", "http", "https")


def extract_links(html, base_url) -> Column:
    """Distinct resolved links of a page, sorted by code point.

    Empty when the page is null or has none.  ``base_url`` is trimmed of
    edge characters up to U+0020 before it is used.
    """
    kept = F.filter(raw_hrefs(html), is_followable_href)
    resolved = resolve_all(kept, clean_line(_col(base_url)))
    return F.coalesce(F.array_sort(F.array_distinct(resolved)),
                      F.array().cast("array<string>"))
