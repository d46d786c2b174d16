"""HTML expressions: flattening, titles, robots meta rules and XML records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webframes.functions.tags import attribute

# The title element as the export defines it: case-sensitive, shortest span,
# and (Java '.' semantics) no U+0085, U+2028 or U+2029 inside.
TITLE = r"<title>(.*?)</title>"
# The same with any character inside, for the XML page export.
ANY_TITLE = r"(?s)<title>(.*?)</title>"
# The legacy meta predicate: '<meta' ... '/>' with no line terminator between.
META_SPAN = r"<meta.*?/>"
# A meta tag: '<meta' plus white space, any case, up to the next '>'.
META_TAG = r"(?i)<meta\s[^>]*>"
# Directive words that forbid indexing or following.
NOINDEX = r"(?i)\b(noindex|none)\b"
NOFOLLOW = r"(?i)\b(nofollow|none)\b"
# Characters not allowed in XML 1.0 documents.
XML_ILLEGAL = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten(html) -> Column:
    """Delete every CR and LF; all other characters stay."""
    return F.translate(_col(html), "\r\n", "")


def extract_title(html, pattern: str = TITLE) -> Column:
    """First '<title>' to the next '</title>' of the flattened page.

    Entities and inner white space are left as written; '' for an empty
    title; null when there is none (or only '<TITLE>') or html is null.
    """
    flat = flatten(html)
    return F.when(flat.rlike(pattern), F.regexp_extract(flat, pattern, 1))


def meta_legacy(html) -> Column:
    """The legacy predicate as written: any '<meta' ... '/>' span."""
    return flatten(html).rlike(META_SPAN)


def meta_literal(html, directive: str) -> Column:
    """Its evident intent: some '<meta' ... '/>' span holds exactly
    ``content="<directive>"``."""
    spans = F.regexp_extract_all(flatten(html), F.lit(META_SPAN), 0)
    needle = f'content="{directive}"'
    return F.exists(spans, lambda s: F.instr(s, needle) > 0)


def robots_allows(html, directive: str) -> Column:
    """Robots meta rule: False when a robots meta tag's content has the word
    no<directive> or none (any case, any quoting), else True; null for a
    null page.  ``directive`` is 'index' or 'follow'."""
    words = NOINDEX if directive == "index" else NOFOLLOW
    tags = F.regexp_extract_all(_col(html), F.lit(META_TAG), 0)
    blocked = F.exists(
        tags,
        lambda t: (F.lower(attribute(t, "name")) == "robots") & attribute(t, "content").rlike(words),
    )
    return F.when(_col(html).isNotNull(), ~blocked)


def xml_text(value) -> Column:
    """Text safe inside an XML element: illegal characters removed, then
    '&', '<' and '>' escaped."""
    v = F.regexp_replace(_col(value), XML_ILLEGAL, "")
    v = F.replace(v, F.lit("&"), F.lit("&amp;"))
    v = F.replace(v, F.lit("<"), F.lit("&lt;"))
    return F.replace(v, F.lit(">"), F.lit("&gt;"))


def page_xml(url, title) -> Column:
    """One-line page record; the title element is left out when null."""
    t = _col(title)
    return F.concat(
        F.lit("<page><url>"), xml_text(url), F.lit("</url>"),
        F.when(t.isNotNull(), F.concat(F.lit("<title>"), xml_text(t), F.lit("</title>")))
        .otherwise(F.lit("")),
        F.lit("</page>"),
    )
