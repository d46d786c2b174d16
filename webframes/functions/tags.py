"""HTML tags and their attributes as regular expressions over columns.

Every repetition is possessive, so a tag of any length is matched in one pass
without going back and without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One page read from left to right: a comment (to '-->' or the end), a script
#: element (to '</script>' or the end) or a tag, whose quoted values may hold '>'.
PIECE = (r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*+>.*?(?:</script\s*+>|\z)"
         r"|</?[a-z](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>")
_VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+"


def tags(html: Column, element: str) -> Column:
    """Start tags of ``element`` outside comments and scripts, in page order."""
    return F.filter(F.regexp_extract_all(html, F.lit(PIECE), 0), lambda t: t.rlike(rf"(?i)^<{element}\s"))


def attribute(tag: Column, name: str) -> Column:
    """Value of the first attribute ``name`` of a tag without its quotes; ''
    if there is none.  Attributes before it are skipped one by one, so its
    name inside another value does not count."""
    pattern = (rf"(?i)^<[a-z]++(?:\s*+(?!{name}\s*+=)[^\s=>]++(?:\s*+=\s*+(?:{_VALUE}))?+)*+"
               rf"\s*+{name}\s*+=\s*+({_VALUE})")
    value = F.regexp_extract(tag, pattern, 1)
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(quoted, F.substr(value, F.lit(2), F.length(value) - 2)).otherwise(value)
