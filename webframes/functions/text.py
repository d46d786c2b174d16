"""The text of a page as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webframes.functions.tags import PIECE


def _element(name: str) -> str:
    """An element up to the end of its end tag, or to the end of the page."""
    return rf"<{name}(?=[\s/>])[^>]*+(?:>.*?(?:</{name}(?=[\s/>])[^>]*+(?:>|\z)|\z)|\z)"


#: What is not text of a page: comments, scripts, styles and all other tags.
MARKUP = rf"(?is)<!--.*?(?:-->|\z)|{_element('script')}|{_element('style')}|<[^>]*+(?:>|\z)"
#: References that stand between terms.
REFERENCES = "&(?:amp|lt|gt|quot|nbsp);"
TERM = r"[\p{L}\p{Nd}]+"

#: A start or end tag named a, whose quoted values may hold '>'.
LINK_TAG = r"</?a(?=[\s/>])(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>"


def page_terms(html: Column) -> Column:
    """The words and numbers of a page in lower case, in page order."""
    text = F.regexp_replace(F.regexp_replace(html, MARKUP, " "), REFERENCES, " ")
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def anchor_texts(html: Column) -> Column:
    """Structs (tag, text) of a page's link tags with text.

    The text reaches from the link's tag to the next tag named a.  Markup in it
    counts as white space, runs of which become one space; case and references
    stay as written.
    """
    # The page with only its link tags left, so that texts lie between them.
    bare = F.regexp_replace(html, PIECE.replace("(?is)", f"(?is)({LINK_TAG})|", 1), " $1")
    tags = F.regexp_extract_all(bare, F.lit(f"(?is){LINK_TAG}"), 0)
    texts = F.split(bare, f"(?is){LINK_TAG}", -1)
    links = F.zip_with(tags, F.slice(texts, 2, F.size(tags)), lambda t, x: F.struct(t.alias("tag"), x.alias("text")))
    return F.filter(links, lambda x: x["tag"].rlike(r"(?i)^<a\s") & x["text"].rlike(r"[^\t\n\f\r ]"))


def one_spaced(text: Column) -> Column:
    """``text`` with every run of white space as one space, and none at its ends."""
    return F.trim(F.regexp_replace(text, r"[\t\n\f\r ]+", " "))
