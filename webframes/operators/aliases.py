"""Find the addresses that lead to the same page, and choose one for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.functions.urls import clean_line
from webframes.operators.components import connected_components
from webframes.operators.documents import current_values
from webframes.session import checkpoint_root


def resolve_aliases(docs: DataFrame) -> DataFrame:
    """(url, canonical) for every url and redirect_from of ``docs``, trimmed of
    white space at the edges.

    Two addresses are aliases if one was fetched for the other, or if their
    current pages have status 200 and the same text; so are aliases of aliases.
    The canonical one is the least by code point that occurs as a url, and an
    address without aliases is its own.  Rows without a url are left out.
    """
    checkpoint_root(docs.sparkSession)
    trimmed = docs.withColumns({"url": clean_line("url"), "redirect_from": clean_line("redirect_from")}).filter("url != ''")
    fetched = (trimmed.select("url", F.when(F.col("redirect_from") != "", F.col("redirect_from")).alias("other"))
               .distinct().checkpoint())
    digest = F.when((F.col("status") == 200) & (F.col("html") != ""), F.sha2("html", 256))
    pages = current_values(trimmed, digest=digest).filter(F.col("digest").isNotNull()).checkpoint()
    # Each page is linked with the first of its copies, not with all of them.
    first = pages.groupBy("digest").agg(F.min("url").alias("b"))
    edges = (fetched.select(F.col("url").alias("a"), F.coalesce("other", "url").alias("b"))
             .unionByName(pages.join(first, "digest").select(F.col("url").alias("a"), "b")))
    groups = connected_components(edges).checkpoint()
    known = fetched.select(F.col("url").alias("node")).distinct().withColumn("fetched", F.lit(True))
    canonical = groups.join(known, "node").groupBy("component").agg(F.min("node").alias("canonical"))
    return groups.join(canonical, "component").select(F.col("node").alias("url"), "canonical")


def canonical_links(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """(src, dst) of the links in ``records`` (url, outlinks) with both ends made
    canonical where ``aliases`` knows them; each pair once, without self-links."""
    links = records.select(clean_line("url").alias("src"), F.explode("outlinks").alias("dst")).distinct()
    for end in ("src", "dst"):
        links = (links.join(aliases.select(F.col("url").alias(end), "canonical"), end, "left")
                 .withColumn(end, F.coalesce("canonical", end)).drop("canonical"))
    return links.filter("src != dst").select("src", "dst").distinct()
