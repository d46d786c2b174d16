"""Link-record operators: edge lists, URL tags and frontiers.

The frontier is computed as one aggregation over tagged URLs instead of a
distinct followed by an anti join: every link target is tagged False, every
crawled (or already seen) URL True, and a URL is on the frontier when no tag
says True.  That is a single exchange, and the boolean OR is pre-aggregated
map-side, so a target linked from a third of all pages costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.operators.ranking import with_global_rank


def explode_outlinks(links: DataFrame) -> DataFrame:
    """One row per stored link: (src, dst, crawl_round); empty arrays give none."""
    return links.select(F.col("url").alias("src"), F.explode("outlinks").alias("dst"),
                        "crawl_round")


def tag_urls(links: DataFrame) -> DataFrame:
    """Bag union of (record url, True) for non-null urls and (element, False)
    for every outlinks element."""
    crawled = links.filter(F.col("url").isNotNull()).select("url", F.lit(True).alias("crawled"))
    targets = links.select(F.explode("outlinks").alias("url"), F.lit(False).alias("crawled"))
    return crawled.unionByName(targets)


def url_status(links: DataFrame) -> DataFrame:
    """One row per tagged url: crawled when any of its tags is True."""
    return tag_urls(links).groupBy("url").agg(F.bool_or("crawled").alias("crawled"))


def next_frontier(links: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Distinct link targets that are not the url of any record, nor (when
    given) any url in ``seen`` (a one-column ``url`` DataFrame)."""
    tags = tag_urls(links)
    if seen is not None:
        tags = tags.unionByName(
            seen.filter(F.col("url").isNotNull()).select("url", F.lit(True).alias("crawled")))
    return (tags.groupBy("url").agg(F.bool_or("crawled").alias("crawled"))
            .filter(~F.col("crawled")).select("url"))


def linking_pages(links: DataFrame) -> DataFrame:
    """Per link target: the number of distinct non-null record urls linking
    to it (``in_links``) and of records containing it (``records``)."""
    pairs = links.select("url", F.explode(F.array_distinct("outlinks")).alias("target"))
    return pairs.groupBy("target").agg(
        F.count_distinct("url").alias("in_links"),
        F.count(F.lit(1)).alias("records"),
    ).withColumnRenamed("target", "url")


def frontier_priority(links: DataFrame) -> DataFrame:
    """Frontier urls with their distinct linking pages and a dense rank:
    more in-links first, then url by code point."""
    frontier = next_frontier(links)
    degree = linking_pages(links).select("url", "in_links")
    scored = (frontier.join(degree, "url", "left")
              .select("url", F.coalesce("in_links", F.lit(0)).alias("inlinks")))
    return with_global_rank(scored, [F.col("inlinks").desc(), F.col("url").asc()], "rank")


def validate_link_records(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split link records into (clean links, quarantined rows).

    Quarantine: a record with null url gives one row (link null,
    'null_url'); each element gets the first reason among 'empty', 'space'
    (a character up to U+0020), 'fragment', 'not_http' (a scheme other
    than http/https) and 'relative' (no scheme).  Clean links are
    (url, crawl_round, link) rows of absolute http(s) links.
    """
    nulls = links.filter(F.col("url").isNull()).select(
        "url", "crawl_round", F.lit(None).cast("string").alias("link"),
        F.lit("null_url").alias("reason"))
    elems = links.select("url", "crawl_round", F.explode("outlinks").alias("link"))
    scheme = F.lower(F.regexp_extract("link", r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    reason = (F.when(F.col("link") == "", F.lit("empty"))
              .when(F.col("link").rlike(r"[\x00-\x20]"), F.lit("space"))
              .when(F.col("link").startswith("#"), F.lit("fragment"))
              .when((scheme != "") & ~scheme.isin("http", "https"), F.lit("not_http"))
              .when(scheme == "", F.lit("relative"))
              .when(~F.col("link").rlike(r"^(?i:https?)://"), F.lit("relative")))
    tagged = elems.withColumn("reason", reason)
    bad = tagged.filter(F.col("reason").isNotNull())
    clean = tagged.filter(F.col("reason").isNull() & F.col("url").isNotNull()).drop("reason")
    return clean, nulls.unionByName(bad)
