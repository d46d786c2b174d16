"""Remove everything that is stored about one host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.functions.urls import clean_line, url_host


def belongs_to(url: str | Column, host: str) -> Column:
    """Whether a string is a URL of ``host``; edge white space, case, scheme
    and port don't matter.  Null never is."""
    return F.coalesce(url_host(clean_line(url)) == host.lower(), F.lit(False))


def remove_host(docs: DataFrame, links: DataFrame, seeds: DataFrame, host: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """What is left of each store without ``host``, and a record of the rest.

    Documents go if their url or redirect_from is one of the host, link records
    if their url is, seed lines if the line is.  The link records that stay lose
    their links to the host and nothing else; those that had none, a null array
    included, are as before.  The record has one row for each store (crawl_docs,
    link_records, outlinks or seed_lines) and string removed, and how often.
    """
    document = belongs_to("url", host) | belongs_to("redirect_from", host)
    record, line = belongs_to("url", host), belongs_to("line", host)

    def left(link: Column) -> Column:
        return ~belongs_to(link, host)

    remaining = {
        "crawl_docs": docs.filter(~document),
        "link_records": links.filter(~record).withColumn("outlinks", F.filter("outlinks", left)),
        "seed_lines": seeds.filter(~line),
    }
    removed = {
        "crawl_docs": docs.filter(document).select("url"),
        "link_records": links.filter(record).select("url"),
        "outlinks": links.filter(~record).select(F.explode("outlinks").alias("url")).filter(belongs_to("url", host)),
        "seed_lines": seeds.filter(line).select(F.col("line").alias("url")),
    }
    every = reduce(DataFrame.unionByName, (df.withColumn("store", F.lit(name)) for name, df in removed.items()))
    return remaining, every.groupBy("store", "url").agg(F.count(F.lit(1)).alias("removed"))
