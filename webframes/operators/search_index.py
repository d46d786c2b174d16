"""A full-text index of pages: for each term, where it occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webframes.functions.html import robots_allows
from webframes.functions.links import base_parts, is_followable_href, resolve_parts
from webframes.functions.tags import attribute
from webframes.functions.text import anchor_texts, one_spaced, page_terms
from webframes.functions.urls import clean_line
from webframes.operators.documents import current_pages
from webframes.sources.storage import check_no_overlap

INDEX = "term string, url string, tf long, positions array<int>, bucket int"
#: Folders that the terms are divided among.
BUCKETS = 64


def index_terms(docs: DataFrame) -> DataFrame:
    """(term, url, tf, positions) of the current pages that were fetched with
    status 200 and allow indexing; positions count a page's terms from 1."""
    pages = current_pages(docs).filter((F.col("status") == 200) & robots_allows("html", "index"))
    # Pages are already dealt by url, so their terms are gathered without another shuffle.
    return (pages.select("url", F.posexplode(page_terms(F.col("html"))).alias("place", "term"))
            .groupBy("url", "term").agg(F.sort_array(F.collect_list((F.col("place") + 1).cast("int"))).alias("positions"))
            .select("term", "url", F.size("positions").cast("long").alias("tf"), "positions"))


def _bucket(term):
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def write_index(index: DataFrame, out_dir: str, inputs=()) -> DataFrame:
    """Store an index so that one term is read alone, and return what was
    stored.  A term's folder follows from its hash.  In a folder, files hold
    ranges of (term, url), so that a very common term fills several files
    and Parquet's statistics rule out the others."""
    check_no_overlap(out_dir, inputs)
    order = ["bucket", "term", "url"]
    (index.withColumn("bucket", _bucket("term")).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("bucket").parquet(out_dir))
    return read_index(index.sparkSession, out_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """A stored index."""
    return spark.read.schema(INDEX).parquet(index_dir).drop("bucket")


def look_up(spark: SparkSession, index_dir: str, term: str) -> DataFrame:
    """The pages of one term, in lower case; opens only the term's folder."""
    bucket = spark.range(1).select(_bucket(F.lit(term))).first()[0]
    return (spark.read.schema(INDEX).parquet(index_dir)
            .filter((F.col("bucket") == bucket) & (F.col("term") == term)).drop("bucket"))


def anchor_text_index(docs: DataFrame) -> DataFrame:
    """(dst, text, pages): the words with which current pages link to each URL,
    and how many pages do.  Links of a page to itself don't count."""
    # One row for each link, as Spark works out shared parts of an expression once for a row, but not within arrays.
    tags = current_pages(docs).select("url", base_parts(clean_line(F.col("url"))).alias("base"),
                                      F.explode(anchor_texts(F.col("html"))).alias("link"))
    hrefs = (tags.select("url", "base", F.replace(attribute(F.col("link.tag"), "href"), F.lit("&amp;"), F.lit("&")).alias("href"),
                         one_spaced(F.col("link.text")).alias("text"))
             .filter(is_followable_href(F.col("href"))))
    # Pages are already dealt by url, so repeated links are dropped without another shuffle.
    links = hrefs.select("url", resolve_parts(F.col("href"), F.col("base")).alias("dst"), "text").distinct()
    return links.groupBy("dst", "text").agg(F.count_if(F.col("dst") != F.col("url")).alias("pages")).filter("pages > 0")
