"""XML page records: ``<page><url>U</url><title>T</title></page>``.

Files are written by Spark's XML writer with ``page`` as the row tag, so
each document is one page element; reading uses a declared schema and keeps
surrounding spaces, so url and title come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webframes.functions.html import XML_ILLEGAL
from webframes.sources.storage import check_no_overlap

PAGE_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                            T.StructField("title", T.StringType())])


def write_pages_xml(pages: DataFrame, folder: str, inputs=()) -> str:
    """Write (url, title) rows as XML page elements into a new folder."""
    check_no_overlap(folder, inputs)
    safe = pages.select(F.regexp_replace("url", XML_ILLEGAL, "").alias("url"),
                        F.regexp_replace("title", XML_ILLEGAL, "").alias("title"))
    (safe.write.mode("errorifexists").option("rowTag", "page").option("rootTag", "pages")
     .xml(folder))
    return folder


def read_pages_xml(spark: SparkSession, folder: str) -> DataFrame:
    """XML page records read back with the declared (url, title) schema."""
    return (spark.read.schema(PAGE_SCHEMA).option("rowTag", "page")
            .option("ignoreSurroundingSpaces", "false").xml(folder))
