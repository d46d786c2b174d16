"""Line-oriented text forms of seeds, frontiers, documents and link records.

* Seed folders: one URL per line, plain or gzip-compressed (chosen by file
  suffix), possibly tab-prefixed when a frontier was written back.  Lines are
  trimmed of edge characters up to U+0020 and blanks are dropped.
* Frontier folders: bare cleaned URLs, one per line, never tab-prefixed.
* Documents: ``url TAB redirect_from TAB flattened html``.
* Link records: ``url TAB {json}`` with outlinks, parse_stamp, outlink_type.

Rows that cannot be written losslessly in a text form are returned as a
quarantine DataFrame instead of being mangled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webframes.functions.html import flatten
from webframes.functions.urls import clean_line
from webframes.sources.storage import check_no_overlap, round_path

LINE_BREAK = r"[\t\r\n]"


def read_seed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of every file under ``folder`` (recursively), as ``line``.

    Compressed files are decompressed by their suffix (``.gz`` and the other
    Hadoop codecs); a gzip file is read whole by one task since it cannot be
    split, plain files are split as usual.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
            .select(F.col("value").alias("line")))


def scan_seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned non-empty seed URLs of a seed folder, repeats kept."""
    return (read_seed_folder(spark, folder)
            .select(clean_line("line").alias("url")).filter(F.col("url") != ""))


def frontier_lines(frontier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to write, quarantined targets) of a frontier.

    A target holding CR or LF, or empty once cleaned, cannot round-trip
    through a line file and is quarantined.  Written lines are the cleaned
    targets, distinct, so reading them back gives each target once.
    """
    cleaned = frontier.withColumn("line", clean_line("url"))
    bad = cleaned.filter(F.col("url").rlike(r"[\r\n]") | (F.col("line") == "")).select("url")
    good = (cleaned.filter(~F.col("url").rlike(r"[\r\n]") & (F.col("line") != ""))
            .select("line").distinct())
    return good, bad


def write_frontier(frontier: DataFrame, table_dir: str, crawl_round: int,
                   inputs=()) -> tuple[str, DataFrame]:
    """Write a frontier as the seed folder of ``crawl_round``, replacing only
    that round; returns (folder, quarantined targets)."""
    good, bad = frontier_lines(frontier)
    target = round_path(table_dir, crawl_round)
    check_no_overlap(target, inputs)
    good.sortWithinPartitions("line").write.mode("overwrite").text(target)
    return target, bad


def document_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``line`` rows, quarantined documents) of the document text form.

    Only fetched pages whose url and redirect_from are present and free of
    TAB, CR and LF are written; the page is flattened (CR and LF removed).
    """
    ok = (F.col("html").isNotNull() & F.col("url").isNotNull() & F.col("redirect_from").isNotNull()
          & ~F.col("url").rlike(LINE_BREAK) & ~F.col("redirect_from").rlike(LINE_BREAK))
    ok = F.coalesce(ok, F.lit(False))
    keep = ["crawl_round"] if "crawl_round" in docs.columns else []
    lines = docs.filter(ok).select(
        F.concat_ws("\t", "url", "redirect_from", flatten("html")).alias("line"), *keep)
    return lines, docs.filter(~ok)


def write_document_rounds(lines: DataFrame, table_dir: str, inputs=()) -> str:
    """Write document lines (with ``crawl_round``) as one text folder per
    round; a later ``write_round(..., fmt="text")`` replaces a single round."""
    check_no_overlap(table_dir, inputs)
    lines.write.mode("errorifexists").partitionBy("crawl_round").text(table_dir)
    return table_dir


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Split document lines at their first two TABs."""
    parts = F.split(F.col("line"), "\t", 3)
    return lines.select(F.get(parts, 0).alias("url"), F.get(parts, 1).alias("redirect_from"),
                        F.get(parts, 2).alias("html"))


RECORD_JSON = T.StructType([
    T.StructField("outlinks", T.ArrayType(T.StringType())),
    T.StructField("parse_stamp", T.LongType()),
    T.StructField("outlink_type", T.IntegerType()),
])


def link_record_lines(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``line`` rows, quarantined records) of the link-record text form."""
    ok = F.coalesce(F.col("url").isNotNull() & ~F.col("url").rlike(LINE_BREAK), F.lit(False))
    body = F.to_json(F.struct("outlinks", "parse_stamp", "outlink_type"))
    lines = links.filter(ok).select(F.concat(F.col("url"), F.lit("\t"), body).alias("line"))
    return lines, links.filter(~ok)


def parse_link_record_lines(lines: DataFrame) -> DataFrame:
    """Restore link records from their text lines."""
    parts = F.split(F.col("line"), "\t", 2)
    rec = F.from_json(F.get(parts, 1), RECORD_JSON)
    return lines.select(F.get(parts, 0).alias("url"), rec.alias("r")).select(
        "url", "r.outlinks", "r.parse_stamp", "r.outlink_type")


def write_lines(lines: DataFrame, folder: str, inputs=()) -> str:
    """Write one-column ``line`` rows as UTF-8 text files into ``folder``."""
    check_no_overlap(folder, inputs)
    lines.write.mode("overwrite").text(folder)
    return folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text files of a folder as one-column ``line`` rows."""
    return spark.read.text(folder).select(F.col("value").alias("line"))
