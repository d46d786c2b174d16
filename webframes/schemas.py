"""Declared schemas of the stored crawl tables.

Stored data is always read with one of these, never with an inferred
schema, so a missing or retyped column fails loudly.
"""

from pyspark.sql import types as T

SEED_LINES = T.StructType([
    T.StructField("seed_file", T.StringType()),
    T.StructField("line_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

HTTP_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

REDIRECT_HOPS = T.StructType([
    T.StructField("hop_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("location", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("redirect_from", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("crawl_round", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LINK_RECORDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("outlinks", T.ArrayType(T.StringType())),
    T.StructField("parse_stamp", T.LongType()),
    T.StructField("outlink_type", T.IntegerType()),
    T.StructField("crawl_round", T.IntegerType()),
])

# Link records as the parse job writes them: both stamp forms are kept.
PARSED_LINK_RECORDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("outlinks", T.ArrayType(T.StringType())),
    T.StructField("outlink_type", T.IntegerType()),
    T.StructField("parse_stamp", T.LongType()),
    T.StructField("legacy_stamp", T.LongType()),
    T.StructField("crawl_round", T.IntegerType()),
])

# Link records of the old parser after their migration.
UPGRADED_LINK_RECORDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("outlinks", T.ArrayType(T.StringType())),
    T.StructField("outlink_type", T.IntegerType()),
    T.StructField("parse_day", T.DateType()),
    T.StructField("crawl_round", T.IntegerType()),
])

# Documents as the fetch job writes them (no fetch time is recorded).
FETCHED_DOCUMENTS = T.StructType([f for f in DOCUMENTS.fields if f.name != "fetched_at"])

# Documents after reclustering: the host bucket is added.
RECLUSTERED_DOCUMENTS = T.StructType(DOCUMENTS.fields + [T.StructField("bucket", T.IntegerType())])

FRONTIER = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("crawl_round", T.IntegerType()),
])

TABLES = {
    "seed_lines": SEED_LINES,
    "http_replies": HTTP_REPLIES,
    "redirect_hops": REDIRECT_HOPS,
    "crawl_docs": DOCUMENTS,
    "link_records": LINK_RECORDS,
}
