"""Streams fed in several micro-batches, with a restart between them, end
in the same state as the batch queries over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from webframes import schemas
from webframes.operators.documents import DOC_COLUMNS, merge_documents
from webframes.operators.frontier import next_frontier
from webframes.session import scratch_dir
from webframes.sources.tables import crawl_docs, link_records
from webframes.streaming import jobs as S


def split_into_files(df, folder, parts):
    """Write the table as ``parts`` files in two waves: the first waves lands
    before the stream starts, the rest after its first run."""
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    first = tagged.filter(F.col("_p") < parts // 2).drop("_p")
    second = tagged.filter(F.col("_p") >= parts // 2).drop("_p")
    first.repartition(parts // 2).write.parquet(f"{folder}/a")
    return second


def test_document_upsert_over_batches_and_restart(spark):
    tdir = os.path.join(data_root(), "odd")
    docs = crawl_docs(spark, tdir)
    base = scratch_dir(spark, "upsert-test")
    src = f"{base}/incoming"
    rest = split_into_files(docs, src, 6)

    def stream():
        return (spark.readStream.schema(schemas.DOCUMENTS).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(src))

    S.upsert_documents(spark, stream(), f"{base}/target", f"{base}/ckpt", buckets=4)
    rest.repartition(3).write.parquet(f"{src}/b")
    final = S.upsert_documents(spark, stream(), f"{base}/target", f"{base}/ckpt", buckets=4)
    assert rows_of(final.select(*DOC_COLUMNS)) == rows_of(merge_documents(docs).select(*DOC_COLUMNS))


def test_frontier_over_batches_and_restart(spark):
    tdir = os.path.join(data_root(), "odd")
    links = link_records(spark, tdir)
    base = scratch_dir(spark, "frontier-test")
    src = f"{base}/incoming"
    rest = split_into_files(links, src, 6)

    def stream():
        return (spark.readStream.schema(schemas.LINK_RECORDS).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(src))

    S.maintain_frontier(spark, stream(), f"{base}/log", f"{base}/ckpt")
    rest.repartition(3).write.parquet(f"{src}/b")
    final = S.maintain_frontier(spark, stream(), f"{base}/log", f"{base}/ckpt")
    assert rows_of(final) == rows_of(next_frontier(links))


def test_host_windows_over_ordered_batches(spark):
    import datetime as dt

    from webframes.functions.urls import url_host
    tdir = os.path.join(data_root(), "sf0.01")
    docs = crawl_docs(spark, tdir)
    base = scratch_dir(spark, "windows-test")
    src = f"{base}/incoming"
    # Stored row order: the single file is read by one task, so the ids follow it.
    ordered = docs.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    for k in range(4):
        part = ordered.filter((F.col("_i") >= k * n // 4) & (F.col("_i") < (k + 1) * n // 4)).drop("_i")
        part.coalesce(1).write.parquet(f"{src}/part-{k}")
    stream = (spark.readStream.schema(schemas.DOCUMENTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    got = rows_of(S.host_fetch_windows(spark, stream, f"{base}/log", f"{base}/ckpt"))
    w = F.window("fetched_at", "6 hours")
    want = rows_of(docs.filter(F.col("fetched_at").isNotNull())
                   .groupBy(url_host("url").alias("host"), w.alias("w"))
                   .agg(F.count(F.lit(1)).alias("fetches"))
                   .select("host", "w.start", "w.end", "fetches"))
    assert got == want
    assert all(r[2] - r[1] == dt.timedelta(hours=6) for r in got)
