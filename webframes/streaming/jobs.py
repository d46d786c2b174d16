"""Streaming document upsert, frontier maintenance, host windows and seed intake."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from webframes import schemas
from webframes.functions.urls import clean_line, url_host
from webframes.operators.documents import DOC_COLUMNS, merge_documents
from webframes.operators.frontier import tag_urls

COMMITS = T.StructType([T.StructField("batch_id", T.LongType())])


def _commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit table: one row per finished batch."""
    try:
        return (spark.read.schema(COMMITS).option("recursiveFileLookup", "true")
                .parquet(f"{table_dir}/_commits"))
    except AnalysisException:
        return None


def _commit(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    (spark.createDataFrame([(int(batch_id),)], COMMITS).coalesce(1).write.mode("overwrite")
     .parquet(f"{table_dir}/_commits/batch={int(batch_id)}"))


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


# --- document upsert -------------------------------------------------------

BUCKET_COMMITS = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("bucket", T.IntegerType())])


def _bucket_versions(spark: SparkSession, target_dir: str, before: int | None = None) -> dict[int, int]:
    """bucket -> batch id of its latest committed version (one small row per
    bucket and batch that touched it)."""
    try:
        commits = (spark.read.schema(BUCKET_COMMITS).option("recursiveFileLookup", "true")
                   .parquet(f"{target_dir}/_commits"))
    except AnalysisException:
        return {}
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    rows = commits.groupBy("bucket").agg(F.max("batch_id").alias("v")).collect()
    return {int(r["bucket"]): int(r["v"]) for r in rows}


def current_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The upserted document table: each bucket's latest committed version."""
    versions = _bucket_versions(spark, target_dir)
    if not versions:
        return None
    paths = [f"{target_dir}/batch={v}/bucket={b}" for b, v in sorted(versions.items())]
    return spark.read.schema(schemas.DOCUMENTS).parquet(*paths)


def upsert_documents(spark: SparkSession, stream: DataFrame, target_dir: str,
                     checkpoint_dir: str, buckets: int = 64) -> DataFrame:
    """Keep ``target_dir`` holding the merge winner per url of every row
    seen so far; process everything available, then return the target.

    The target is split into ``buckets`` hash buckets of url.  A micro-batch
    reads only the buckets its rows fall in (their latest versions), merges
    them with its rows and writes those buckets as new versions under its
    batch id, then commits (batch id, bucket) rows.  Untouched buckets are
    never rewritten, and a replayed batch rewrites the same versions from
    the same predecessors, so the result does not depend on restarts.
    """
    bucket_of = F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*DOC_COLUMNS).withColumn("bucket", bucket_of).persist()
        touched = sorted(int(r[0]) for r in rows.select("bucket").distinct().collect())
        if not touched:
            rows.unpersist()
            return
        versions = _bucket_versions(spark, target_dir, before=batch_id)
        old_paths = [f"{target_dir}/batch={versions[b]}/bucket={b}" for b in touched if b in versions]
        everything = rows.drop("bucket")
        if old_paths:
            old = spark.read.schema(schemas.DOCUMENTS).parquet(*old_paths)
            everything = old.unionByName(everything)
        merged = merge_documents(everything).select(*DOC_COLUMNS).withColumn("bucket", bucket_of)
        (merged.write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{target_dir}/batch={int(batch_id)}"))
        (spark.createDataFrame([(int(batch_id), b) for b in touched], BUCKET_COMMITS)
         .coalesce(1).write.mode("overwrite").parquet(f"{target_dir}/_commits/batch={int(batch_id)}"))
        rows.unpersist()

    _run(stream.writeStream.foreachBatch(apply), checkpoint_dir)
    target = current_target(spark, target_dir)
    if target is None:
        return spark.createDataFrame([], schemas.DOCUMENTS)
    return target


# --- change logs -----------------------------------------------------------

def _log_updates(spark: SparkSession, updates: DataFrame, log_dir: str,
                 checkpoint_dir: str) -> DataFrame | None:
    """Append every update batch of a stateful aggregate to a log, one
    folder per batch id (overwritten when a batch is replayed), then return
    the rows of committed batches.

    The log is read as one table with its declared schema; a semi join with
    the commit table drops any batch whose write was cut off, so the read
    never lists batches one by one.
    """
    log_schema = T.StructType(updates.schema.fields + [T.StructField("batch_id", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{log_dir}/rows/batch-{int(batch_id)}"))
        _commit(spark, log_dir, batch_id)

    _run(updates.writeStream.outputMode("update").foreachBatch(apply), checkpoint_dir)
    commits = _commits(spark, log_dir)
    if commits is None:
        return None
    rows = (spark.read.schema(log_schema).option("recursiveFileLookup", "true")
            .parquet(f"{log_dir}/rows"))
    return rows.join(commits, "batch_id", "left_semi")


def maintain_frontier(spark: SparkSession, link_stream: DataFrame, log_dir: str,
                      checkpoint_dir: str) -> DataFrame:
    """Frontier of a stream of link records: targets seen so far that are
    not a record url seen so far.

    The per-url "crawled" flag is streaming state (bool_or never turns back
    to False); each batch's changed flags go to the log, and the frontier is
    read from the log.
    """
    status = tag_urls(link_stream).groupBy("url").agg(F.bool_or("crawled").alias("crawled"))
    log = _log_updates(spark, status, log_dir, checkpoint_dir)
    if log is None:
        return spark.createDataFrame([], "url string")
    return (log.groupBy("url").agg(F.bool_or("crawled").alias("crawled"))
            .filter(~F.col("crawled")).select("url"))


def host_fetch_windows(spark: SparkSession, doc_stream: DataFrame, log_dir: str,
                       checkpoint_dir: str, lateness: str = "7 days",
                       width: str = "6 hours") -> DataFrame:
    """Fetches per host in tumbling event-time windows.

    The watermark trails the greatest fetched_at by ``lateness``, which
    bounds the state: windows older than that are dropped from it, and rows
    within it are still counted.  Updated counts go to the log; the result
    keeps each window's latest count.
    """
    counts = (doc_stream.filter(F.col("fetched_at").isNotNull())
              .withWatermark("fetched_at", lateness)
              .groupBy(url_host("url").alias("host"), F.window("fetched_at", width).alias("w"))
              .agg(F.count(F.lit(1)).alias("fetches"))
              .select("host", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "fetches"))
    log = _log_updates(spark, counts, log_dir, checkpoint_dir)
    if log is None:
        return spark.createDataFrame([], "host string, window_start timestamp, window_end timestamp, fetches long")
    return (log.groupBy("host", "window_start")
            .agg(F.max_by(F.struct("window_end", "fetches"), "batch_id").alias("v"))
            .select("host", "window_start", "v.window_end", "v.fetches"))


def seed_intake(spark: SparkSession, folder: str, log_dir: str, checkpoint_dir: str,
                name_by: str = "file") -> DataFrame:
    """Distinct cleaned seed URLs of every file that has landed under
    ``folder``, each with the least seed file (by code point) that listed
    it.  A seed file is named by its path relative to ``folder``
    (``name_by="file"``), by the relative path of its folder
    (``name_by="folder"``, for seed lists written as one folder of part
    files each), or by the value of the folder's partition column
    (``name_by="partition"``, for seed lists written together with
    ``partitionBy``).  Each file is read once; the stream's checkpoint
    remembers which."""
    anchor = folder.rstrip("/").split("/")[-1]
    # File paths come percent-encoded; a plus sign stands for itself.
    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    tail = {"file": r"/(.*)$", "folder": r"/(.*)/[^/]+$", "partition": r"/[^/=]+=([^/]*)/[^/]+$"}[name_by]
    rel = F.regexp_extract(decoded(F.col("_metadata.file_path")), r"/" + re.escape(anchor) + tail, 1)
    if name_by == "partition":
        # Partition folders escape some characters of the value themselves.
        rel = decoded(rel)
    lines = (spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
             .select(clean_line("value").alias("url"), rel.alias("seed_file"))
             .filter(F.col("url") != ""))
    firsts = lines.groupBy("url").agg(F.min("seed_file").alias("first_file"))
    log = _log_updates(spark, firsts, log_dir, checkpoint_dir)
    if log is None:
        return spark.createDataFrame([], "url string, first_file string")
    return log.groupBy("url").agg(F.min("first_file").alias("first_file"))


def table_stream(spark: SparkSession, table_dir: str, name: str,
                 max_bytes: str | None = None) -> DataFrame:
    """Stream one stored table, a file or a folder of part files, from
    ``table_dir`` in stored order."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # A pattern, since a plain path to a single file is refused as a stream's source.
    return reader.parquet(f"{table_dir.rstrip('/')}/{name}.parque[t]")
