"""Breadth-first crawl over the replay snapshot, restartable after a stop.

Layout under the crawl folder (all Parquet, one ``crawl_round=N`` folder per
round):

* ``snapshot``   the latest reply per URL, computed once
* ``frontier``   URLs to attempt in each round (round 1: the cleaned seeds)
* ``documents``  one fetched document per attempted URL
* ``links``      one link record per document
* ``attempted``  every URL attempted, in buckets by its hash
* ``complete``   a marker row per finished round (``snapshot_complete``
  marks the snapshot)

Round r attempts its frontier, stores documents and link records, then
stores round r+1's frontier: every distinct link of round r's pages that no
stored round has attempted.  The marker is written last, so a round without
one is known to be partial; a restart rewrites it from its stored frontier
and carries on.  No URL is attempted twice, and the stored rounds, not
driver memory, carry the state between rounds.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from webframes.functions.links import extract_links
from webframes.operators.fetch import latest_replies, replay_fetch
from webframes.operators.joins import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from webframes.operators.links import outlink_type
from webframes.operators.seeds import dedup_urls
from webframes.sources.storage import read_rounds, write_round

URLS = T.StructType([T.StructField("url", T.StringType()),
                     T.StructField("crawl_round", T.IntegerType())])
MARKER = T.StructType([T.StructField("crawl_round", T.IntegerType())])
BUCKETS = T.StructType([T.StructField("snapshot", T.IntegerType()), T.StructField("attempted", T.IntegerType())])
CRAWL_DOCS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("redirect_from", T.StringType()),
    T.StructField("html", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()), T.StructField("crawl_round", T.IntegerType()),
])
CRAWL_LINKS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("outlinks", T.ArrayType(T.StringType())),
    T.StructField("outlink_type", T.IntegerType()),
    T.StructField("crawl_round", T.IntegerType()),
])


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def completed_rounds(spark: SparkSession, crawl_dir: str) -> list[int]:
    """Rounds whose completion marker is stored, ascending."""
    markers = _exists(spark, f"{crawl_dir}/complete", MARKER)
    if markers is None:
        return []
    return sorted(int(r[0]) for r in markers.select("crawl_round").distinct().collect())


def _snapshot(spark: SparkSession, replies: DataFrame, crawl_dir: str) -> tuple[DataFrame, int, int]:
    """The latest reply per URL, stored once per crawl in URL-hash bucket
    folders (about 50,000 URLs per bucket), so that a round reads only the
    buckets its frontier touches.  It counts as stored only once its marker
    (which records the bucket count, and that of attempted URLs) exists, so a
    cut-off write is redone."""
    path = f"{crawl_dir}/snapshot"
    marker = _exists(spark, f"{crawl_dir}/snapshot_complete", BUCKETS)
    if marker is None:
        buckets = max(1, min(MAX_SNAPSHOT_BUCKETS, -(-replies.count() // SNAPSHOT_URLS_PER_BUCKET)))
        latest = latest_replies(replies).drop("replies").withColumn("bucket", _bucket_of(buckets))
        latest.write.mode("overwrite").partitionBy("bucket").parquet(path)
        url_buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
        (spark.createDataFrame([(buckets, url_buckets)], BUCKETS).coalesce(1).write.mode("overwrite")
         .parquet(f"{crawl_dir}/snapshot_complete"))
    else:
        buckets, url_buckets = marker.first()
    return spark.read.schema(_SNAPSHOT).parquet(path), buckets, url_buckets


MAX_SNAPSHOT_BUCKETS = 4096
SNAPSHOT_URLS_PER_BUCKET = 50_000


def _bucket_of(buckets: int):
    return F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")


_SNAPSHOT = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("reply_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()), T.StructField("body", T.BinaryType()),
    T.StructField("bucket", T.IntegerType()),
])


def attempted_table(spark: SparkSession, crawl_dir: str, buckets: int) -> str:
    """Name of the table of attempted URLs, bucketed by url.  Joining it moves
    only the other side, however many URLs were attempted before."""
    name = f"attempted_{md5(crawl_dir.encode()).hexdigest()}"
    location = f"{crawl_dir}/attempted".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (url STRING) USING parquet "
              f"CLUSTERED BY (url) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def frontier_size(spark: SparkSession, crawl_dir: str, crawl_round: int) -> tuple[int, int]:
    """(URLs, bytes of URLs) in a round's stored frontier: one small job."""
    row = (read_rounds(spark, f"{crawl_dir}/frontier", URLS, [crawl_round])
           .agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("url")), F.lit(0))).first())
    return int(row[0]), int(row[1])


def run_round(spark: SparkSession, crawl_dir: str, crawl_round: int, snapshot: DataFrame, attempted: str,
              url_buckets: int, size: tuple[int, int] | None = None, buckets: int = 1) -> tuple[int, int]:
    """Run one round from its stored frontier; returns the size of the next
    round's frontier."""
    frontier = read_rounds(spark, f"{crawl_dir}/frontier", URLS, [crawl_round]).select("url")
    rows, size_bytes = size if size is not None else frontier_size(spark, crawl_dir, crawl_round)
    small = rows <= MAX_BROADCAST_ROWS and size_bytes + 16 * rows <= MAX_BROADCAST_BYTES
    if buckets > 1 and rows < buckets:
        # Few URLs: read only the snapshot buckets they hash to (partition
        # pruning); the bucket list is bounded by the bucket count.
        touched = [int(r[0]) for r in frontier.select(_bucket_of(buckets)).distinct().collect()]
        snapshot = snapshot.filter(F.col("bucket").isin(touched))
    docs = replay_fetch(frontier, None, crawl_round, snapshot=snapshot.drop("bucket"),
                        urls_small=small)
    docs = docs.select("url", "redirect_from", "html", "status", "error")
    write_round(docs, f"{crawl_dir}/documents", crawl_round)
    stored = read_rounds(spark, f"{crawl_dir}/documents", CRAWL_DOCS, [crawl_round])
    with_links = stored.withColumn("_links", extract_links(F.col("html"), F.col("url")))
    records = with_links.select(F.col("redirect_from").alias("url"), F.col("_links").alias("outlinks"),
                                outlink_type(F.col("_links")).alias("outlink_type"))
    write_round(records, f"{crawl_dir}/links", crawl_round)
    found = (read_rounds(spark, f"{crawl_dir}/links", CRAWL_LINKS, [crawl_round])
             .select(F.explode("outlinks").alias("url")).distinct())
    # A round that runs again adds its URLs again, which changes nothing.
    frontier.repartition(url_buckets, "url").write.insertInto(attempted)
    # The next frontier's size is observed while it is written, instead of
    # by a second job over the stored rows.
    seen = Observation(f"frontier-{crawl_round + 1}")
    nxt = found.join(spark.table(attempted), "url", "left_anti").observe(
        seen, F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length("url")), F.lit(0)).cast("long").alias("b"))
    write_round(nxt, f"{crawl_dir}/frontier", crawl_round + 1)
    stats = seen.get
    size = (int(stats["n"]), int(stats["b"]))
    (spark.createDataFrame([(crawl_round,)], MARKER).coalesce(1).write.mode("overwrite")
     .parquet(f"{crawl_dir}/complete/crawl_round={crawl_round}"))
    return size


def crawl(spark: SparkSession, seed_lines: DataFrame, replies: DataFrame, crawl_dir: str,
          max_rounds: int = 30, stop_after: int | None = None) -> DataFrame:
    """Crawl (or resume a crawl) until the frontier is empty or
    ``max_rounds`` rounds have run; returns (url, crawl_round, status) for
    every attempted URL.

    ``stop_after`` ends the run after that many rounds of this call, as a
    planned stop; calling again resumes from the last complete round.
    """
    done = completed_rounds(spark, crawl_dir)
    snapshot, buckets, url_buckets = _snapshot(spark, replies, crawl_dir)
    if not done:
        seeds = dedup_urls(seed_lines).withColumn("crawl_round", F.lit(1))
        write_round(seeds, f"{crawl_dir}/frontier", 1)
        r = 1
    else:
        r = done[-1] + 1
    attempted = attempted_table(spark, crawl_dir, url_buckets)
    pending = frontier_size(spark, crawl_dir, r) if r <= max_rounds else (0, 0)
    ran = 0
    while pending[0] > 0 and r <= max_rounds and (stop_after is None or ran < stop_after):
        pending = run_round(spark, crawl_dir, r, snapshot, attempted, url_buckets, pending, buckets)
        r += 1
        ran += 1
    # Only the name goes; the files stay for a later run.
    spark.sql(f"DROP TABLE {attempted}")
    return crawl_result(spark, crawl_dir)


def crawl_result(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """(url, crawl_round, status) of every attempt in complete rounds."""
    done = completed_rounds(spark, crawl_dir)
    docs = read_rounds(spark, f"{crawl_dir}/documents", CRAWL_DOCS, done)
    return docs.select("url", "crawl_round", "status")



def frontier_by_host(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Per complete round of a stored crawl and host: how many URLs that
    round attempted from that host (round 1: the seeds; later rounds: the
    frontier the previous round found).  URLs without a host form one
    group with host null."""
    from webframes.functions.urls import url_host
    done = completed_rounds(spark, crawl_dir)
    frontier = read_rounds(spark, f"{crawl_dir}/frontier", URLS, done)
    return (frontier.groupBy("crawl_round", url_host("url").alias("host"))
            .agg(F.count(F.lit(1)).alias("urls")))


def round_report(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Per complete round of a stored crawl: URLs attempted, 200 replies,
    failures (no status, or 400 and above, including misses as 404), links
    found (array elements, repeats across pages counted) and the size of
    the frontier it left for the next round.  One row per round, so the
    final joins are bounded by the round count."""
    done = completed_rounds(spark, crawl_dir)
    docs = read_rounds(spark, f"{crawl_dir}/documents", CRAWL_DOCS, done)
    links = read_rounds(spark, f"{crawl_dir}/links", CRAWL_LINKS, done)
    nxt = read_rounds(spark, f"{crawl_dir}/frontier", URLS, [r + 1 for r in done])
    attempts = docs.groupBy("crawl_round").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNull() | (F.col("status") >= 400), 1)).alias("failed"))
    found = links.groupBy("crawl_round").agg(
        F.coalesce(F.sum(F.size("outlinks")), F.lit(0)).cast("long").alias("links_found"))
    queued = (nxt.groupBy((F.col("crawl_round") - 1).alias("crawl_round"))
              .agg(F.count(F.lit(1)).alias("next_frontier")))
    return (attempts.join(found, "crawl_round", "left").join(queued, "crawl_round", "left")
            .select("crawl_round", "attempted", "ok", "failed",
                    F.coalesce("links_found", F.lit(0)).cast("long").alias("links_found"),
                    F.coalesce("next_frontier", F.lit(0)).cast("long").alias("next_frontier")))
