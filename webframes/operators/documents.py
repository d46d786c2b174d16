"""Document-store operators: merge repeated fetches, recluster, validate.

The merge keeps, per exact URL, the best row under one fixed preference:
a non-null body first, then the latest round, then the greatest body by code
point, then the greatest status, error, redirect_from and fetched_at, nulls
last.  The choice therefore does not depend on input order, and merging a
merged store again changes nothing.

The winner is the maximum of a preference struct that holds every column,
a declarative aggregate that Spark pre-aggregates map-side: a URL fetched
millions of times reaches the shuffle as one partial winner per task, never
as one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.functions.urls import is_web_url, url_host
from webframes.session import checkpoint_root

DOC_COLUMNS = ["url", "redirect_from", "html", "status", "error", "crawl_round", "fetched_at"]


def preference(prefix: str = "") -> F.Column:
    """Sort key of the merge: the greatest key wins.

    Struct comparison puts null fields first, so "greatest" also means
    "nulls last" for every field.
    """
    c = (lambda n: F.col(prefix + n))
    return F.struct(
        c("html").isNotNull().alias("has_html"),
        c("crawl_round").alias("crawl_round"),
        c("html").alias("html"),
        c("status").alias("status"),
        c("error").alias("error"),
        c("redirect_from").alias("redirect_from"),
        c("fetched_at").alias("fetched_at"),
    )


def merge_documents(docs: DataFrame, count_fetches: bool = False) -> DataFrame:
    """One row per distinct url: the preferred row, all columns from it.

    With ``count_fetches`` a ``fetches`` column counts the url's rows,
    repeated rows included.
    """
    cols = [c for c in DOC_COLUMNS if c in docs.columns]
    # The preference struct already holds every document column, so the
    # winner is simply its maximum: no second copy of the page is kept in
    # the aggregation buffer or shuffled.
    aggs = [F.max(preference()).alias("best")]
    if count_fetches:
        aggs.append(F.count(F.lit(1)).alias("fetches"))
    merged = docs.groupBy("url").agg(*aggs)
    out = [F.col("url")] + [F.col("best." + c).alias(c) for c in cols if c != "url"]
    if count_fetches:
        out.append(F.col("fetches"))
    return merged.select(*out)


def current_pages(docs: DataFrame) -> DataFrame:
    """The merge winner of every url: the store's current page per URL."""
    return merge_documents(docs)


def _narrow_winners(docs: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Each url's best row by everything but its page, which is told apart by a
    hash: (url, best, least), where ``least`` holds the least hash there is."""
    rank = [F.col("html").isNotNull().alias("has_html"), F.col("crawl_round")]
    page = F.coalesce(F.xxhash64("html"), F.lit(0))
    rest = [F.col(c) for c in ("status", "error", "redirect_from", "fetched_at")]
    best = F.struct(*rank, page.alias("page"), *rest, F.struct(*(v.alias(c) for c, v in values.items())).alias("values"))
    return docs.groupBy("url").agg(F.max(best).alias("best"), (-1 - F.max(F.struct(*rank, (-1 - page).alias("page"))).page).alias("least"))


def current_values(docs: DataFrame, **values: Column) -> DataFrame:
    """Url and ``values``, columns over a document, of each url's current page.

    The values are worked out where the documents are read, and only they are
    shuffled, not the pages.  Whole pages are compared only for urls that have
    several different ones in their last round.
    """
    checkpoint_root(docs.sparkSession)
    winners = _narrow_winners(docs, values).checkpoint()
    clear = F.col("best.page") == F.col("least")
    tied = docs.join(winners.filter(~clear).select("url"), "url", "left_semi")
    return (winners.filter(clear).select("url", "best.values.*")
            .unionByName(merge_documents(tied).select("url", *(v.alias(c) for c, v in values.items()))))


def recluster(docs: DataFrame, buckets: int = 3, files: int | None = None) -> DataFrame:
    """Add ``bucket`` (a function of the true host) and lay the rows out so
    that each bucket's rows come in ascending url byte order.

    Rows are range-partitioned on (bucket, url), so a bucket may span several
    consecutive files but each file holds one contiguous, sorted url range:
    a host that holds a third of the store is split over many tasks while
    every host stays inside one bucket.
    """
    host = url_host("url")
    bucket = F.coalesce(F.pmod(F.xxhash64(host), F.lit(buckets)), F.lit(0)).cast("int")
    with_bucket = docs.withColumn("bucket", bucket)
    n = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (with_bucket.repartitionByRange(n, "bucket", "url")
            .sortWithinPartitions("bucket", "url"))


def validate_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (passed, quarantined).

    A row is quarantined with the first reason that applies: 'url' (not an
    http(s) URL with a host and no character up to U+0020), 'redirect_from'
    (null or not such a URL), 'duplicate' (an exact copy of another row;
    every copy but one).  ``passed`` holds one copy of each remaining row.

    Copies are found by grouping on the small columns plus a SHA-256 digest
    of the page, so bodies never travel through the shuffle as keys.
    """
    reason = (F.when(~is_web_url("url"), F.lit("url"))
              .when(F.col("redirect_from").isNull() | ~is_web_url("redirect_from"),
                    F.lit("redirect_from")))
    tagged = docs.withColumn("reason", reason)
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "url", "crawl_round", "fetched_at", "reason")
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    keys = ["url", "redirect_from", "status", "error", "crawl_round", "fetched_at"]
    digest = F.when(F.col("html").isNotNull(),
                    F.concat(F.lit("h"), F.sha2(F.col("html"), 256)))
    grouped = (good.withColumn("html_digest", digest)
               .groupBy(*keys, "html_digest")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("html").alias("html")))
    dups = (grouped.filter(F.col("copies") > 1)
            .select("url", "crawl_round", "fetched_at",
                    F.explode(F.array_repeat(F.lit("duplicate"), (F.col("copies") - 1).cast("int")))
                    .alias("reason")))
    passed = grouped.select(*DOC_COLUMNS)
    return passed, bad.unionByName(dups)
