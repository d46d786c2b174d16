"""How the index job divides large pages among tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from webframes.plans import jobs


def test_partitions_grow_with_the_pages(spark, monkeypatch):
    # Made-up pages of 18 MB each, which are measured but not indexed.
    page = F.repeat(F.concat(F.lit("ab "), F.col("id") % 2), 4_500_000)
    docs = spark.range(10).select(F.col("id").cast("string").alias("url"), F.lit(None).cast("string").alias("redirect_from"),
                                  page.alias("html"), F.lit(200).alias("status"), F.lit(None).cast("string").alias("error"),
                                  F.lit(1).alias("crawl_round"), F.current_timestamp().alias("fetched_at"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(jobs, "write_index", lambda *_: int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert jobs.build_search_index(spark, docs, "unused") >= 180_000_000 // (16 << 20) > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
