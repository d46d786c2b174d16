"""Runs of equal values in ordered rows, however long a key's history is.

A window over a key would gather all of its rows into one task.  Here the rows
of all keys are ranked once, and windows span blocks of successive ranks, which
are equally large.  One row for each block carries a run on from the block
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webframes.operators.ranking import with_global_rank

#: Successive rows that are looked at together.
BLOCK_ROWS = 100_000


def with_runs(df: DataFrame, key: str, order: list[Column], value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``at``, each row's place among all rows by ``key`` and ``order``, and
    ``run``, the place of the first row of its run: successive rows of one key
    with the same ``value``.  Neither may be null, and key and order together
    must be a total order.
    """
    ranked = (with_global_rank(df, [F.col(key), *order], "at")
              .withColumn("_block", F.floor((F.col("at") - 1) / block_rows)))
    inside = Window.partitionBy("_block").orderBy("at")
    last = (ranked.filter(F.col("at") % block_rows == 0)
            .select((F.col("_block") + 1).alias("_block"), F.struct(key, value).alias("_last")))
    before = F.coalesce(F.lag(F.struct(key, value)).over(inside), F.col("_last"))
    starts = (ranked.join(last, "_block", "left")
              .withColumn("_start", F.when(~before.eqNullSafe(F.struct(key, value)), F.col("at"))))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (starts.groupBy("_block").agg(F.max("_start").alias("_latest"))
               .select("_block", F.max("_latest").over(earlier).alias("_carried")))
    return (starts.join(carried, "_block")
            .withColumn("run", F.coalesce(F.max("_start").over(inside), F.col("_carried")))
            .select(*df.columns, "at", "run"))
