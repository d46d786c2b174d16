"""Joins that broadcast a side only after measuring it.

A broadcast is the fastest join when one side is small, and a disaster when
that side grows with the data.  ``join_small`` measures the candidate side
(row count and total bytes of its key and payload) and broadcasts it only
below a bound; otherwise it leaves Spark to plan a shuffle join, where
adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df``: one aggregate pass."""
    width = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns),
        F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width + 16).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` measures under both broadcast bounds."""
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def join_small(left: DataFrame, right: DataFrame, on, how: str = "inner",
               small: str = "right", max_rows: int = MAX_BROADCAST_ROWS,
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting the ``small`` side only when it measures under the
    bounds.  Left outer joins may only broadcast the right side, so a small
    left side is not broadcast there; Spark still picks its own plan."""
    can = {"right": how in ("inner", "left", "left_outer", "left_semi", "left_anti", "cross"),
           "left": how in ("inner", "right", "right_outer")}[small]
    side = right if small == "right" else left
    if can and fits_broadcast(side, max_rows, max_bytes):
        if small == "right":
            right = F.broadcast(right)
        else:
            left = F.broadcast(left)
    return left.join(right, on, how)
