"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable() -> Column:
    """Whether a row (vec_id, embedding) can be compared: it has a vec_id, and
    its vector is not null, empty or zero and holds no null, infinite or NaN
    component."""
    x, limit = F.col("embedding").cast("array<double>"), F.lit(float("inf"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < limit, F.lit(False)))
    return F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, *columns: str | Column) -> DataFrame:
    """(vec_id, x, *columns) of the comparable rows; x is the embedding as doubles."""
    return vectors.filter(comparable()).select("vec_id", F.col("embedding").cast("array<double>").alias("x"), *columns)


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
