"""Values of words, remembered by a Python worker, and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose values a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
#: Rows, and bytes of their texts, that are worked on together.
DOCUMENTS_AT_ONCE, BYTES_AT_ONCE = 500, 1_000_000


class WordTable:
    """Rows of numbers by word.  ``describe`` gives the rows of words that are
    new, so a word that occurs often is worked out once per task."""

    def __init__(self, describe: Callable[[list[str]], np.ndarray]):
        self.describe, self.known, self.rows = describe, {}, None

    def look_up(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of ``texts`` (at least one word each), one
        after another, and the position at which each text starts."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.rows = {}, None
        new = list(set().union(*texts).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            rows = self.describe(new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
        return self.rows[at], np.cumsum(lengths) - lengths


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``DOCUMENTS_AT_ONCE`` rows, with texts
    of ``most_bytes`` at most unless a single row has more."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            full = int(np.searchsorted(ends, ends[at] - sizes[at] + most_bytes, side="right"))
            stop = min(max(full, at + 1), at + DOCUMENTS_AT_ONCE)
            yield batch.slice(at, stop - at)
            at = stop
    # The worker may go on to other tasks; what Arrow keeps for itself is of no use to them.
    pa.default_memory_pool().release_unused()


def sample_by_class(rows: DataFrame, label: str, key: str | Column, most: int) -> DataFrame:
    """About ``most`` rows at most of each value of ``label``, chosen by the
    hash of ``key``; all rows of a value that has no more.  The number of
    values must be small: one row for each goes to Spark's driver."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    limit = F.lit(0.0)
    for value, n in counts.items():
        limit = F.when(F.col(label) == F.lit(value), most / n).otherwise(limit)
    return rows.filter(chance < limit)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, float)))
