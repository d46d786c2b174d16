"""Document quality from a factorisation machine.

A document is described by its hashed words, by statistics of its structure
(repetition, symbols, lines) and by numeric metadata.  Every feature has a
weight and a short vector; the product of two features' vectors is the weight
of seeing them together.  The sum over all pairs is half the difference
between the square of the summed vectors and the sum of their squares, so a
text is scored in time linear in its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import DOCUMENTS_AT_ONCE, WordTable, in_slices, sample_by_class, sigmoid

BUCKETS, FACTORS = 1 << 16, 8
#: Labelled documents of each class that the model is learnt from.
TRAINING_ROWS = 4_000
STEPS, BATCH, RATE, PENALTY = 800, 64, 0.05, 1e-5
STATISTICS = ("distinct_words", "repeated_next_word", "repeated_lines", "symbols", "digits", "upper_case",
              "odd_words", "word_length", "line_length", "length", "no_words")
LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256))
#: Marks of ordinary prose; any other ASCII character that is no letter, digit or white space is a symbol.
PROSE = b" \t\n\r\v\f.,;:!?'\"()-"
DIGITS = b"0123456789"


def structure(text: str, words: list[str]) -> list[float]:
    """STATISTICS of a text, each between 0 and 1."""
    if not words:
        return [0.0] * (len(STATISTICS) - 1) + [1.0]
    raw = text.encode("utf-8", "replace")
    other = raw.translate(None, LETTERS + PROSE)
    lines = [line for line in text.split("\n") if line.strip()]
    size = len(raw)
    return [len(set(words)) / len(words),
            sum(map(eq, words, words[1:])) / len(words),
            1 - len(set(lines)) / len(lines),
            min(1.0, 5 * len(other.translate(None, DIGITS)) / size),
            (len(other) - len(other.translate(None, DIGITS))) / size,
            (size - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
            1 - sum(map(str.isalnum, words)) / len(words),
            min(1.0, size / len(words) / 20),
            min(1.0, np.log1p(size / len(lines)) / 12),
            min(1.0, np.log1p(len(words)) / 12),
            0.0]


def bucket(word: str) -> int:
    """The hash bucket of a word."""
    return zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS


def _measures(texts: Sequence[str | None], metadata: Sequence[np.ndarray]) -> tuple[list[list[str]], np.ndarray]:
    """Distinct words, and statistics and metadata (NaN: missing), of each text."""
    texts = [t or "" for t in texts]
    words = [t.lower().split() for t in texts]
    dense = [np.array([structure(t, w) for t, w in zip(texts, words)])]
    for value in metadata:
        dense.append(np.column_stack([np.log1p(np.abs(np.nan_to_num(value, posinf=0, neginf=0))) / 12, np.isnan(value)]))
    return [list(set(w)) for w in words], np.column_stack(dense)


class FactorisationMachine:
    """Weights and factors in one table: column 0 is a feature's weight."""

    def __init__(self, features: int, seed: int = 0):
        self.table = np.random.default_rng(seed).normal(0, 0.02, (features, FACTORS + 1))
        self.table[:, 0] = 0
        self.squares = np.full(self.table.shape, 1e-6)
        self.bias = 0.0

    def learn(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> None:
        """One adaptive gradient step over a batch of sparse documents."""
        own, back = np.unique(at, return_inverse=True)
        values = self.table[at] * x[:, None]
        sums = np.add.reduceat(values, starts)
        pairs = (sums[:, 1:] ** 2 - np.add.reduceat(values[:, 1:] ** 2, starts)).sum(1) / 2
        error = (sigmoid(self.bias + sums[:, 0] + pairs) - y) / len(y)
        lengths = np.diff(np.append(starts, len(at)))
        slopes = np.repeat(sums, lengths, axis=0) - values
        slopes[:, 0] = 1
        slopes *= (np.repeat(error, lengths) * x)[:, None]
        order = np.argsort(back, kind="stable")
        g = np.add.reduceat(slopes[order], np.searchsorted(back[order], np.arange(len(own))))
        g += PENALTY * self.table[own]
        self.squares[own] += g * g
        self.table[own] -= RATE * g / np.sqrt(self.squares[own])
        self.bias -= RATE * error.sum()


def _fit(sample: DataFrame, metadata: Sequence[str]) -> FactorisationMachine:
    """Learn from (text, label, metadata) rows, described where they lie."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches):
            words, dense = _measures(some.column("text").to_pylist(), [
                np.array(some.column(f"m{i}").to_pylist(), float) for i in range(len(metadata))])
            yield pa.RecordBatch.from_arrays(
                [some.column("label"), pa.array([np.unique([bucket(w) for w in ws]).astype("<i4").tobytes() for ws in words]),
                 pa.array([row.astype("<f8").tobytes() for row in dense])], names=["label", "words", "dense"])

    docs = [(float(r.label), np.frombuffer(r.words, "<i4"), np.frombuffer(r.dense, "<f8"))
            for r in sample.mapInArrow(describe, "label int, words binary, dense binary").collect()]
    wide = len(STATISTICS) + 2 * len(metadata)
    machine = FactorisationMachine(BUCKETS + wide)
    extra, rng = np.arange(BUCKETS, BUCKETS + wide), np.random.default_rng(1)
    for _ in range(STEPS if docs else 0):
        some = [docs[i] for i in rng.integers(0, len(docs), BATCH)]
        lengths = np.array([len(d[1]) + wide for d in some])
        machine.learn(
            np.concatenate([np.append(d[1], extra) for d in some]),
            np.concatenate([np.append(np.full(len(d[1]), max(1, len(d[1])) ** -0.5), d[2]) for d in some]),
            np.cumsum(lengths) - lengths, np.array([d[0] for d in some]))
    return machine


def _scorer(docs: DataFrame, labels: DataFrame, may_learn: str | Column, metadata: Sequence[str]) -> Column:
    """Learn from the labels, and return the score of a row of ``docs``."""
    known = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).filter(may_learn)
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    columns = [F.col(c).cast("double") for c in metadata]
    # A bounded number of labels is chosen before any text is read.
    chosen = sample_by_class(known, "label", "doc_id", TRAINING_ROWS)
    machine = _fit(docs.select("doc_id", "text", *(c.alias(f"m{i}") for i, c in enumerate(columns)))
                   .join(F.broadcast(chosen), "doc_id").drop("doc_id"), metadata)
    model = docs.sparkSession.sparkContext.broadcast(
        (np.column_stack([machine.table, (machine.table[:, 1:] ** 2).sum(1)]).astype(np.float32), machine.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        weights, bias = model.value
        table = WordTable(lambda words: weights[[bucket(w) for w in words]])
        for columns in batches:
            found = [_score(table, weights[BUCKETS:], bias, [c.iloc[at:at + DOCUMENTS_AT_ONCE] for c in columns])
                     for at in range(0, len(columns[0]), DOCUMENTS_AT_ONCE)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return score("text", F.lit(0.0), *columns)


def _score(table: WordTable, own: np.ndarray, bias: float, columns: list[pd.Series]) -> np.ndarray:
    text, _, *metadata = columns
    words, dense = _measures(text.tolist(), [m.to_numpy(float) for m in metadata])
    full = np.flatnonzero([bool(w) for w in words])
    sums, squares = dense @ own[:, :-1], dense ** 2 @ own[:, -1]
    if len(full):
        found = np.add.reduceat(*table.look_up([words[i] for i in full]))
        n = np.array([len(words[i]) for i in full])
        sums[full] += found[:, :-1] / np.sqrt(n)[:, None]
        squares[full] += found[:, -1] / n
    return sigmoid(bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2)


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: str | Column = "true",
                  metadata: Sequence[str] = ()) -> DataFrame:
    """Probability that each row of ``docs`` (doc_id, text) is of good quality.

    ``labels`` holds doc_id and quality (0 or 1; null rows are ignored, and a
    document with both labels counts as bad).  Only documents for which
    ``may_learn``, a condition on doc_id, holds are learnt from, at most about
    TRAINING_ROWS of each class.  ``metadata`` names numeric columns of
    ``docs`` that are features too; a null there is a feature of its own.
    Returns doc_id and score, one row per input row.

    A null text is scored as an empty one, from its metadata and the absence
    of words.  Without any labels every score is about 1/2.
    """
    return docs.select("doc_id", _scorer(docs, labels, may_learn, metadata).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3, metadata: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``."""
    return docs.filter(_scorer(docs, labels, "true", metadata) >= least)
