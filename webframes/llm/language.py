"""Language identification by sparse multinomial logistic regression.

A text is the TF-IDF-weighted mixture of its words' character n-grams.  The
weights are learnt by follow-the-regularised-leader with elastic-net
penalties, which leaves most of them at zero, and a temperature fitted on
documents that were kept apart turns the outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import WordTable, in_slices, sample_by_class

UNDETERMINED = "und"
BUCKETS, LONGEST_GRAM = 1 << 16, 3
#: Documents of each language that the model is learnt from.
TRAINING_ROWS = 1_500
EPOCHS, BATCH = 4, 32
RATE, L1, L2 = 0.5, 2e-4, 1e-4
#: n-gram shares are multiplied by this, so that penalties and rates suit them.
SCALE = 20.0


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams (1 to LONGEST_GRAM letters, with a blank on
    either side of the word) and the index of the word each belongs to."""
    codes = np.frombuffer("".join([f" {w} " for w in words]).encode("utf-32-le", "replace"), np.uint32)
    codes = codes.astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    keys, owners, value = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        m = len(codes) - n + 1
        value = value[:m] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
        within = owner[:m] == owner[n - 1:] if n > 1 else codes != 32
        keys.append(((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)[within])
        owners.append(owner[:m][within])
    return np.concatenate(keys), np.concatenate(owners)


def _gram_counts(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(lang, n-grams, counts) of each (lang, text) row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches):
            grams, counts = [], []
            for text in some.column("text").to_pylist():
                found, n = np.unique(word_grams(text.lower().split())[0], return_counts=True)
                grams.append(found.astype("<i4").tobytes())
                counts.append(n.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [some.column("lang"), pa.array(grams, pa.binary()), pa.array(counts, pa.binary())],
                names=["lang", "grams", "counts"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, grams binary, counts binary").collect()
    return [(r.lang, np.frombuffer(r.grams, "<i4"), np.frombuffer(r.counts, "<i4")) for r in found]


class ProximalLogistic:
    """Multinomial logistic regression by follow-the-regularised-leader."""

    def __init__(self, features: int, classes: int):
        self.z, self.n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        """Current weights; those whose sum of gradients is within the L1 penalty are zero."""
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((1 + np.sqrt(n)) / RATE + L2))

    def learn(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> None:
        """One step over a batch of sparse documents (features ``at``, values
        ``x``, first entry of each document) with classes ``y``."""
        own, back = np.unique(at, return_inverse=True)
        w = self.weights(own)
        p = softmax(np.add.reduceat(w[back] * x[:, None], starts))
        p[np.arange(len(y)), y] -= 1
        lengths = np.diff(np.append(starts, len(at)))
        order = np.argsort(back, kind="stable")
        steps = (np.repeat(p, lengths, axis=0) * x[:, None])[order]
        g = np.add.reduceat(steps, np.searchsorted(back[order], np.arange(len(own)))) / len(y)
        n = self.n[own]
        self.z[own] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / RATE * w
        self.n[own] = n + g * g


def softmax(x: np.ndarray) -> np.ndarray:
    """Row-wise softmax."""
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Languages, inverse document frequencies, weights and biases (with the
    temperature worked in) from (lang, n-grams, counts) documents."""
    languages = sorted({lang for lang, _, _ in rows})
    seen = np.zeros(BUCKETS)
    for _, grams, _ in rows:
        seen[grams] += 1
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    docs = []
    for i in np.random.default_rng(0).permutation(len(rows)):
        lang, grams, counts = rows[i]
        x = counts * idf[grams]
        # The last feature is the bias.
        docs.append((np.append(grams, BUCKETS), np.append(SCALE * x / x.sum(), 1.0), languages.index(lang)))
    apart, model = docs[::5] if len(docs) > 20 else docs, ProximalLogistic(BUCKETS + 1, len(languages))
    learnt = [d for i, d in enumerate(docs) if i % 5] if len(docs) > 20 else docs
    for _ in range(EPOCHS):
        for at in range(0, len(learnt), BATCH):
            some = learnt[at:at + BATCH]
            lengths = np.array([len(d[0]) for d in some])
            model.learn(np.concatenate([d[0] for d in some]), np.concatenate([d[1] for d in some]),
                        np.cumsum(lengths) - lengths, np.array([d[2] for d in some]))
    weights = model.weights()
    outputs, y = np.array([d[1] @ weights[d[0]] for d in apart]), np.array([d[2] for d in apart])
    factors = np.geomspace(0.1, 30, 60)
    loss = [-np.log(softmax(outputs * f)[np.arange(len(y)), y] + 1e-12).mean() for f in factors]
    factor = factors[int(np.argmin(loss))]
    return languages, idf, weights[:-1] * SCALE * factor, weights[-1] * factor


def identify_language(docs: DataFrame, may_learn: str | Column = "true") -> DataFrame:
    """Predict the language of each row of ``docs`` (doc_id, text, lang).

    The model is learnt from the text and lang of rows that have both and for
    which ``may_learn`` holds; lang is not used otherwise.  Returns doc_id,
    lang_pred and score, its probability, one row per input row.  A text that
    is null or has no letter is ``und`` with score 0, and so is every text
    when there is nothing to learn from.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = _gram_counts(sample_by_class(
        docs.filter(may_learn).filter(F.col("lang").isNotNull() & has_letter), "lang", "doc_id", TRAINING_ROWS))
    if not rows:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    languages, idf, weights, bias = fit(rows)
    model = docs.sparkSession.sparkContext.broadcast(
        np.column_stack([idf, idf[:, None] * weights]).astype(np.float32))

    def describe(words: list[str]) -> np.ndarray:
        grams, owners = word_grams(words)
        order = np.argsort(owners, kind="stable")
        return np.add.reduceat(model.value[grams[order]], np.searchsorted(owners[order], np.arange(len(words))))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(describe)
        for some in in_slices(batches):
            words = [(t or "").lower().split() if ok else [] for t, ok in
                     zip(some.column("text").to_pylist(), some.column("has_letter").to_pylist())]
            full = np.flatnonzero([bool(w) for w in words])
            names, scores = [UNDETERMINED] * len(words), np.zeros(len(words))
            if len(full):
                sums = np.add.reduceat(*table.look_up([words[i] for i in full]), dtype=float)
                p = softmax(sums[:, 1:] / sums[:, :1] + bias)
                best = p.argmax(1)
                scores[full] = p[np.arange(len(p)), best]
                for i, b in zip(full, best):
                    names[i] = languages[b]
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", "text", has_letter.alias("has_letter"))
            .mapInArrow(predict, f"doc_id {key}, lang_pred string, score double"))
