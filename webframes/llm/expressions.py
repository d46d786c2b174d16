"""Class-conditional Kneser-Ney models of words, their beginnings and phrases.

Every word of a text is judged by a chain of expressions, each of which
continues the one before: the first 4 to 8 letters of the word, the word, and
the phrases of two and three words that it ends.  Each class of documents has
its own counts.  What a class has seldom or never seen follow an expression
falls back on the counts that both classes share, so an unseen word is judged
by its stem, and a new phrase by its last word.

All counts are taken over all documents, and tables are joined and kept by
Spark, so they grow with the documents.  Tasks get a bitmap of fixed size,
which tells expressions that can't be in a table; the others are joined with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import WordTable, in_slices

BEGINNINGS, PHRASE_WORDS = (4, 5, 6, 7, 8), 3
WORD, LEVELS = len(BEGINNINGS), len(BEGINNINGS) + PHRASE_WORDS
#: An expression of fewer documents teaches nothing about a further one.
LEAST_DOCUMENTS, DISCOUNT = 2, 0.75
#: Expressions are clear if they change the odds by a factor of 2.7 or more.
CLEAR = 1.0
#: A bitmap has 2**BITMAP_BITS bits.
BITMAP_BITS = 24
U = np.uint64
WORDS = re.compile(r"\w+").findall


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores, in lower case."""
    return WORDS(text.lower()) if text else []


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def word_rows(words: list[str]) -> np.ndarray:
    """Hashes of each word's beginnings and of the word; 0 stands for a
    beginning that is not shorter than the word."""
    rows = np.zeros((len(words), WORD + 1), U)
    rows[:, WORD] = np.frombuffer(b"".join([blake2b(w.encode("utf-8", "replace"), digest_size=8).digest() for w in words]), U)
    longest = BEGINNINGS[-1] + 1
    letters = np.array(words, f"U{longest}").view(np.uint32).reshape(len(words), longest).astype(U)
    x = np.full(len(words), 7, U)
    for k in range(longest - 1):
        x = _mixed(x * U(0x9E3779B97F4A7C15) + letters[:, k])
        if k + 1 in BEGINNINGS:
            rows[:, BEGINNINGS.index(k + 1)] = np.where(letters[:, k + 1] > 0, x, U(0))
    return rows


def chains(rows: np.ndarray) -> np.ndarray:
    """Hashes of the expressions of every word of a text, one column for each
    level; 0 where there is none."""
    found = np.zeros((len(rows), LEVELS), U)
    found[:, :WORD + 1] = rows
    for level in range(WORD + 1, LEVELS):
        back = level - WORD
        found[back:, level] = _mixed(found[back:, level - 1] * U(0x9E3779B97F4A7C15) + rows[:len(rows) - back, WORD])
    return found


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & U((1 << BITMAP_BITS) - 1)
    return ((bitmap[(at >> U(6)).astype(np.int64)] >> (at & U(63))) & U(1) > 0) & (hashes != 0)


def bitmap_of(table: DataFrame) -> np.ndarray:
    """A bitmap of the column ``gram``; its size does not depend on the table's."""
    bits = (table.select(F.expr(f"shiftright(gram & {(1 << BITMAP_BITS) - 1}, 6)").alias("at"),
                         F.expr("shiftleft(1L, int(gram & 63))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), U)
    bitmap[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(U)
    return bitmap


def _count(labelled: DataFrame, levels: range, shorter: DataFrame | None) -> DataFrame:
    """(gram, parent, level, n0, n1): how often each class has the expressions
    of some levels.  The parent is the expression that one continues, 0 if
    there is none.  ``shorter`` holds the expressions one word shorter, and rules out
    most phrases that are too rare."""
    bitmap = None if shorter is None else labelled.sparkSession.sparkContext.broadcast(bitmap_of(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_rows)
        for some in in_slices(batches):
            texts = [(words_of(t), toxic) for t, toxic in zip(some.column("text").to_pylist(), some.column("toxic").to_pylist())]
            texts, parts = [(words, toxic) for words, toxic in texts if words], []
            if not texts:
                continue
            rows, starts = table.look_up([words for words, _ in texts])
            for own_rows, (words, toxic) in zip(np.split(rows, starts[1:]), texts):
                found, parents = chains(own_rows), np.zeros(len(words), U)
                for level in range(levels.stop):
                    own = found[:, level]
                    if level in levels:
                        here = own != 0
                        if bitmap is not None:
                            # A phrase is as rare as the rarer of the two shorter ones in it.
                            here &= in_bitmap(bitmap.value, parents)
                            here[1:] &= in_bitmap(bitmap.value, found[:-1, level - 1])
                        grams, first, n = np.unique(own[here], return_index=True, return_counts=True)
                        parts.append(np.column_stack([grams.view(np.int64), parents[here][first].view(np.int64), np.full(len(n), level),
                                                      n * (1 - toxic), n * toxic, np.ones(len(n), np.int64)]))
                    parents = np.where(own != 0, own, parents)
            every = np.concatenate(parts)
            every = every[np.argsort(every[:, 0], kind="stable")]
            starts = np.flatnonzero(np.diff(every[:, 0], prepend=~every[:1, 0]))
            columns = [*every[starts, :3].T, *np.add.reduceat(every[:, 3:], starts).T] if len(every) else every.T
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                             names=["gram", "parent", "level", "n0", "n1", "documents"])

    counted = (labelled.mapInArrow(count, "gram long, parent long, level long, n0 long, n1 long, documents long")
               .groupBy("gram").agg(F.max("parent").alias("parent"), F.max("level").alias("level"), F.sum("n0").alias("n0"),
                                    F.sum("n1").alias("n1"), F.sum("documents").alias("documents"))
               .filter(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    return counted.select("gram", "parent", "level", "n0", "n1").checkpoint()


def _probability(kind: int) -> Column:
    """How probable it is in one class that an expression continues its parent."""
    n, total, used = (F.col(f"{c}{kind}") for c in ("n", "total", "used"))
    seen = (F.greatest(n - DISCOUNT, F.lit(0.0)) + (total - used) * F.col("shared")) / total
    return F.when(total > 0, seen).otherwise(F.col("shared"))


def expression_weights(labelled: DataFrame, clear: float = CLEAR) -> DataFrame:
    """(gram, weight) of the expressions in ``labelled`` (text, toxic: 0 or 1):
    log P(expression | toxic) - log P(expression | ordinary).  Left out are
    expressions that are not clear and do not continue a clear one."""
    tables = [_count(labelled, range(WORD + 1), None)]
    for level in range(WORD + 1, LEVELS):
        tables.append(_count(labelled, range(level, level + 1), tables[-1]))
    every = tables[0]
    for longer in tables[1:]:
        every = every.unionByName(longer)
    # What has no parent continues the empty expression, which is as frequent as all of them together.
    root = tables[0].filter("parent = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n0", "n1")))
    parents = (every.select("gram", "n0", "n1").unionByName(root.select(F.lit(0).cast("long").alias("gram"), "n0", "n1"))
               .select(F.col("gram").alias("parent"), F.col("n0").alias("total0"), F.col("n1").alias("total1")))
    used = every.groupBy("parent").agg(*(F.sum(F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0))).alias(f"used{c}") for c in (0, 1)))
    steps = (every.join(parents.join(used, "parent"), "parent")
             .withColumn("shared", (F.col("n0") + F.col("n1")) / (F.col("total0") + F.col("total1")))
             .select("gram", "parent", "level", (F.log(_probability(1)) - F.log(_probability(0))).alias("step")).checkpoint())
    known = steps.filter("parent = 0").select("gram", "level", F.col("step").alias("weight"), F.lit(0.0).alias("before"))
    done = known
    for level in range(1, LEVELS):
        # A parent may be of any lower level, as short words have few beginnings.
        before = done.select(F.col("gram").alias("parent"), F.col("weight").alias("before"))
        known = steps.filter((F.col("level") == level) & (F.col("parent") != 0)).join(before, "parent").select(
            "gram", "level", (F.col("before") + F.col("step")).alias("weight"), "before").checkpoint()
        done = done.unionByName(known)
    return done.filter(F.greatest(F.abs("weight"), F.abs("before")) >= clear).select("gram", "weight").checkpoint()


def speaking(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """What the words of each row of ``docs`` (doc_id, text) say: doc_id,
    average (weight of a word, by the longest of its expressions in
    ``weights``), strongest (the greatest weight), and how far clear weights
    exceed ``CLEAR``: clearly (logarithm of 1 + the sum) and clear_share
    (average of all words)."""
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_rows)
        for some in in_slices(batches):
            words = [words_of(t) for t in some.column("text").to_pylist()]
            places, grams = ([np.zeros(0, np.int64)] * len(words) for _ in range(2))
            full = [i for i, own in enumerate(words) if own]
            if full:
                rows, starts = table.look_up([words[i] for i in full])
                for i, own in zip(full, np.split(rows, starts[1:])):
                    found = chains(own).ravel()
                    at = np.flatnonzero(in_bitmap(bitmap.value, found))
                    places[i], grams[i] = at, found[at].view(np.int64)
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array([len(w) for w in words], pa.int64()), pa.array(places, lists), pa.array(grams, lists)],
                names=["doc_id", "words", "places", "grams"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").mapInArrow(find, f"doc_id {key}, words long, places array<long>, grams array<long>")
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    excess = F.sum(F.greatest(F.col("weight") - CLEAR, F.lit(0.0)))
    said = (rows.select("_row", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("grams").alias("gram"))))
            .toDF("_row", "place", "gram").join(weights, "gram")
            .groupBy("_row", F.expr(f"place div {LEVELS}").alias("word")).agg(F.max_by("weight", "place").alias("weight"))
            .groupBy("_row").agg(F.sum("weight").alias("total"), F.max("weight").alias("most"), excess.alias("excess")))
    none = F.lit(0.0)
    return rows.select("_row", "doc_id", "words").join(said, "_row", "left").select(
        "doc_id", F.coalesce(F.col("total") / F.col("words"), none).alias("average"),
        F.greatest(F.coalesce("most", none), none).alias("strongest"), F.coalesce(F.log1p("excess"), none).alias("clearly"),
        F.coalesce(F.col("excess") / F.col("words"), none).alias("clear_share"))
