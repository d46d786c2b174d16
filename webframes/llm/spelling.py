"""Group spelling variants: words that differ by one letter.

The letters are divided into groups, and a word is described by how many of its
letters fall into each.  One inserted, deleted or replaced letter raises at most
one of these counts by one (a surplus) and lowers at most one (a deficit).  The
words are arranged in a trie by successive counts.  A search goes down the trie
with a budget of one surplus and one deficit, and verifies the words at the
leaves that it reaches.

Across tasks, broad groups of letters form the top of the trie: words with equal
broad counts are one branch.  A word searches its own branch and those that it
can reach with its budget, of two branches only in the higher one, so every pair
meets once.  Branches with many words are searched in blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import in_slices
from webframes.session import checkpoint_root

#: Basic Latin letters and the range of accented ones.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTER_GROUPS = 27
#: Words in a block of a branch, and in a block of those that search it.
BLOCK_WORDS, BLOCK_SEARCHES = 50_000, 200_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
#: Searches that go down the trie, pairs that are verified and letters that are compared at a time.
SEARCHES_AT_ONCE, PAIRS_AT_ONCE, LETTERS_AT_ONCE = 20_000, 1_000_000, 8_000_000


def lower_latin(text: str | None) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8").lower().decode("utf-8") if text else ""


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words in ``text`` with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = [(w, n) for w, n in found.items() if len(w) >= least_length]
            found.clear()
            words, n = zip(*long) if long else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

        for some in in_slices(batches):
            for text in some.column("text").to_pylist():
                found.update(WORD.findall(lower_latin(text)))
            if len(found) > COUNTED_WORDS:
                yield counted()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


class Words:
    """Words as one string of bytes, with a zero before and after each."""

    def __init__(self, words: list[str]):
        raw = [w.encode("latin-1") for w in words]
        self.lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        self.letters = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        self.begins = np.cumsum(self.lengths + 1) - self.lengths

    def group_counts(self, groups: int) -> np.ndarray:
        """Letters of each word in each group."""
        inside = self.letters != 0
        word = np.cumsum(~inside)[inside] - 1
        cells = np.bincount(word * groups + self.letters[inside] % groups, minlength=len(self.lengths) * groups)
        return cells.reshape(-1, groups)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each two words are one edit apart: they differ, and what they
        have in common at both ends leaves one letter at most."""
        longer = np.maximum(self.lengths[a], self.lengths[b])
        widths, out = 1 << np.ceil(np.log2(longer + 1)).astype(np.int64), np.zeros(len(a), bool)
        for width in np.unique(widths):
            every = np.flatnonzero(widths == width)
            for own in np.array_split(every, -(-len(every) * width // LETTERS_AT_ONCE)):
                shared = np.zeros(len(own), np.int64)
                for begins, step in ((self.begins, 1), (self.begins + self.lengths - 1, -1)):
                    one, other = (self.letters.take(begins[w[own]][:, None] + step * np.arange(width), mode="clip") for w in (a, b))
                    differ = one != other
                    first = differ.argmax(1)
                    # Equal words differ nowhere, or only in what follows them.
                    differ = differ[np.arange(len(own)), first] & (first < longer[own])
                    shared += np.where(differ, first, -longer[own])
                out[own] = shared >= longer[own] - 1
        return out


class CountTrie:
    """A trie of rows of numbers: the first must be met exactly, the others
    are counts, one level each."""

    def __init__(self, rows: np.ndarray):
        self.most = rows.max(axis=0)
        self.levels = []
        node = np.zeros(len(rows), np.int64)
        for column, most in zip(rows.T, self.most):
            children, node = np.unique(node * (most + 1) + column, return_inverse=True)
            self.levels.append(children)
        #: Rows by leaf, and where each leaf starts among them.
        self.order = np.argsort(node, kind="stable")
        self.starts = np.searchsorted(node[self.order], np.arange(len(self.levels[-1]) + 1))

    def reach(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, leaf) that differ by one surplus and one deficit at most."""
        search, node, spent = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int8)
        for level, (children, most) in enumerate(zip(self.levels, self.most)):
            ways = []
            # The same count, or a surplus (1) or deficit (2) that has not been spent.
            for change, price in ((0, 0), (1, 1), (-1, 2)) if level else ((0, 0),):
                count = rows[search, level] + change
                free = np.flatnonzero((spent & price == 0) & (count >= 0) & (count <= most))
                key = node[free] * (most + 1) + count[free]
                child = np.minimum(np.searchsorted(children, key), len(children) - 1)
                hit = children[child] == key
                ways.append((search[free[hit]], child[hit], spent[free[hit]] | price))
            search, node, spent = map(np.concatenate, zip(*ways))
        return search, node


def near_pairs(words: list[str], branches: np.ndarray, homes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (searching, at home) of words one edit apart in the same branch.
    ``homes`` says which words are at home; the others search."""
    table = Words(words)
    rows = np.column_stack([np.unique(branches, return_inverse=True)[1], table.group_counts(LETTER_GROUPS)])
    home, searching = np.flatnonzero(homes), np.flatnonzero(~homes)
    if not len(home):
        return
    trie = CountTrie(rows[home])
    for at in range(0, len(searching), SEARCHES_AT_ONCE):
        own = searching[at:at + SEARCHES_AT_ONCE]
        search, leaf = trie.reach(rows[own])
        sizes = trie.starts[leaf + 1] - trie.starts[leaf]
        for part in np.split(np.arange(len(search)), np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_AT_ONCE)) + 1):
            n = sizes[part]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            a, b = np.repeat(own[search[part]], n), home[trie.order[np.repeat(trie.starts[leaf[part]], n) + inside]]
            near = table.near(a, b)
            yield a[near], b[near]


def _branches(words: DataFrame, groups: int) -> DataFrame:
    """(word, n, branch, own): each word in its own branch and in every higher
    one that it can reach."""
    moves = [np.zeros(groups, np.int64)]
    for i, surplus in enumerate(np.eye(groups, dtype=np.int64)):
        moves += [surplus, *(surplus - deficit for deficit in np.eye(groups, dtype=np.int64)[i + 1:])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches):
            counts = Words(some.column("word").to_pylist()).group_counts(groups)
            for move in moves:
                there = counts + move
                fits = np.flatnonzero((there >= 0).all(1))
                yield pa.RecordBatch.from_arrays(
                    [some.column("word").take(pa.array(fits)), some.column("n").take(pa.array(fits)),
                     pa.array([row.tobytes() for row in there[fits]], pa.binary()), pa.array(np.full(len(fits), not move.any()))],
                    names=["word", "n", "branch", "own"])

    return (words.mapInArrow(place, "word string, n long, branch binary, own boolean")
            .withColumn("branch", F.xxhash64("branch")))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) of the words (word, n) that have near ones:
    how many, and the most frequent of them."""
    checkpoint_root(words.sparkSession)
    total = words.count()
    # More words are spread over more branches.
    groups = min(8, max(1, math.ceil(math.log(max(total, 1) / BLOCK_WORDS, 3)) + 1))
    placed = _branches(words, groups).checkpoint()
    sizes = placed.groupBy("branch").agg(
        F.ceil(F.count_if("own") / BLOCK_WORDS).cast("int").alias("blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK_SEARCHES).cast("int").alias("search_blocks")).filter("blocks > 0")
    units = -(-placed.count() // BLOCK_SEARCHES) * 4
    every = placed.join(sizes, "branch")

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("word", F.lit(n)), F.col(n)).cast("int")

    def all_blocks(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    # Every block of words at home meets every block of searches; small branches share a unit of work.
    several = (F.col("blocks") > 1) | (F.col("search_blocks") > 1)
    dealt = (every.filter("own").withColumn("home", F.lit(True)).withColumn("block", block("blocks"))
             .withColumn("search", all_blocks("search_blocks"))
             .unionByName(every.withColumn("home", F.lit(False)).withColumn("block", all_blocks("blocks"))
                          .withColumn("search", block("search_blocks")))
             .withColumn("unit", F.when(several, F.col("branch")).otherwise(F.pmod("branch", F.lit(units)))))

    def find(unit: pa.Table) -> pa.Table:
        words, n = unit.column("word").to_pylist(), unit.column("n").to_numpy()
        homes, own = (unit.column(c).to_numpy() for c in ("home", "own"))
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        found = [np.zeros((2, 0), np.int64)]
        for a, b in near_pairs(words, unit.column("branch").to_numpy(), homes):
            # Two words of one branch both search and find each other.
            once = ~own[a] | (rank[a] < rank[b])
            found.append(np.stack([a[once], b[once]]))
        a, b = np.concatenate(found, axis=1)
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((rank[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.diff(one, prepend=-1))
        return pa.table({"word": pa.array([words[i] for i in one[first]], pa.string()),
                         "n_near": pa.array(np.diff(np.append(first, len(one))), pa.int64()), "near_n": pa.array(n[other[first]]),
                         "near": pa.array([words[i] for i in other[first]], pa.string())})

    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    return (dealt.select("unit", "block", "search", "branch", "word", "n", "home", "own").groupBy("unit", "block", "search")
            .applyInArrow(find, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.minus")).alias("near_n"), "best.near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) of each word end.  Every pass
    doubles the steps that are followed."""
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if after.filter(F.col("next").isNotNull()).isEmpty():
            return after.select("word", "root")
        now = after.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Find the usual form of rare spellings in ``docs`` (text).

    Words are runs of Latin letters with A-Z in lower case, of at least
    ``least_length`` letters and ``least_count`` occurrences.  Two are near if
    one inserted, deleted or replaced letter makes them equal.  A word's form is
    its most frequent near word (of equals, the first in code-point order) if
    that is at least ``times`` as frequent, else null.

    Returns word, form, root (where following the forms ends; the word itself
    if it has none), n, n_near and form_n.  Null texts have no words; repeated
    rows count again; other columns are ignored.  ``times`` must exceed 1.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, least_length, least_count).checkpoint()
    usual = F.col("near_n") >= F.col("n") * times
    found = (words.join(near_words(words), "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")).checkpoint())
    return (found.join(_roots(found.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
