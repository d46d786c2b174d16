"""Near-duplicate documents from MinHash signatures and a Hamming join.

A document is its set of distinct five-word shingles.  Its signature holds 32
MinHash values of 16 bits, in 8 chunks of 4.  If two signatures differ in at
most 15 values, some chunk differs in at most one (pigeonhole), so a document
is entered under every chunk with each value left out in turn: 32 exact keys
that bring all such pairs together.  At a similarity of 0.75, signatures that
differ in more places still share a key in all but 2 of 100,000 cases.

Pairs within a key are not listed.  Documents that are connected through keys
form a candidate group, and each group is searched as a whole, on full shingle
sets: from one document to those it links, and on from each of them to the
documents not yet reached.  So a group of thousands of near copies costs a few
scans of the group, and no link between components is missed.  A group too
large for one task is searched in pairs of blocks.  Documents with equal sets
are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import WordTable, in_slices
from webframes.operators.components import connected_components
from webframes.session import checkpoint_root

SHINGLE_WORDS, LEAST_PERCENT = 5, 75
CHUNKS, CHUNK_VALUES, VALUE_BITS = 8, 4, 16
#: Shingles that are searched together, on average.
BLOCK_SHINGLES = 1_000_000
U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([blake2b(w, digest_size=8).digest() for w in words]), U)


class Shingler:
    """Sorted hashes of the distinct shingles of texts."""

    def __init__(self):
        self.table = WordTable(_word_hashes)

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array per text.  Words are runs of anything but ASCII white
        space with A-Z in lower case; fewer than five make one shingle."""
        words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
        full = [i for i, w in enumerate(words) if w]
        out = [np.zeros(0, U)] * len(texts)
        if full:
            hashes, starts = self.table.look_up([words[i] for i in full])
            for i, start in zip(full, starts):
                own = hashes[start:start + len(words[i])]
                width = min(SHINGLE_WORDS, len(own))
                joined = np.full(len(own) - width + 1, width, U)
                for k in range(width):
                    joined = joined * U(0x9E3779B97F4A7C15) + own[k:k + len(joined)]
                out[i] = np.unique(_mixed(joined))
        return out


def chunk_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The keys of each non-empty set: three values of a chunk with the
    chunk's number and that of the value left out."""
    together = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(11).integers(0, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * U(2) + U(1)
    values = np.column_stack([np.minimum.reduceat(together * f, starts) for f in factors])
    values = (_mixed(values) >> U(64 - VALUE_BITS)).reshape(len(sets), CHUNKS, CHUNK_VALUES)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_VALUES):
            key = np.full(len(sets), chunk * CHUNK_VALUES + left_out, U)
            for k in range(CHUNK_VALUES):
                if k != left_out:
                    key = (key << U(VALUE_BITS)) | values[:, chunk, k]
            keys.append(key)
    return np.column_stack(keys).astype(np.int64)


class FirstRows:
    """Leaves out rows whose doc_id was met shortly before, so that a document
    repeated very often is not gathered as often in one task."""

    REMEMBERED = 100_000

    def __init__(self):
        self.met: set[int | None] = set()

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if len(self.met) > self.REMEMBERED:
            self.met.clear()
        first = []
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            if doc_id not in self.met:
                self.met.add(doc_id)
                first.append(i)
        return batch if len(first) == batch.num_rows else batch.take(pa.array(first, pa.int64()))


def _sketches(docs: DataFrame, repeated: bool) -> DataFrame:
    """(doc_id, n_shingles, same, keys): ``same`` is equal for equal sets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, first = Shingler(), FirstRows()
        for some in in_slices(batches):
            some = first(some) if repeated else some
            if not some.num_rows:
                continue
            sets = shingler.sets(some.column("text").to_pylist())
            keys: list = [None] * len(sets)
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                for i, own in zip(full, chunk_keys([sets[i] for i in full])):
                    keys[i] = own
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "same", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, keys array<long>")


def _shingle_sets(docs: DataFrame, repeated: bool) -> DataFrame:
    """(doc_id, shingles) of each row."""
    def list_them(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, first = Shingler(), FirstRows()
        for some in in_slices(batches):
            some = first(some) if repeated else some
            sets = [s.view(np.int64) for s in shingler.sets(some.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(list_them, "doc_id long, shingles array<long>")


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that join all sets similar enough to one
    another, directly or through others."""
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    own = np.split(places, np.cumsum(sizes)[:-1])
    marked, links = np.zeros(len(places), bool), []
    left, reached = np.arange(len(sets)), []
    rest, starts = places, np.cumsum(sizes) - sizes
    while len(left):
        hit = np.zeros(len(left), bool)
        if reached:
            i = reached.pop()
            marked[own[i]] = True
            shared = np.add.reduceat(marked[rest], starts, dtype=np.int64)
            marked[own[i]] = False
            hit = shared * 100 >= (sizes[left] + sizes[i] - shared) * LEAST_PERCENT
            links += [(i, j) for j in left[hit].tolist()]
        else:
            hit[0] = True
        if hit.any():
            reached += left[hit].tolist()
            rest, left = rest[np.repeat(~hit, sizes[left])], left[~hit]
            starts = np.cumsum(sizes[left]) - sizes[left]
    return links


def _links_within(groups: DataFrame, docs: DataFrame, repeated: bool) -> DataFrame:
    """Links (a, b) that join the documents of each candidate group (rep, n,
    group) as far as their shingle sets are similar enough."""
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    units = max(1, (groups.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES * 2)
    several, last = F.col("blocks") > 1, F.col("blocks") - 1
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    # Small groups share a unit of work; of a large one, every two blocks are a unit.
    dealt = (groups.join(sizes, "group").withColumn("own", block)
             .withColumn("other", F.explode(F.when(several, F.array_remove(F.sequence(F.lit(0), last), F.col("own")))
                                            .otherwise(F.array(F.lit(0)))))
             .select(F.col("rep").alias("doc_id"), "group",
                     F.when(several, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(units))).alias("unit"),
                     F.when(several, F.least("own", "other")).otherwise(-1).alias("low"), F.greatest("own", "other").alias("high")))
    wanted = groups.select(F.col("rep").alias("doc_id"))
    sets = _shingle_sets(docs.join(wanted, "doc_id", "left_semi"), repeated)

    def search(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("group")
        doc_ids, group = unit.column("doc_id").to_numpy(), unit.column("group").to_numpy()
        lists = unit.column("shingles").combine_chunks()
        values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        links, edges = [], [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for low, high in zip(edges, edges[1:]):
            own = [values[ends[i - 1] if i else 0:ends[i]] for i in range(low, high)]
            links += [(low + i, low + j) for i, j in spanning_links(own)]
        at = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": doc_ids[at[:, 0]], "b": doc_ids[at[:, 1]]})

    return (sets.filter(F.size("shingles") > 0).join(dealt, "doc_id")
            .groupBy("unit", "low", "high").applyInArrow(search, "a long, b long"))


def near_duplicate_documents(docs: DataFrame, repeated: bool = False) -> DataFrame:
    """Link documents that share at least 75% of their joint shingles.

    ``docs`` holds doc_id and text.  Returns one row per input row: doc_id,
    n_shingles, component_id (the least doc_id reachable through links) and
    kept (whether that is its own).  A text without words, or null, has no
    shingles and links with nothing; so does a row without doc_id.  Rows that
    share a doc_id are versions of one document, which has the links of all.
    With ``repeated`` such rows are known to have equal texts, and not every one
    of them is returned.
    """
    checkpoint_root(docs.sparkSession)
    sketches = _sketches(docs, repeated).checkpoint()
    classes = (sketches.filter(F.col("same").isNotNull() & F.col("doc_id").isNotNull())
               .groupBy("same").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"),
                                    F.first("keys").alias("keys")))
    entries = classes.select(F.explode("keys").alias("key"), "rep")
    least = (entries.groupBy("key").agg(F.min("rep").alias("a"), F.max("rep").alias("_most"))
             .filter(F.col("a") < F.col("_most")).select("key", "a"))
    together = entries.join(least, "key").select("a", F.col("rep").alias("b")).distinct()
    groups = (connected_components(together).select(F.col("node").alias("rep"), F.col("component").alias("group"))
              .join(classes.groupBy("rep").agg(F.max("n").alias("n")), "rep").checkpoint())
    components = connected_components(_links_within(groups, docs, repeated))
    members = (classes.select("same", "rep").join(components.withColumnRenamed("node", "rep"), "rep", "left")
               .select("same", F.coalesce("component", "rep").alias("component")))
    placed = (sketches.join(members, "same", "left")
              .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                      .alias("component_id")))
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: that with
    the least doc_id, or one without doc_id if no other has one.

    Here texts are linked, not doc_ids: different texts under one doc_id stay
    apart, and rows without doc_id take part.  Rows that repeat both doc_id and
    text are one, with or without words."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    components = (near_duplicate_documents(keyed.select(F.col("_row").alias("doc_id"), "text"), repeated=True)
                  .groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("component")))
    best = (keyed.select("_row", "doc_id").distinct().join(components, "_row")
            .groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best"))
            .select("best._row"))
    # Repeated rows are dropped before they are moved, and the join needs no other partitioning.
    return keyed.dropDuplicates(["_row"]).join(best, "_row").select(docs.columns)
