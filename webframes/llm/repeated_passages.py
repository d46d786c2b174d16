"""Remove passages that occur more than once, found by their hashes.

A passage is a string of 400 bytes, or of another length that the caller
chooses.  Its anchor is the place within it whose next 100 bytes (a quarter of
its length) have the least hash, so equal passages have equal anchors at
equal distances, and all passages of a text that share an anchor are one
stretch of text.  Anchors that occur once in the corpus rule their stretches
out.  Stretches that occur twice as wholes are repeated throughout.

What is left are stretches that agree only in part.  They are cut into 32-byte
cells, counted from the anchor.  The first 11 full cells of a 400-byte passage
are its core, which up to 32 passages in a row share.  Only where a core occurs
with different surroundings are its passages counted one by one.  All of this
is counting and joining by hashes, so no task holds all that surrounds a common
line, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import in_slices
from webframes.session import checkpoint_root

PASSAGE, CELL = 400, 32
#: Bytes of text that a task hashes together. Each takes about 100 bytes of memory meanwhile.
HASHED_BYTES = 250_000
#: Above the number of passage starts in any run.
RUN = 1 << 31
U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class SubstringHashes:
    """64-bit hashes of any substring of a byte string, from prefix sums of a
    polynomial whose odd base has an inverse modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15
    #: Powers of the base up to this many bytes are kept for the next string.
    KEPT = 1 << 19
    values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    kept: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64),) * 2

    def __init__(self, raw: bytes):
        codes = np.frombuffer(raw, np.uint8)
        self.powers, self.inverses = self.kept
        if len(codes) >= len(self.powers):
            size = max(self.KEPT, len(codes) + 1)
            self.powers, self.inverses = (self._powers(b, size) for b in (self.BASE, pow(self.BASE, -1, 2**64)))
            if size == self.KEPT:
                SubstringHashes.kept = self.powers, self.inverses
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * self.powers[:len(codes)], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors, out=factors)

    def __call__(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes from ``starts``."""
        return _mixed((self.sums[starts + length] - self.sums[starts]) * self.inverses[starts])


def _least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def _core_length(passage: int) -> int:
    """Bytes of the full cells that every passage holds, wherever it starts."""
    return (passage - CELL + 1) // CELL * CELL


def stretches(texts: list[bytes], passage: int = PASSAGE) -> dict[str, np.ndarray]:
    """All stretches of the texts: ``text`` (its index), ``start`` in it,
    ``passages`` (how many start there in a row), ``anchor`` (its distance from
    the start) and the hashes of the anchor (``key``) and of the whole (``same``)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins, total = np.cumsum(lengths) - lengths, int(lengths.sum())
    width = passage // 4
    if total < passage:
        return {c: np.zeros(0, np.int64) for c in ("text", "start", "passages", "anchor", "key", "same")}
    hashes = SubstringHashes(b"".join(texts))
    every = np.arange(total - width + 1)
    keys = hashes(every, width)
    # Hash and place in one number: the minimum is the leftmost place of the least hash.
    place_bits = U(30)
    anchors = _least_in_windows((keys >> place_bits << place_bits) | every.astype(np.uint64), passage - width + 1)
    anchors = (anchors & ((U(1) << place_bits) - U(1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)[:len(anchors)]
    whole = np.arange(len(anchors)) + passage <= (begins + lengths)[text]
    cut = np.ones(len(anchors) + 1, bool)
    cut[1:-1] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    start, end = start[whole[start]], end[whole[edges[:-1]]]
    return {"text": text[start], "start": start - begins[text[start]], "passages": end - start,
            "anchor": anchors[start] - start, "key": keys[anchors[start]].view(np.int64),
            "same": (hashes(start, end - start + passage - 1) + (anchors[start] - start).astype(np.uint64)).view(np.int64)}


def cores(texts: list[bytes], cuts: dict[str, np.ndarray], passage: int = PASSAGE) -> dict[str, np.ndarray | list[bytes]]:
    """The cores in stretches of the texts, which ``cuts`` lists as
    ``stretches`` does: ``cut`` (the stretch), ``at`` (where the core starts in
    it) and ``before`` and ``after``: its passages start from ``before`` down
    to ``after`` bytes ahead of it.  ``core`` is equal for equal cores at equal
    distances from equal anchors, and ``kind`` if all passages are equal too;
    ``left`` and ``right`` are the bytes of the passages around the core."""
    raw, length = b"".join(texts), _core_length(passage)
    hashes = SubstringHashes(raw)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = (np.cumsum(lengths) - lengths)[cuts["text"]] + cuts["start"]
    passages, anchor = cuts["passages"], cuts["anchor"]
    counts = (passages + CELL - 2 - anchor % CELL) // CELL + 1
    cut = np.repeat(np.arange(len(counts)), counts)
    at = (anchor % CELL)[cut] + (np.arange(len(cut)) - np.repeat(np.cumsum(counts) - counts, counts)) * CELL
    first, last = np.maximum(0, at - CELL + 1), np.minimum(at, passages[cut] - 1)
    begin, before, after = begins[cut], at - first, at - last
    core = _mixed(hashes(begin + at, length) ^ _mixed(cuts["key"].view(np.uint64)[cut] + (at - anchor[cut]).astype(np.uint64)))
    kind = _mixed(hashes(begin + first, last - first + passage) + (before * CELL + after).astype(np.uint64)) ^ core
    here = (begin + at).tolist()
    return {"cut": cut, "at": at, "before": before, "after": after, "core": core.view(np.int64), "kind": kind.view(np.int64),
            "left": [raw[h - n:h] for h, n in zip(here, before.tolist())],
            "right": [raw[h + length:h + passage - n] for h, n in zip(here, after.tolist())]}


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which only repeated rows share."""
    return docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def _all_stretches(docs: DataFrame, passage: int) -> DataFrame:
    names = ("start", "passages", "anchor", "key", "same")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches, HASHED_BYTES):
            found = stretches([(t or "").encode("utf-8", "replace") for t in some.column("text").to_pylist()], passage)
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [some.column("_row").take(pa.array(found["text"])), *(pa.array(found[c], k) for c, k in zip(names, kinds))],
                names=["_row", *names])

    return docs.select("_row", "text").mapInArrow(
        scan, "_row long, start int, passages int, anchor int, key long, same long")


def _run(first: Column, number: Column) -> Column:
    """One number for ``number`` passages in a row, of which the first starts at ``first``."""
    return (first.cast("long") * RUN + number).alias("run")


def _search_mixed(mixed: DataFrame, docs: DataFrame, passage: int) -> DataFrame:
    """(_row, run) of the passages in distinct stretches under anchors that
    have several, as far as they also start in another one."""
    wanted = mixed.groupBy("_row").agg(F.collect_list(F.struct("start", "passages", "anchor", "key")).alias("cuts"))
    kinds = {"before": pa.int32(), "after": pa.int32(), "core": pa.int64(), "kind": pa.int64(), "left": pa.binary(), "right": pa.binary()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches, HASHED_BYTES):
            lists = some.column("cuts")
            every = lists.flatten()
            cuts = {c: every.field(c).to_numpy().astype(np.int64) for c in ("start", "passages", "anchor", "key")}
            cuts["text"] = np.repeat(np.arange(some.num_rows), lists.value_lengths().to_numpy())
            found = cores(some.column("raw").to_pylist(), cuts, passage)
            own = found["cut"]
            yield pa.RecordBatch.from_arrays(
                [some.column("_row").take(pa.array(cuts["text"][own])), pa.array(cuts["start"][own] + found["at"], pa.int32()),
                 *(pa.array(found[c], k) for c, k in kinds.items())], names=["_row", "place", *kinds])

    raw = F.coalesce("text", F.lit("")).cast("binary")
    found = (docs.select("_row", raw.alias("raw")).dropDuplicates(["_row"]).join(wanted, "_row").select("_row", "raw", "cuts")
             .mapInArrow(scan, "_row long, place int, before int, after int, core long, kind long, left binary, right binary")
             .checkpoint())
    whole = found.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    several = found.groupBy("core").agg((F.min("kind") != F.max("kind")).alias("several")).filter("several")
    ahead = F.col("ahead")
    # One of each kind is enough here: where a kind occurs again, all its passages do.
    passages = (found.join(several, "core", "left_semi").dropDuplicates(["kind"])
                .withColumn("ahead", F.explode(F.sequence("after", "before")))
                .select("_row", (F.col("place") - ahead).alias("first"), F.xxhash64(
                    "core", "ahead", F.substring("left", F.col("before") - ahead + 1, ahead),
                    F.substring("right", F.lit(1), F.lit(passage - _core_length(passage)) - ahead)).alias("passage")))
    twice = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("times")).filter(F.col("times") > 1)
    return (found.join(whole, "kind", "left_semi")
            .select("_row", _run(F.col("place") - F.col("before"), F.col("before") - F.col("after") + 1))
            .unionByName(passages.join(twice, "passage", "left_semi").select("_row", _run(F.col("first"), F.lit(1)))))


def repeated_spans(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """(_row, spans) of the rows of ``docs`` (doc_id, text, _row) that hold
    passages which also start elsewhere; each span is a run of passage starts,
    first * RUN + number, in no order.  Spans may overlap."""
    checkpoint_root(docs.sparkSession)
    every = _all_stretches(docs, passage).checkpoint()
    keys = (every.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("same") != F.max("same")).alias("mixed"))
            .filter(F.col("n") > 1).select("key", "mixed").checkpoint())
    # All joins by anchor or stretch only choose rows, and with stored tables Spark can split a very common one.
    shared = every.join(keys, "key", "left_semi").checkpoint()
    classes = (shared.groupBy("key", "same").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("_row", "start", "passages", "anchor")).alias("one")).checkpoint())
    whole = (shared.join(classes.filter(F.col("n") > 1), ["key", "same"], "left_semi")
             .select("_row", _run(F.col("start"), F.col("passages"))))
    partly = _search_mixed(classes.join(keys.filter("mixed"), "key", "left_semi").select("key", "one.*"), docs, passage)
    return whole.unionByName(partly).groupBy("_row").agg(F.collect_list("run").alias("spans"))


def _cut(kept: str, passage: int = PASSAGE):
    """A function of (text, spans) that cuts the spans' bytes out; ``kept``
    is the type of what is left: binary, or string without broken characters."""
    @F.pandas_udf(f"removed long, removed_spans array<struct<start:long,length:long>>, kept {kept}")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            raw, runs = (text or "").encode("utf-8", "replace"), []
            for run in sorted(found) if found is not None else []:
                start, stop = int(run) // RUN, int(run) // RUN + int(run) % RUN + passage - 1
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(stop, runs[-1][1])
                else:
                    runs.append([start, stop])
            edges = [0, *(edge for run in runs for edge in run), len(raw)]
            left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((sum(b - a for a, b in runs), [{"start": a, "length": b - a} for a, b in runs],
                         left if kept == "binary" else left.decode("utf-8", "ignore")))
        return pd.DataFrame(rows, columns=["removed", "removed_spans", "kept"])

    return cut


def _joined(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    keyed = _keyed(docs)
    return keyed.join(repeated_spans(keyed, passage).hint("shuffle_hash"), "_row", "left")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte out of the texts that is covered by a 400-byte string
    which also starts anywhere else, in the same document or another.

    Returns one row per input row: doc_id, n_bytes, removed (bytes cut),
    removed_spans (start and length of each maximal run in the input) and kept,
    the rest as binary, since a cut may fall within a character.  Texts are
    taken as UTF-8; null counts as empty.  Repeated rows repeat each other, so
    they lose all their passages.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return (_joined(docs).withColumn("cut", _cut("binary")("text", "spans"))
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.*"))


def without_repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``docs`` with the repeated passages, strings of ``passage`` bytes (64 or
    more) that start more than once, cut out of ``text``, together with
    what remains of characters that were cut in two.  Documents of which only
    white space is left are dropped; texts without repeats, null ones included,
    stay as they are.  ``n_chars`` follows the text where it exists."""
    cut = _joined(docs, passage).withColumn("_cut", F.when(F.col("spans").isNotNull(), _cut("string", passage)("text", "spans")))
    changed = F.col("_cut.removed") > 0
    cut = cut.filter(F.coalesce(~changed | F.col("_cut.kept").rlike(r"\S"), F.lit(True)))
    columns = {c: F.col(c) for c in docs.columns}
    columns["text"] = F.when(changed, F.col("_cut.kept")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = (F.when(changed, F.length("_cut.kept")).otherwise(F.col("n_chars"))
                              .cast(docs.schema["n_chars"].dataType))
    return cut.select(*(column.alias(name) for name, column in columns.items()))
