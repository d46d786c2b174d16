"""Near-duplicate pages by MinHash and banded locality-sensitive hashing.

Pages become sets of 5-word shingles (tags blanked, lower-cased, words are
runs of Unicode letters and digits).  Identical shingle sets are grouped
first, so a mirror copied a thousand times enters the hashing stage once.
Each distinct set gets a MinHash signature; pairs that agree on a whole
band become candidates, and every candidate is verified with the exact
Jaccard similarity of the two shingle sets before it is reported.

With 20 bands of 5 hashes, a pair with similarity 0.9 is missed with
probability about 1e-8, and verification removes every pair under the
threshold, so only the middle band between the two is left to chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.session import checkpoint_root

WORD = r"[\p{L}\p{N}]+"
TAG = r"<[^>]*>"


def page_words(html):
    """Lower-cased runs of Unicode letters and digits, tags blanked."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(html, TAG, " ")), F.lit(WORD), 0)


def shingle_hashes(words, size: int = 5):
    """Distinct 64-bit hashes of the ``size``-word shingles of a word array;
    null when there are fewer than ``size`` words.

    The shingles come from zipping the array with its shifted copies, so each
    word list is scanned a fixed number of times (no per-shingle lookups).
    """
    n = F.size(words)
    shifted = [F.slice(words, k + 1, F.greatest(n - k, F.lit(0))) for k in range(size)]
    zipped = F.arrays_zip(*shifted)
    windows = F.filter(zipped, lambda e: e[str(size - 1)].isNotNull())
    hashes = F.transform(windows, lambda e: F.xxhash64(F.concat_ws(" ", *[e[str(k)] for k in range(size)])))
    return F.when(n >= size, F.array_sort(F.array_distinct(hashes)))


def shingle_sets(pages: DataFrame, size: int = 5) -> DataFrame:
    """(url, sh): each page's sorted distinct shingle hashes; pages with
    fewer than ``size`` words are left out.

    A page's shingles are worked out where its row lies, so words are neither
    shuffled nor sorted, and a task holds those of one page at a time.
    """
    words = pages.select("url", page_words(F.col("html")).alias("words"))
    # Stored before it is filtered: the filter would otherwise work out the shingles once more.
    checkpoint_root(pages.sparkSession)
    return words.select("url", shingle_hashes(F.col("words"), size).alias("sh")).checkpoint().filter(F.col("sh").isNotNull())


def near_duplicate_pairs(pages: DataFrame, threshold: float = 0.8, bands: int = 20,
                         rows_per_band: int = 5, shingle: int = 5) -> DataFrame:
    """Unordered pairs (url_a < url_b) of pages whose shingle sets have
    Jaccard similarity of at least ``threshold``."""
    n_hashes = bands * rows_per_band
    sets = shingle_sets(pages, shingle)
    # The shingle sets and the signatures feed several joins below; each is
    # stored once (checkpointed) instead of being recomputed per branch.
    checkpoint_root(pages.sparkSession)
    keyed = sets.withColumn(
        "set_key", F.sha2(F.array_join(F.col("sh").cast("array<string>"), ","), 256)).checkpoint()
    groups = keyed.groupBy("set_key").agg(F.min("url").alias("rep"), F.first("sh").alias("sh"))
    # MinHash: one row per (set, shingle), then one code-generated min per
    # hash function; partial aggregation keeps one row per set and task.
    per_shingle = groups.select("set_key", F.explode("sh").alias("h"))
    mins = per_shingle.groupBy("set_key").agg(
        *[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(n_hashes)])
    sigs = mins.select("set_key", F.array(*[F.col(f"m{i}") for i in range(n_hashes)]).alias("sig"))
    signed = groups.select("set_key", "sh").join(sigs, "set_key").checkpoint()
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"),
                           F.xxhash64(F.slice(F.col("sig"), b * rows_per_band + 1,
                                              F.lit(rows_per_band))).alias("key")))
    buckets = signed.select("set_key", F.explode(band_keys).alias("bk")).select(
        "set_key", "bk.band", "bk.key")
    a = buckets.select(F.col("set_key").alias("ka"), "band", "key")
    b = buckets.select(F.col("set_key").alias("kb"), "band", "key")
    candidates = (a.join(b, ["band", "key"]).filter(F.col("ka") < F.col("kb"))
                  .select("ka", "kb").distinct())
    sa = signed.select(F.col("set_key").alias("ka"), F.col("sh").alias("sha"))
    sb = signed.select(F.col("set_key").alias("kb"), F.col("sh").alias("shb"))
    jac = F.size(F.array_intersect("sha", "shb")) / F.size(F.array_union("sha", "shb"))
    similar = (candidates.join(sa, "ka").join(sb, "kb")
               .filter(jac >= threshold).select("ka", "kb"))
    members = keyed.select("set_key", "url")
    across = (similar.join(members.withColumnRenamed("set_key", "ka").withColumnRenamed("url", "u1"), "ka")
              .join(members.withColumnRenamed("set_key", "kb").withColumnRenamed("url", "u2"), "kb")
              .select("u1", "u2"))
    within = (members.withColumnRenamed("url", "u1")
              .join(members.withColumnRenamed("url", "u2"), "set_key")
              .filter(F.col("u1") < F.col("u2")).select("u1", "u2"))
    pairs = across.unionByName(within)
    return pairs.select(F.least("u1", "u2").alias("url_a"),
                        F.greatest("u1", "u2").alias("url_b")).distinct()
