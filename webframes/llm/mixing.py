"""Mix sources to target weights with Sainte-Laguë apportionment.

Every source gets a target amount of words.  The mix is dealt word by word, so
that a small source keeps its share beside sources of any size: first among the
sources, then, within a source, among its shards, each time to the highest
quotients votes / (2 seats + 1).  Within a shard the documents stand in a seeded
random order, end to end, and the shard's words are taken one after another from
a seeded starting word, round and round if the source is to be repeated.

Everything is DataFrame operations.  Tables of sources and shards hold one row
for each, and no window spans more than a shard's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Documents of a source that share a shard, on average.
DOCUMENTS_PER_SHARD = 4_000
#: A word is a run of anything but ASCII white space.
WORD, GAP = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """Deal each group's ``seats`` among its parties by Sainte-Laguë; ties go
    to the smaller ``party``.  Adds the column ``won``.

    With n parties and N seats, a party with the exact share x wins
    x(1 - n/2N) - 1/2 seats at least and x(1 + n/2N) + 1/2 at most, so only
    the seats between these bounds have to be ranked by their quotients.
    """
    whole = Window.partitionBy(group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(votes).over(whole)
    # As doubles, since the product of two word counts may exceed a long; the bounds leave room for rounding.
    share = F.coalesce(F.try_divide(F.col(seats).cast("double") * F.col(votes), total), F.lit(0.0))
    slack = F.coalesce(F.try_divide(n, 2 * F.col(seats)), F.lit(0.0))
    bounded = (parties
               .withColumn("_sure", F.greatest(F.lit(0), F.floor(share * (1 - slack) - 0.6)).cast("long"))
               .withColumn("_most", F.ceil(share * (1 + slack) + 0.6).cast("long"))
               .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole)))
    highest = Window.partitionBy(group).orderBy(F.desc("_quotient"), party, "_seat")
    won = (bounded.filter((F.col(votes) > 0) & (F.col("_most") > F.col("_sure")))
           .withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.col("_most") - 1)))
           .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
           .withColumn("_place", F.row_number().over(highest))
           .filter(F.col("_place") <= F.col("_open"))
           .groupBy(group, party).agg(F.count(F.lit(1)).alias("_more")))
    return (bounded.join(won, [group, party], "left")
            .withColumn("won", F.col("_sure") + F.coalesce("_more", F.lit(0)))
            .drop("_sure", "_most", "_open", "_more"))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_id`` and ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes.  A target stops at ``most_repeats`` times its
    source's size, and the excess goes to the others by weight.  With sources
    ordered by limit/weight, the level at which all are served is the highest
    of (sum - limits before) / (weights from here on).
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_id")
    everyone = Window.partitionBy(F.lit(1))
    return (sources
            .withColumn("source_id", F.row_number().over(in_order))
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.col("source_id") - 1) % len(weights) + 1))
            .withColumn("_limit", F.col("source_size") * F.lit(most_repeats))
            .withColumn("_before", F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("_limit"))
            .withColumn("_after", F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_all", F.sum("source_size").over(everyone))
            .withColumn("_level", F.max((F.col("_all") - F.col("_before")) / F.col("_after")).over(everyone))
            .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_weight") * F.col("_level")))
            .withColumn("words", F.col("_all").cast("long"))
            .drop("_weight", "_limit", "_before", "_after", "_all", "_level"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """Decide how many words the mix takes of every row of ``docs``.

    ``docs`` needs doc_id, source and text.  Returns one row per input row:
    doc_id, source, size (words), source_size, target, taken, and how the
    taken words are made up: ``copies`` of the whole document and
    ``part_words`` words from ``part_start`` on, wrapping round at its end.
    Columns named in ``carry`` are passed on as ``carried_<name>``.

    A null text has no words, so nothing is taken of it.  Null is a source of
    its own.  Repeated rows count as separate documents.  The same rows and
    seed give the same mix.
    """
    shard_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 30))
    sized = docs.select("doc_id", F.col("source").alias("source"), word_count("text").alias("size"),
                        *(F.col(c).alias(f"carried_{c}") for c in carry))
    sources = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), weights, most_repeats)
    sources = (apportion(sources.withColumn("_one", F.lit(1)), "_one", "source_id", "target", "words")
               .withColumn("shards", F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD))
               .select(F.col("source").alias("_source"), "source_id", "source_size", "target",
                       F.col("won").alias("source_words"), "shards"))
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("shard", shard_hash % F.col("shards")))
    shards = apportion(
        placed.groupBy("source_id", "shard").agg(
            F.sum("size").alias("shard_size"), F.first("source_words").alias("source_words")),
        "source_id", "shard", "shard_size", "source_words")
    size, first = F.col("shard_size"), F.col("_first")
    shards = (shards.withColumn("_want", F.least(F.col("won"), size * most_repeats))
              .withColumn("_rounds", F.coalesce(F.floor(F.try_divide("_want", size)), F.lit(0)))
              .withColumn("_rest", F.col("_want") - F.col("_rounds") * size)
              .withColumn("_first", F.coalesce(F.try_mod(
                  F.pmod(F.xxhash64(F.lit(seed), "source_id", "shard"), F.lit(1 << 40)),
                  size), F.lit(0)))
              .select("source_id", "shard", "shard_size", "_rounds", "_rest", "_first"))
    line = Window.partitionBy("source_id", "shard").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    begin, end = F.col("_end") - F.col("size"), F.col("_end")

    def shared(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(end, high) - F.greatest(begin, low))

    stop = first + F.col("_rest")
    wrapped = shared(F.lit(0), stop - size)
    return (placed.withColumn("_end", F.sum("size").over(line))
            .join(shards, ["source_id", "shard"])
            .withColumn("_part", shared(first, F.least(stop, size)) + wrapped)
            .withColumn("copies", F.col("_rounds") + ((F.col("_part") == F.col("size")) & (F.col("size") > 0)).cast("long"))
            .withColumn("part_words", F.when(F.col("_part") < F.col("size"), F.col("_part")).otherwise(0))
            .withColumn("part_start", F.when((F.col("part_words") > 0) & (begin < first) & (first < end),
                                             first - begin).otherwise(0))
            .withColumn("taken", F.col("copies") * F.col("size") + F.col("part_words"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "copies", "part_start",
                    "part_words", *(f"carried_{c}" for c in carry)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken,
    with the part of a document that is taken only in part as a row of its
    own (its words joined by single spaces).  Columns stay as they are, but
    for ``n_chars``, which follows the text where it exists."""
    mix = mix_sources(docs, carry=docs.columns, **options)
    text = F.col("carried_text")
    words = F.split(F.regexp_replace(text, f"^{GAP}|{GAP}$", ""), GAP)
    start, n, size = (F.col(c).cast("int") for c in ("part_start", "part_words", "size"))
    tail = F.least(n, size - start)
    part = F.array_join(F.concat(F.slice(words, start + 1, tail), F.slice(words, F.lit(1), n - tail)), " ")
    # One entry for each row to write: false for a whole copy, true for the part.
    rows = F.concat(F.array_repeat(F.lit(False), F.col("copies").cast("int")),
                    F.array_repeat(F.lit(True), (n > 0).cast("int")))
    taken = mix.withColumn("_partial", F.explode(rows))
    columns = {c: F.col(f"carried_{c}") for c in docs.columns}
    columns["text"] = F.when(F.col("_partial"), part).otherwise(text)
    if "n_chars" in columns:
        columns["n_chars"] = (F.when(F.col("_partial"), F.length(part)).otherwise(columns["n_chars"])
                              .cast(docs.schema["n_chars"].dataType))
    return taken.select(*(column.alias(name) for name, column in columns.items()))
