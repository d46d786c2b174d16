"""Ready-made corpus queries: each takes (spark, table_dir), applies one
operator to a whole table and returns a compact form of its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webframes.llm import fill_middle, html_text, language, mixing, near_documents, near_vectors, neighbours, packing, quality, repeated_passages, sharding, toxicity


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


#: Scores from which a document counts as having the label.
LEAST_SCORE = 0.3


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept apart from learning, by its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a quarter of the documents
    is kept apart from learning."""
    apart = _held_out(4, 2)
    scored = toxicity.score_toxicity(_table(spark, table_dir, "documents"), _table(spark, table_dir, "labels"), ~apart)
    return scored.select("doc_id", apart.alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's probability of being of good quality; a fifth of the
    documents is kept apart from learning."""
    apart = _held_out(5, 0)
    scored = quality.score_quality(_table(spark, table_dir, "documents"), _table(spark, table_dir, "labels"), ~apart,
                                   metadata=["n_chars"])
    return scored.select("doc_id", apart.alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is kept apart from
    learning."""
    apart = _held_out(3, 1)
    found = language.identify_language(_table(spark, table_dir, "documents"), ~apart)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document packed into 4,096-token sequences; the ids of each
    piece are given by their CRC-32."""
    packed = packing.pack_documents(_table(spark, table_dir, "documents"))
    return packed.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words a training mix takes of every document when the sources
    are weighted 5, 2, 1 in turn and none is repeated more than three times."""
    mix = mixing.mix_sources(_table(spark, table_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def equal_byte_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's shard and position when eight shards get nearly equal
    bytes and equal texts stay together."""
    placed = sharding.shard_documents(_table(spark, table_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    vectors = _table(spark, table_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def embedding_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding's group of near duplicates (cosine 0.98 or more, same
    label) and the number of its direct links."""
    return near_vectors.near_duplicate_vectors(_table(spark, table_dir, "embeddings"))


def document_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of near duplicates (three quarters of the
    five-word shingles in common, or more)."""
    return near_documents.near_duplicate_documents(_table(spark, table_dir, "documents"))


def passage_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document is repeated passages of 400 bytes or more,
    and the SHA-256 of what is left without them."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, table_dir, "documents"))
    return cut.select("doc_id", "n_bytes", F.col("removed").alias("n_removed"),
                      F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def middle_filling(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document cut between lines into an example for filling in the
    middle; the example and the text rebuilt from it are given by their SHA-256."""
    made = fill_middle.fill_in_middle(_table(spark, table_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored_text(), 256).alias("restored_sha256"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every web page, without what its site puts around it."""
    return html_text.extract_text(_table(spark, table_dir, "pages"))
