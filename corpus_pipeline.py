"""From raw documents to packed training sequences.

Each stage takes (spark, docs, table_dir) and returns a DataFrame, which is
stored as Parquet and read again as the next stage's documents.  The stages
drop low-quality documents, keep one of each group of near duplicates, cut
repeated passages, mix the sources to their weights, and pack the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webframes.llm.mixing import mixed_documents
from webframes.llm.near_documents import distinct_documents
from webframes.llm.packing import pack_documents
from webframes.llm.quality import good_documents
from webframes.llm.repeated_passages import without_repeated_passages
from webframes.session import read_in_small_batches, scratch_dir

#: Least bytes of a repeated passage: 50 words of prose take more, even short ones.
REPEATED_BYTES = 200


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that a model of the quality labels rejects."""
    read_in_small_batches(spark)
    return good_documents(docs, spark.read.parquet(f"{table_dir}/labels.parquet"), metadata=["n_chars"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    read_in_small_batches(spark)
    return distinct_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages of about 50 words or more that occur more than once."""
    read_in_small_batches(spark)
    return without_repeated_passages(docs, REPEATED_BYTES)


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenise and pack everything into 4,096-token sequences."""
    read_in_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
