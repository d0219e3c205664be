"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, whatever their names. Every stage evaluates each
row by its own text, even when ids are null or duplicated, treats null text as empty, never truncates
long text, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.llm.decontamination import drop_contaminated
from terrace.llm.frames import read_texts
from terrace.llm.jobs import encode_with_digests
from terrace.llm.quality import drop_rejected
from terrace.llm.simhash import drop_near_duplicates
from terrace.llm.substring_dedup import deduplicate_substrings
from terrace.session import new_scratch_path
from terrace.sources.parquet import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones."""
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep one row per cluster, by smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def repeated_substrings(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of 13+ words that occur in a document with a smaller id, and drop documents left empty."""
    return deduplicate_substrings(docs, window=13)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table under ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and compute digests of its token ids and their decoded bytes."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_substrings", repeated_substrings),
    ("decontamination", decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read
    back, so losing an executor recomputes at most part of one stage. The outputs are kept for inspection.
    """
    scratch_dir = new_scratch_path(spark)
    docs = read_texts(spark, f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
