"""Predefined jobs that each apply one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from terrace.llm import quality
from terrace.llm.byte_bpe import ByteBpe
from terrace.llm.chat import ChatFormatter
from terrace.llm.decontamination import flag_contaminated
from terrace.llm.digests import summarize_parts
from terrace.llm.frames import read_texts, split_words
from terrace.llm.html_extraction import extract_main_text
from terrace.llm.simhash import group_near_duplicates
from terrace.llm.substring_dedup import remove_duplicate_spans
from terrace.llm.token_counts import count_tokens
from terrace.llm.token_store import write_token_store
from terrace.llm.toxicity import train_toxicity_model
from terrace.llm.vocabulary import get_tokenizer_path
from terrace.session import new_scratch_path
from terrace.sources.parquet import read_table

CONTEXT_TOKENS = 1024
END_ID = 1
FOLDS = 5


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 1,024-token context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then fetch each by key and checksum its token ids."""
    docs = _read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    store = write_token_store(
        docs, new_scratch_path(spark), tokenizer_path, END_ID, by_word=True
    )
    fetched_df = store.fetch(store.keys(spark), packed_as="<u4")
    return fetched_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, with flags for failing the base policy and passing the current one."""
    results_df = quality.apply_policy(
        quality.compute_quality_metrics(_read_documents(spark, data_dir))
    )
    results_df = results_df.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failed_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(name for name in results_df.columns if name not in leading_cols),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, returning the removed word count and a digest of the remaining words."""
    deduplicated_digest = sha2(concat_ws(" ", split_words(col("text"))), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", deduplicated_digest
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and decoded bytes."""
    return encode_with_digests(_read_documents(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    texts = extract_main_text(read_texts(spark, f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five label folds held out, then score every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    scores = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode documents as multilingual byte-level BPE ``ids``, with digests of the ids and the decoded text."""
    encoded_df = ByteBpe(
        docs.sparkSession, get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids, and checksum their turns and loss spans."""
    formatter = ChatFormatter(
        turns.sparkSession, get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    parts = formatter.read_back(formatter.format(turns))
    transcript = concat_ws(
        "",
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
    )
    loss_text = concat_ws("", "learned")
    metrics = {
        "n_turns": size("turns"),
        "turns_sha256": transcript,
        "loss_chars": length(loss_text),
        "loss_sha256": loss_text,
        "formatted_chars": length("text"),
    }
    sum_cols = ["n_turns", "loss_chars", "formatted_chars"]
    digest_cols = ["turns_sha256", "loss_sha256"]
    return summarize_parts(
        parts.withColumns(metrics), "conv_id", sum_cols, digest_cols
    ).select("conv_id", *metrics)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, f"{data_dir}/documents.parquet")
