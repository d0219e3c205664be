"""A toxicity classifier on character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Training makes two passes over a bounded sample of labelled texts. The first computes per-class
document frequencies for each hashed n-gram on Spark and selects the n-grams with the most significant
log-count ratios. The second vectorizes each text using those n-grams, which are scaled by their ratios
and used as logistic regression features. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log, xxhash64

from terrace.llm.frames import checkpoint, broadcast_if_small, select_id_and_text
from terrace.llm.kernels.arrays import (
    run_start_mask,
    code_points,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from terrace.llm.kernels.logistic import fit_logistic, sigmoid
from terrace.llm.tasks import (
    Columns,
    WorkerSingleton,
    rebatch_by_size,
    map_partitions,
    map_rows,
)

NGRAM_SIZES = (3, 4, 5, 6)

_BUCKET_BITS = 22
_BATCH_BYTES = 256 << 10
# N-gram counts for longer texts are normalized to this many characters.
_TYPICAL_LENGTH = 1000
# Critical value of the G statistic at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-grams' hash ``buckets``, log-count ``ratios`` and ``weights``, plus a ``bias``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full text.

        A null or empty text gets the same score as a text with no known n-grams. Null and duplicate
        ids are passed through unchanged.
        """
        featurizer = WorkerSingleton(docs.sparkSession, _NgramFeaturizer, self.buckets)
        coefficients = self.ratios * self.weights

        def score_batch(batch: pa.RecordBatch) -> Columns:
            offsets, columns, values = featurizer.get().of(batch["text"])
            return {
                "score": sigmoid(
                    np.bincount(
                        offsets_to_run_ids(offsets),
                        values * coefficients[columns],
                        len(batch),
                    )
                    + self.bias
                )
            }

        return map_rows(
            select_id_and_text(docs),
            score_batch,
            "doc_id long, score double",
            by="text",
            size=_BATCH_BYTES,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_features: int = 2048,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Uses at most ``max_rows`` labelled documents, sampled by id hash, and at most ``max_features``
    n-grams; together these limits bound the memory used by the single-process fit. Class weights
    are balanced, so the decision threshold is 0.5 regardless of class imbalance.

    Null ids and labels are skipped. Rows are deduplicated by id, keeping the lexicographically smallest
    text and treating it as toxic if any label is toxic. If no n-gram discriminates between the classes,
    every text scores the smoothed toxic class prior, which is below 0.5 for an empty training set.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = broadcast_if_small(
        deduped_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    labelled_docs = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    train_df = checkpoint(labelled_docs)

    class_counts = dict(train_df.groupBy("toxic").count().collect())
    buckets, ratios = _log_count_ratios(train_df, max_features)
    if len(class_counts) < 2 or not len(buckets):
        prior_odds = (class_counts.get(True, 0) + 0.5) / (
            class_counts.get(False, 0) + 1
        )
        return ToxicityModel(
            buckets, ratios, np.zeros(len(buckets)), float(np.log(prior_odds))
        )

    featurizer = WorkerSingleton(docs.sparkSession, _NgramFeaturizer, buckets)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        offsets, columns, values = featurizer.get().of(batch["text"])
        return {
            "columns": to_list_array(columns, offsets),
            "values": to_list_array(values, offsets),
        }

    schema = "doc_id long, toxic boolean, columns array<int>, values array<float>"
    matrix = (
        map_rows(train_df, featurize_batch, schema, by="text", size=_BATCH_BYTES)
        .toArrow()
        .sort_by("doc_id")
    )
    (columns, offsets), (values, _) = (
        flatten_lists(matrix[name].combine_chunks()) for name in ("columns", "values")
    )
    columns = columns.to_numpy().astype(np.int64)
    scaled_values = values.to_numpy() * ratios[columns]
    weights, bias = fit_logistic(
        offsets,
        columns,
        scaled_values,
        matrix["toxic"].to_numpy(),
        len(buckets),
        penalty,
    )
    return ToxicityModel(buckets, ratios, weights, bias)


def _log_count_ratios(
    train_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant buckets by G-test and their naive Bayes log-count ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(2 << _BUCKET_BITS, np.int32)
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            packed_keys = np.sort(
                np.concatenate(
                    [
                        rows << 32 | buckets
                        for rows, buckets in _hash_ngrams(
                            _normalize_texts(batch["text"])
                        )
                    ]
                )
            )
            packed_keys = packed_keys[run_start_mask(packed_keys)]
            np.add.at(
                doc_freqs,
                2 * (packed_keys & 0xFFFFFFFF)
                + np.asarray(batch["toxic"])[packed_keys >> 32],
                np.int32(1),
            )
        seen_buckets = np.flatnonzero(doc_freqs[::2] | doc_freqs[1::2])
        yield {
            "bucket": seen_buckets,
            "clean": doc_freqs[2 * seen_buckets],
            "toxic": doc_freqs[2 * seen_buckets + 1],
        }

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = checkpoint(
        map_partitions(train_df, count_doc_freqs, "bucket int, toxic int, clean int")
        .groupBy("bucket")
        .agg(*sum_exprs)
    )
    n_toxic, n_clean = (1 + (total or 0) for total in counts.agg(*sum_exprs).first())
    class_proportions = {
        "toxic": n_toxic / (n_toxic + n_clean),
        "clean": n_clean / (n_toxic + n_clean),
    }

    def smoothed_rate(label: str) -> Column:
        """Smooth with pseudo-counts proportional to class totals, so rare n-grams favour neither class."""
        return col(label) / class_proportions[label] + 2

    def g_test_term(label: str) -> Column:
        expected = (col("toxic") + col("clean")) * class_proportions[label]
        return 2 * col(label) * log(greatest(col(label), lit(1)) / expected)

    scored_buckets = counts.select(
        "bucket",
        log(smoothed_rate("toxic") / smoothed_rate("clean")).alias("ratio"),
        (g_test_term("toxic") + g_test_term("clean")).alias("evidence"),
    )
    top_buckets = (
        scored_buckets.filter(col("evidence") > _SIGNIFICANCE_THRESHOLD)
        .orderBy(desc("evidence"), "bucket")
        .limit(max_features)
    )
    selected_features = top_buckets.toArrow()
    return selected_features["bucket"].to_numpy(), selected_features["ratio"].to_numpy()


class _NgramFeaturizer:
    """Vectorizes texts as square roots of the selected n-gram counts, so length alone doesn't inflate the score."""

    def __init__(self, buckets: np.ndarray):
        self._column_of = np.full(1 << _BUCKET_BITS, -1, np.int32)
        self._column_of[buckets] = np.arange(len(buckets))
        self._is_chosen = self._column_of >= 0

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR matrix with one row per text, as row offsets, column indices and values."""
        normalized_texts = _normalize_texts(texts)
        packed_keys = []
        for rows, buckets in _hash_ngrams(normalized_texts):
            selected_indices = np.flatnonzero(self._is_chosen.take(buckets))
            packed_keys.append(
                rows[selected_indices] << 32
                | self._column_of[buckets[selected_indices]]
            )
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        rows = unique_keys >> 32
        scale = _TYPICAL_LENGTH / np.maximum(
            pc.utf8_length(normalized_texts).to_numpy(), _TYPICAL_LENGTH
        )
        values = np.sqrt(counts * scale[rows]).astype(np.float32)
        return (
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            unique_keys & 0xFFFFFFFF,
            values,
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and space-pad each text, collapsing non-alphanumeric runs to a single space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast("string")), "", " "
    )
    return pc.replace_substring_regex(padded, r"[^\pL\pN]{2,}|[^\pL\pN ]", " ")


def _hash_ngrams(normalized_texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all character n-grams, one n-gram size at a time."""
    characters = code_points(flatten_bytes(normalized_texts)[0])
    rows = offsets_to_run_ids(
        lengths_to_offsets(pc.utf8_length(normalized_texts).to_numpy())
    )
    hashes = characters
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = hashes[:-1] * np.uint32(0x9E3779B1) + characters[size - 1 :]
        if size in NGRAM_SIZES:
            is_same_row = rows[size - 1 :] == rows[: len(hashes)]
            yield rows[size - 1 :][is_same_row], hashes[is_same_row] * np.uint32(
                0x85EBCA6B
            ) >> 32 - _BUCKET_BITS
