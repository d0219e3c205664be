"""Exact substring deduplication against earlier documents, using one FM-index per shard.

A *window* is a fixed number of consecutive words. Shards are partitioned by content to avoid
searching every document in every shard. A window's *anchor* is its minimizer: the minimum hash of
its n-grams of half the window length, so identical windows have the same anchor. Adjacent windows
usually share an anchor and are shuffled together as one *passage*.

1. Count the anchors. A passage whose anchor is unique cannot match and is dropped before the shuffle.
2. Partition the remaining passages into shards by anchor. Each shard builds an FM-index of its
   distinct passages and queries it with every passage. Backward search computes matching statistics
   against documents with smaller ids, and matches of at least one window are emitted as intervals.
3. Remove the intervals from their documents.

Hashes are used only for partitioning; words are matched exactly. To handle skew, passages with a
frequent anchor are split into single windows and salted, and an aggregation supplies each salt with
the earliest document containing its window. Shard size is thus independent of the number of duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    length,
    pmod,
    struct,
    when,
    xxhash64,
)

from terrace.llm.frames import checkpoint, identity, pack_rows, text_or_empty
from terrace.llm.kernels.arrays import (
    to_binary_array,
    run_start_mask,
    interval_mask,
    flatten_bytes,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
    concat_ranges,
    run_sums,
)
from terrace.llm.kernels.fm_index import FmIndex
from terrace.llm.kernels.words import WordSpans
from terrace.llm.tasks import BATCH_SIZE, Columns, rebatch_by_size, map_groups, map_rows
from terrace.operators.joins import lookup

WINDOW_WORDS = 13
FREQUENT_ANCHOR_THRESHOLD = 2048
SHARD_BYTES = 2 << 20

_INTERVAL_SCHEMA = "doc_id long, digest long, start int, end int"
_PASSAGE_SCHEMA = (
    "doc_id long, digest long, start int, text binary, anchor long, n_salts long"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    frequent: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, remaining ``text``, original ``n_words`` and ``n_removed``.
    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input. A word is removed with its trailing whitespace; all other text is preserved.

    A null text becomes empty, and long texts are never truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    ``frequent`` is the passage count above which an anchor is salted; it doesn't affect the result.
    """
    return _apply_duplicate_intervals(docs, window, frequent).select(
        "identity.doc_id", "cut.*"
    )


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    frequent: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return ``docs`` with the texts from ``remove_duplicate_spans``, dropping fully duplicated rows.

    Rows with no words removed are unchanged. In the others, ``n_chars`` is updated if the column exists.
    """
    updated_row = col("row").withField("text", col("cut.text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("cut.text").cast(docs.schema["n_chars"].dataType)
        )
    deduped = _apply_duplicate_intervals(docs, window, frequent).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return deduped.select(
        when(col("cut.n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def find_duplicate_intervals(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    frequent: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return the word intervals ``[start, end)`` that also occur in an earlier document. They may overlap.

    ``doc_id`` and ``digest`` together identify the document that an interval belongs to.
    """
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select(identity(), text_or_empty())
        .select("identity.*", "text")
    )
    candidates = texts.join(
        checkpoint(_find_shared_anchors(texts, window, frequent)), "digest"
    )
    passages = checkpoint(
        map_rows(
            candidates,
            partial(_extract_shared_passages, window),
            _PASSAGE_SCHEMA,
            by="text",
        )
    )
    return map_groups(
        _routed(passages),
        partial(_search_shard, window),
        _INTERVAL_SCHEMA,
        key="route",
        size=SHARD_BYTES,
    )


def _find_shared_anchors(texts: DataFrame, window: int, frequent: int) -> DataFrame:
    """Return the non-unique anchors of each document ``digest``, with the number of salts for each."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        rows, _, _, anchors = _split_passages(WordSpans(batch["text"]), window)
        return {"digest": batch["digest"].take(rows), "anchor": anchors}

    anchors = map_rows(
        texts.select("digest", "text"),
        extract_anchors,
        "digest long, anchor long",
        by="text",
    )
    counts = anchors.groupBy("anchor").count().filter("count > 1")
    shared_anchors = counts.select(
        "anchor", ceil(col("count") / frequent).alias("n_salts")
    )
    doc_anchors = lookup(anchors, shared_anchors, ["anchor"], "inner")
    return doc_anchors.groupBy("digest").agg(
        collect_set(struct("anchor", "n_salts")).alias("shared")
    )


def _routed(passages: DataFrame) -> DataFrame:
    """Add the ``route`` shard key, and replicate each salted window's smallest ``doc_id`` to its other salts.

    The replicated rows have a null digest. No document precedes them, so they produce no intervals.
    """
    is_salted = col("n_salts") > 1
    salt = pmod(xxhash64("digest", "start"), col("n_salts"))
    routed = passages.withColumn(
        "route", when(is_salted, xxhash64("text", salt)).otherwise(col("anchor"))
    )
    min_per_salt = (
        routed.filter(is_salted)
        .groupBy("text", "route")
        .agg(F.min("doc_id").alias("first_here"))
    )
    with_global_min = min_per_salt.withColumn(
        "doc_id", F.min("first_here").over(Window.partitionBy("text"))
    )
    replicas = with_global_min.filter("doc_id < first_here").drop("first_here")
    return routed.drop("anchor", "n_salts").unionByName(
        replicas, allowMissingColumns=True
    )


def _apply_duplicate_intervals(
    docs: DataFrame, window: int, frequent: int
) -> DataFrame:
    """Return each document's ``identity``, original ``row``, and deduplicated text and word counts (``cut``)."""
    grouped = find_duplicate_intervals(docs, window, frequent).groupBy(
        struct("doc_id", "digest").alias("identity")
    )
    intervals = checkpoint(
        grouped.agg(collect_set(struct("start", "end")).alias("intervals"))
    )
    # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it a second time.
    remove_udf = arrow_udf(
        _remove_intervals, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    joined = pack_rows(docs).join(intervals, "identity", "left")
    return joined.select(
        "identity",
        "row",
        remove_udf(text_or_empty("row.text"), "intervals").alias("cut"),
    )


def _split_passages(words: WordSpans, window: int) -> tuple[np.ndarray, ...]:
    """Return each passage's row index, first word index, window count and anchor."""
    anchor_words = max(window // 2, 1)
    n_ngrams = window - anchor_words + 1
    word_hashes = np.append(words.hashes(), np.zeros(window, np.uint64))
    ngram_hashes = np.zeros(len(words) + n_ngrams, np.uint64)
    for offset in range(anchor_words):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER
            + word_hashes[offset : offset + len(ngram_hashes)]
        )
    ngram_hashes = mix64(ngram_hashes).view(np.int64)
    minimizers = ngram_hashes[: len(words)].copy()
    for offset in range(1, n_ngrams):
        np.minimum(
            minimizers, ngram_hashes[offset : offset + len(words)], out=minimizers
        )

    n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    rows = offsets_to_run_ids(lengths_to_offsets(n_windows))
    anchors = minimizers[starts]
    # Periodic text can keep one anchor indefinitely, so cap passages at the maximum length for non-periodic text.
    boundaries = np.flatnonzero(
        positions_in_runs(run_start_mask(anchors) | run_start_mask(rows)) % n_ngrams
        == 0
    )
    return (
        rows[boundaries],
        starts[boundaries],
        np.diff(boundaries, append=len(starts)),
        anchors[boundaries],
    )


def _extract_shared_passages(window: int, batch: pa.RecordBatch) -> Columns:
    """Extract passages with a shared anchor as single-spaced text, splitting salted ones into single windows."""
    words = WordSpans(batch["text"])
    entries, offsets = flatten_lists(batch["shared"])
    shared_anchors = pa.table(
        {
            "row": offsets_to_run_ids(offsets),
            "anchor": entries.field("anchor"),
            "n_salts": entries.field("n_salts"),
        }
    )
    passages = pa.table(
        list(_split_passages(words, window)), ["row", "start", "n_windows", "anchor"]
    )
    shared_passages = passages.join(
        shared_anchors, ["row", "anchor"], join_type="inner", use_threads=False
    )
    rows, starts, n_windows, anchors, n_salts = (
        column.to_numpy() for column in shared_passages.columns
    )

    n_parts = np.where(n_salts > 1, n_windows, 1)
    passage_ids = offsets_to_run_ids(lengths_to_offsets(n_parts))
    rows = rows[passage_ids]
    starts = concat_ranges(starts, n_parts)
    lengths = (window + n_windows - n_parts)[passage_ids]
    data, word_offsets = flatten_bytes(
        words.spaced().take(concat_ranges(starts, lengths))
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "digest": batch["digest"].take(rows),
        "start": starts - words.offsets[rows],
        "text": to_binary_array(data, word_offsets[lengths_to_offsets(lengths)]),
        "anchor": anchors[passage_ids],
        "n_salts": n_salts[passage_ids],
    }


def _search_shard(window: int, shard: pa.RecordBatch) -> Columns:
    """Find duplicate intervals by indexing a shard's distinct passages and querying with every passage."""
    doc_ids = shard["doc_id"].to_numpy()
    encoded = shard["text"].dictionary_encode()
    distinct = WordSpans(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    word_ids = distinct.numbers()
    index = FmIndex(word_ids, distinct.offsets, min_doc_ids)

    starts = distinct.offsets[passage_ids]
    ends = distinct.offsets[passage_ids + 1]
    suffix_lengths = index.matching_statistics(word_ids, starts, ends, doc_ids)
    # A full-passage match covers all of its windows. Otherwise each remaining window needs its own search.
    n_remaining = np.where(suffix_lengths < ends - starts, ends - starts - window, 0)
    inner_rows = offsets_to_run_ids(lengths_to_offsets(n_remaining))
    inner_ends = concat_ranges(starts + window, n_remaining)
    inner_lengths = index.matching_statistics(
        word_ids, starts[inner_rows], inner_ends, doc_ids[inner_rows]
    )

    lengths = np.concatenate([suffix_lengths, inner_lengths])
    matches = np.flatnonzero(lengths >= window)
    rows = np.concatenate([np.arange(shard.num_rows), inner_rows])[matches]
    match_ends = (
        shard["start"].take(rows).to_numpy()
        + np.concatenate([ends, inner_ends])[matches]
        - starts[rows]
    )
    return {
        "doc_id": doc_ids[rows],
        "digest": shard["digest"].take(rows),
        "start": match_ends - lengths[matches],
        "end": match_ends,
    }


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    batches = rebatch_by_size(
        [pa.record_batch({"text": texts, "intervals": intervals})], "text", BATCH_SIZE
    )
    return pa.concat_arrays(
        [
            pa.record_batch(_remove_intervals_batch(batch)).to_struct_array()
            for batch in batches
        ]
    )


def _remove_intervals_batch(batch: pa.RecordBatch) -> Columns:
    words = WordSpans(batch["text"])
    intervals, offsets = flatten_lists(batch["intervals"])
    doc_starts = words.offsets[offsets_to_run_ids(offsets)]
    is_removed = interval_mask(
        *(doc_starts + intervals.field(name).to_numpy() for name in ("start", "end")),
        len(words),
    )

    removed = np.flatnonzero(is_removed)
    removed_offsets = lengths_to_offsets(run_sums(is_removed, words.offsets))
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    sizes = (
        np.minimum(
            next_starts, words.byte_offsets[1:][offsets_to_run_ids(removed_offsets)]
        )
        - words.starts[removed]
    )
    data = np.delete(words.data, concat_ranges(words.starts[removed], sizes))
    text = to_binary_array(
        data, words.byte_offsets - lengths_to_offsets(sizes)[removed_offsets]
    ).cast(batch["text"].type)
    return {
        "text": text,
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(removed_offsets),
    }
