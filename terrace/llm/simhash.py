"""Near-duplicate detection using SimHash and covering LSH (Pagh, 2016).

Each of ``2 ** (radius + 1) - 1`` hash tables buckets the fingerprints by about half of their bits.
For any ``radius`` differing bits, at least one mask excludes them all, so there are no false
negatives. Checking the Hamming distance within each bucket rules out false positives.

Fingerprints are deduplicated before comparison. A bucket skewed by many near-duplicates is split by
applying the same scheme to its remaining bits; at radius 4 that leaves 16 free bits, capping a
bucket at 65,536 fingerprints. Buckets emit spanning edges rather than all matching pairs.
"""

from __future__ import annotations

import random
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    struct,
    when,
    xxhash64,
)

from terrace.errors import TerraceError
from terrace.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_BATCH,
    edges_to_columns,
    connected_components,
    to_star_edges,
)
from terrace.llm.frames import (
    checkpoint,
    broadcast_if_small,
    identity,
    pack_rows,
    text_or_empty,
)
from terrace.llm.kernels.arrays import flatten_bytes, lengths_to_offsets, concat_ranges
from terrace.llm.kernels.words import WordSpans
from terrace.llm.tasks import Columns, map_groups, map_rows
from terrace.operators.joins import lookup

SHINGLE_WORDS = 4
RADIUS = 4
LARGE_BUCKET_THRESHOLD = 4096

_SEED = 42
_MAX_RADIUS = 6
_FINGERPRINTS_PER_TASK = 32_768


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half of the text's shingles; a text shorter than one shingle is treated
    as a single shingle. Fingerprints within Hamming distance ``radius`` are connected, and each group
    is a connected component, identified by its smallest ``doc_id``.

    A null or empty text has fingerprint 0, which is matched like any other. Rows with null or duplicate
    ids are each grouped by their own text; a group with only null ids has a null ``component_id``.
    """
    return _assign_groups(docs, shingle_words, radius).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with nulls last and deterministic tie-breaking.

    Texts are shuffled once, or not at all if few rows are dropped. Only rows tied on id and text are ranked.
    """
    is_leader = (col("identity") == col("leader")).alias("leads")
    counts = (
        _assign_groups(docs, shingle_words, radius)
        .groupBy("identity", is_leader)
        .count()
    )
    rows = pack_rows(docs)
    duplicates = broadcast_if_small(
        counts.filter("NOT leads OR count > 1").drop("count")
    )
    tied_leaders = rows.join(
        broadcast_if_small(duplicates.filter("leads")), "identity", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(col("row").cast("string")))
    )
    deduped_leaders = (
        tied_leaders.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return (
        rows.join(duplicates, "identity", "left_anti")
        .unionByName(deduped_leaders)
        .select("row.*")
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that, for any ``radius`` bits, at least one mask excludes them all.

    Each bit is assigned a binary vector of length ``radius + 1``. Each nonzero vector defines a mask of
    the bits whose dot product with it is odd. The vectors of ``radius`` bits can't span the space, so
    some vector is orthogonal to them all. Assigning vectors round-robin balances the masks' Hamming weights.
    """
    vectors = range(1, 2 << radius)
    positions = (pos for pos in range(64) if bits >> pos & 1)
    bit_vectors = list(
        zip(positions, cycle(random.Random(_SEED).sample(vectors, len(vectors))))
    )
    return [
        sum(
            1 << pos
            for pos, bit_vec in bit_vectors
            if (bit_vec & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    split_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the connectivity of all pairs within ``radius``."""
    if not 0 <= radius <= _MAX_RADIUS:
        raise TerraceError(
            f"the radius must be from 0 to {_MAX_RADIUS}, as each bit doubles the tables"
        )
    masks = covering_masks(~0, radius)
    refined_masks = [
        [mask | extra_bits for extra_bits in covering_masks(~mask, radius)]
        for mask in masks
    ]
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )

    bucketed = fingerprints.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("table", "mask")
    ).select("*", bucket)
    large_buckets = (
        bucketed.groupBy("bucket").count().filter(col("count") > split_threshold)
    )
    selected_masks = when(col("count").isNull(), array("mask")).otherwise(
        array(*map(_long_array_literal, refined_masks))[col("table")]
    )
    rebucketed = lookup(bucketed, broadcast_if_small(large_buckets), ["bucket"]).select(
        "fingerprint", explode(selected_masks).alias("mask")
    )
    return map_groups(
        rebucketed.select(bucket, "fingerprint"),
        partial(_find_bucket_edges, radius),
        EDGE_SCHEMA,
        key="bucket",
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, and the identity of its group's ``leader``."""
    texts = docs.select(identity(), text_or_empty())
    schema = "identity struct<doc_id: long, digest: long>, fingerprint long"
    fingerprints = checkpoint(
        map_rows(
            texts, partial(_compute_fingerprints, shingle_words), schema, by="text"
        )
    )
    # Each fingerprint explodes into one row per hash table, so use more partitions than the input size suggests.
    n_partitions = fingerprints.count() // _FINGERPRINTS_PER_TASK + 1
    edges = find_near_duplicate_edges(
        checkpoint(
            fingerprints.select("fingerprint").distinct().repartition(n_partitions)
        ),
        radius,
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    labeled = lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    nulls_last = struct(col("identity.doc_id").isNull(), "identity")
    leaders = labeled.groupBy("root").agg(F.min(nulls_last).identity.alias("leader"))
    return lookup(labeled, leaders, ["root"])


def _long_array_literal(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = WordSpans(pc.ascii_lower(batch["text"]))
    data, starts = flatten_bytes(words.spaced())
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    ends = (
        starts[first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)]
        - 1
    )

    text = data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    shingles = zip(memoryview(starts[first_words]), memoryview(ends))
    hashes = np.fromiter(
        (hash_fn(text[start:end], _SEED) for start, end in shingles),
        np.uint64,
        len(first_words),
    )

    nonempty_rows = np.flatnonzero(n_words)
    offsets = lengths_to_offsets(n_shingles)[nonempty_rows]
    thresholds = n_shingles[nonempty_rows].astype(np.uint64) >> 1
    fingerprints = np.zeros(batch.num_rows, np.uint64)
    for bit in range(64):
        fingerprints[nonempty_rows] |= (
            np.add.reduceat(hashes >> bit & 1, offsets) > thresholds
        ).astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def _find_bucket_edges(radius: int, batch: pa.RecordBatch) -> Columns:
    """Return spanning edges within each bucket by comparing fingerprints at offset 1, then 2, and so on."""
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    n_following = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    order = np.argsort(-n_following, kind="stable")
    ordered = fingerprints[order]
    edges, n_buffered = [], 0
    for offset, n_pairs in enumerate(
        len(order) - np.cumsum(np.bincount(n_following))[:-1], 1
    ):
        left = ordered[:n_pairs]
        right = fingerprints[order[:n_pairs] + offset]
        matches = np.flatnonzero(
            np.bitwise_count((left ^ right).view(np.uint64)) <= radius
        )
        edges.append(np.stack([left[matches], right[matches]]))
        n_buffered += len(matches)
        if n_buffered >= EDGES_PER_BATCH:
            edges, n_buffered = [to_star_edges(edges)], 0
    return edges_to_columns(to_star_edges(edges))
