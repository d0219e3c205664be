"""Threshold-based load triggers: a buffer is loaded once its document count exceeds a threshold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct, to_json
from pyspark.sql.types import StructType

from terrace.session import materialize

# Default feed settings: the maximum number of buffered documents and the interval between captures.
LOAD_THRESHOLD = 500
CAPTURE_INTERVAL = timedelta(minutes=5)


def get_buffer_sizes(buffer_df: DataFrame) -> DataFrame:
    """Return ``buffered_rows`` and ``oldest_captured_at`` for each job in a shared buffer."""
    return buffer_df.groupBy("etl_name").agg(
        count("*").alias("buffered_rows"),
        F.min("captured_at").alias("oldest_captured_at"),
    )


def find_due_jobs(
    buffer_df: DataFrame, registry_df: DataFrame, threshold: int = LOAD_THRESHOLD
) -> DataFrame:
    """Return the registered jobs with more than ``threshold`` buffered rows, each with one run event."""
    over_threshold_df = get_buffer_sizes(buffer_df).filter(
        col("buffered_rows") > threshold
    )
    events_df = registry_df.groupBy("etl_name").agg(
        F.max("run_input").alias("run_input")
    )
    return over_threshold_df.join(events_df, "etl_name")


def assign_loads(
    captures_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: str,
    threshold: int = LOAD_THRESHOLD,
) -> DataFrame:
    """Add each capture's ``load_no`` and a ``fills`` flag for captures that trigger a load.

    Captures add their ``size``, which must be positive, to their key's buffer in ``order_by`` order.
    Once the buffer exceeds ``threshold``, a load flushes all of it. Load numbers start at 1.

    Load boundaries depend on all earlier captures, but no single task has to read them all because
    an unflushed buffer has only ``threshold + 1`` possible fill levels. Captures are range-partitioned
    into blocks, and each block computes a transition table covering every starting level. Composing
    these small tables gives each block's actual start state, so the blocks can be replayed in parallel.
    """
    sorted_df = captures_df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    buffer_key = to_json(struct(*keys)) if keys else lit("")
    blocks_df = materialize(
        sorted_df.withColumns({"_block": spark_partition_id(), "_buffer": buffer_key})
    )

    transitions_df = blocks_df.select("_block", "_buffer", size).mapInArrow(
        partial(_compute_block_transitions, size, threshold),
        "_block int, _buffer string, levels array<bigint>, loads array<bigint>",
    )
    start_states = _resolve_block_start_states(
        transitions_df.toArrow().sort_by("_block")
    )
    schema = StructType(
        [*blocks_df.schema, *StructType.fromDDL("load_no bigint, fills boolean")]
    )
    replayed_df = blocks_df.mapInArrow(
        partial(_replay_block, size, threshold, start_states), schema
    )
    return replayed_df.drop("_block", "_buffer")


def _compute_block_transitions(
    size: str, threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the final level and load count for each starting level of the block's last buffer."""
    buffer_key = block_id = levels = load_counts = None
    for batch in filter(len, batches):
        buffer_keys = batch["_buffer"].to_numpy(zero_copy_only=False)
        if buffer_keys[-1] != buffer_key:
            buffer_key = buffer_keys[-1]
            block_id = batch["_block"][:1]
            levels = np.arange(threshold + 1)
            load_counts = np.zeros(threshold + 1, np.int64)
        levels, batch_loads = _simulate_captures(
            levels, batch[size].to_numpy()[buffer_keys == buffer_key], threshold
        )
        load_counts += batch_loads
    if buffer_key is not None:
        yield pa.record_batch(
            {
                "_block": block_id,
                "_buffer": [buffer_key],
                "levels": [levels],
                "loads": [load_counts],
            }
        )


def _simulate_captures(
    levels: np.ndarray, sizes: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate the captures from each starting level and return the final levels and load counts."""
    prefix_sums = np.cumsum(np.minimum(sizes, threshold + 1))
    num_captures = len(prefix_sums)
    # Assuming a flush at each capture, find the last flush that follows and the total number of loads.
    next_flush = np.searchsorted(
        prefix_sums, prefix_sums + threshold, side="right"
    ).tolist()
    last_flush = list(range(num_captures))
    load_counts = [1] * num_captures
    for i in reversed(range(num_captures)):
        if next_flush[i] < num_captures:
            last_flush[i] = last_flush[next_flush[i]]
            load_counts[i] += load_counts[next_flush[i]]

    first_flush = np.searchsorted(prefix_sums, threshold - levels, side="right")
    has_flush = first_flush < num_captures
    first_flush = np.minimum(first_flush, num_captures - 1)
    remaining = prefix_sums[-1] - prefix_sums[np.take(last_flush, first_flush)]
    return np.where(has_flush, remaining, levels + prefix_sums[-1]), np.where(
        has_flush, np.take(load_counts, first_flush), 0
    )


def _resolve_block_start_states(
    transitions: pa.Table,
) -> dict[int, tuple[str | None, int, int]]:
    """Return each block's starting buffer key, level and load count, given one transition row per block."""
    start_states = {}
    buffer_key, level, load_count = None, 0, 0
    for block_id, last_buffer_key, final_levels, block_loads in zip(
        *transitions.columns
    ):
        start_states[block_id.as_py()] = (buffer_key, level, load_count)
        if last_buffer_key.as_py() != buffer_key:
            buffer_key = last_buffer_key.as_py()
            level = 0
            load_count = 0
        level, load_count = (
            final_levels[level].as_py(),
            load_count + block_loads[level].as_py(),
        )
    return start_states


def _replay_block(
    size: str,
    threshold: int,
    entries: dict[int, tuple[str | None, int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = None
    for batch in filter(len, batches):
        buffer_key, level, load_count = state or entries[batch["_block"][0].as_py()]
        load_numbers, flush_flags = [], []
        for capture_key, capture_size in zip(
            batch["_buffer"].to_pylist(), batch[size].to_pylist()
        ):
            if capture_key != buffer_key:
                buffer_key, level, load_count = capture_key, 0, 0
            level += capture_size
            load_numbers.append(load_count + 1)
            flush_flags.append(level > threshold)
            if level > threshold:
                level, load_count = 0, load_count + 1
        state = (buffer_key, level, load_count)
        yield batch.append_column("load_no", pa.array(load_numbers)).append_column(
            "fills", pa.array(flush_flags)
        )
