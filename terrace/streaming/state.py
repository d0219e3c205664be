"""Keyed state for streams with out-of-order and arbitrarily late rows.

This state can never expire, so it is stored in a table that analysts can query, rather than in
Spark's state store. Bucket the table by key so each batch reads and rewrites only its keys' buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrace.operators.keyed import deduplicate_by_key, replace_keys
from terrace.plans.keyed_writes import Transform, read_keys, rewrite
from terrace.session import materialize
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob


def update_state(
    state: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Transform,
    batch_id: int,
) -> DataFrame:
    """Merge a micro-batch into ``state`` exactly once and return the updated state for its keys.

    ``merge_fn`` receives the union of the batch and the stored rows for its keys, and returns the
    new state for those keys.
    """
    if state.has_had(batch_id):
        return read_keys(state, batch_df, keys)
    if state.layout and not state.partitions():
        return state.replace(merge_fn(batch_df), last_batch=batch_id).read()
    batch_df = materialize(batch_df)
    existing_df = materialize(read_keys(state, batch_df, keys))
    merged_df = materialize(
        merge_fn(existing_df.unionByName(batch_df, allowMissingColumns=True))
    )
    affected_partitions = (
        state.stored_layout().partitions_of(existing_df.unionByName(merged_df))
        if state.layout
        else None
    )
    rewrite(
        state,
        affected_partitions,
        lambda df: replace_keys(df, batch_df, keys, merged_df),
        last_batch=batch_id,
    )
    return merged_df


def build_latest_records_job(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    table: Table,
    checkpoint: str,
) -> StreamJob:
    """Build a job that upserts each key's latest row by ``order_by`` into ``table``, including null values."""
    table.ensure_like(stream_df)

    def get_latest_records(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, keys, *order_by)

    return StreamJob(
        stream_df,
        checkpoint,
        lambda batch_df, batch_id: update_state(
            table, batch_df, keys, get_latest_records, batch_id
        ),
    )
