"""Row-level changes to stored tables: delete, replace and merge by key, and replace by range.

Each operation rewrites only the affected partitions and commits them in one step, so a failure
never leaves rows deleted but not replaced. The batch is read more than once and should be
persisted or materialized if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from terrace.operators import keyed
from terrace.operators.joins import semi_join
from terrace.session import materialize
from terrace.sources.table import Table

Transform = Callable[[DataFrame], DataFrame]

# The bucket count grows once the partitions affected by a write average more keys than this.
KEYS_PER_PARTITION = 200_000
MAX_BUCKETS = 4096

_LAST_MERGE = "last_merge"


def delete_keys(
    table: Table, keys: Sequence[str], batch_df: DataFrame, batch_keys: Sequence[str]
) -> None:
    """Delete the rows whose ``keys`` equal the ``batch_keys`` of any batch row."""
    keys_to_delete = batch_df.select(*batch_keys).toDF(*keys)
    affected_partitions = _get_affected_partitions(
        table, keys_to_delete, keys, inserting=False
    )
    rewrite(
        table,
        affected_partitions,
        lambda df: keyed.delete_keys(df, keys_to_delete, keys),
    )


def replace_keys(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    inserted: DataFrame | None = None,
    **metadata: Any,
) -> None:
    """Delete the rows whose key is in ``batch_df``, then insert all of ``batch_df``.

    If given, ``inserted`` is inserted instead; its rows must fall within the batch's partitions.
    """
    affected_partitions = _get_affected_partitions(table, batch_df, keys)
    rewrite(
        table,
        affected_partitions,
        lambda df: keyed.replace_keys(df, batch_df, keys, inserted),
        **metadata,
    )


def replace_if_newer(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    *order_by: str,
    **metadata: Any,
) -> None:
    """For each key in ``batch_df``, keep the existing or incoming rows that rank highest by ``order_by``."""
    affected_partitions = _get_affected_partitions(table, batch_df, keys)
    rewrite(
        table,
        affected_partitions,
        lambda df: keyed.replace_if_newer(df, batch_df, keys, *order_by),
        **metadata,
    )


def merge(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    stamped: bool = False,
) -> None:
    """Upsert ``source_df``: update ``update_columns`` on matched rows and insert unmatched rows.

    A source with duplicate keys is rejected before anything is written. If ``stamped``, changed
    rows are tagged with the merge number and outcome for :func:`with_merge_outcome`.
    """
    source_df = materialize(source_df)
    keyed.require_unique(source_df, keys)
    merge_no = table.marks().get("merges", 0) + 1

    def apply_merge(target_df: DataFrame) -> DataFrame:
        merged_df = keyed.merge(target_df, source_df, keys, update_columns, "_outcome")
        merge_info = when(
            col("_outcome") != "kept", struct(lit(merge_no).alias("number"), "_outcome")
        )
        merge_info = merge_info.otherwise(
            col(_LAST_MERGE) if _LAST_MERGE in target_df.columns else None
        )
        return (
            merged_df.withColumn(_LAST_MERGE, merge_info) if stamped else merged_df
        ).drop("_outcome")

    rewrite(
        table,
        _get_affected_partitions(table, source_df, keys),
        apply_merge,
        merges=merge_no,
    )


def with_merge_outcome(table: Table) -> DataFrame:
    """Read the table with each row's ``outcome`` in the last merge: ``updated``, ``inserted`` or ``kept``.

    That merge must have been run with ``stamped=True``.
    """
    merge_info = col(_LAST_MERGE)
    outcome = when(
        merge_info["number"] == table.marks()["merges"], merge_info["_outcome"]
    ).otherwise("kept")
    return table.read().withColumn("outcome", outcome).drop(_LAST_MERGE)


def replace_range(
    table: Table, rows: DataFrame, column: str, start: date, end: date, **metadata: Any
) -> None:
    """Overwrite the range where ``column`` is between ``start`` and ``end`` with the ``rows`` in that range.

    The bounds are inclusive dates or timestamps. If the table is partitioned by ``column``,
    partitions outside the range are neither read nor written.
    """
    in_range = _between(rows, column, start, end)
    inserted = rows.filter(in_range)
    partitions = _get_overlapping_partitions(table, column, start, end)
    if partitions is not None:
        partitions |= table.stored_layout().partitions_of(inserted)
    retained_df = table.read(partitions).filter(isnull(column) | ~in_range)
    table.replace(
        retained_df.unionByName(inserted, allowMissingColumns=True),
        partitions,
        **table.marks() | metadata,
    )


def rewrite(
    table: Table,
    affected_partitions: set[str] | None,
    transform: Transform,
    **metadata: Any,
) -> None:
    """Apply ``transform``, which must only change rows in ``affected_partitions``.

    A partial rewrite writes its data twice: once for crash recovery and once in place. The whole
    table is therefore rewritten and swapped instead if most partitions are affected, if
    ``affected_partitions`` is None, or if it needs more buckets. The result is the same either way.
    """
    existing_partitions = set() if affected_partitions is None else table.partitions()
    bucket_update = _plan_bucket_growth(
        table, existing_partitions & (affected_partitions or set())
    )
    if (
        affected_partitions is None
        or bucket_update
        or _affects_most_partitions(affected_partitions, existing_partitions)
    ):
        table.replace(
            transform(table.read()), **table.marks() | bucket_update | metadata
        )
    else:
        table.replace(
            transform(table.read(affected_partitions)), affected_partitions, **metadata
        )


def read_keys(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the rows whose key is in ``batch_df``, pruning partitions that cannot contain them."""
    partitions = (
        table.stored_layout().possible(table.partitions(), batch_df, keys)
        if _is_partitioned(table)
        else None
    )
    return semi_join(table.read(partitions), batch_df, keys)


def read_range(table: Table, column: str, start: date, end: date) -> DataFrame:
    """Read the rows where ``column`` is between ``start`` and ``end``, inclusive."""
    rows = table.read(_get_overlapping_partitions(table, column, start, end))
    return rows.filter(_between(rows, column, start, end))


def _get_affected_partitions(
    table: Table, batch_df: DataFrame, keys: Sequence[str], inserting: bool = True
) -> set[str] | None:
    """Return the partitions that contain a key of ``batch_df`` or will receive its rows; None means all."""
    existing_partitions = table.partitions() if _is_partitioned(table) else set()
    if not existing_partitions:
        return None
    layout = table.stored_layout()
    missing_columns = {
        name: lit(None)
        for name in (*layout.columns, *layout.keys)
        if name not in batch_df.columns
    }
    keys_determine_partition = layout.is_decided_by(keys)
    affected_partitions = (
        layout.partitions_of(batch_df.withColumns(missing_columns))
        if inserting or keys_determine_partition
        else set()
    )
    if keys_determine_partition or _affects_most_partitions(
        affected_partitions, existing_partitions
    ):
        return affected_partitions
    candidates_df = table.read(
        layout.possible(existing_partitions - affected_partitions, batch_df, keys)
    )
    return affected_partitions | layout.partitions_of(
        semi_join(candidates_df, batch_df, keys)
    )


def _get_overlapping_partitions(
    table: Table, column: str, start: date, end: date
) -> set[str] | None:
    return (
        table.stored_layout().overlapping(table.partitions(), column, start, end)
        if _is_partitioned(table)
        else None
    )


def _affects_most_partitions(
    affected_partitions: set[str], existing_partitions: set[str]
) -> bool:
    return 2 * len(affected_partitions & existing_partitions) > len(existing_partitions)


def _is_partitioned(table: Table) -> bool:
    return bool(table.layout and (table.layout.columns or table.layout.keys))


def _plan_bucket_growth(table: Table, partitions: set[str]) -> dict[str, int]:
    """Return a metadata update that raises the bucket count if ``partitions`` hold too many keys.

    The count at least doubles, which amortizes the cost of the resulting full rewrites.
    """
    layout = table.stored_layout()
    if not (partitions and layout.keys and layout.buckets < MAX_BUCKETS):
        return {}
    n_keys = (
        table.read(partitions)
        .agg(approx_count_distinct(xxhash64(*layout.keys)))
        .first()[0]
    )
    fill_ratio = n_keys // (len(partitions) * KEYS_PER_PARTITION)
    return (
        {"buckets": min(layout.buckets << fill_ratio.bit_length() + 1, MAX_BUCKETS)}
        if fill_ratio
        else {}
    )


def _between(rows: DataFrame, column: str, start: date, end: date) -> Column:
    data_type = rows.schema[column].dataType
    return col(column).between(
        *(lit(str(bound)).cast(data_type) for bound in (start, end))
    )
