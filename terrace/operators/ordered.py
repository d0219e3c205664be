"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task, which fails when a single order, job or store has
a large share of the rows. These functions first sort the rows into fixed-size *blocks*, so a large
group spans many blocks. A window within each block resolves all but its first and last rows. A
second window colocates only those boundary rows, at most two per block of a group.

``order_by`` must uniquely order the rows of a group. If ``keys`` is empty, all rows form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    when,
)

BLOCK_ROWS = 8192

_BLOCK_COLUMN = "_block"
_LANE_COLUMN = "_lane"


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add the one-row lag and lead of ``column`` as ``previous`` and ``next``."""
    block_window = _window(keys, _BLOCK_COLUMN, order_by)
    boundary_window = _window(keys, _LANE_COLUMN, order_by)
    per_block_df = _assign_blocks(df, keys, order_by).withColumns(
        {
            "previous": lag(column).over(block_window),
            "next": lead(column).over(block_window),
            "_opens": lag(_BLOCK_COLUMN).over(block_window).isNull(),
            "_closes": lead(_BLOCK_COLUMN).over(block_window).isNull(),
        }
    )
    is_block_start = col("_opens")
    is_block_end = col("_closes")
    result_df = _colocate_block_boundaries(
        per_block_df, is_block_start | is_block_end
    ).withColumns(
        {
            "previous": when(
                is_block_start, lag(column).over(boundary_window)
            ).otherwise(col("previous")),
            "next": when(is_block_end, lead(column).over(boundary_window)).otherwise(
                col("next")
            ),
        }
    )
    return result_df.drop(_BLOCK_COLUMN, _LANE_COLUMN, "_opens", "_closes")


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the cumulative sum of ``value`` as ``running_sum`` and the group total as ``group_sum``."""
    block_window = _window(keys, _BLOCK_COLUMN, order_by)
    boundary_window = _window(keys, _LANE_COLUMN, order_by)
    per_block_df = _assign_blocks(df, keys, order_by).withColumns(
        {
            "running_sum": F.sum(coalesce(value, lit(0))).over(
                _cumulative_window(block_window)
            ),
            "_closes": lead(_BLOCK_COLUMN).over(block_window).isNull(),
        }
    )
    # A block's last row has its subtotal. Compute the offset and group total there, then copy them to the block.
    is_block_end = col("_closes")
    partial_sum = col("running_sum")
    with_offsets_df = _colocate_block_boundaries(
        per_block_df, is_block_end
    ).withColumns(
        {
            "_earlier": when(
                is_block_end,
                F.sum(partial_sum).over(_cumulative_window(boundary_window))
                - partial_sum,
            ),
            "group_sum": when(
                is_block_end, F.sum(partial_sum).over(_whole(boundary_window))
            ),
        }
    )
    full_block_window = Window.partitionBy(*keys, _BLOCK_COLUMN)
    result_df = with_offsets_df.withColumns(
        {
            "running_sum": partial_sum + F.max("_earlier").over(full_block_window),
            "group_sum": F.max("group_sum").over(full_block_window),
        }
    )
    return result_df.drop(_BLOCK_COLUMN, _LANE_COLUMN, "_closes", "_earlier")


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same ``value_col``, ordered by ``time_col``, into one row per run.

    The output has ``keys``, ``value_col``, ``first_at``, ``last_at``, ``length`` and ``next_at``,
    which is the start of the next run, or null for the last run.
    """
    block_window = _window(keys, _BLOCK_COLUMN, [time_col])
    single_row_runs_df = _assign_blocks(df, keys, [time_col]).withColumns(
        {
            "first_at": col(time_col),
            "last_at": col(time_col),
            "length": lit(1),
            "next_at": lead(time_col).over(block_window),
        }
    )
    per_block_df = _merge_runs(
        single_row_runs_df,
        keys,
        _BLOCK_COLUMN,
        time_col,
        value_col,
        may_continue=lit(True),
    )

    is_block_start = col("_run") == 1
    colocated_df = _colocate_block_boundaries(
        per_block_df, is_block_start | col("next_at").isNull()
    )
    next_run_start = lead("first_at").over(_window(keys, _LANE_COLUMN, ["first_at"]))
    colocated_df = colocated_df.withColumn(
        "next_at", coalesce("next_at", next_run_start)
    )
    return _merge_runs(
        colocated_df, keys, _LANE_COLUMN, "first_at", value_col, is_block_start
    ).drop(_LANE_COLUMN, "_run")


def _merge_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    time_col: str,
    value_col: str,
    may_continue: Column,
) -> DataFrame:
    window = _window(keys, partition_col, [time_col])
    matches_previous = lag(partition_col).over(window).isNotNull() & lag(
        value_col
    ).over(window).eqNullSafe(col(value_col))
    numbered_df = runs_df.withColumn(
        "_starts", ~(may_continue & matches_previous)
    ).withColumn("_run", count_if("_starts").over(_cumulative_window(window)))
    return numbered_df.groupBy(*keys, partition_col, "_run", value_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("length").alias("length"),
        max_by("next_at", "first_at").alias("next_at"),
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a block number that is non-decreasing when sorted by ``keys`` and ``order_by``.

    Numbering is deterministic across task retries because the ranges are fixed and the order is total.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.withColumn(
        _BLOCK_COLUMN, expr(f"monotonically_increasing_id() DIV {BLOCK_ROWS}")
    )


def _colocate_block_boundaries(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Assign a group's boundary rows to one window partition; other rows stay partitioned by block."""
    return df.withColumn(
        _LANE_COLUMN, when(is_boundary, -1).otherwise(col(_BLOCK_COLUMN))
    )


def _window(
    keys: Sequence[str], partition_col: str, order_by: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*keys, partition_col).orderBy(*order_by)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
