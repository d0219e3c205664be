"""Dry-run audits of how delete-and-insert loads affect staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    struct,
    when,
)

from terrace.functions.amounts import total
from terrace.operators.joins import all_not_null
from terrace.operators.keyed import LOAD_NO, flag_max_by_key
from terrace.operators.ordered import with_running_sum


def count_load_changes(
    staging: DataFrame, loads: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return deleted and inserted row counts and the resulting table size for each load, applied in order.

    Keys are counted as ``new_keys`` or ``replaced_keys``; ``stale_keys`` are those replaced by rows with
    an older ``time_col``. For each key, a load deletes the rows that the key's previous load inserted,
    so a single window over at most one row per key and load covers all loads.
    """
    key_load_stats = (
        staging.select(*keys, time_col)
        .unionByName(loads.select(*keys, time_col, LOAD_NO), allowMissingColumns=True)
        .groupBy(*keys, LOAD_NO)
        .agg(count("*").alias("rows"), F.max(time_col).alias("newest"))
    )
    previous_load = lag(struct("rows", "newest")).over(
        Window.partitionBy(*keys).orderBy(LOAD_NO)
    )
    changes = (
        key_load_stats.withColumn("before", when(all_not_null(keys), previous_load))
        .groupBy(LOAD_NO)
        .agg(
            total("before.rows").alias("rows_deleted"),
            F.sum("rows").alias("rows_inserted"),
            count_if(all_not_null(keys) & isnull("before")).alias("new_keys"),
            count("before").alias("replaced_keys"),
            count_if(col("newest") < col("before.newest")).alias("stale_keys"),
        )
    )
    row_delta = col("rows_inserted") - col("rows_deleted")
    return (
        with_running_sum(changes, [], [LOAD_NO], row_delta)
        .filter(isnotnull(LOAD_NO))
        .select(
            LOAD_NO,
            "rows_deleted",
            "rows_inserted",
            col("running_sum").alias("staging_rows"),
            "new_keys",
            "replaced_keys",
            "stale_keys",
        )
    )


def summarize_superseded_rows(
    loads: DataFrame, keys: Sequence[str], group_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Compare row counts and ``amount`` totals per group between a backfill and incremental loads.

    A backfill keeps every row, whereas an incremental load replaces earlier loads' rows with the same keys.
    """
    is_latest = col("is_greatest")
    return (
        flag_max_by_key(loads, keys, LOAD_NO)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("backfill_rows"),
            count_if(is_latest).alias("incremental_rows"),
            count_distinct(*(when(~is_latest, col(key)) for key in keys)).alias(
                "superseded_keys"
            ),
            total(amount).alias("backfill_amount"),
            total(when(is_latest, amount)).alias("incremental_amount"),
        )
    )


def find_key_collisions(df: DataFrame, load_key: str, date_col: str) -> DataFrame:
    """Find ``load_key`` values shared across stores or days, whose loads would delete each other's rows."""
    return (
        df.filter(all_not_null([load_key, date_col]))
        .groupBy(load_key, "store_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(date_col).alias("days"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        .groupBy(load_key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("days").alias("store_days"),
            count("*").alias("stores"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(col("store_days") > 1)
    )
