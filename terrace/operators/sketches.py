"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count.

Each task builds its own sketch. With hundreds of thousands of tasks, those sketches would overload
the single task that merges them, so they are first pre-aggregated in merge groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

_TASKS_PER_MERGE_GROUP = 1000

# Keeping the 2^14 smallest hashes gives exact counts up to that cardinality and 0.8% error above it.
_LOG2_NOMINAL_ENTRIES = 14


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count``, theta ``sketch`` of ``value_cols`` and distinct count ``estimate``.

    The ``estimate`` depends only on the set of values, not on row order or duplicates, so equal
    sets give equal estimates.
    """
    partial_df = (
        _assign_merge_groups(df)
        .groupBy(*by, "_lane")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64(*value_cols), _LOG2_NOMINAL_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    merged_df = partial_df.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        _union_sketches(col("sketch")).alias("sketch"),
    )
    return merged_df.withColumn("estimate", theta_sketch_estimate("sketch"))


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: Sequence[int]
) -> DataFrame:
    """For each date with data, return ``row_count`` and ``distinct_<n>d`` for each ``n`` in ``window_days``.

    ``distinct_<n>d`` is the approximate distinct count over the ``n`` calendar days ending on that date.
    Rows are sketched once per day, and only the sketches are replicated to later dates.
    """
    day_offsets = explode(sequence(lit(0), lit(max(window_days) - 1)))
    exploded_df = build_distinct_sketches(df, [date_col], [value_col]).withColumn(
        "age", day_offsets
    )
    age = col("age")
    window_sketches = {
        days: _union_sketches(when(age < days, col("sketch"))) for days in window_days
    }
    daily_df = exploded_df.groupBy(date_add(date_col, age).alias(date_col)).agg(
        F.max(when(age == 0, col("row_count"))).alias("row_count"),
        *(
            theta_sketch_estimate(window_sketches[days]).alias(f"distinct_{days}d")
            for days in window_days
        ),
    )
    return daily_df.filter(isnotnull("row_count"))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the values of ``columns``, as strings, with a frequency of roughly ``share`` or more.

    A sketch that tracks n items has a frequency error of at most 3.5 / n. With n = 20 / ``share``,
    no value with a frequency of at least ``share`` is missed and none below half of it is reported.
    """
    max_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    strings_df = _assign_merge_groups(
        df.select(*(col(column).cast("string") for column in columns))
    )
    partial_df = (
        strings_df.unpivot("_lane", list(columns), "column_name", "text")
        .groupBy("column_name", "_lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(text, {max_tracked}) AS sketch"),
        )
    )
    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        partial_df.groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_values.alias("top"))
        .select(
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(isnotnull("key_value"))
        .filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )


def _assign_merge_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", floor(spark_partition_id() / _TASKS_PER_MERGE_GROUP))


def _union_sketches(sketch: Column) -> Column:
    return theta_union_agg(sketch, _LOG2_NOMINAL_ENTRIES)
