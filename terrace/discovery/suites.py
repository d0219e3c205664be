"""Suggest a data quality rule suite from a trusted baseline and evaluate it on new batches."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    sqrt,
    try_divide,
    when,
)

from terrace.discovery.columns import is_non_null_value, value_counts
from terrace.functions.amounts import is_finite, total
from terrace.operators.joins import lookup
from terrace.operators.ordered import with_running_sum
from terrace.operators.rules import Rule, Suite
from terrace.session import materialize

# Minimum fraction of a column's rows for a value or shape to count as frequent. Also bounds how many are collected.
_MIN_VALUE_RATIO = 0.001
_MIN_SHAPE_RATIO = 0.01
_MAX_ALLOWED_VALUES = 20
_MAX_SHAPES = 3

# A shape is a format mask: it preserves length and punctuation, with one symbol per character class.
_CHAR_CLASS_BY_SYMBOL = {"9": "[0-9]", "a": "[a-z]", "A": "[A-Z]"}


def suggest_suite(
    baseline_df: DataFrame,
    name: str,
    identifiers: Collection[str] = (),
    tolerance: float = 0.05,
) -> Suite:
    """Suggest rules whose failure rate on ``baseline_df`` is at most ``tolerance``.

    Even a trusted baseline has some dirty data, so rules fit the bulk of the values and ignore outliers.
    Columns in ``identifiers`` keep gaining new values, so they get no range or allowed-value rules.
    """
    counts = materialize(value_counts(baseline_df))
    column_stats = materialize(_compute_column_stats(counts, tolerance))
    text_counts = counts.filter(isnotnull("text"))
    values = _collect_frequent_values(
        text_counts, col("text"), column_stats, _MIN_VALUE_RATIO
    )
    shapes = _collect_frequent_values(
        text_counts, _text_shape(col("text")), column_stats, _MIN_SHAPE_RATIO
    )

    stats_by_column = {row.column_name: row for row in column_stats.collect()}
    rules = (
        rule
        for column in baseline_df.columns
        if column in stats_by_column
        for rule in _suggest_column_rules(
            stats_by_column[column], values[column], shapes[column], tolerance
        )
        if not (column in identifiers and rule.kind in ("between", "in_set"))
    )
    return Suite(name, tuple(rules))


def evaluate_suite(
    suite: Suite, baseline_df: DataFrame, batch_df: DataFrame, z_threshold: float = 4
) -> DataFrame:
    """Return each rule in rule table format, with checked and failed counts for the baseline and the batch.

    The ``verdict`` is ``holds`` if no batch row fails, ``drifted`` if the batch failure rate exceeds
    the baseline rate by more than ``z_threshold`` standard errors, and ``as_usual`` otherwise.
    """
    combined_df = baseline_df.withColumn("_trusted", lit(True)).unionByName(
        batch_df.select(*baseline_df.columns, lit(False).alias("_trusted"))
    )
    results = suite.evaluate(combined_df, ["_trusted"]).select(
        "_trusted", inline("results")
    )
    is_baseline = col("_trusted")
    counts = results.groupBy(col("name").alias("rule_name")).agg(
        *(
            total(when(is_baseline, col(c))).alias(f"trusted_{c}")
            for c in ("checked", "failed")
        ),
        *(total(when(~is_baseline, col(c))).alias(c) for c in ("checked", "failed")),
    )
    rate_increase = try_divide("failed", "checked") - try_divide(
        "trusted_failed", "trusted_checked"
    )
    pooled_rate = expr("try_divide(failed + trusted_failed, checked + trusted_checked)")
    sample_size_factor = try_divide(lit(1), "checked") + try_divide(
        lit(1), "trusted_checked"
    )
    verdict = (
        when(col("failed") == 0, "holds")
        .when(
            rate_increase
            > z_threshold * sqrt(pooled_rate * (1 - pooled_rate) * sample_size_factor),
            "drifted",
        )
        .otherwise("as_usual")
    )
    rules = suite.as_table(baseline_df.sparkSession)
    rules_with_counts = rules.join(counts, "rule_name")
    return rules_with_counts.select(
        *rules.columns, *counts.columns[1:], verdict.alias("verdict")
    )


def _compute_column_stats(counts: DataFrame, tolerance: float) -> DataFrame:
    row_count = col("count")
    column_stats = counts.groupBy("column_name").agg(
        F.sum(row_count).alias("rows"),
        total(when(is_non_null_value(), row_count)).alias("filled"),
        total(when(is_non_null_value() & (row_count > 1), row_count)).alias("repeated"),
    )
    return column_stats.join(
        _compute_numeric_ranges(counts, tolerance), "column_name", "left"
    )


def _compute_numeric_ranges(counts: DataFrame, tolerance: float) -> DataFrame:
    """Compute the ``low`` and ``high`` quantiles that exclude up to ``tolerance / 10`` of the rows in each tail."""
    numeric_counts = counts.filter(is_finite(col("number")))
    cumulative_counts = with_running_sum(
        numeric_counts, ["column_name"], ["number", "whole"], col("count")
    )
    cumulative_ratio = col("running_sum") / col("group_sum")
    tail_ratio = tolerance / 10
    return cumulative_counts.groupBy("column_name").agg(
        F.min(when(cumulative_ratio > tail_ratio, col("number"))).alias("low"),
        F.min(when(cumulative_ratio >= 1 - tail_ratio, col("number"))).alias("high"),
    )


def _text_shape(text: Column) -> Column:
    for symbol, char_class in _CHAR_CLASS_BY_SYMBOL.items():
        text = regexp_replace(text, char_class, symbol)
    return text


def _collect_frequent_values(
    text_counts: DataFrame, value: Column, column_stats: DataFrame, min_ratio: float
) -> dict[str, dict[str, int]]:
    """Collect each column's frequent values of the ``value`` expression, with their row counts."""
    counts = text_counts.groupBy("column_name", value.alias("value")).agg(
        F.sum("count").alias("count")
    )
    frequent_df = lookup(counts, column_stats, ["column_name"]).filter(
        col("count") >= min_ratio * col("filled")
    )
    counts_by_column = defaultdict(dict)
    for column, text, count in frequent_df.select(
        "column_name", "value", "count"
    ).collect():
        counts_by_column[column][text] = count
    return counts_by_column


def _suggest_column_rules(
    stats: Row,
    count_by_value: dict[str, int],
    count_by_shape: dict[str, int],
    tolerance: float,
) -> Iterator[Rule]:
    column = stats.column_name
    min_count = (1 - tolerance) * stats.filled
    if not stats.filled:
        return
    if stats.filled >= (1 - tolerance) * stats.rows:
        yield Rule(f"{column}_present", "not_null", column)
    if stats.filled - stats.repeated >= min_count:
        yield Rule(f"{column}_unique", "unique", column)
    if stats.low is not None:
        yield Rule(f"{column}_range", "between", column, stats.low, stats.high)
    allowed = _infer_allowed_values(count_by_value)
    if (
        len(allowed) <= _MAX_ALLOWED_VALUES
        and sum(count_by_value[value] for value in allowed) >= min_count
    ):
        yield Rule(f"{column}_known", "in_set", column, allowed=tuple(sorted(allowed)))
    elif (
        sum(count_by_shape.values()) >= min_count
        and len(patterns := _infer_patterns(count_by_shape)) <= _MAX_SHAPES
    ):
        yield Rule(f"{column}_form", "matches", column, pattern="|".join(patterns))


def _infer_allowed_values(count_by_value: dict[str, int]) -> list[str]:
    """Return values that occur more than once, keeping the most frequent case or padding variant of each."""
    recurring = sorted(
        (count, value) for value, count in count_by_value.items() if count > 1
    )
    return list({value.strip().lower(): value for _, value in recurring}.values())


def _infer_patterns(shapes: Collection[str]) -> list[str]:
    """Build one regex per sequence of character classes, using ``+`` where run lengths vary."""
    run_lengths = defaultdict(list)
    for shape in shapes:
        runs = [(symbol, len(list(run))) for symbol, run in groupby(shape)]
        run_lengths[tuple(symbol for symbol, _ in runs)].append(
            [length for _, length in runs]
        )
    return sorted(
        "".join(
            _quantify_char_class(symbol, set(lengths))
            for symbol, lengths in zip(symbols, zip(*variants))
        )
        for symbols, variants in run_lengths.items()
    )


def _quantify_char_class(symbol: str, lengths: set[int]) -> str:
    char_class = _CHAR_CLASS_BY_SYMBOL.get(symbol) or re.escape(symbol)
    if len(lengths) > 1:
        return f"{char_class}+"
    return char_class if lengths == {1} else f"{char_class}{{{min(lengths)}}}"
