"""Detect price outliers per SKU using the interquartile range (IQR)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from terrace.functions.amounts import is_finite, total
from terrace.operators.joins import lookup
from terrace.operators.ordered import with_running_sum


def compute_price_ranges(
    items: DataFrame, min_samples: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Compute exact price quartiles ``q1`` and ``q3`` and outlier bounds ``low`` and ``high``.

    Returns one row per SKU with at least ``min_samples`` prices, plus a null-SKU row computed from
    all prices as a fallback for other SKUs. The bounds extend ``iqr_multiplier`` times the IQR
    beyond each quartile. Quartiles are derived from cumulative counts over distinct prices, so no
    single task holds all prices for a SKU.
    """
    price_counts = items.filter(is_finite(col("price"))).groupBy("sku", "price").count()
    global_counts = price_counts.groupBy("price").agg(F.sum("count").alias("count"))
    combined_counts = price_counts.filter(isnotnull("sku")).unionByName(
        global_counts, allowMissingColumns=True
    )
    quartiles = (
        with_running_sum(combined_counts, ["sku"], ["price"], col("count"))
        .filter(isnull("sku") | (col("group_sum") >= min_samples))
        .groupBy("sku")
        .agg(_quartile(1).alias("q1"), _quartile(3).alias("q3"))
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"low": col("q1") - margin, "high": col("q3") + margin}
    )


def check_prices(
    items: DataFrame, ranges: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count the prices ``checked`` per SKU and how many are ``too_low`` or ``too_high``."""
    bounds = struct("q1", "q3", "low", "high")
    global_bounds = ranges.filter(isnull("sku")).select(bounds).scalar()
    sku_bounds = ranges.filter(isnotnull("sku")).select("sku", bounds.alias("own"))
    price_counts = items.filter(isnotnull("sku")).groupBy("sku", "price").count()
    counts_with_bounds = lookup(price_counts, sku_bounds, ["sku"]).withColumns(
        {"own_range": isnotnull("own"), "range": coalesce("own", global_bounds)}
    )
    price = col("price")
    finite_count = when(is_finite(price), col("count"))
    return counts_with_bounds.groupBy("sku", "own_range", "range.q1", "range.q3").agg(
        total(finite_count).alias("checked"),
        total(when(price < col("range.low") - tolerance, finite_count)).alias(
            "too_low"
        ),
        total(when(price > col("range.high") + tolerance, finite_count)).alias(
            "too_high"
        ),
    )


def _quartile(n: int) -> Column:
    return F.min(when(4 * col("running_sum") >= n * col("group_sum"), col("price")))
