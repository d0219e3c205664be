"""Forecast daily orders from each store's history to suggest targets."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from terrace.session import materialize

_DAYS_PER_WEEK = 7

# Half-life of the exponential decay applied to orders when computing each store's share.
_HALF_LIFE_DAYS = 56

# Cap outliers at this multiple of the day's fitted value. Outliers also inflate the fit itself,
# so the model is refitted several times to let it converge.
_SPIKE_THRESHOLD = 1.5
_NUM_REFITS = 5


def count_daily_orders(items: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count distinct ``orders`` per store and order date within the inclusive date range."""
    items_in_range = items.filter(
        isnotnull("id") & col("order_date").between(start_date, end_date)
    )
    return items_in_range.groupBy("store_id", "order_date").agg(
        count_distinct("id").alias("orders")
    )


def forecast_orders(
    items: DataFrame, start_date: date, end_date: date, days_ahead: int
) -> DataFrame:
    """Train on the date range and forecast orders per store for ``days_ahead`` days after ``end_date``.

    Most stores have too few daily orders to model individually, so the trend and weekly
    seasonality are fitted to the daily total across all stores. That forecast is then allocated
    to stores by their recency-weighted share of orders.
    """
    history = materialize(count_daily_orders(items, start_date, end_date))
    totals = np.zeros((end_date - start_date).days + 1)
    for day, order_count in history.groupBy("order_date").sum("orders").collect():
        totals[(day - start_date).days] = order_count
    predicted_totals = lit(forecast_totals(totals, days_ahead).tolist())

    weight = col("orders") * F.pow(
        0.5, datediff(lit(end_date), "order_date") / _HALF_LIFE_DAYS
    )
    # Decimal sums don't depend on row order, which keeps the forecast deterministic.
    store_weights = history.groupBy("store_id").agg(
        F.sum(weight.cast("decimal(24,9)")).alias("weight")
    )
    share = try_divide(
        col("weight").cast("double"), store_weights.agg(F.sum("weight")).scalar()
    )
    return (
        store_weights.select("store_id", coalesce(share, lit(0)).alias("share"))
        .select("*", posexplode(predicted_totals).alias("ahead", "expected"))
        .select(
            "store_id",
            date_add(lit(end_date), col("ahead") + 1).alias("order_date"),
            (col("share") * col("expected")).alias("forecast_orders"),
        )
    )


def backtest(
    items: DataFrame, start_date: date, end_date: date, days_ahead: int
) -> DataFrame:
    """Join the forecast to ``actual_orders`` for the holdout period after ``end_date``."""
    actuals = count_daily_orders(
        items, end_date + timedelta(days=1), end_date + timedelta(days=days_ahead)
    )
    forecast = forecast_orders(items, start_date, end_date, days_ahead)
    return forecast.join(actuals, ["store_id", "order_date"], "left").select(
        "store_id",
        "order_date",
        coalesce("orders", lit(0)).alias("actual_orders"),
        "forecast_orders",
    )


def forecast_totals(totals: np.ndarray, days_ahead: int) -> np.ndarray:
    """Forecast a daily series using a linear trend with multiplicative weekly seasonality."""
    capped_totals = totals
    for _ in range(_NUM_REFITS):
        fitted = _fit(capped_totals, 0)
        # The square-root term allows for Poisson noise in small counts.
        capped_totals = np.minimum(
            totals, _SPIKE_THRESHOLD * fitted + 3 * np.sqrt(fitted) + 1
        )
    return _fit(capped_totals, days_ahead)[len(totals) :]


def _fit(totals: np.ndarray, days_ahead: int) -> np.ndarray:
    days = np.arange(len(totals) + days_ahead)
    train_days = days[: len(totals)]
    # Separating the trend from weekly seasonality requires at least two weeks of data.
    degree = 1 if len(totals) >= 2 * _DAYS_PER_WEEK else 0
    trend = np.maximum(np.polyval(np.polyfit(train_days, totals, degree), days), 0)
    actual = np.bincount(train_days % _DAYS_PER_WEEK, totals, _DAYS_PER_WEEK)
    expected = np.bincount(
        train_days % _DAYS_PER_WEEK, trend[train_days], _DAYS_PER_WEEK
    )
    weekday_factors = np.divide(
        actual, expected, out=np.ones(_DAYS_PER_WEEK), where=expected > 0
    )
    return trend * weekday_factors[days % _DAYS_PER_WEEK]
