"""Analytics jobs over the staged orders and targets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.joins import all_not_null
from terrace.operators.sketches import estimate_rolling_distinct
from terrace.retail import forecast, orders, sales
from terrace.retail.feeds import TARGETS
from terrace.sources.parquet import read_table, get_source
from terrace.sources.warehouse import Warehouse


def daily_actuals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each store's daily revenue, orders and buyers to the analytics layer, and return them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    metrics_df = sales.daily_metrics(read_table(spark, data_dir, "stg_order_items"))
    return warehouse.analytics("daily_actuals").replace(metrics_df).read()


def targets_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily revenue with its latest target."""
    items_df = read_table(spark, data_dir, "stg_order_items")
    return sales.compare_to_targets(
        items_df, read_table(spark, data_dir, "stg_targets")
    )


def target_month_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's month-to-date revenue with its month-to-date and full-month targets."""
    items_df = read_table(spark, data_dir, "stg_order_items")
    return sales.month_pacing(items_df, read_table(spark, data_dir, "stg_targets"))


def target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions to each store's daily revenue target between uploads."""
    raw_df = get_source(spark, data_dir, "raw_targets").read()
    return sales.find_revenue_revisions(TARGETS.transform(TARGETS.normalize(raw_df)))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each order's status was unchanged."""
    return orders.build_status_periods(read_table(spark, data_dir, "order_batches"))


def order_status_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 6, 1),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Count orders by status at the end of each day in a date range."""
    return orders.build_status_snapshots(
        read_table(spark, data_dir, "order_batches"), first, last
    )


def order_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs added, removed or changed in quantity in each order version."""
    return orders.find_item_changes(read_table(spark, data_dir, "order_batches"))


def exchange_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to the root of its exchange chain, flagging broken or cyclic chains."""
    staged_df = read_table(spark, data_dir, "stg_order_items")
    pending_df = read_table(spark, data_dir, "order_batches").select(*staged_df.columns)
    return orders.find_exchange_roots(staged_df.union(pending_df))


def rolling_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 1-, 7- and 28-day windows ending on each day."""
    window_days = (1, 7, 28)
    items_df = read_table(spark, data_dir, "stg_order_items")
    valid_df = items_df.filter(all_not_null(["order_date", "customer_ref"]))
    buyers_df = estimate_rolling_distinct(
        valid_df, "order_date", "customer_ref", window_days
    )
    return buyers_df.toDF(
        "order_date", "item_rows", *(f"buyers_{days}d" for days in window_days)
    )


def order_target_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 5, 17),
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast each store's daily order targets from a training period and compare them with actuals."""
    return forecast.backtest(
        read_table(spark, data_dir, "stg_order_items"), first, last, days_ahead
    )
