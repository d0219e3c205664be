"""Jobs that reconcile backfilled and live order items, from approximate counts to exact diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from terrace.functions.amounts import to_decimal
from terrace.operators import reconcile
from terrace.retail.feeds import ORDERS
from terrace.retail.sales import revenue
from terrace.session import materialize
from terrace.sources.parquet import read_table


def settled_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global and per-store settled cutoffs of the staged items.

    A store with positive ``days_behind`` may still send orders for days already considered settled,
    which would make the next reconciliation fail.
    """
    items = read_table(spark, data_dir, "stg_order_items")
    store_cutoffs = reconcile.get_settled_cutoff(
        items, ORDERS.versions.time, ["store_id"]
    )
    return store_cutoffs.select(
        "store_id",
        col("cutoff").alias("store_cutoff"),
        store_cutoffs.agg(F.max("cutoff")).scalar().alias("cutoff"),
    ).withColumn("days_behind", datediff("cutoff", "store_cutoff"))


def distinct_key_count(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("id", "ts_received")
) -> DataFrame:
    """Count distinct ``keys`` in staging (order versions by default) as tuples and as concatenated strings."""
    return reconcile.count_distinct_keys(
        read_table(spark, data_dir, "stg_order_items"), keys
    )


def reconcile_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily settled order version counts in both tables, and flag days that need an exact check."""
    return (
        _build_comparison(spark, data_dir)
        .estimates_by_day()
        .withColumnRenamed("day", "received_date")
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, stop_on_mismatch: bool = False
) -> DataFrame:
    """Compare settled order version counts; optionally raise if they differ."""
    result = _build_comparison(spark, data_dir).counts()
    if stop_on_mismatch:
        result = materialize(result)
        reconcile.require_passed(result, "stg_order_items")
    return result


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's settled units and gross revenue (in whole cents)."""
    cents = (to_decimal(revenue()) * 100).cast("bigint")
    measures = {"units": col("quantity"), "cents": cents}
    return _build_comparison(spark, data_dir).totals(["store_id"], measures)


def reconcile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the backfill has missing or extra versions, even if the counts match."""
    return (
        _build_comparison(spark, data_dir)
        .versions_by_day()
        .withColumnRenamed("day", "received_date")
    )


def reconcile_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settled rows whose occurrence counts differ between the two tables."""
    return _build_comparison(spark, data_dir).differing_rows()


def reconcile_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each column, the items whose values the backfill changed or set to null."""
    return _build_comparison(spark, data_dir).changed_columns(
        ["id", "ts_received", "sku"]
    )


def _build_comparison(spark: SparkSession, data_dir: str) -> reconcile.TableComparison:
    return reconcile.TableComparison(
        read_table(spark, data_dir, "stg_order_items"),
        read_table(spark, data_dir, "stg_order_items_backfill"),
        ORDERS.versions.keys,
        ORDERS.versions.time,
    )
