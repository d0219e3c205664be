"""Daily sales metrics and target attainment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    last_day,
    lit,
    sequence,
    trunc,
    try_divide,
)

from terrace.functions.amounts import total
from terrace.operators.joins import all_not_null, lookup
from terrace.operators.keyed import keep_greatest, deduplicate_by_key
from terrace.operators.ordered import with_lag_and_lead, with_running_sum
from terrace.retail.feeds import ITEM_COLUMNS, STORE_DAY_KEYS
from terrace.retail.orders import normalized_status
from terrace.session import materialize

SALES_DAY_KEYS = ["store_id", "order_date"]

# Sort columns that determine the latest row for a given store and day.
UPLOAD_ORDER = ("uploaded_at", "raw_id", "element_index")

_SHIPPED_STATUSES = ["shipped", "delivered", "returned"]


def revenue() -> Column:
    """Return line item revenue: quantity times unit price."""
    return col("quantity") * col("price")


def is_sale() -> Column:
    """Return whether an item in an order's latest version is a sale: it has a date and isn't cancelled."""
    return isnotnull("order_date") & ~normalized_status().eqNullSafe("cancelled")


def get_sold_items(items: DataFrame) -> DataFrame:
    """Return the deduplicated items from each order's latest version that count as sales."""
    valid_items = items.select(*ITEM_COLUMNS).filter(isnotnull("id"))
    return (
        keep_greatest(valid_items, ["id"], "ts_received").filter(is_sale()).distinct()
    )


def daily_revenue(sold_items: DataFrame) -> DataFrame:
    """Aggregate ``actual_revenue`` by store and order date."""
    return sold_items.groupBy(*SALES_DAY_KEYS).agg(
        total(revenue()).alias("actual_revenue")
    )


def get_latest_targets(targets: DataFrame) -> DataFrame:
    """Return the latest ``target_revenue`` per store and day, with the date renamed to ``order_date``."""
    order_by = ("uploaded_at", "gross_revenue")
    latest = deduplicate_by_key(
        targets.select(*STORE_DAY_KEYS, *order_by), STORE_DAY_KEYS, *order_by
    )
    return latest.select(*STORE_DAY_KEYS, "gross_revenue").toDF(
        *SALES_DAY_KEYS, "target_revenue"
    )


def attainment() -> Column:
    """Return the ratio of actual to target revenue, or null if the target is missing or zero."""
    return try_divide("actual_revenue", "target_revenue").alias("attainment")


def daily_metrics(items: DataFrame) -> DataFrame:
    """Compute actuals for the target spreadsheet metrics per store and order date.

    A customer counts as a first-time buyer on their earliest purchase date across all stores.
    """
    orders = materialize(
        get_sold_items(items)
        .groupBy(*SALES_DAY_KEYS, "id", "customer_ref")
        .agg(
            F.sum(revenue()).alias("revenue"),
            bool_or(normalized_status().isin(_SHIPPED_STATUSES)).alias("shipped"),
        )
    )
    sales = (
        orders.groupBy(*SALES_DAY_KEYS, "id")
        .agg(F.sum("revenue").alias("revenue"), bool_or("shipped").alias("shipped"))
        .groupBy(*SALES_DAY_KEYS)
        .agg(
            total("revenue").alias("gross_revenue"),
            count("*").alias("order_count"),
            count_if("shipped").alias("shipped_orders"),
            (total("revenue") / count("*")).alias("aov"),
        )
    )
    buyer_counts = _count_daily_buyers(orders.filter(isnotnull("customer_ref")))
    return sales.join(buyer_counts, SALES_DAY_KEYS, "left").fillna(
        0, ["first_time_buyers", "returning_buyers"]
    )


def compare_to_targets(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each store's daily revenue to its latest target, keeping days that have either."""
    comparison = get_latest_targets(targets).join(
        daily_revenue(get_sold_items(items)), SALES_DAY_KEYS, "full"
    )
    return (
        comparison.withColumn("actual_revenue", coalesce("actual_revenue", lit(0.0)))
        .withColumnRenamed("order_date", "report_date")
        .select("*", attainment())
    )


def month_pacing(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute month-to-date revenue against target for every day of each month in which a store has targets."""
    month = trunc("report_date", "month")
    date_spine = (
        targets.select("store_id", trunc("target_date", "month").alias("month"))
        .distinct()
        .select(
            "store_id",
            explode(sequence("month", last_day("month"))).alias("report_date"),
        )
    )
    comparison = date_spine.join(
        compare_to_targets(items, targets), ["store_id", "report_date"], "left"
    )
    month_window = Window.partitionBy("store_id", month)
    mtd_window = month_window.orderBy("report_date")
    return comparison.select(
        "store_id",
        "report_date",
        F.sum(coalesce("actual_revenue", lit(0)))
        .over(mtd_window)
        .alias("actual_to_date"),
        F.sum(coalesce("target_revenue", lit(0)))
        .over(mtd_window)
        .alias("target_to_date"),
        F.sum(coalesce("target_revenue", lit(0)))
        .over(month_window)
        .alias("month_target"),
    ).withColumn("pace", try_divide("actual_to_date", "target_to_date"))


def find_revenue_revisions(uploads: DataFrame) -> DataFrame:
    """Return the changes to each store's daily revenue targets between consecutive typed uploads."""
    required_columns = [*STORE_DAY_KEYS, *UPLOAD_ORDER, "gross_revenue"]
    # Splitting rows into blocks scans them twice, so materialize to avoid parsing the documents again.
    valid_uploads = materialize(uploads.select(*required_columns)).filter(
        all_not_null(required_columns)
    )
    changes = with_lag_and_lead(
        valid_uploads, STORE_DAY_KEYS, UPLOAD_ORDER, "gross_revenue"
    ).filter(col("previous") != col("gross_revenue"))
    return with_running_sum(changes, STORE_DAY_KEYS, UPLOAD_ORDER, lit(1)).select(
        *STORE_DAY_KEYS,
        col("running_sum").cast("int").alias("revision_no"),
        "uploaded_at",
        "raw_id",
        col("previous").alias("old_revenue"),
        col("gross_revenue").alias("new_revenue"),
        (col("uploaded_at").cast("date") > col("target_date")).alias("after_the_day"),
    )


def _count_daily_buyers(orders: DataFrame) -> DataFrame:
    first_purchases = orders.groupBy("customer_ref").agg(
        F.min("order_date").alias("first_date")
    )
    daily_buyers = lookup(
        orders.select(*SALES_DAY_KEYS, "customer_ref").distinct(),
        first_purchases,
        ["customer_ref"],
    )
    is_first_time_buyer = col("order_date") == col("first_date")
    return daily_buyers.groupBy(*SALES_DAY_KEYS).agg(
        count_if(is_first_time_buyer).alias("first_time_buyers"),
        count_if(~is_first_time_buyer).alias("returning_buyers"),
    )
