"""Derive status history, line item changes and exchange chains from order versions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    sequence,
    trim,
    when,
)

from terrace.functions.amounts import total
from terrace.operators.chains import find_chain_roots
from terrace.operators.joins import all_not_null, lookup
from terrace.operators.keyed import LOAD_NO
from terrace.operators.ordered import collapse_runs, with_lag_and_lead

_VERSION_KEYS = ["id", "ts_received"]


def normalized_status() -> Column:
    """Return ``status`` trimmed and lowercased."""
    return lower(trim("status"))


def build_status_periods(items: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status history, with contiguous, non-overlapping validity periods."""
    periods = collapse_runs(
        _get_version_statuses(items, _VERSION_KEYS), ["id"], "ts_received", "status"
    )
    return periods.select(
        "id",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        "status",
        col("length").alias("versions"),
        isnull("next_at").alias("is_current"),
    )


def build_status_snapshots(
    items: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count orders per store and status at the end of each day in the date range.

    ``updated_orders`` counts orders whose end-of-day version arrived that day. To avoid exploding
    orders by day, each transition adds one to the new status and subtracts one from the old, and
    the snapshot is the running sum of those deltas. In both windows, each partition holds at most
    one row per day.
    """
    baseline_date = start_date - timedelta(days=1)
    day = greatest(col("ts_received").cast("date"), lit(baseline_date))
    end_of_day_statuses = (
        _get_version_statuses(
            items.filter(day <= end_date), ["store_id", *_VERSION_KEYS]
        )
        .groupBy("store_id", "id", day.alias("day"))
        .agg(max_by("status", "ts_received").alias("entered"))
        .withColumn(
            "left",
            lag("entered").over(Window.partitionBy("store_id", "id").orderBy("day")),
        )
    )
    transition_counts = (
        end_of_day_statuses.unpivot(
            ["store_id", "day"], ["entered", "left"], "move", "status"
        )
        .filter(isnotnull("status"))
        .groupBy("store_id", "status", "day")
        .agg(
            *(
                count_if(col("move") == direction).alias(direction)
                for direction in ("entered", "left")
            )
        )
    )
    status_window = Window.partitionBy("store_id", "status").orderBy("day")
    running_counts = transition_counts.withColumns(
        {
            "order_count": F.sum(col("entered") - col("left")).over(status_window),
            "until": coalesce(
                date_sub(lead("day").over(status_window), 1), lit(end_date)
            ),
        }
    )
    return (
        running_counts.filter(col("order_count") > 0)
        .withColumn("snapshot_date", explode(sequence("day", "until")))
        .filter(col("snapshot_date") >= start_date)
        .select(
            "snapshot_date",
            "store_id",
            "status",
            "order_count",
            expr("if(snapshot_date = day, entered, 0)").alias("updated_orders"),
        )
    )


def find_item_changes(items: DataFrame) -> DataFrame:
    """Return the SKUs ``added``, ``removed`` or ``changed`` between consecutive order versions.

    If a version appears in several loads, only the latest load is used. Exact duplicate rows are
    dropped. Each quantity is emitted for both its own version and the next, so a single
    aggregation compares them without joining one version to another.
    """
    valid_items = items.filter(all_not_null(_VERSION_KEYS))
    versions = valid_items.groupBy(*_VERSION_KEYS).agg(F.max(LOAD_NO).alias(LOAD_NO))
    quantities = (
        valid_items.filter(isnotnull("sku"))
        .distinct()
        .groupBy(*_VERSION_KEYS, LOAD_NO, "sku")
        .agg(total("quantity").alias("amount"))
    )
    adjacent_versions = with_lag_and_lead(
        versions, ["id"], ["ts_received"], "ts_received"
    )
    stacked_quantities = lookup(
        quantities, adjacent_versions, [*_VERSION_KEYS, LOAD_NO], "inner"
    ).selectExpr(
        "id",
        "sku",
        """stack(2, ts_received, previous, NULL, amount, next, ts_received, amount, NULL)
           AS (ts_received, previous_received, old_quantity, new_quantity)""",
    )
    old = F.max("old_quantity")
    new = F.max("new_quantity")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        stacked_quantities.filter(all_not_null(["ts_received", "previous_received"]))
        .groupBy(*_VERSION_KEYS, "sku", "previous_received")
        .agg(
            change_kind.alias("change_kind"),
            old.alias("old_quantity"),
            new.alias("new_quantity"),
        )
        .filter(isnotnull("change_kind"))
    )


def find_exchange_roots(items: DataFrame) -> DataFrame:
    """Resolve each order to the root of its exchange chain; see :func:`find_chain_roots`.

    If an order's rows reference several parents, the minimum ``parent_id`` is used.
    """
    orders = (
        items.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("parent_id").alias("parent"))
    )
    return find_chain_roots(orders)


def _get_version_statuses(items: DataFrame, version_keys: list[str]) -> DataFrame:
    status = coalesce(F.max(normalized_status()), lit("unknown"))
    return (
        items.filter(all_not_null(version_keys))
        .groupBy(*version_keys)
        .agg(status.alias("status"))
    )
