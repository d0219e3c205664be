"""Streaming jobs that track each order's latest version from line items that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from terrace.functions.amounts import total
from terrace.operators.joins import all_not_null, lookup
from terrace.operators.keyed import flag_max_by_key
from terrace.plans import keyed_writes
from terrace.retail import sales
from terrace.retail.feeds import ITEM_COLUMNS
from terrace.sources.layout import Layout
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob
from terrace.streaming.state import update_state

_ORDER_KEYS = ["id"]

ORDER_LAYOUT = Layout.by_hash(*_ORDER_KEYS, buckets=16)
SALES_DAY_LAYOUT = Layout.by_hash(*sales.SALES_DAY_KEYS, buckets=16)
# Layout for state that is updated by order ID and aggregated by date.
_MONTH_ORDER_LAYOUT = Layout.by_month("order_date").bucketed(*_ORDER_KEYS, buckets=8)


def build_latest_orders_job(
    items: DataFrame, orders_table: Table, checkpoint: str
) -> StreamJob:
    """Build a job that upserts one row per order with its latest metrics and ``versions`` count."""
    items = items.select(*ITEM_COLUMNS).filter(all_not_null(["id", "ts_received"]))
    merge_fn = partial(_keep_latest_version, ["ts_received"])
    state = orders_table.sibling("_items", ORDER_LAYOUT).ensure_like(
        items.withColumn("is_greatest", lit(True))
    )
    orders_table.ensure_like(_summarize_orders(state.read()))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed = update_state(state, batch, _ORDER_KEYS, merge_fn, batch_id)
        keyed_writes.replace_keys(
            orders_table,
            changed.filter("is_greatest"),
            _ORDER_KEYS,
            _summarize_orders(changed),
        )

    return StreamJob(items, checkpoint, process_batch)


def build_target_attainment_job(
    items: DataFrame, targets: DataFrame, daily_table: Table, checkpoint: str
) -> StreamJob:
    """Build a job that maintains revenue and target attainment per store and order date with sales.

    A newer version may cancel an order or change its date, so every date that appears in any
    version of a changed order is recomputed. Dates with no remaining sales are deleted.
    """
    items = items.select(*ITEM_COLUMNS).filter(isnotnull("id"))
    merge_fn = partial(_keep_latest_version, sales.SALES_DAY_KEYS)
    state = daily_table.sibling("_items", _MONTH_ORDER_LAYOUT).ensure_like(
        items.withColumn("is_greatest", lit(True))
    )

    def compute_daily_attainment(df: DataFrame) -> DataFrame:
        actuals = sales.daily_revenue(df.filter(col("is_greatest") & sales.is_sale()))
        actuals_with_targets = lookup(
            actuals, sales.get_latest_targets(targets), sales.SALES_DAY_KEYS
        )
        return actuals_with_targets.select("*", sales.attainment())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed = update_state(state, batch, _ORDER_KEYS, merge_fn, batch_id)
        daily_attainment = compute_daily_attainment(
            keyed_writes.read_keys(state, changed, sales.SALES_DAY_KEYS)
        )
        keyed_writes.replace_keys(
            daily_table, changed, sales.SALES_DAY_KEYS, inserted=daily_attainment
        )

    daily_table.ensure_like(compute_daily_attainment(state.read()))
    return StreamJob(items, checkpoint, process_batch)


def _keep_latest_version(remembered: Sequence[str], items: DataFrame) -> DataFrame:
    """Keep each order's latest version in full, compact older versions, and deduplicate.

    Older versions retain only the order key and the ``remembered`` columns; other item columns are nulled.
    """
    flagged = flag_max_by_key(items.select(*ITEM_COLUMNS), _ORDER_KEYS, "ts_received")
    columns_to_null = (
        name for name in ITEM_COLUMNS if name not in (*_ORDER_KEYS, *remembered)
    )
    is_latest = col("is_greatest")
    return flagged.withColumns(
        {name: when(is_latest, col(name)) for name in columns_to_null}
    ).distinct()


def _summarize_orders(state: DataFrame) -> DataFrame:
    return state.groupBy(*_ORDER_KEYS).agg(
        F.max("ts_received").alias("ts_received"),
        (count_if(~col("is_greatest")) + 1).alias("versions"),
        F.max("status").alias("status"),
        count_if("is_greatest").alias("item_count"),
        total("quantity").alias("units"),
        total(sales.revenue()).alias("revenue"),
    )
