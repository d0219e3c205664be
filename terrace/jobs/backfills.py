"""Backfill jobs that rebuild tables and promote the results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from terrace.errors import ReconciliationError
from terrace.functions.amounts import to_decimal, total
from terrace.functions.clock import time_literal, week_start
from terrace.operators.keyed import LOAD_NO
from terrace.operators.mapping import from_document
from terrace.plans import backfill
from terrace.plans.bootstrap import bootstrap
from terrace.plans.feed import Feed
from terrace.plans.incremental import Claim, run_load
from terrace.plans.keyed_writes import replace_range
from terrace.plans.spec import FeedSpec
from terrace.retail.feeds import (
    ITEM_COLUMNS,
    ORDERS,
    TARGET_COLUMNS,
    TARGETS,
    tidy_status,
    with_weekly_loads,
)
from terrace.retail.sales import revenue
from terrace.session import materialize
from terrace.sources.parquet import read_table, get_source
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.streaming.capture import capture
from terrace.streaming.gated_load import gated_load
from terrace.streaming.job import await_tick

log = logging.getLogger(__name__)


def orders_backfill(
    spark: SparkSession, data_dir: str, live_until: str = "2024-07-22"
) -> DataFrame:
    """Add ``coupon`` to the live order tables with a reconciled backfill, and return staging."""
    coupon_spec = ORDERS.with_fields(from_document("coupon"))
    staging_df = _run_live_backfill(spark, data_dir, ORDERS, coupon_spec, live_until)
    coupon = (
        col("coupon") if "coupon" in staging_df.columns else lit(None).cast("string")
    )
    return staging_df.select(*ITEM_COLUMNS, coupon.alias("coupon"), "promoted")


def targets_backfill(
    spark: SparkSession, data_dir: str, live_until: str = "2024-07-22"
) -> DataFrame:
    """Rebuild the live target tables with a reconciled backfill, and return staging."""
    staging_df = _run_live_backfill(spark, data_dir, TARGETS, TARGETS, live_until)
    return staging_df.select(*TARGET_COLUMNS, "promoted")


def orders_rebuild_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders in weekly batches, rebuild both layers with a reconciled backfill, and return staging.

    Each order is rebuilt from its latest load, so the result matches the incrementally loaded table.
    """
    feed = Feed(
        Warehouse.scratch(spark),
        with_weekly_loads(ORDERS),
        get_source(spark, data_dir, "raw_orders"),
    )
    gated_load(feed.adopt_staging()).catch_up()
    promoted = _try_promote(lambda: backfill.run_backfill(feed))
    return feed.staging.read().select(*ITEM_COLUMNS, promoted)


def orders_rule_rollout(
    spark: SparkSession, data_dir: str, rollout_at: str = "2024-07-22"
) -> DataFrame:
    """Enable a status normalization rule while the feed's weekly loads run, and return staging.

    The streaming query is started once. It waits for the backfill, during which more raw rows arrive,
    then loads those rows with the rule applied. ``origin`` marks items as backfill or incremental.
    """
    raw_df = get_source(spark, data_dir, "raw_orders").read()
    before_rollout = _arrived_before(rollout_at)
    feed = Feed(Warehouse.scratch(spark), with_weekly_loads(ORDERS))
    feed_with_rule = Feed(
        feed.warehouse, replace(feed.spec, enabled_rules=(tidy_status.__name__,))
    )

    feed.raw.append(raw_df.filter(before_rollout))
    query = gated_load(feed.adopt_staging()).start(every=timedelta(milliseconds=500))
    try:
        await_tick(query)
        last_rebuilt_load = Claim.of(feed.staging).last_load
        backfill.rebuild_history(feed_with_rule)
        feed.raw.append(raw_df.filter(~before_rollout))
        promoted = _try_promote(lambda: backfill.complete_backfill(feed_with_rule))
        await_tick(query)
    finally:
        query.stop()

    return feed.staging.read().select(
        "raw_id",
        col("element_index").alias("item_index"),
        "id",
        "status",
        week_start(col("loaded_at")).alias("load_week"),
        when(promoted & (col(LOAD_NO) <= last_rebuilt_load), "backfill")
        .otherwise("incremental")
        .alias("origin"),
    )


def orders_backfill_then_resume(
    spark: SparkSession,
    data_dir: str,
    loaded_until: str = "2024-07-08",
    captured_until: str = "2024-07-14",
    backfill_at: str = "2024-07-15",
) -> DataFrame:
    """Backfill a running feed and return history, with the run that wrote each item as ``origin``.

    When the backfill starts, some rows are loaded, some buffered and some not yet captured; the
    rest arrive in the raw table while it runs. Every item must be written to history exactly once.
    """
    raw_df = get_source(spark, data_dir, "raw_orders").read()
    is_loaded, is_captured, is_backfilled = map(
        _arrived_before, (loaded_until, captured_until, backfill_at)
    )
    feed = Feed(Warehouse.scratch(spark), replace(ORDERS, rebuild_every_version=True))

    feed.raw.append(raw_df.filter(is_loaded))
    capture(feed).catch_up()
    run_load(feed)
    feed.raw.append(raw_df.filter(is_captured & ~is_loaded))
    capture(feed).catch_up()
    feed.raw.append(raw_df.filter(is_backfilled & ~is_captured))

    backfill.rebuild_history(feed)
    feed.raw.append(raw_df.filter(~is_backfilled))
    backfill.rebuild_staging(feed)
    backfill.promote(feed, checked=False)

    capture(feed).catch_up()
    run_load(feed)
    origin = when(isnull(LOAD_NO), "backfill").otherwise("incremental")
    return feed.history.read().select(
        "raw_id",
        col("element_index").alias("item_index"),
        "id",
        "sku",
        origin.alias("origin"),
    )


def staging_promote_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the rebuilt order items if they reconcile, then summarize the live table by store."""
    staging = _staging_with_shadow(spark, data_dir)
    promoted = _try_promote(
        lambda: backfill.promote_if_equal(
            staging, ORDERS.versions, to_decimal(revenue())
        )
    )
    return (
        staging.read()
        .groupBy("store_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("order_count"),
            F.max("ts_received").alias("newest_received"),
            promoted,
        )
    )


def table_swap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a promotion, then resume it and run it again, summarizing the table after each retry."""
    interrupted_table = _staging_with_shadow(spark, data_dir)
    interrupted_table.begin_promotion(interrupted_table.shadow)

    def retry_promotion(phase: str) -> DataFrame:
        staging = Table(spark, interrupted_table.name)
        staging.promote(staging.shadow)
        summary_df = (
            staging.read()
            .groupBy(lit(phase).alias("phase"), "store_id")
            .agg(
                count("*").alias("row_count"),
                total("quantity").alias("units"),
                F.max("ts_received").alias("newest_received"),
                lit(len(staging.leftovers())).alias("leftover_tables"),
            )
        )
        return materialize(summary_df)

    return retry_promotion("recovered").union(retry_promotion("repeated"))


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Overwrite the staged items in an order date range with rebuilt ones, and return the full table."""
    staging = Warehouse.scratch(spark).analytics("stg_orders", ORDERS.staging_layout)
    staging.replace(
        read_table(spark, data_dir, "stg_order_items").withColumn("rebuilt", lit(False))
    )
    rebuilt_df = read_table(spark, data_dir, "stg_order_items_backfill")
    replace_range(
        staging, rebuilt_df.withColumn("rebuilt", lit(True)), "order_date", first, last
    )
    return staging.read()


def _run_live_backfill(
    spark: SparkSession,
    data_dir: str,
    live: FeedSpec,
    changed: FeedSpec,
    live_until: str,
) -> DataFrame:
    raw_df = get_source(spark, data_dir, f"raw_{live.name}").read()
    feed = Feed(Warehouse.scratch(spark), live)
    feed.raw.append(raw_df.filter(_arrived_before(live_until)))
    bootstrap(feed)
    feed.raw.append(raw_df.filter(~_arrived_before(live_until)))
    backfill_feed = Feed(feed.warehouse, replace(changed, rebuild_every_version=True))
    promoted = _try_promote(lambda: backfill.run_backfill(backfill_feed))
    return feed.staging.read().select("*", promoted)


def _staging_with_shadow(spark: SparkSession, data_dir: str) -> Table:
    staging = Warehouse.scratch(spark).analytics("stg_orders")
    staging.shadow.replace(read_table(spark, data_dir, "stg_order_items_backfill"))
    return staging.replace(read_table(spark, data_dir, "stg_order_items"))


def _try_promote(promote_fn: Callable[[], None]) -> Column:
    """Run a promotion and return a ``promoted`` column that is false if reconciliation failed."""
    try:
        promote_fn()
    except ReconciliationError as exc:
        log.warning("%s", exc)
        return lit(False).alias("promoted")
    return lit(True).alias("promoted")


def _arrived_before(time: str) -> Column:
    return col("loaded_at") < time_literal(time)
