"""Incremental loads from buffered documents."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from terrace.functions.amounts import total
from terrace.functions.clock import time_literal, week_start
from terrace.operators.joins import lookup
from terrace.operators.keyed import LOAD_NO
from terrace.plans.events import END, handle_event
from terrace.plans.feed import Feed
from terrace.plans.incremental import run_load
from terrace.plans.registry import build_initial_event
from terrace.plans.repairs import replay_unreadable
from terrace.plans.shared_buffer import SharedBuffer
from terrace.plans.spec import FeedSpec
from terrace.retail.feeds import (
    ITEM_COLUMNS,
    ORDERS,
    TARGET_COLUMNS,
    TARGETS,
    with_weekly_loads,
)
from terrace.sources.parquet import read_table, get_source
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse
from terrace.streaming.gated_load import gated_load


def targets_incremental_load(
    spark: SparkSession, data_dir: str, load_key: tuple[str, ...] = ("aov",)
) -> DataFrame:
    """Load all raw target sheets in one run, replacing staging rows by ``load_key``.

    The default is the key configured in legacy installations. It is a measure, so unrelated days can
    overwrite each other; ``load_key_collisions`` lists them and ``targets_load_by_day`` avoids this.
    """
    feed = _create_live_feed(
        spark, data_dir, replace(TARGETS, load_key=load_key), "stg_targets"
    )
    feed.buffer.append_once(feed.raw.read(), 0)
    run_load(feed)
    return feed.staging.read().select(
        *TARGET_COLUMNS, isnotnull(LOAD_NO).alias("from_batch")
    )


def targets_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the target sheets in weekly batches; an upload replaces only the days that it covers."""
    feed = _create_live_feed(spark, data_dir, TARGETS, "stg_targets")
    return _load_weekly(feed).select(*TARGET_COLUMNS, "load_week")


def orders_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order documents in weekly batches; a load replaces entire orders in staging."""
    feed = _create_live_feed(spark, data_dir, ORDERS, "stg_order_items")
    return _load_weekly(feed).select(*ITEM_COLUMNS, "load_week")


def orders_stepwise_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event-driven load one task at a time, recording table row counts after each task."""
    feed = _create_live_feed(spark, data_dir, ORDERS, "stg_order_items")
    feed.buffer.append_once(feed.raw.read(), 0)
    step_log = feed.warehouse.processed("orders_steps")

    event = build_initial_event(ORDERS.name, feed.warehouse.stage)
    step_no = 0
    while (task := event["task"]) != END:
        event = handle_event(event, feed.warehouse, ORDERS)
        step_no = step_no + 1
        row_counts_df = (
            feed.buffer.read()
            .agg(count("*").alias("buffer_rows"))
            .select(
                lit(step_no).alias("step_no"),
                lit(task).alias("task"),
                lit(event["task"]).alias("next_task"),
                "buffer_rows",
                _row_count(feed.normalized, None).alias("normalized_rows"),
                _row_count(feed.transformed, None).alias("transformed_rows"),
                _row_count(feed.history, 0).alias("history_rows"),
                _row_count(feed.staging, 0).alias("staging_rows"),
                _row_count(feed.audit_log, 0).alias("log_rows"),
            )
        )
        step_log.append(row_counts_df)
    return step_log.read()


def due_buffers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clear every buffer that is due, and return a summary for each job with a buffer."""
    shared_buffer = SharedBuffer(Warehouse.scratch(spark))
    shared_buffer.capture(read_table(spark, data_dir, "etl_buffer"), 0)
    shared_buffer.load_due(read_table(spark, data_dir, "etl_registry"))
    return (
        shared_buffer.report()
        .groupBy("etl_name")
        .agg(
            bool_or("loaded").alias("loaded"),
            total("buffer_rows").alias("rows_before"),
            total(when(~col("loaded"), col("buffer_rows"))).alias("rows_after"),
            total("history_rows").alias("history_rows"),
        )
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders in weekly batches, replay repairable quarantined documents, and return staging.

    Recovered items are marked ``replayed`` and keep their original load week, so later weeks still
    take precedence.
    """
    spec = replace(with_weekly_loads(ORDERS), set_aside_unreadable=True)
    feed = Feed(
        Warehouse.scratch(spark), spec, get_source(spark, data_dir, "raw_orders")
    )
    gated_load(feed.adopt_staging()).catch_up()
    replay_unreadable(feed)

    recovered_df = (
        feed.recovered.ensure_like(feed.buffer.read())
        .read()
        .select("raw_id", lit(True).alias("replayed"))
    )
    return lookup(feed.staging.read(), recovered_df, ["raw_id"]).select(
        "raw_id",
        col("element_index").alias("item_index"),
        "id",
        "sku",
        week_start(col("loaded_at")).alias("load_week"),
        isnotnull("replayed").alias("replayed"),
    )


def _create_live_feed(
    spark: SparkSession, data_dir: str, spec: FeedSpec, staged: str
) -> Feed:
    feed = Feed(
        Warehouse.scratch(spark), spec, get_source(spark, data_dir, f"raw_{spec.name}")
    )
    return feed.adopt_staging(read_table(spark, data_dir, staged))


def _load_weekly(feed: Feed) -> DataFrame:
    """Buffer and load raw rows in Monday-to-Sunday batches; return staging with a ``load_week`` column."""
    raw_df = feed.raw.read()
    loaded_at = col("loaded_at")
    load_weeks = sorted(
        load_week
        for (load_week,) in raw_df.select(week_start(loaded_at)).distinct().collect()
    )
    for batch_id, load_week in enumerate(load_weeks):
        start = time_literal(load_week)
        end = time_literal(load_week + timedelta(weeks=1))
        feed.buffer.append_once(
            raw_df.filter((loaded_at >= start) & (loaded_at < end)), batch_id
        )
        run_load(feed)
    return feed.staging.read().withColumn("load_week", week_start(loaded_at))


def _row_count(table: Table, default: int | None) -> Column:
    if not table.exists():
        return lit(default).cast("bigint")
    return table.read().agg(count("*")).scalar()
