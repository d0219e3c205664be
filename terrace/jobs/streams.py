"""Streaming jobs, each run until all available input is processed.

Given the ``warehouse`` of an earlier run, a job resumes from that run's checkpoint and reads only
the input files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from terrace.functions.clock import slot_start, time_literal
from terrace.operators.documents import SOURCE_COLUMN
from terrace.operators.gate import CAPTURE_INTERVAL
from terrace.operators.keyed import LOAD_NO
from terrace.operators.mapping import cast_fields, from_document, from_element, project
from terrace.plans.bootstrap import bootstrap
from terrace.plans.feed import Feed
from terrace.plans.shared_buffer import SharedBuffer
from terrace.retail import live_orders
from terrace.retail.feeds import ORDERS, STORE_DAY_KEYS, TARGETS, screen_orders
from terrace.retail.sales import UPLOAD_ORDER
from terrace.sources.layout import BATCH_LAYOUT, Layout
from terrace.sources.parquet import read_table, get_source
from terrace.sources.warehouse import Warehouse
from terrace.streaming.alerts import build_missed_triggers_job
from terrace.streaming.capture import capture
from terrace.streaming.dedup import build_dedup_job
from terrace.streaming.gated_load import gated_load, build_shared_gate_job
from terrace.streaming.metrics import build_capture_metrics_job
from terrace.streaming.state import build_latest_records_job


def orders_stream_capture(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy each raw order row into the buffer exactly once, and return it with its scheduled capture time."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = Feed(warehouse, ORDERS, get_source(spark, data_dir, "raw_orders"))
    capture(feed).catch_up()
    capture_due = slot_start(col("loaded_at"), CAPTURE_INTERVAL) + lit(CAPTURE_INTERVAL)
    return feed.buffer.read().select(
        "raw_id", "store_id", SOURCE_COLUMN, capture_due.alias("capture_due")
    )


def stream_new_rows(
    spark: SparkSession, data_dir: str, set_up_at: str = "2024-07-22"
) -> DataFrame:
    """Bootstrap the targets feed, then capture and return only the sheets that arrived afterwards."""
    sheets = get_source(spark, data_dir, "raw_targets").read()
    is_before_bootstrap = col("loaded_at") < time_literal(set_up_at)
    feed = Feed(Warehouse.scratch(spark), TARGETS)
    feed.raw.append(sheets.filter(is_before_bootstrap))
    bootstrap(feed)
    feed.raw.append(sheets.filter(~is_before_bootstrap))
    capture(feed).catch_up()
    return feed.buffer.read()


def orders_stream_gated_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Capture raw orders and load them whenever the backlog crosses the threshold; return the staged items.

    The timestamp and quantity are returned as raw source values, which staging stores alongside the cast ones.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    spec = ORDERS.with_fields(
        from_document("sent_time", "ts_received"),
        from_element("sent_quantity", "quantity"),
    )
    feed = Feed(
        warehouse, spec, get_source(spark, data_dir, "raw_orders")
    ).adopt_staging()
    gated_load(feed).catch_up()
    return feed.staging.read().selectExpr(
        "raw_id",
        "element_index AS item_index",
        "id",
        "sent_time AS ts_received",
        "sku",
        "sent_quantity AS quantity",
        LOAD_NO,
    )


def stream_clock_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check each job's buffer at five-minute intervals and load those due; report the loads and backlog."""
    warehouse = warehouse or Warehouse.scratch(spark)
    shared_buffer = SharedBuffer(warehouse)
    stream = get_source(spark, data_dir, "etl_buffer").stream()
    registry = get_source(spark, data_dir, "etl_registry")
    build_shared_gate_job(
        stream, shared_buffer, registry.read, warehouse.checkpoint("etl_buffer")
    ).catch_up()
    return (
        shared_buffer.report()
        .withColumn(LOAD_NO, col(LOAD_NO).cast("int"))
        .drop("loaded")
    )


def stream_document_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Capture valid order documents, quarantine invalid ones, and return the quarantined rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = Feed(warehouse, ORDERS, get_source(spark, data_dir, "raw_orders"))
    capture(feed, screen_orders).catch_up()
    return feed.quarantine.read().select("raw_id", "store_id", "reason", SOURCE_COLUMN)


def stream_dedup_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the document stream by order version, and return the emitted versions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    version_fields = [ORDERS.field("id"), ORDERS.field("ts_received")]
    documents = project(
        get_source(spark, data_dir, "raw_orders").stream(), version_fields
    )
    output = warehouse.processed("order_versions", BATCH_LAYOUT)
    checkpoint = warehouse.checkpoint("order_versions")
    build_dedup_job(
        cast_fields(documents, version_fields), ORDERS.versions, output, checkpoint
    ).catch_up()
    return output.read().select("id", "ts_received", "raw_id")


def stream_targets_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest uploaded target for each store and day, and return the resulting table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    columns = [*STORE_DAY_KEYS, "uploaded_at", "gross_revenue", "markup", "raw_id"]
    daily_targets = TARGETS.transform(
        TARGETS.normalize(get_source(spark, data_dir, "raw_targets").stream())
    )
    current_targets = warehouse.analytics(
        "current_targets", Layout.by_hash("store_id", buckets=16)
    )
    checkpoint = warehouse.checkpoint("current_targets")
    daily_targets = daily_targets.select(*columns, "element_index")
    build_latest_records_job(
        daily_targets, STORE_DAY_KEYS, UPLOAD_ORDER, current_targets, checkpoint
    ).catch_up()
    return current_targets.read().select(*columns)


def stream_capture_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update and return the table of arrival metrics per five-minute window."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = get_source(spark, data_dir, "raw_orders").stream()
    metrics = warehouse.processed("capture_metrics", Layout.by_day("slot_start"))
    build_capture_metrics_job(
        raw, ORDERS.array, metrics, warehouse.checkpoint("capture_metrics")
    ).catch_up()
    return metrics.read()


def stream_latest_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each order's latest state from a stream of its items, and return the resulting table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    items = get_source(spark, data_dir, "order_batches").stream()
    orders = warehouse.analytics("latest_orders", live_orders.ORDER_LAYOUT)
    live_orders.build_latest_orders_job(
        items, orders, warehouse.checkpoint("latest_orders")
    ).catch_up()
    return orders.read()


def stream_target_attainment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update daily revenue versus target from a stream of items, and return the resulting table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    items = get_source(spark, data_dir, "order_batches").stream()
    targets = read_table(spark, data_dir, "stg_targets")
    attainment = warehouse.analytics("attainment", live_orders.SALES_DAY_LAYOUT)
    live_orders.build_target_attainment_job(
        items, targets, attainment, warehouse.checkpoint("attainment")
    ).catch_up()
    return attainment.read()


def stream_missed_triggers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record an alert for each capture not followed by a buffer check in time, and return the alerts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    runs = get_source(spark, data_dir, "task_history").stream()
    alerts = warehouse.processed("missed_triggers", Layout.by_day("scheduled_time"))
    build_missed_triggers_job(
        runs, alerts, warehouse.checkpoint("missed_triggers")
    ).catch_up()
    return alerts.read()
