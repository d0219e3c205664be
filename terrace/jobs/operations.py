"""Operational monitoring reports for the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.monitoring import arrivals, buffers, loads, tasks
from terrace.operators.gate import find_due_jobs
from terrace.retail.feeds import ORDERS
from terrace.retail.sales import SALES_DAY_KEYS, revenue
from terrace.sources.parquet import read_table, get_source


def task_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's latest state, error and scheduled time, and flag stalled tasks."""
    return tasks.get_task_states(read_table(spark, data_dir, "task_history"))


def gate_load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the capture log to report when each job's buffer crossed the threshold, and the remaining backlog."""
    return tasks.compute_load_schedule(read_table(spark, data_dir, "task_history"))


def backlog_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered jobs that are due for a load, with the run event that triggers each."""
    buffer = read_table(spark, data_dir, "etl_buffer")
    return find_due_jobs(buffer, read_table(spark, data_dir, "etl_registry"))


def backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state of every buffer, including idle sources and those that no job will load."""
    buffer = read_table(spark, data_dir, "etl_buffer")
    return buffers.get_backlog_states(
        buffer, read_table(spark, data_dir, "etl_registry")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order document arrival delays by store and day."""
    return arrivals.lateness_by_day(_order_delays(spark, data_dir))


def lateness_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's arrival delay quantiles to show how long its data takes to settle."""
    return arrivals.delay_quantiles(_order_delays(spark, data_dir))


def feed_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which no order documents arrived from a store."""
    return arrivals.find_arrival_gaps(read_table(spark, data_dir, "raw_orders"))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily order document count with its expected volume."""
    return arrivals.detect_volume_anomalies(read_table(spark, data_dir, "raw_orders"))


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that each pending load would make to the staged items."""
    staging = read_table(spark, data_dir, "stg_order_items")
    batches = read_table(spark, data_dir, "order_batches")
    counts = loads.count_load_changes(
        staging, batches, ORDERS.load_key, ORDERS.versions.time
    )
    return counts.withColumnsRenamed(
        {
            f"{change_type}_keys": f"{change_type}_orders"
            for change_type in ("new", "replaced", "stale")
        }
    )


def backfill_superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a backfill would overstate each store's daily totals relative to incremental loads."""
    batches = read_table(spark, data_dir, "order_batches")
    return loads.summarize_superseded_rows(
        batches, ORDERS.load_key, SALES_DAY_KEYS, revenue()
    ).withColumnsRenamed(
        {
            "superseded_keys": "superseded_orders",
            "backfill_amount": "backfill_revenue",
            "incremental_amount": "incremental_revenue",
        }
    )


def _order_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.compute_arrival_delays(
        get_source(spark, data_dir, "raw_orders").read(), ORDERS.field("ts_received")
    )
