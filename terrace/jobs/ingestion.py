"""Jobs that ingest landing files into the raw layer and report file and row outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnull,
    lit,
    octet_length,
)

from terrace.functions.amounts import total
from terrace.functions.clock import time_literal
from terrace.monitoring import arrivals
from terrace.operators.records import repair_records
from terrace.plans.compaction import compact_by_day, get_daily_file_stats
from terrace.plans.feed import Feed
from terrace.plans.incremental import run_load
from terrace.plans.spec import FeedSpec
from terrace.plans.status import get_feed_lag
from terrace.retail.feeds import FEEDS, ITEM_COLUMNS, ORDERS, TARGET_COLUMNS, TARGETS
from terrace.session import materialize
from terrace.sources.landing import LandingFolder
from terrace.sources.layout import BATCH_LAYOUT
from terrace.sources.parquet import read_table, get_source
from terrace.sources.warehouse import Warehouse
from terrace.streaming.capture import capture
from terrace.streaming.ingest import Ingest

_SHIFT_HOURS = 8


def landing_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landing files into each feed's raw table and return the entire raw layer."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest = _ingest(
        warehouse, get_source(spark, data_dir, "landing_files").read(), *FEEDS
    )
    raw_layer = reduce(
        DataFrame.union,
        (table.read() for table in (*ingest.raw.values(), ingest.unrouted)),
    )
    return raw_layer.select("file_path", "line_no", "feed", "store_id", "src")


def orders_files_to_staging(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load order files through the raw, buffer, history and staging layers, and return staging."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = _files_to_staging(warehouse, data_dir, ORDERS, "stg_order_items")
    return staging.select(*ITEM_COLUMNS, "file_path")


def targets_files_to_staging(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load target sheets through the raw, buffer, history and staging layers, and return staging."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = _files_to_staging(warehouse, data_dir, TARGETS, "stg_targets")
    return staging.select(*TARGET_COLUMNS, "file_path")


def feed_lag_report(
    spark: SparkSession,
    data_dir: str,
    loaded_until: str = "2024-07-29 12:00:00",
    captured_until: str = "2024-07-30 00:00:00",
    ingested_until: str = "2024-07-30 12:00:00",
) -> DataFrame:
    """Run each stage of both feeds on the files that landed before its cutoff, and report its backlog.

    Lag is measured relative to the latest file's landing time.
    """
    notifications = get_source(spark, data_dir, "landing_files").read()
    warehouse = Warehouse.scratch(spark)
    feeds = [Feed(warehouse, spec) for spec in FEEDS]
    feed_notifications = notifications.filter(
        col("feed").isin([spec.name for spec in FEEDS])
    )

    def ingest_until(cutoff: str) -> Ingest:
        return _ingest(
            warehouse,
            feed_notifications.filter(col("landed_at") < time_literal(cutoff)),
            *FEEDS,
        )

    ingest_until(loaded_until)
    for feed in feeds:
        capture(feed).catch_up()
        run_load(feed)
    ingest_until(captured_until)
    for feed in feeds:
        capture(feed).catch_up()
    ingest = ingest_until(ingested_until)
    ingest.landing.deliver(feed_notifications)
    return get_feed_lag(
        ingest,
        feeds,
        feed_notifications,
        now=notifications.agg(F.max("landed_at")).scalar(),
    )


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loadable and rejected record counts and the first invalid line for each landing file."""
    notifications = get_source(spark, data_dir, "landing_files").read()
    return arrivals.summarize_file_outcomes(
        notifications, [spec.name for spec in FEEDS if spec.whole_file]
    )


def layer_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows of both feeds by flattening outcome, including silently dropped rows."""

    def count_outcomes(spec: FeedSpec) -> DataFrame:
        raw = get_source(spark, data_dir, f"raw_{spec.name}").read()
        return arrivals.count_flatten_outcomes(raw, spec.array).select(
            lit(spec.name).alias("feed"), "*"
        )

    return reduce(DataFrame.union, map(count_outcomes, FEEDS))


def raw_document_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure reason for each malformed raw order, with repaired text where repair is safe."""
    return repair_records(get_source(spark, data_dir, "raw_orders").read())


def raw_redelivery_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate order documents, storing the first delivery so that rebuilds don't double-count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    first_deliveries = arrivals.get_first_deliveries(
        read_table(spark, data_dir, "raw_orders")
    )
    return (
        warehouse.raw("orders_first_deliveries")
        .replace(first_deliveries)
        .read()
        .drop("src")
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw orders in one batch per shift, compact the files by day, and return daily statistics."""
    documents = read_table(spark, data_dir, "raw_orders")
    raw = Warehouse.scratch(spark).raw("orders", BATCH_LAYOUT)
    for start_hour in range(0, 24, _SHIFT_HOURS):
        raw.append(
            documents.filter(
                hour("loaded_at").between(start_hour, start_hour + _SHIFT_HOURS - 1)
            )
        )
    stats_before = materialize(
        get_daily_file_stats(raw.read(), "loaded_at").selectExpr(
            "day AS loaded_date", "files AS files_before"
        )
    )
    compact_by_day(raw, "loaded_at")

    stats_after = (
        raw.read()
        .groupBy(col("loaded_at").cast("date").alias("loaded_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("store_id").alias("store_count"),
            count_if(isnull("src")).alias("null_src_rows"),
            total(octet_length("src")).alias("src_bytes"),
            F.min("raw_id").alias("least_raw_id"),
            F.max("raw_id").alias("greatest_raw_id"),
            count_distinct("_metadata.file_path").alias("files_after"),
        )
    )
    *stat_columns, files_after = stats_after.columns
    return stats_after.join(stats_before, "loaded_date").select(
        *stat_columns, "files_before", files_after
    )


def _ingest(warehouse: Warehouse, notifications: DataFrame, *specs: FeedSpec) -> Ingest:
    landing = LandingFolder(warehouse.spark, f"{warehouse.root}/landing")
    landing.deliver(notifications)
    ingest = Ingest(landing, warehouse, specs)
    ingest.job().catch_up()
    return ingest


def _files_to_staging(
    warehouse: Warehouse, data_dir: str, spec: FeedSpec, staging_name: str
) -> DataFrame:
    notifications = get_source(warehouse.spark, data_dir, "landing_files").read()
    _ingest(warehouse, notifications.filter(col("feed") == spec.name), spec)
    feed = Feed(warehouse, spec).adopt_staging(
        read_table(warehouse.spark, data_dir, staging_name)
    )
    capture(feed).catch_up()
    run_load(feed)
    return feed.staging.read()
