"""Jobs for initial loads, dev environment setup and job registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from terrace.functions.clock import time_literal
from terrace.plans.bootstrap import bootstrap, clone_to_dev, sample_by_key
from terrace.plans.feed import Feed
from terrace.plans.keyed_writes import with_merge_outcome
from terrace.plans.registry import register_jobs
from terrace.retail.feeds import ITEM_COLUMNS, ORDERS, TARGET_COLUMNS, TARGETS
from terrace.sources.parquet import read_table, get_source
from terrace.sources.warehouse import Warehouse


def orders_bootstrap(
    spark: SparkSession, data_dir: str, stage: str = "prod"
) -> DataFrame:
    """Bootstrap the orders feed from the full raw table and return staging."""
    feed = Feed(
        Warehouse.scratch(spark, stage),
        ORDERS,
        get_source(spark, data_dir, "raw_orders"),
    )
    return bootstrap(feed).staging.read().select(*ITEM_COLUMNS)


def targets_bootstrap(
    spark: SparkSession, data_dir: str, stage: str = "prod"
) -> DataFrame:
    """Bootstrap the targets feed from the full raw table and return staging."""
    feed = Feed(
        Warehouse.scratch(spark, stage),
        TARGETS,
        get_source(spark, data_dir, "raw_targets"),
    )
    return bootstrap(feed).staging.read().select(*TARGET_COLUMNS)


def set_up_dev_stage(
    spark: SparkSession, data_dir: str, cloned_at: str = "2024-07-22"
) -> DataFrame:
    """Clone raw orders from prod to dev, append later rows to prod, and count rows per store in both."""
    raw_df = get_source(spark, data_dir, "raw_orders").read()
    before_clone = col("loaded_at") < time_literal(cloned_at)
    prod_feed = Feed(Warehouse.scratch(spark), ORDERS)
    prod_feed.raw.append(raw_df.filter(before_clone))
    dev_feed = clone_to_dev(prod_feed)
    prod_feed.raw.append(raw_df.filter(~before_clone))

    tables = {
        "prod_raw": prod_feed.raw,
        "dev_raw": dev_feed.raw,
        "dev_buffer": dev_feed.buffer,
        "dev_history": dev_feed.history,
    }
    stores_df = prod_feed.raw.read().select("store_id").distinct()
    combined_df = stores_df.withColumn("table_name", explode(lit(list(tables))))
    for table_name, table in tables.items():
        table_df = table.read().withColumn("table_name", lit(table_name))
        combined_df = combined_df.unionByName(table_df, allowMissingColumns=True)
    return combined_df.groupBy("table_name", "store_id").agg(
        count("raw_id").alias("row_count"),
        count_distinct("raw_id").alias("raw_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def dev_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Copy a sample of orders to dev, with all their rows in each table, and count rows per order."""
    dev_warehouse = Warehouse.scratch(spark, "dev")

    def copy_sample(table_name: str) -> DataFrame:
        sample_df = sample_by_key(
            read_table(spark, data_dir, table_name), ORDERS.load_key, fraction
        )
        return (
            dev_warehouse.analytics(table_name)
            .replace(sample_df)
            .read()
            .select("id", lit(table_name).alias("table"))
        )

    return (
        copy_sample("stg_order_items")
        .union(copy_sample("order_batches"))
        .groupBy("id")
        .agg(
            count_if(col("table") == "stg_order_items").alias("staging_rows"),
            count_if(col("table") == "order_batches").alias("batch_rows"),
        )
    )


def merge_registry(
    spark: SparkSession, data_dir: str, stage: str = "prod"
) -> DataFrame:
    """Register every job that has run a task, and return the registry with each row's merge outcome."""
    registry = Warehouse.scratch(spark, stage).processed("etl_registry")
    registry.replace(read_table(spark, data_dir, "etl_registry"))
    register_jobs(
        registry, read_table(spark, data_dir, "task_history"), stage, stamped=True
    )
    return with_merge_outcome(registry)
