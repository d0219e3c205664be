"""Jobs that apply deletes, upserts and other writes to tables from already typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from terrace.functions.amounts import total
from terrace.operators.keyed import LOAD_NO, deduplicate_by_key
from terrace.operators.reconcile import get_settled_cutoff, filter_settled_rows
from terrace.plans import keyed_writes
from terrace.plans.repairs import RESTORED_BY
from terrace.plans.typed_loads import TypedLoadQueue
from terrace.retail.feeds import ITEM_COLUMNS, ORDERS, STORE_DAY_KEYS, TARGETS
from terrace.retail.sales import UPLOAD_ORDER
from terrace.sources.parquet import read_table, get_source
from terrace.sources.table import Table
from terrace.sources.warehouse import Warehouse


def staging_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the staged orders superseded by an exchange, and return the remaining rows."""
    staging = _create_items_table(spark, data_dir)
    exchanges = read_table(spark, data_dir, "order_batches")
    keyed_writes.delete_keys(staging, ["id"], exchanges, ["parent_id"])
    return staging.read()


def staging_replace_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batches in load order, replacing all rows of each matching order, and return staging."""
    staging = _create_items_table(spark, data_dir, numbered=True)
    batches = read_table(spark, data_dir, "order_batches")
    for (load_no,) in sorted(batches.select(LOAD_NO).distinct().collect()):
        keyed_writes.replace_keys(
            staging, batches.filter(col(LOAD_NO) == load_no), ORDERS.load_key
        )
    return staging.read()


def orders_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches, skipping stale order versions, and return staging."""
    staging = _create_items_table(spark, data_dir, numbered=True)
    batches = read_table(spark, data_dir, "order_batches")
    keyed_writes.replace_if_newer(
        staging, batches, ORDERS.load_key, "ts_received", LOAD_NO
    )
    return staging.read()


def orders_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batches, interrupting the last load after each write, and return history and staging counts.

    Each restart creates a new loader that recovers from persisted state only.
    """
    warehouse = Warehouse.scratch(spark)
    loader = TypedLoadQueue(warehouse, ORDERS)
    loader.start(read_table(spark, data_dir, "stg_order_items"))
    loader.queue.replace(read_table(spark, data_dir, "order_batches"))
    for load_no in loader.unfinished()[:-1]:
        loader.apply(load_no)
    for last_load in loader.unfinished():
        loader.write_history(last_load)

    loader = TypedLoadQueue(warehouse, ORDERS)
    for last_load in loader.unfinished():
        loader.write_history(last_load)
        loader.write_staging(last_load)

    loader = TypedLoadQueue(warehouse, ORDERS)
    loader.run()
    history = loader.history.read().withColumn("layer", lit("history"))
    staging = loader.staging.read().withColumn("layer", lit("staging"))
    return (
        history.unionByName(staging)
        .groupBy("layer", LOAD_NO)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("id")).alias("null_id_rows"),
            count_distinct("id").alias("order_count"),
            total("quantity").alias("units"),
        )
    )


def load_rollback(spark: SparkSession, data_dir: str, load_no: int = 5) -> DataFrame:
    """Apply all batches, roll back one load, and return staging with a ``restored`` flag."""
    loader = TypedLoadQueue(Warehouse.scratch(spark), ORDERS)
    loader.start(read_table(spark, data_dir, "stg_order_items"))
    loader.queue.replace(read_table(spark, data_dir, "order_batches"))
    loader.run()
    loader.withdraw(load_no)
    is_restored = col(RESTORED_BY).eqNullSafe(load_no).alias("restored")
    return loader.staging.read().select(*ITEM_COLUMNS, LOAD_NO, is_restored)


def targets_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revenue and markup targets per store and day; return staging with merge outcomes."""
    staging = Warehouse.scratch(spark).analytics("stg_targets", TARGETS.staging_layout)
    staging.replace(read_table(spark, data_dir, "stg_targets"))

    update_columns = ["uploaded_at", "gross_revenue", "markup"]
    uploads = TARGETS.transform(
        TARGETS.normalize(get_source(spark, data_dir, "raw_targets").read())
    )
    uploads = uploads.select(
        *dict.fromkeys((*STORE_DAY_KEYS, *update_columns, *UPLOAD_ORDER))
    )
    latest = deduplicate_by_key(uploads, STORE_DAY_KEYS, *UPLOAD_ORDER).select(
        *STORE_DAY_KEYS, *update_columns
    )
    keyed_writes.merge(staging, latest, STORE_DAY_KEYS, update_columns, stamped=True)
    return keyed_writes.with_merge_outcome(staging).select(
        *STORE_DAY_KEYS, *update_columns, "aov", "outcome"
    )


def settled_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with its own settled rows, and return them with the cutoff."""
    table = Warehouse.scratch(spark).processed("order_batches")
    batches = table.replace(read_table(spark, data_dir, "order_batches")).read()
    cutoff = get_settled_cutoff(batches, "ts_received").first()["cutoff"]
    table.replace(filter_settled_rows(batches, "ts_received", cutoff))
    return table.read().withColumn("cutoff", lit(cutoff).cast("date"))


def table_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches to the items table, adding ``load_no`` to its schema without rewriting existing rows."""
    table = Warehouse.scratch(spark).analytics("order_items")
    table.replace(read_table(spark, data_dir, "stg_order_items"))
    return table.append(read_table(spark, data_dir, "order_batches")).read()


def _create_items_table(
    spark: SparkSession, data_dir: str, numbered: bool = False
) -> Table:
    items = read_table(spark, data_dir, "stg_order_items")
    if numbered:
        items = items.withColumn(LOAD_NO, lit(None).cast("int"))
    return (
        Warehouse.scratch(spark)
        .analytics("stg_orders", ORDERS.staging_layout)
        .replace(items)
    )
