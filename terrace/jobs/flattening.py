"""Jobs that flatten JSON documents into DataFrames without writing any tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.functions import casts
from terrace.operators.documents import DOCUMENT, flatten_outer, parse_documents
from terrace.operators.joins import lacking_keys
from terrace.operators.mapping import (
    find_cast_errors,
    cast_fields,
    from_document,
    project,
)
from terrace.retail.bundles import flatten_bundles
from terrace.retail.feeds import (
    DISPLAY_CASTS,
    FULLY_TYPED_TARGETS,
    ORDERS,
    TARGET_COLUMNS,
    TARGETS,
)
from terrace.session import materialize
from terrace.sources.parquet import get_source

_ORDER_DETAILS = (
    from_document("id"),
    from_document("carrier", "shipping", "Carrier Name"),
    from_document("postal_code", "shipping", "postal-code"),
    from_document("weight_kg", "shipping", "weight.kg", cast=casts.to_number),
    from_document("first_sku", "products", 0, "sku"),
    from_document("first_size", "products", 0, "options", "size"),
    from_document("note"),
)


def orders_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten order documents to one row per item, with order number, date, SKU and quantity."""
    items_df = ORDERS.transform(
        ORDERS.normalize(get_source(spark, data_dir, "raw_orders").read())
    )
    return items_df.select("order_number", "order_date", "sku", "quantity")


def targets_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each target sheet to one row per day, leaving its 14 columns as strings."""
    daily_targets_df = TARGETS.normalize(
        get_source(spark, data_dir, "raw_targets").read()
    )
    return daily_targets_df.select("raw_id", "element_index", *TARGET_COLUMNS)


def order_fields_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from each raw order by paths that include special characters and array indices."""
    raw_df = get_source(spark, data_dir, "raw_orders").read().select("raw_id", "src")
    return cast_fields(project(raw_df, _ORDER_DETAILS), _ORDER_DETAILS).drop("src")


def order_bundle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ordered bundles of any depth into their leaf products, with the units to pick."""
    return flatten_bundles(get_source(spark, data_dir, "raw_orders").read())


def payload_flatten_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each buffered payload by one level, regardless of type, preserving empty payloads."""
    documents_df = parse_documents(get_source(spark, data_dir, "etl_buffer").read())
    ts_sent = DOCUMENT.at("ts_sent").string().alias("ts_sent")
    return flatten_outer(
        documents_df, DOCUMENT.at("payload"), "etl_name", "captured_at", ts_sent
    )


def targets_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every target sheet value that would fail to cast in a strict load, so it can be fixed."""
    daily_targets_df = TARGETS.normalize(
        get_source(spark, data_dir, "raw_targets").read()
    )
    errors_df = find_cast_errors(
        daily_targets_df, TARGETS.fields, "raw_id", "element_index", "store_id"
    )
    return errors_df.select(
        "raw_id", "element_index", "column_name", "store_id", "bad_value"
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the target sheets in strict mode, excluding an entire upload if it has any cast error."""
    daily_targets_df = materialize(
        TARGETS.normalize(get_source(spark, data_dir, "raw_targets").read())
    )
    valid_df = lacking_keys(
        daily_targets_df,
        find_cast_errors(daily_targets_df, TARGETS.fields, "raw_id"),
        ["raw_id"],
    )
    typed_df = cast_fields(valid_df, TARGETS.fields, strict=True)
    return typed_df.select("raw_id", "element_index", *TARGET_COLUMNS)


def targets_full_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target sheet rows that have a date, with every measure parsed from its display format."""
    daily_targets_df = FULLY_TYPED_TARGETS.normalize(
        get_source(spark, data_dir, "raw_targets").read()
    )
    typed_df = FULLY_TYPED_TARGETS.transform(daily_targets_df)
    return typed_df.select("raw_id", "element_index", "store_id", *DISPLAY_CASTS)
