"""Jobs that profile documents and tables to help choose mappings, keys and validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.discovery.columns import profile_columns
from terrace.discovery.mappings import suggest_mapping
from terrace.discovery.schema import detect_header_drift, profile_json_paths
from terrace.monitoring.loads import find_key_collisions
from terrace.operators.sketches import find_frequent_values
from terrace.retail.feeds import TARGETS
from terrace.sources.parquet import read_table, get_source


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and value type in the order documents, with first and last seen times."""
    return profile_json_paths(get_source(spark, data_dir, "raw_orders").read())


def targets_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unmapped sheet headers and mapped headers that are no longer present."""
    return detect_header_drift(
        get_source(spark, data_dir, "raw_targets").read(), TARGETS
    )


def field_mapping_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the targets feed's array, columns and casts, and match renamed headers to columns."""
    raw = get_source(spark, data_dir, "raw_targets").read()
    return suggest_mapping(raw, read_table(spark, data_dir, "stg_targets"))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum of each column of the staged items."""
    return profile_columns(read_table(spark, data_dir, "stg_order_items"))


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot values of candidate load keys, for which one batch row would replace much of staging."""
    candidate_keys = ["id", "order_number", "customer_ref", "sku", "store_id"]
    return find_frequent_values(
        read_table(spark, data_dir, "stg_order_items"), candidate_keys, share
    )


def load_key_collisions(
    spark: SparkSession, data_dir: str, load_key: str = "aov"
) -> DataFrame:
    """Find load key values shared by unrelated target dates."""
    return find_key_collisions(
        read_table(spark, data_dir, "stg_targets"), load_key, "target_date"
    )
