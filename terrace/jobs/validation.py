"""Jobs that run validation suites, infer rules from data, and analyze the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.discovery.suites import suggest_suite, evaluate_suite
from terrace.monitoring import audit_log
from terrace.operators.keyed import LOAD_NO
from terrace.operators.rules import Suite
from terrace.plans.audit import log_outcomes, read_logged_results
from terrace.retail.feeds import ORDERS, TARGETS
from terrace.retail.prices import check_prices, compute_price_ranges
from terrace.session import materialize
from terrace.sources.parquet import read_table, get_source
from terrace.sources.warehouse import Warehouse

_RESULT_COLUMNS = ("checked", "failed", "success", "suite_success")


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the targets feed's extract suite on the sheets before casting, then log and return the results."""
    daily_targets = TARGETS.normalize(get_source(spark, data_dir, "raw_targets").read())
    # The duplicate-date rule needs a second pass, so materialize to avoid parsing the sheets again.
    daily_targets = materialize(daily_targets.select(*TARGETS.extract_suite.columns))
    log = Warehouse.scratch(spark).processed("validation_raw")
    log_outcomes(log, TARGETS.name, TARGETS.extract_suite.evaluate(daily_targets))
    return read_logged_results(log).select(
        col("name").alias("rule_name"), *_RESULT_COLUMNS
    )


def transform_validation(
    spark: SparkSession, data_dir: str, suite: str = "transform"
) -> DataFrame:
    """Run a stored suite on each typed batch, then log and return the results."""
    rules = Suite.stored(read_table(spark, data_dir, "validation_rules"), suite)
    outcomes = rules.evaluate(
        read_table(spark, data_dir, "order_batches"), by=[LOAD_NO]
    )
    log = Warehouse.scratch(spark).processed("validation_raw")
    log_outcomes(log, ORDERS.name, outcomes)
    return read_logged_results(log).select(
        col(LOAD_NO).cast("int"),
        col("name").cast("bigint").alias("rule_id"),
        *_RESULT_COLUMNS,
    )


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the targets feed's transform suite on staging, and return the results by store and rule."""
    staging = read_table(spark, data_dir, "stg_targets")
    outcomes = TARGETS.transform_suite.evaluate(staging, by=["store_id"])
    results = outcomes.selectExpr(
        "store_id", "success AS suite_success", "inline(results)"
    )
    return results.select("store_id", col("name").alias("rule_name"), *_RESULT_COLUMNS)


def rule_failure_quarantine(
    spark: SparkSession, data_dir: str, suite: str = "release"
) -> DataFrame:
    """Split the batch rows into accepted and quarantine tables, and return the quarantined rows."""
    rules = Suite.stored(read_table(spark, data_dir, "validation_rules"), suite)
    labelled = materialize(
        rules.label(read_table(spark, data_dir, "order_batches"), by=[LOAD_NO])
    )
    is_valid = col("failed_rules") == ""
    warehouse = Warehouse.scratch(spark)
    warehouse.processed("orders_accepted").replace(
        labelled.filter(is_valid).drop("failed_rules")
    )
    return (
        warehouse.processed("orders_quarantine")
        .replace(labelled.filter(~is_valid))
        .read()
    )


def learned_price_ranges(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute and store expected price ranges per SKU from staging, and validate the batches against them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    price_ranges = warehouse.processed("price_ranges")
    price_ranges.replace(
        compute_price_ranges(read_table(spark, data_dir, "stg_order_items"))
    )
    return check_prices(
        read_table(spark, data_dir, "order_batches"), price_ranges.read()
    )


def rule_suite_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a suite from the staged items and evaluate each rule on the pending batches."""
    baseline = read_table(spark, data_dir, "stg_order_items")
    suite = suggest_suite(baseline, "suggested", identifiers=["store_id"])
    return evaluate_suite(suite, baseline, read_table(spark, data_dir, "order_batches"))


def validation_log_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily failure statistics for each rule in the audit log."""
    return audit_log.count_daily_failures(read_table(spark, data_dir, "validation_raw"))


def validation_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the suites that failed in consecutive runs."""
    return audit_log.find_failure_streaks(read_table(spark, data_dir, "validation_raw"))
