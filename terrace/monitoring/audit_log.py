"""Reports on data quality failures in the audit log, which would otherwise go unnoticed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from terrace.functions.amounts import total
from terrace.operators.documents import DOCUMENT, ELEMENT, flatten, parse_documents
from terrace.operators.joins import all_not_null
from terrace.operators.ordered import collapse_runs


def count_daily_failures(audit_log: DataFrame) -> DataFrame:
    """Count failed checks and rows per day, suite, rule type and column.

    Log rows are deduplicated, and values of the wrong JSON type are read as null. A rule that
    raised an error has no counts, so it contributes to the check totals but not the row totals.
    """
    checks = flatten(
        parse_documents(audit_log.select("logged_at", "src").distinct()),
        DOCUMENT.at("results"),
        col("logged_at").cast("date").alias("log_date"),
        DOCUMENT.at("suite").string().alias("suite"),
        DOCUMENT.at("etl_name").string().alias("etl_name"),
    )
    checks = checks.filter(ELEMENT.is_object()).withColumns(
        {
            "rule_kind": ELEMENT.at("rule").string(),
            "column_name": ELEMENT.at("column").string(),
            "checked": ELEMENT.at("checked").integer(),
            "failed": ELEMENT.at("failed").integer(),
            "success": ELEMENT.at("success").boolean(),
        }
    )
    is_failed = ~col("success")
    has_counts = all_not_null(["checked", "failed"])
    metrics = checks.groupBy("log_date", "suite", "rule_kind", "column_name").agg(
        count("*").alias("checks"),
        count_if(is_failed).alias("failed_checks"),
        count_distinct(when(is_failed, col("etl_name"))).alias("failing_jobs"),
        total(when(has_counts, col("checked"))).alias("rows_checked"),
        total(when(has_counts, col("failed"))).alias("rows_failed"),
    )
    return metrics.withColumn("failure_rate", try_divide("rows_failed", "rows_checked"))


def find_failure_streaks(audit_log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return streaks of consecutive failed runs per job and suite, with their ``recovered_at`` time."""
    suite_keys = ["etl_name", "suite"]
    entries = parse_documents(audit_log).select(
        "logged_at",
        *(DOCUMENT.at(key).string().alias(key) for key in suite_keys),
        DOCUMENT.at("success").boolean().alias("success"),
    )
    runs = (
        entries.filter(all_not_null([*suite_keys, "success"]))
        .groupBy(*suite_keys, "logged_at")
        .agg(bool_and("success").alias("success"))
    )
    streaks = collapse_runs(runs, suite_keys, "logged_at", "success")
    return streaks.filter(~col("success") & (col("length") >= min_failures)).select(
        *suite_keys,
        col("first_at").alias("first_failed_at"),
        col("last_at").alias("last_failed_at"),
        col("length").alias("failed_runs"),
        col("next_at").alias("recovered_at"),
    )
