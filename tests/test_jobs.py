"""Run every job on the data directory and compare it with its reference SQL, or exact counts if it has none."""

import json
import math
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from terrace.jobs.index import all_jobs, result_sql, with_shared_ctes
from terrace.retail.feeds import TARGETS
from tests.support import assert_same_rows, get_data_dir, run_sql

JOBS = all_jobs()
RESULT_SQL = result_sql()


def query_records(query, data_dir):
    return run_sql(query, data_dir).to_pylist()


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Yield a future per selected job. Running them concurrently also checks that they are isolated."""
    callspecs = (
        item.callspec
        for item in request.session.items
        if "started" in item.fixturenames
    )
    job_names = [callspec.params["name"] for callspec in callspecs]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(JOBS[name], spark, data_dir) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_reference_sql(started, data_dir, name, capsys):
    result_df = started[name].result()
    assert_same_rows(result_df.toArrow(), run_sql(RESULT_SQL[name], data_dir))
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in job_docs] == []


def test_raw_compaction_preserves_metrics_and_reduces_file_count(spark, data_dir):
    daily_metrics = JOBS["raw_compaction"](spark, data_dir).toArrow()
    metrics_sql = """
        SELECT loaded_at::DATE AS loaded_date, count(*) AS row_count,
            count(DISTINCT store_id) AS store_count, count(*) - count(src) AS null_src_rows,
            coalesce(sum(strlen(src)), 0)::BIGINT AS src_bytes, min(raw_id) AS least_raw_id,
            max(raw_id) AS greatest_raw_id
        FROM raw_orders GROUP BY ALL"""
    assert_same_rows(
        daily_metrics.drop_columns(["files_before", "files_after"]),
        run_sql(metrics_sql, data_dir),
    )
    assert all(
        1 == day["files_after"] < day["files_before"]
        for day in daily_metrics.to_pylist()
    )


def test_dev_sample_selects_ten_percent_of_orders_with_all_their_rows(spark, data_dir):
    orders_sql = """
        SELECT id, count(*) FILTER (staged) AS staging_rows, count(*) FILTER (NOT staged) AS batch_rows
        FROM (SELECT id, true AS staged FROM stg_order_items
              UNION ALL SELECT id, false FROM order_batches)
        WHERE id IS NOT NULL GROUP BY id"""
    all_orders = {
        tuple(order.values()) for order in query_records(orders_sql, data_dir)
    }
    sampled_orders = set(map(tuple, JOBS["dev_sample"](spark, data_dir).collect()))
    assert sampled_orders <= all_orders

    strata_sql = """
        SELECT list(DISTINCT id) AS ids
        FROM (FROM stg_order_items UNION ALL BY NAME FROM order_batches)
        WHERE id IS NOT NULL GROUP BY GROUPING SETS ((), (store_id), (date_trunc('month', order_date)))"""
    sampled_ids = {order[0] for order in sampled_orders}
    for ids in (stratum["ids"] for stratum in query_records(strata_sql, data_dir)):
        assert (
            abs(len(sampled_ids.intersection(ids)) - len(ids) / 10)
            <= 2 * math.sqrt(len(ids)) + 2
        )


def test_approx_version_counts_are_within_tolerance(spark, data_dir):
    exact = {
        day["received_date"]: day
        for day in query_records(RESULT_SQL["reconcile_by_day"], data_dir)
    }
    estimates = JOBS["reconcile_counts_approx"](spark, data_dir).collect()
    assert {day.received_date for day in estimates} == set(exact)
    for date, old_count, new_count, is_suspect in estimates:
        assert is_within_tolerance(
            old_count, exact[date]["old_count"]
        ) and is_within_tolerance(new_count, exact[date]["new_count"])
        assert is_suspect == (
            10 * abs(old_count - new_count) > max(old_count, new_count)
        )


def test_approx_rolling_buyer_counts_are_within_tolerance(spark, data_dir):
    not_null_filter = "order_date IS NOT NULL AND customer_ref IS NOT NULL"
    items = query_records(
        f"SELECT order_date, customer_ref FROM stg_order_items WHERE {not_null_filter}",
        data_dir,
    )
    estimates = JOBS["rolling_buyers_approx"](spark, data_dir).collect()
    assert {day.order_date for day in estimates} == {
        item["order_date"] for item in items
    }
    for day in estimates:
        purchases = [
            ((day.order_date - item["order_date"]).days, item["customer_ref"])
            for item in items
        ]
        assert day.item_rows == sum(days_ago == 0 for days_ago, _ in purchases)
        for window_days in (1, 7, 28):
            buyers = {
                buyer for days_ago, buyer in purchases if 0 <= days_ago < window_days
            }
            assert is_within_tolerance(day[f"buyers_{window_days}d"], len(buyers))


def test_approx_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    counts_sql = """
        SELECT column_name, key_value, count(*) AS n
        FROM (SELECT id, order_number, customer_ref, sku, store_id::VARCHAR AS store_id
              FROM stg_order_items)
        UNPIVOT (key_value FOR column_name IN (COLUMNS(*))) GROUP BY ALL"""
    exact_counts = {
        (row["column_name"], row["key_value"]): row["n"]
        for row in query_records(counts_sql, data_dir)
    }
    total_rows = sum(
        n for (column, _), n in exact_counts.items() if column == "store_id"
    )
    hot_keys = {
        row[:2]: row for row in JOBS["hot_keys_approx"](spark, data_dir).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= total_rows / 100} <= set(
        hot_keys
    )
    for key, row in hot_keys.items():
        assert exact_counts[key] >= total_rows / 200
        assert abs(row.estimated_rows - exact_counts[key]) <= total_rows / 200
        assert row.total_rows == total_rows


def test_approx_delay_quantiles_are_within_rank_error(spark, data_dir):
    sorted_delays_sql = with_shared_ctes(
        "-- Uses: raw_orders AS raw, documents, timed_documents\n"
        "SELECT store_id, list(delay ORDER BY delay) AS delays FROM timed_documents GROUP BY ALL"
    )
    delays_by_store = {
        store["store_id"]: store["delays"]
        for store in query_records(sorted_delays_sql, data_dir)
    }
    estimates = JOBS["lateness_quantiles_approx"](spark, data_dir).collect()
    assert {store.store_id for store in estimates} == set(delays_by_store)
    for store in estimates:
        delays = delays_by_store[store.store_id]
        n = len(delays)
        assert (store.document_count, store.max_delay_seconds) == (n, delays[-1])
        for percentile in (50, 95, 99):
            ranked_delays = enumerate(delays, start=1)
            acceptable_delays = {
                delay
                for rank, delay in ranked_delays
                if abs(rank - percentile * n / 100) <= n / 100 + 1
            }
            assert store[f"p{percentile}_seconds"] in acceptable_delays


def test_forecast_beats_store_mean_baseline_on_holdout(spark):
    data_dir = get_data_dir("sf0.1")
    baseline_sql = """
        SELECT store_id, count(DISTINCT (id, order_date)) / 138 AS mean FROM stg_order_items
        WHERE id IS NOT NULL AND order_date BETWEEN '2024-01-01' AND '2024-05-17' GROUP BY ALL"""
    mean_by_store = {
        store["store_id"]: store["mean"]
        for store in query_records(baseline_sql, data_dir)
    }
    forecasts = JOBS["order_target_forecast"](spark, data_dir).collect()
    assert len(forecasts) == 14 * len(mean_by_store)
    forecast_error = math.hypot(
        *(row.forecast_orders - row.actual_orders for row in forecasts)
    )
    assert forecast_error <= 0.9 * math.hypot(
        *(mean_by_store[row.store_id] - row.actual_orders for row in forecasts)
    )


def test_document_repair_diagnoses_every_unreadable_order(spark, data_dir):
    rejected = query_records(RESULT_SQL["stream_document_validation"], data_dir)
    findings = JOBS["raw_document_repair"](spark, data_dir).collect()
    assert sorted((row.raw_id, row.src) for row in findings) == sorted(
        (row["raw_id"], row["src"]) for row in rejected if row["reason"] == "unreadable"
    )
    repaired = [row for row in findings if row.fault == "stray_characters"]
    assert all("products" in json.loads(row.repaired_src) for row in repaired)


def test_suggested_mapping_matches_feed_spec(spark, data_dir):
    suggestions = JOBS["field_mapping_suggestion"](spark, data_dir).collect()
    assert {row.array_path for row in suggestions} == set(TARGETS.array)
    column_by_header = {
        row.header: row.column_name for row in suggestions if row.match_kind == "mapped"
    }
    assert column_by_header == {field.path[0]: field.name for field in TARGETS.fields}


def test_suggested_rules_generalize_to_holdout_batches(spark, data_dir):
    rules = JOBS["rule_suite_suggestion"](spark, data_dir).collect()
    assert {rule.rule_kind for rule in rules} >= {
        "not_null",
        "between",
        "in_set",
        "matches",
    }
    assert all(rule.failed <= 0.06 * rule.checked for rule in rules)
