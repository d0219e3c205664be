"""Edge case tests for reports, models and suggestions, using synthetic data."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from terrace.discovery.columns import profile_columns
from terrace.discovery.mappings import suggest_mapping
from terrace.discovery.schema import profile_json_paths
from terrace.discovery.suites import suggest_suite, evaluate_suite
from terrace.monitoring.arrivals import find_arrival_gaps
from terrace.retail import forecast, orders, prices
from terrace.retail.bundles import flatten_bundles
from tests.orders import ITEM_SCHEMA, RAW_SCHEMA, make_item_row, make_raw_df
from tests.support import at, to_multiset, make_df


def test_arrival_gaps_exceed_twelve_hours_and_catch_up_window_is_under_one_hour(spark):
    times = [
        "01 00:30",
        "01 12:30",
        "02 00:30:00.5",
        "02 00:30:00.5",
        "02 01:30",
        "02 01:30:00.5",
    ]
    rows = [(0, 1, at(f"07-{time}"), None) for time in times] + [
        (0, 2, at("07-01 00:30"), None)
    ]
    assert to_multiset(
        find_arrival_gaps(make_df(spark, rows, RAW_SCHEMA))
    ) == to_multiset(
        [
            (1, at("07-01 12:30"), at("07-02 00:30:00.5"), 12 * 3600, 3),
            (2, at("07-01 00:30"), None, 25 * 3600, 0),
        ]
    )


def test_item_changes_use_latest_load_of_each_version(spark):
    rows = [
        make_item_row("1", "06-01", "a", 9, load_no=1),
        *[make_item_row("1", "06-01", "a", 1, load_no=2)] * 2,
        make_item_row("1", "06-02", "a", None),
        make_item_row("1", "06-03", None),
        make_item_row("1", "06-04", "b"),
        make_item_row("1", None, "c"),
    ]
    changes_df = orders.find_item_changes(make_df(spark, rows, ITEM_SCHEMA))
    assert to_multiset(
        changes_df, "ts_received", "sku", "change_kind", "old_quantity", "new_quantity"
    ) == to_multiset(
        [
            (at("06-02"), "a", "changed", 1, 0),
            (at("06-03"), "a", "removed", 0, None),
            (at("06-04"), "b", "added", None, 1),
        ]
    )


def test_flatten_bundles_multiplies_nested_quantities(spark):
    inner_bundle = {
        "sku": "pack",
        "quantity": 3,
        "bundle": [{"sku": "sock", "quantity": "2"}, None],
    }
    outer_bundle = {
        "sku": "box",
        "quantity": 2,
        "bundle": [{"sku": "hat", "quantity": 1, "bundle": []}, inner_bundle],
    }
    raw_df = make_raw_df(
        spark, json.dumps({"id": 1, "products": [{"sku": "plain"}, outer_bundle]})
    )
    assert to_multiset(
        flatten_bundles(raw_df), "item_index", "bundle_sku", "position", "sku", "units"
    ) == to_multiset(
        [
            (1, "box", "/0", "hat", 2),
            (1, "box", "/1/0", "sock", 12),
            (1, "box", "/1/1", None, None),
        ]
    )


def test_price_check_uses_global_range_for_rare_skus_and_passes_without_training_data(
    spark,
):
    schema = "sku string, price double"
    training_rows = [("own", float(n)) for n in range(1, 21)] + [("rare", 100.0)] * 19
    training_rows += [("rare", float("nan")), (None, 100.0)]
    batch_df = make_df(
        spark, [("own", 45.0005), ("own", 46.0), ("rare", 46.0), ("new", None)], schema
    )
    assert to_multiset(
        prices.check_prices(
            batch_df, prices.compute_price_ranges(make_df(spark, training_rows, schema))
        )
    ) == to_multiset(
        [
            ("own", True, 5.0, 15.0, 2, 0, 1),
            ("rare", False, 10.0, 100.0, 1, 0, 0),
            ("new", False, 10.0, 100.0, 0, 0, 0),
        ]
    )
    untrained_result_df = prices.check_prices(
        batch_df, prices.compute_price_ranges(make_df(spark, [], schema))
    )
    assert set(to_multiset(untrained_result_df, "q1", "too_low", "too_high")) == {
        (None, 0, 0)
    }


def test_forecast_follows_trend_and_weekly_seasonality_despite_outlier():
    days = np.arange(154)
    expected = (200 + days) * np.resize([1, 0.9, 1, 1.1, 1.4, 1.2, 0.4], len(days))
    observed = expected[:140].copy()
    observed[130] *= 5
    assert forecast.forecast_totals(observed, 14) == pytest.approx(
        expected[140:], rel=0.08
    )
    assert not forecast.forecast_totals(np.zeros(30), 3).any()
    assert forecast.forecast_totals(np.arange(30.0)[::-1], 14).min() >= 0


def test_backtest_does_not_leak_holdout_data(spark):
    training_rows = [
        make_item_row(str(n), None, day=f"01-{n % 28 + 1:02}") for n in range(84)
    ]
    extra_rows = [
        make_item_row("x", None, day="01-29"),
        make_item_row(None, None, day="01-05"),
        make_item_row("y", None, day=None),
    ]
    period = (date(2024, 1, 1), date(2024, 1, 28), 2)
    baseline, with_extra_rows = (
        sorted(forecast.backtest(make_df(spark, rows, ITEM_SCHEMA), *period).collect())
        for rows in (training_rows, training_rows * 2 + extra_rows)
    )
    assert [day.actual_orders for day in with_extra_rows] == [1, 0]
    assert [day.forecast_orders for day in baseline] == [
        day.forecast_orders for day in with_extra_rows
    ]
    assert baseline[0].forecast_orders == pytest.approx(3)


def test_json_profile_handles_deep_nesting_and_merges_identical_path_strings(spark):
    nested_json = '{"d":' + "[" * 300 + "]" * 300 + "}"
    rows = [
        (1, 1, at("07-02"), '{"a/b": 1, "a": {"b": 2.5}}'),
        (2, 1, at("07-01"), '{"a": {"b": 3}}'),
    ]
    rows += [(3, 1, at("07-03"), nested_json), (4, 1, at("07-04"), '{"a": 1, "a": 2}')]
    profile = {
        row[:2]: row[2:]
        for row in profile_json_paths(make_df(spark, rows, RAW_SCHEMA)).collect()
    }
    assert profile["/a/b", "number"] == (3, 2, at("07-01"), at("07-02"))
    assert ("/d" + "/*" * 299, "array") in profile
    assert len(profile) == 302


def test_column_profile_distinguishes_close_values_and_handles_empty_table(spark):
    rows = [(2**60, 0.0, "🎁"), (2**60 + 1, -0.0, ""), (None, float("inf"), None)]
    columns = (
        "column_name",
        "null_count",
        "distinct_count",
        "top_count",
        "max_number",
        "max_length",
    )
    df = make_df(spark, rows, "whole bigint, price double, text string")
    assert to_multiset(profile_columns(df), *columns) == to_multiset(
        [
            ("whole", 1, 2, 1, 2.0**60, None),
            ("price", 0, 2, 2, 0.0, None),
            ("text", 1, 2, 1, None, 1),
        ]
    )
    assert to_multiset(
        profile_columns(df.limit(0)), "row_count", "top_count"
    ) == to_multiset([(0, 0)] * 3)


def test_suggested_rules_ignore_outliers_and_detect_drift(spark):
    def make_sample_df(first_id, state="paid", price_multiplier=1):
        rng = random.Random(first_id)
        clean_rows = [
            (
                f"AB-{n}",
                rng.choice([state, "sent"]),
                rng.uniform(5, 50) * price_multiplier,
                None,
            )
            for n in range(first_id, first_id + 990)
        ]
        outlier_rows = [(None, "PAID ", 9999.0, "seldom")] * 3
        return make_df(
            spark,
            clean_rows + outlier_rows,
            "code string, state string, price double, note string",
        )

    suite = suggest_suite(make_sample_df(0), "draft")
    rules = {rule.name: rule for rule in suite.rules}
    assert rules["state_known"].allowed == ("paid", "sent")
    assert rules["code_form"].pattern == r"[A-Z]{2}\-[0-9]+"
    assert rules["price_range"].max_value <= 50
    assert "code_unique" in rules and "note_present" not in rules

    drifted_df = evaluate_suite(
        suite, make_sample_df(0), make_sample_df(5000, "payed", 100)
    ).filter("verdict = 'drifted'")
    assert to_multiset(drifted_df, "rule_name") == to_multiset(
        [("state_known",), ("price_range",)]
    )


def test_mapping_matches_renamed_header_by_values_and_replaced_header(spark):
    def make_sheet_json(n):
        sales_header = "Net Sales" if n % 5 else "Umsatz"
        extra_fields = {"Visitors": 900 + n} if n % 4 == 0 else {}
        lines = [
            {
                "Day": str(date(2024, 1, 1) + timedelta(n)),
                sales_header: 900.5 + n,
                **extra_fields,
            },
            None,
        ]
        return json.dumps(
            {"tags": ["a", "b", "c"], "lines": lines, "Shop Name": "north"}
        )

    staging_df = spark.range(40).select(
        expr("date_add(DATE '2023-01-01', int(id))").alias("sales_date"),
        (col("id") + 900.5).alias("net_sales"),
        lit("north").alias("shop"),
    )
    mapping_df = suggest_mapping(
        make_raw_df(spark, *map(make_sheet_json, range(40)), "broken"), staging_df
    )
    assert to_multiset(
        mapping_df, "array_path", "header", "column_name", "cast_type", "match_kind"
    ) == to_multiset(
        [
            ("lines", "Day", "sales_date", "date", "mapped"),
            ("lines", "Net Sales", "net_sales", "double", "mapped"),
            ("lines", "Umsatz", "net_sales", "double", "renamed"),
            ("lines", "Visitors", "visitors", "bigint", "new"),
            ("lines", "Shop Name", "shop", "string", "mapped"),
            ("lines", "tags", "tags", "string", "new"),
        ]
    )
