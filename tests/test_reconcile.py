"""Tests for reconciling a live table with its rebuilt version."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from terrace.errors import ReconciliationError
from terrace.functions.amounts import to_decimal
from terrace.operators.reconcile import (
    TableComparison,
    count_distinct_keys,
    require_passed,
)
from tests.support import at, to_multiset, make_df

DAILY_ROWS = [(str(day), at(f"08-0{day} 12:00"), 10.0) for day in range(1, 6)]


def make_comparison(spark, live_rows, rebuilt_rows):
    schema = "id string, time timestamp_ntz, price double"
    return TableComparison(
        make_df(spark, live_rows, schema),
        make_df(spark, rebuilt_rows, schema),
        ["id"],
        "time",
    )


@pytest.mark.parametrize(
    ("rebuilt", "versions", "passed"),
    [
        (DAILY_ROWS[:3], 3, True),
        (DAILY_ROWS * 2, 3, True),
        ([*DAILY_ROWS, (None, at("08-01"), 1.0), ("9", None, 1.0)], 3, True),
        (DAILY_ROWS[1:], 2, False),
    ],
)
def test_counts_only_versions_before_cutoff(spark, rebuilt, versions, passed):
    result_df = make_comparison(spark, DAILY_ROWS, rebuilt).counts()
    assert to_multiset(result_df) == to_multiset(
        [(date(2024, 8, 4), 3, versions, passed)]
    )


def test_empty_live_table_has_no_cutoff_and_passes(spark):
    assert to_multiset(make_comparison(spark, [], DAILY_ROWS).counts()) == to_multiset(
        [(None, 0, 0, True)]
    )


def test_one_cent_difference_raises_reconciliation_error(spark):
    rebuilt_rows = [("1", at("08-01 12:00"), 10.01), *DAILY_ROWS[1:]]
    with pytest.raises(ReconciliationError, match="30.01"):
        require_passed(
            make_comparison(spark, DAILY_ROWS, rebuilt_rows).counts(
                to_decimal(col("price"))
            ),
            "items",
        )


def test_daily_comparison_detects_version_mismatch_when_counts_match(spark):
    comparison = make_comparison(
        spark, DAILY_ROWS, [("other", at("08-01 12:00"), 10.0), *DAILY_ROWS[1:]]
    )
    assert comparison.counts().first().passed
    failed_days_df = comparison.versions_by_day().filter("NOT passed")
    assert to_multiset(failed_days_df) == to_multiset(
        [(date(2024, 8, 1), 1, 1, 1, 1, False)]
    )


def test_rows_are_compared_by_value_and_duplicate_count(spark):
    edge_case_rows = [(None, at("08-01"), None), ("n", at("08-01"), float("nan"))]
    live_rows = [*DAILY_ROWS, *edge_case_rows, ("z", at("08-01"), 0.0)]
    rebuilt_rows = [
        *DAILY_ROWS,
        *edge_case_rows,
        ("z", at("08-01"), -0.0),
        DAILY_ROWS[0],
    ]
    assert to_multiset(
        make_comparison(spark, live_rows, rebuilt_rows).differing_rows()
    ) == to_multiset([(*DAILY_ROWS[0], 1, 2)])


def test_columns_are_compared_as_sets_of_values(spark):
    early, late = at("08-01"), at("08-02")
    live_rows = [
        ("swap", early, 1.0),
        ("swap", late, 2.0),
        ("gone", early, 1.0),
        ("null", early, 1.0),
    ]
    rebuilt_rows = [
        ("swap", early, 2.0),
        ("swap", late, 1.0),
        ("swap", late, 1.0),
        ("null", early, None),
    ]
    assert to_multiset(
        make_comparison(spark, live_rows, rebuilt_rows).changed_columns(["id"])
    ) == to_multiset([("time", 2, 0, 0), ("price", 2, 1, 1)])
    assert to_multiset(
        make_comparison(spark, live_rows, []).changed_columns(["id"])
    ) == to_multiset([("time", 0, 0, 0), ("price", 0, 0, 0)])


def test_concatenated_keys_can_collide(spark):
    keys_df = make_df(
        spark,
        [("1", "23"), ("1", "23"), ("12", "3"), (None, "4")],
        "a string, b string",
    )
    assert to_multiset(count_distinct_keys(keys_df, ["a", "b"])) == to_multiset(
        [(3, 2, 1)]
    )
