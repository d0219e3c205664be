"""Tests for casts, timestamp arithmetic and currency rounding across session configurations."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from terrace.functions import casts, clock
from terrace.functions.amounts import to_decimal
from terrace.operators.mapping import find_cast_errors, cast_fields, from_element
from tests.support import at, to_multiset, make_df, settings

CASES = {
    casts.to_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "2024-02-01 ", "2024-02-01\n"]
        ),
        **dict.fromkeys(["08/04/2021", "0000-01-01", "2024-02-01T00:00:00"]),
    },
    casts.to_time: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-07-01T23:59:59": datetime(2024, 7, 1, 23, 59, 59),
        **dict.fromkeys(["2024-07-01", "2024-07-01 24:00:00", "2024-07-01 10:00:60"]),
        **dict.fromkeys(
            ["2024-07-01 10:00:00Z", "2024-07-01 10:00:00.5", "1719828000"]
        ),
    },
    casts.to_number: {
        " +1.5e2 ": 150.0,
        "-.5": -0.5,
        "12345678.91": 12345678.91,
        **dict.fromkeys(
            ["1,234.5", "NaN", "Infinity", "1e999", "1d", "0x10", "true", "\t1"]
        ),
    },
    casts.to_whole: {
        "2021.5": 2022,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        " 1e2 ": 100,
        "1e-999999999": 0,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "1e999999999", "two"]),
    },
    casts.displayed_date: {
        "25/07/2024": date(2024, 7, 25),
        "2024-07-25": date(2024, 7, 25),
        **dict.fromkeys(["31/02/2024", "7/25/2024", "Total"]),
    },
    casts.displayed_number: {
        "$ 1,234.50": 1234.5,
        "-$ 3": -3.0,
        "7%": 0.07,
        **dict.fromkeys(["#N/A", "-", "1e3", ".5", "5.", "+5", "%7", "7%%"]),
    },
    casts.displayed_whole: {"1,234.5": 1235, "-0.5": -1, "250%": 3, "x": None},
    casts.make_date_cast("MM/dd/yyyy"): {
        "08/04/2021": date(2021, 8, 4),
        **dict.fromkeys(["02/30/2021", "8/4/2021", "2021-08-04"]),
    },
    casts.make_epoch_cast(timedelta(milliseconds=1)): {
        "1710037800500": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "-1000": datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(["1710037800500000000", "2024-03-10"]),
    },
}


@pytest.fixture(params=[("UTC", True), ("America/New_York", False)], ids=str)
def any_session(spark, request):
    time_zone, ansi_enabled = request.param
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


@pytest.mark.parametrize("cast", CASES, ids=lambda cast: cast.__name__)
def test_cast(any_session, cast):
    expected = {**CASES[cast], "": None, None: None}
    input_df = make_df(any_session, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", cast("text")).collect()) == expected


def test_strict_cast_fails_on_exactly_the_reported_cast_errors(spark):
    fields = [from_element("year", cast=casts.to_whole), from_element("note")]
    input_df = make_df(
        spark,
        [(1, "2024", "x"), (2, None, ""), (3, "", None)],
        "n int, year string, note string",
    )
    assert to_multiset(find_cast_errors(input_df, fields, "n")) == to_multiset(
        [(3, "year", "")]
    )
    assert to_multiset(
        cast_fields(input_df.filter("n < 3"), fields, strict=True)
    ) == to_multiset([(1, 2024, "x"), (2, None, "")])
    with pytest.raises(PySparkException, match="year can't be cast"):
        cast_fields(input_df, fields, strict=True).collect()


def test_timestamp_arithmetic_ignores_daylight_saving(any_session):
    rows = [(at("03-10 02:34:59.5"), at("03-10 01:00:00"))]
    start, end = col("start"), col("end")
    result_df = make_df(
        any_session, rows, "start timestamp_ntz, end timestamp_ntz"
    ).select(
        clock.seconds_between(start, end),
        clock.slot_start(start, timedelta(minutes=5)),
        clock.week_start(start),
        clock.time_literal(at("03-10 02:30")),
    )
    assert tuple(result_df.first()) == (
        -5700,
        at("03-10 02:30"),
        date(2024, 3, 4),
        at("03-10 02:30"),
    )


def test_to_decimal_rounds_half_away_from_zero_and_nulls_non_finite_values(any_session):
    amounts_df = make_df(
        any_session, [(0.125,), (-1.005,), (float("nan"),), (float("inf"),)], "x double"
    )
    rounded_amounts = [
        value for (value,) in amounts_df.select(to_decimal(col("x"))).collect()
    ]
    assert rounded_amounts == [Decimal("0.13"), Decimal("-1.01"), None, None]
