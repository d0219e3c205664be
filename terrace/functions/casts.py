"""Casts from string columns in history to typed columns in staging.

Each cast takes the name of a string column and returns null for values that don't match the expected
format. The format is validated first because Spark's built-in casts are too lenient: they accept ``2024``
as a date, and ``NaN`` or ``1d`` as a number. No cast depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_to_date, when

from terrace.functions.clock import EPOCH, time_literal
from terrace.functions.quoting import quote_name, quote_text

Cast = Callable[[str], Column]

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d"
_NUMBER_PATTERN = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
# Fast path for typical numbers, which need no overflow check or rounding.
_SHORT_INTEGER_PATTERN = r"-?\d{1,18}"
_SHORT_NUMBER_PATTERN = _SHORT_INTEGER_PATTERN + r"\.?\d{0,18}"
_FORMATTED_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_FORMATTED_NUMBER_PATTERN = r"-?\d+(\.\d+)?%?"


def to_date(column: str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return expr(_date_sql(quote_name(column)))


def to_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with a space or ``T`` separator, as a ``timestamp_ntz``."""
    return expr(
        f"try_cast({_if_matches_sql(quote_name(column), _TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"
    )


def to_number(column: str) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    text = quote_name(column)
    fast_path = _if_matches_sql(
        text, _SHORT_NUMBER_PATTERN, f"try_cast({text} AS DOUBLE)"
    )
    return expr(
        f"coalesce({fast_path}, {_if_matches_sql(text, _NUMBER_PATTERN, _finite_number_sql(text))})"
    )


def to_whole(column: str) -> Column:
    """Parse a number like :func:`to_number` and round it half away from zero to a bigint."""
    text = quote_name(column)
    fast_path = _if_matches_sql(
        text, _SHORT_INTEGER_PATTERN, f"try_cast({text} AS BIGINT)"
    )
    return expr(
        f"coalesce({fast_path}, {_if_matches_sql(text, _NUMBER_PATTERN, _rounded_integer_sql(text))})"
    )


def to_integer_array(column: str) -> Column:
    """Parse each element of a string array like :func:`to_whole`."""
    return expr(
        f"transform({quote_name(column)}, text -> {_if_matches_sql('text', _NUMBER_PATTERN, _rounded_integer_sql('text'))})"
    )


def make_date_cast(pattern: str) -> Cast:
    """Create a cast that parses dates with a Spark datetime ``pattern``, such as ``MM/dd/yyyy``."""
    return lambda column: try_to_date(column, pattern)


def make_epoch_cast(unit: timedelta) -> Cast:
    """Create a cast that converts integer Unix epoch times in the given ``unit`` to UTC timestamps."""

    def cast(column: str) -> Column:
        epoch_offset = to_whole(column)
        in_range = epoch_offset.between(
            -((EPOCH - datetime.min) // unit), (datetime.max - EPOCH) // unit
        )
        return time_literal(EPOCH) + lit(unit) * when(in_range, epoch_offset)

    return cast


def displayed_date(column: str) -> Column:
    """Parse a valid spreadsheet-formatted date: ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    text = f"regexp_replace({quote_name(column)}, {quote_text(_FORMATTED_DATE_PATTERN)}, '$3-$2-$1')"
    return expr(_date_sql(text))


def displayed_number(column: str) -> Column:
    """Parse a spreadsheet-formatted number, such as ``$ 1,234.50`` or ``7%``."""
    return expr(_formatted_number_sql(column, _finite_number_sql))


def displayed_whole(column: str) -> Column:
    """Parse a number like :func:`displayed_number` and round it half away from zero to a bigint."""
    return expr(_formatted_number_sql(column, _rounded_integer_sql))


def _if_matches_sql(text: str, pattern: str, then_sql: str | None = None) -> str:
    anchored_pattern = quote_text(rf"\A{pattern}\z")
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN {then_sql or text} END"


def _date_sql(text: str) -> str:
    return f"try_cast({_if_matches_sql(text, _DATE_PATTERN)} AS DATE)"


def _finite_number_sql(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def _rounded_integer_sql(text: str) -> str:
    # Cast via decimal because a double can't preserve all 19 digits of a bigint. Handle extreme
    # exponents first, since expanding them to a decimal takes unbounded time.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    exact_cast = f"try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)"
    return f"CASE WHEN {magnitude} < 0.1D THEN 0L WHEN {magnitude} < 1e19D THEN {exact_cast} END"


def _formatted_number_sql(column: str, convert: Callable[[str], str]) -> str:
    stripped = f"translate({quote_name(column)}, ' $,', '')"
    return _if_matches_sql(
        stripped, _FORMATTED_NUMBER_PATTERN, convert(f"replace({stripped}, '%', 'e-2')")
    )
