"""Column expressions for sums, ratios and monetary amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def to_decimal(amount: Column, scale: int = 2) -> Column:
    """Cast ``amount`` to a decimal, rounding half away from zero. Non-finite values become null.

    Unlike sums of doubles, decimal sums don't depend on row order, so totals can be compared exactly.
    """
    return amount.try_cast(f"decimal(28,{scale})")
