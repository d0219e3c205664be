"""Reconcile a live table against its rebuild.

A rebuild includes documents that the live table hasn't loaded yet, so the latest days always differ.
Only *settled* rows are compared: those dated strictly before the cutoff, which is the day before
the live table's latest timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from terrace.errors import ReconciliationError
from terrace.functions.amounts import total
from terrace.operators.joins import all_not_null, lookup
from terrace.operators.sketches import build_distinct_sketches
from terrace.session import materialize


def get_settled_cutoff(
    df: DataFrame, time_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``cutoff`` date, overall or per group. It is null if no row has a timestamp."""
    return df.groupBy(*group_by).agg(
        date_sub(F.max(time_col).cast("date"), 1).alias("cutoff")
    )


def filter_settled_rows(df: DataFrame, time_col: str, cutoff: date | None) -> DataFrame:
    """Return the rows dated strictly before ``cutoff``, or no rows if it is null.

    The cutoff is a literal rather than a subquery so the filter is pushed down to the Parquet scan.
    """
    return df.filter(col(time_col) < lit(cutoff).cast("date").cast("timestamp_ntz"))


def count_distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the exact count of ``distinct_keys``, excluding keys containing a null.

    ``concatenated_keys`` is the count reported by a check that concatenates the key columns. It is
    lower when keys such as ``(1, 23)`` and ``(12, 3)`` collide.
    """
    key_counts_df = df.filter(all_not_null(columns)).groupBy(*columns).count()
    concatenated_key = concat(*(col(column).cast("string") for column in columns))
    return key_counts_df.agg(
        total("count").alias("keyed_rows"),
        count("*").alias("distinct_keys"),
        count_distinct(concatenated_key).alias("concatenated_keys"),
    )


def require_passed(verdict: DataFrame, subject: str) -> Row:
    """Return the single row of ``verdict``, or raise :class:`ReconciliationError` if the check failed."""
    result = verdict.first()
    if not result["passed"]:
        raise ReconciliationError(
            f"the rebuild of {subject} differs: {result.asDict()}"
        )
    return result


@dataclass(frozen=True)
class TableComparison:
    """Reconciliation checks between a live table (old) and its rebuild (new).

    A *version* is a distinct combination of ``keys`` and ``time`` containing no nulls. The tables
    are unioned and aggregated together, so no check has to join them.
    """

    live: DataFrame
    rebuilt: DataFrame
    keys: Sequence[str]
    time: str

    @cached_property
    def cutoff(self) -> date | None:
        """The exclusive upper date bound for settled rows."""
        return get_settled_cutoff(self.live, self.time).first()["cutoff"]

    def counts(self, amount: Column | None = None) -> DataFrame:
        """Compare settled version counts, returning one row where ``passed`` is true if they match.

        If a decimal ``amount`` is given, its totals over all settled rows must also match to the cent.
        """
        amount_expr = lit(0) if amount is None else amount
        versions_df = (
            self._settled()
            .groupBy("_old", *self._version)
            .agg(F.sum(amount_expr).alias("_sum"))
        )
        metrics_df = versions_df.agg(
            *_sum_per_side("count", when(all_not_null(self.keys), 1)),
            *_sum_per_side("amount", col("_sum")),
        )
        passed = (col("old_count") == col("new_count")) & (
            F.round("old_amount", 2) == F.round("new_amount", 2)
        )
        result_df = metrics_df.select(
            lit(self.cutoff).cast("date").alias("cutoff"), "*", passed.alias("passed")
        )
        return (
            result_df.drop("old_amount", "new_amount") if amount is None else result_df
        )

    def totals(
        self, group_by: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        """Compare the settled totals of ``measures`` per group. Measures must have exact numeric types.

        ``passed`` is true if all of a group's totals match, and ``all_passed`` if every group passed.
        """
        sum_exprs = [
            column
            for name, value in measures.items()
            for column in _sum_per_side(name, value)
        ]
        totals_match = reduce(
            and_, (col(f"old_{name}") == col(f"new_{name}") for name in measures)
        )
        totals_df = materialize(
            self._settled()
            .groupBy(*group_by)
            .agg(*sum_exprs)
            .withColumn("passed", totals_match)
        )
        return totals_df.withColumn(
            "all_passed", totals_df.agg(bool_and("passed")).scalar()
        )

    def versions_by_day(self) -> DataFrame:
        """Count the versions on each side, and those found on only one side, per ``day``."""
        versions_df = _count_per_side(
            self._settled().filter(all_not_null(self.keys)), self._version
        )
        in_old = col("old_copies") > 0
        in_new = col("new_copies") > 0
        return versions_df.groupBy(self._day).agg(
            count_if(in_old).alias("old_count"),
            count_if(in_new).alias("new_count"),
            count_if(~in_new).alias("only_old"),
            count_if(~in_old).alias("only_new"),
            bool_and(in_old & in_new).alias("passed"),
        )

    def estimates_by_day(self, tolerance_percent: int = 10) -> DataFrame:
        """Estimate version counts per ``day`` and flag differences above the tolerance as ``suspect``.

        Only one sketch per day, side and task is shuffled, regardless of the number of versions.
        """
        keyed_df = (
            self._settled().filter(all_not_null(self.keys)).select("*", self._day)
        )
        sketches_df = build_distinct_sketches(keyed_df, ["day", "_old"], self._version)
        daily_df = sketches_df.groupBy("day").agg(
            *_sum_per_side("estimate", col("estimate"))
        )
        old_estimate = col("old_estimate")
        new_estimate = col("new_estimate")
        exceeds_tolerance = 100 * F.abs(
            old_estimate - new_estimate
        ) > tolerance_percent * greatest(old_estimate, new_estimate)
        return daily_df.withColumn("suspect", exceeds_tolerance)

    def differing_rows(self) -> DataFrame:
        """Return the distinct settled rows whose ``old_copies`` and ``new_copies`` differ."""
        row_counts_df = _count_per_side(self._settled(), self._shared)
        return row_counts_df.filter(col("old_copies") != col("new_copies"))

    def changed_columns(self, item_keys: Sequence[str]) -> DataFrame:
        """For each non-key column, count the items present on both sides whose set of values differs.

        Includes unsettled rows. ``keys_emptied`` counts the changed items whose rebuilt values are
        all null. Most items match on both sides, so only the mismatched ones are unpivoted.
        """
        value_cols = [name for name in self._shared if name not in item_keys]
        in_old = col("old_copies") > 0
        in_new = col("new_copies") > 0
        row_counts_df = materialize(
            _count_per_side(
                self._stacked().filter(all_not_null(item_keys)), self._shared
            )
        )
        items_df = row_counts_df.groupBy(*item_keys).agg(
            (bool_or(in_old) & bool_or(in_new)).alias("shared"),
            bool_or(in_old != in_new).alias("differs"),
        )
        mismatched_keys_df = items_df.filter("shared AND differs").select(*item_keys)

        string_cols = (col(name).cast("string") for name in value_cols)
        values_df = (
            lookup(row_counts_df, mismatched_keys_df, item_keys, "left_semi")
            .select(*item_keys, in_old.alias("old"), in_new.alias("new"), *string_cols)
            .unpivot([*item_keys, "old", "new"], value_cols, "column_name", "value")
            .groupBy(*item_keys, "column_name", "value")
            .agg(bool_or("old").alias("old"), bool_or("new").alias("new"))
        )
        column_diffs_df = values_df.groupBy(*item_keys, "column_name").agg(
            bool_or(col("old") != col("new")).alias("changed"),
            bool_or(col("new") & isnotnull("value")).alias("filled"),
        )
        compared_count_df = items_df.agg(count_if("shared").alias("keys_compared"))
        all_columns_df = compared_count_df.withColumn(
            "column_name", explode(lit(value_cols))
        )
        return (
            all_columns_df.unionByName(column_diffs_df, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                F.max("keys_compared").alias("keys_compared"),
                count_if("changed").alias("keys_changed"),
                count_if(col("changed") & ~col("filled")).alias("keys_emptied"),
            )
        )

    @property
    def _version(self) -> list[str]:
        return [*self.keys, self.time]

    @property
    def _shared(self) -> list[str]:
        return [name for name in self.live.columns if name in self.rebuilt.columns]

    @property
    def _day(self) -> Column:
        return col(self.time).cast("date").alias("day")

    def _stacked(self) -> DataFrame:
        old_df = self.live.select(*self._shared, lit(True).alias("_old"))
        return old_df.union(self.rebuilt.select(*self._shared, lit(False)))

    def _settled(self) -> DataFrame:
        return filter_settled_rows(self._stacked(), self.time, self.cutoff)


def _sum_per_side(name: str, value: Column) -> list[Column]:
    is_old = col("_old")
    return [
        total(when(is_old, value)).alias(f"old_{name}"),
        total(when(~is_old, value)).alias(f"new_{name}"),
    ]


def _count_per_side(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return combined_df.groupBy(*columns).agg(*_sum_per_side("copies", lit(1)))
