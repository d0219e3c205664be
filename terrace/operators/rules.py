"""Data quality rules: aggregate failure counts per suite and label rows with the rules they fail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnan,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from terrace.functions.amounts import total
from terrace.operators.joins import all_not_null, lookup

_RESULT_TYPE = "struct<name:string,rule:string,column:string,checked:bigint,failed:bigint,success:boolean>"
RESULTS_TYPE = f"array<{_RESULT_TYPE}>"
_RULE_TABLE_SCHEMA = (
    "rule_id bigint, suite string, rule_kind string, target_column string, min_value double, "
    "max_value double, allowed array<string>, regex_text string, rule_name string"
)


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column. All kinds except ``not_null`` skip null values.

    ``not_null``
        The value is not null.
    ``unique``
        The value, combined with the ``along_with`` columns, is unique across rows.
    ``between``
        The number is within the inclusive bounds. A missing bound is unbounded, and NaN fails.
    ``in_set``
        The string is one of ``allowed``.
    ``matches``
        The entire string matches the Java regular expression ``pattern``.
    ``satisfies``
        The SQL ``condition`` evaluates to true for the row.
    """

    name: str
    kind: str
    column: str | None
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] | None = None
    pattern: str | None = None
    along_with: tuple[str, ...] = ()
    condition: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the rule reads."""
        return (self.column, *self.along_with)

    def fits(self, df: DataFrame) -> bool:
        """Check that the kind is known, the columns exist with compatible types, and required options are set."""
        if not set(self.columns) <= set(df.columns):
            return False
        data_type = df.schema[self.column].dataType
        match self.kind:
            case "not_null" | "unique":
                return True
            case "between":
                return isinstance(data_type, NumericType)
            case "in_set":
                return isinstance(data_type, StringType) and self.allowed is not None
            case "matches":
                return isinstance(data_type, StringType) and _is_valid_regex(
                    df.sparkSession, self.pattern
                )
            case "satisfies":
                return self.condition is not None
        return False

    def checks(self) -> Column:
        """Return a predicate for the rows that the rule evaluates."""
        return lit(True) if self.kind == "not_null" else all_not_null(self.columns)

    def fails(self) -> Column:
        """Return a predicate for failing rows. Always false for ``unique``, which needs an aggregation."""
        value = col(self.column)
        match self.kind:
            case "not_null":
                return value.isNull()
            case "between":
                is_valid = ~isnan(value)
                if self.min_value is not None:
                    is_valid &= value >= self.min_value
                if self.max_value is not None:
                    is_valid &= value <= self.max_value
            case "in_set":
                is_valid = value.isin(list(self.allowed))
            case "matches":
                is_valid = value.rlike(_whole(self.pattern))
            case "satisfies":
                is_valid = coalesce(expr(self.condition), lit(False))
            case _:
                is_valid = lit(True)
        return self.checks() & ~is_valid


@dataclass(frozen=True)
class Suite:
    """A named list of rules."""

    name: str
    rules: tuple[Rule, ...] = ()

    @classmethod
    def stored(cls, rules_df: DataFrame, name: str) -> Suite:
        """Load a suite from a rules table. Its rules are named and ordered by ``rule_id``.

        Rules are hand-written configuration and are compiled into the expressions of a single
        query, so they are collected to the driver rather than joined.
        """
        rule_rows = rules_df.filter(col("suite") == name).collect()
        rules = (
            Rule(
                name=str(row.rule_id),
                kind=row.rule_kind,
                column=row.target_column,
                min_value=row.min_value,
                max_value=row.max_value,
                allowed=_drop_nulls(row.allowed),
                pattern=row.regex_text,
            )
            for row in sorted(rule_rows, key=lambda row: row.rule_id)
        )
        return cls(name, tuple(rules))

    @property
    def columns(self) -> list[str]:
        """The columns that the rules read."""
        return list(
            dict.fromkeys(column for rule in self.rules for column in rule.columns)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the suite in the schema that :meth:`stored` reads, plus a ``rule_name`` column."""
        rows = [
            (
                rule_id,
                self.name,
                rule.kind,
                rule.column,
                *_bounds(rule),
                rule.allowed,
                rule.pattern,
                rule.name,
            )
            for rule_id, rule in enumerate(self.rules, start=1)
        ]
        return spark.createDataFrame(rows, _RULE_TABLE_SCHEMA)

    def evaluate(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per group with ``by``, ``suite``, ``success`` and an array of ``results``.

        Each result holds the rule's ``name``, its kind as ``rule``, its ``column``, the ``checked``
        and ``failed`` row counts, and ``success``. An inapplicable rule fails with null counts.
        All rules share one scan, except ``unique`` rules, which each scan their own columns.
        """
        applicable_rules = {
            i: rule for i, rule in enumerate(self.rules) if rule.fits(df)
        }
        count_exprs = [count("*").alias("rows")]
        for i, rule in applicable_rules.items():
            count_exprs.append(count_if(rule.checks()).alias(f"checked_{i}"))
            count_exprs.append(count_if(rule.fails()).alias(f"failed_{i}"))
        counts_df = df.groupBy(*by).agg(*count_exprs)

        duplicate_dfs = [
            _find_duplicates(df, rule, by).select(
                *by, col("count").alias(f"failed_{i}")
            )
            for i, rule in applicable_rules.items()
            if rule.kind == "unique"
        ]
        if duplicate_dfs:
            sum_exprs = [
                total(name).alias(name) for name in counts_df.columns if name not in by
            ]
            counts_df = (
                reduce(_stack, duplicate_dfs, counts_df).groupBy(*by).agg(*sum_exprs)
            )

        results = array(
            *(
                _build_result_struct(rule, i, i in applicable_rules)
                for i, rule in enumerate(self.rules)
            )
        )
        return counts_df.withColumn("results", results.cast(RESULTS_TYPE)).select(
            *by,
            lit(self.name).alias("suite"),
            (~array_contains("results.success", False)).alias("success"),
            "results",
        )

    def label(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add ``failed_rules``, the comma-separated names of the rules that each row fails.

        The column is empty for rows that pass every rule. ``unique`` is checked within each ``by``
        group, and inapplicable rules are ignored.
        """
        labelled_df, failed_rule_names = df, []
        for i, rule in enumerate(rule for rule in self.rules if rule.fits(df)):
            is_violation = rule.fails()
            if rule.kind == "unique":
                duplicates_df = _find_duplicates(df, rule, by).withColumnRenamed(
                    "count", f"_copies_{i}"
                )
                labelled_df = lookup(
                    labelled_df, duplicates_df, duplicates_df.columns[:-1]
                )
                is_violation = isnotnull(f"_copies_{i}")
            failed_rule_names.append(when(is_violation, rule.name))
        return labelled_df.select(
            *df.columns, concat_ws(",", *failed_rule_names).alias("failed_rules")
        )


def _build_result_struct(rule: Rule, rule_index: int, is_applicable: bool) -> Column:
    checked, failed = (
        col(f"{c}_{rule_index}") if is_applicable else lit(None)
        for c in ("checked", "failed")
    )
    labels = (lit(text) for text in (rule.name, rule.kind, rule.column))
    return struct(*labels, checked, failed, failed.eqNullSafe(0)).cast(_RESULT_TYPE)


def _find_duplicates(df: DataFrame, rule: Rule, by: Sequence[str]) -> DataFrame:
    grouped = df.filter(rule.checks()).groupBy(*dict.fromkeys((*by, *rule.columns)))
    return grouped.count().filter(col("count") > 1)


def _stack(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def _bounds(rule: Rule) -> list[float | None]:
    return [
        None if bound is None else float(bound)
        for bound in (rule.min_value, rule.max_value)
    ]


def _drop_nulls(values: list[str | None] | None) -> tuple[str, ...] | None:
    return (
        None
        if values is None
        else tuple(value for value in values if value is not None)
    )


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _is_valid_regex(spark: SparkSession, pattern: str | None) -> bool:
    """Validate the pattern by running it in Spark, since Python and Java regex syntax differ."""
    if pattern is None:
        return False
    try:
        probe_query = (
            "SELECT text RLIKE :bare, text RLIKE :whole FROM VALUES ('') AS trial(text)"
        )
        spark.sql(
            probe_query, args={"bare": pattern, "whole": _whole(pattern)}
        ).collect()
    except PySparkException:
        return False
    return True
