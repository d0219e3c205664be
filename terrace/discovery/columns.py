"""Column profiling for typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from terrace.functions.amounts import is_finite, total


def value_counts(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct value per ``column_name``, using one scan and one shuffle.

    Each value is stored in whichever of ``text``, ``whole``, ``number``, ``time`` and ``other`` apply
    to its data type. The remaining columns are null.
    """
    unpivoted_df = df.select(inline(array(*map(_to_value_struct, df.schema))))
    return unpivoted_df.groupBy(*unpivoted_df.columns).count()


def is_non_null_value() -> Column:
    """Return whether a :func:`value_counts` row represents a non-null value."""
    return greatest(
        *(isnotnull(column) for column in ("text", "number", "time", "other"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and min/max.

    Depending on the column's type, min/max covers finite numbers, timestamps or string lengths.
    """
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    counts = value_counts(df).unionByName(column_names_df, allowMissingColumns=True)
    is_non_null = is_non_null_value()
    finite_number = when(is_finite(col("number")), col("number"))
    return counts.groupBy("column_name").agg(
        total("count").alias("row_count"),
        total(when(~is_non_null, col("count"))).alias("null_count"),
        count_if(is_non_null).alias("distinct_count"),
        F.max(when(is_non_null, col("count")).otherwise(0)).alias("top_count"),
        F.min(finite_number).alias("min_number"),
        F.max(finite_number).alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.min(length("text")).alias("min_length"),
        F.max(length("text")).alias("max_length"),
    )


def _to_value_struct(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    is_string = isinstance(data_type, StringType)
    is_integer = isinstance(data_type, IntegralType)
    is_temporal = isinstance(data_type, (DateType, TimestampNTZType))
    # Values that no other field can represent exactly are compared by their string representation.
    is_other = not (
        is_string
        or is_integer
        or is_temporal
        or isinstance(data_type, (FloatType, DoubleType))
    )

    def cast_or_null(name: str, matches_type: bool, target_type: str) -> Column:
        return (value if matches_type else lit(None)).cast(target_type).alias(name)

    return struct(
        lit(field.name).alias("column_name"),
        cast_or_null("text", is_string, "string"),
        cast_or_null("whole", is_integer, "bigint"),
        cast_or_null("number", isinstance(data_type, NumericType), "double"),
        cast_or_null("time", is_temporal, "timestamp_ntz"),
        cast_or_null("other", is_other, "string"),
    )
