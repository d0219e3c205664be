"""Parse raw JSON documents and explode their arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    when,
)
from pyspark.sql.types import VariantType

from terrace.functions.json_values import JsonValue, json_type
from terrace.functions.outsized_json import to_variants

SOURCE_COLUMN = "src"
DOCUMENT = JsonValue("_document", "$[0]")
ELEMENT = JsonValue("_element")

_LOWEST_LIMIT = 1000
# Matches text with no run of over 38 digits and no three-digit exponent. In Java, explicit character lists
# and greedy quantifiers are much faster than ranges and possessive ones; atomic groups prevent backtracking.
_SAFE_NUMBERS_PATTERN = (
    r"\A(?>\D*)(?:[0123456789.]{1,38}+(?![0123456789.]|[eE][+-]?\d{3})\D*)*+\z"
)


def once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer won't inline it into later filters."""
    return explode(F.array(value))


def parse_documents(raw_df: DataFrame) -> DataFrame:
    """Parse ``src`` once per row and expose the result as :data:`DOCUMENT`.

    A row is readable if ``src`` is exactly one RFC 8259 object, ignoring whitespace, with no
    trailing commas, single quotes or duplicate keys. For other rows, every path evaluates to null.

    Spark's parser enforces these rules but ignores any content after the first value. To detect
    trailing content, the text is parsed as ``[<src>,<hash of src>]``: the hash is the second
    element only if ``src`` was exactly one value.

    Only text that may have hit a limit of Spark's parser is reparsed in Python: long text that
    was rejected, or text that appears to contain a number Spark would round.
    """
    checksum_sql = f"xxhash64({SOURCE_COLUMN})"
    parsed = expr(
        f"try_parse_json(concat('[', {SOURCE_COLUMN}, ',', {checksum_sql}, ']'))"
    )
    validated = expr(
        f"""CASE WHEN try_variant_get(_parsed, '$[1]', 'bigint') = {checksum_sql}
                  AND try_variant_get(_parsed, '$[0]', 'struct<>') IS NOT NULL THEN _parsed END"""
    )
    validated_df = raw_df.withColumn("_parsed", parsed).withColumn(
        "_intact", once(validated)
    )
    needs_reparse = when(
        isnull("_intact"), octet_length(SOURCE_COLUMN) > _LOWEST_LIMIT
    ).otherwise(~col(SOURCE_COLUMN).rlike(_SAFE_NUMBERS_PATTERN))
    reparsed = arrow_udf(to_variants, VariantType())(
        when(needs_reparse, make_valid_utf8(SOURCE_COLUMN))
    )
    parsed_df = validated_df.withColumn("_reread", reparsed).withColumn(
        DOCUMENT.column, once(coalesce("_reread", "_intact"))
    )
    return parsed_df.drop("_parsed", "_intact", "_reread")


def is_readable() -> Column:
    """Return a predicate for the rows that :func:`parse_documents` parsed successfully."""
    return col(DOCUMENT.column).isNotNull()


def flatten(
    df: DataFrame, array: JsonValue, *keep_cols: Column | str, outer: bool = False
) -> DataFrame:
    """Explode ``array`` into rows of ``keep_cols``, ``element_index`` and :data:`ELEMENT`.

    Rows with an empty array or a non-array value are dropped, or with ``outer`` produce one row
    with a null element. ``keep_cols`` are evaluated once per input row, not once per element.
    """
    parents_df = df.select(*keep_cols, array.elements().alias("_elements"))
    # With an inner explode, Spark would infer a filter that evaluates each array two more times.
    elements = posexplode_outer("_elements").alias("element_index", ELEMENT.column)
    exploded_df = parents_df.select("*", elements).drop("_elements")
    return exploded_df if outer else exploded_df.filter(isnotnull("element_index"))


def flatten_outer(
    df: DataFrame, value: JsonValue, *keep_cols: Column | str
) -> DataFrame:
    """Explode a JSON ``value`` of any type by one level, preserving every input row.

    Arrays produce one row per ``element_index`` and objects one row per ``element_key``, each with
    ``element_type`` and ``element_json``. Other values produce one row with all four columns null.
    """
    parents_df = df.select(*keep_cols, value.variant().alias("_value"))
    children_df = df.sparkSession.tvf.variant_explode_outer(col("_value").outer())
    exploded_df = parents_df.lateralJoin(
        children_df.toDF("element_index", "element_key", ELEMENT.column)
    )
    element_cols = {
        "element_index": when(isnull("element_key"), col("element_index")),
        "element_type": json_type(col("_json")),
        "element_json": col("_json"),
    }
    return (
        exploded_df.withColumn("_json", ELEMENT.json())
        .withColumns(element_cols)
        .drop("_value", "_json", ELEMENT.column)
    )
