"""Flatten product bundles, which can be nested to any depth."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, make_valid_utf8, try_multiply

from terrace.functions import casts
from terrace.functions.outsized_json import as_text, parse_json_objects
from terrace.operators.documents import SOURCE_COLUMN

_COMPONENT_SCHEMA = "raw_id bigint, id string, item_index int, bundle_sku string, position string, sku string"
_COMPONENT_ARROW_TYPES = (
    pa.int64(),
    pa.string(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.string(),
    pa.list_(pa.string()),
)


def flatten_bundles(raw_df: DataFrame) -> DataFrame:
    """Return one row for each leaf product in an ordered bundle.

    ``position`` is the path of array indexes below the order item, such as ``/0/2``. ``units`` is
    the product of the quantities along that path, or null if any can't be parsed. SQL can't recurse
    within a row, so the few documents that may contain a bundle are traversed in one Arrow pass.
    """
    # The "bundle" key may use Unicode escapes; those for its letters all start with these prefixes.
    candidates_df = raw_df.filter(
        col(SOURCE_COLUMN).contains("bundle") | col(SOURCE_COLUMN).rlike(r"\\u00[67]")
    )
    documents = candidates_df.select(
        col("raw_id").cast("bigint"),
        make_valid_utf8(SOURCE_COLUMN).alias(SOURCE_COLUMN),
    )
    products = documents.mapInArrow(
        _flatten_bundle_batches, f"{_COMPONENT_SCHEMA}, quantities array<string>"
    )
    units = aggregate(
        casts.to_integer_array("quantities"),
        lit(1).cast("bigint"),
        lambda acc, x: try_multiply(acc, x),
    )
    return products.withColumn("units", units).drop("quantities")


def _flatten_bundle_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (raw_id, _text(order, "id"), index, _text(item, "sku"), *product)
            for raw_id, order in zip(
                batch["raw_id"].to_pylist(), parse_json_objects(batch[SOURCE_COLUMN])
            )
            for index, item in enumerate(_get_array(order, "products"))
            for product in _iter_leaf_products(item)
        ]
        if rows:
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*rows), _COMPONENT_ARROW_TYPES)
            ]
            yield pa.record_batch(columns, list(map(str, range(len(columns)))))


def _iter_leaf_products(
    item: Any,
) -> Iterator[tuple[str, str | None, list[str | None]]]:
    """Yield the position, SKU and quantities along the path for each leaf product nested in ``item``."""
    stack = [("", item, [])]
    while stack:
        position, product, ancestor_quantities = stack.pop()
        quantities, children = [
            *ancestor_quantities,
            _text(product, "quantity"),
        ], _get_array(product, "bundle")
        stack += (
            (f"{position}/{index}", child, quantities)
            for index, child in enumerate(children)
        )
        if position and not children:
            yield position, _text(product, "sku"), quantities


def _get_array(value: Any, key: str) -> list:
    field_value = value.get(key) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, list) else []


def _text(value: Any, key: str) -> str | None:
    return as_text(value.get(key)) if isinstance(value, dict) else None
