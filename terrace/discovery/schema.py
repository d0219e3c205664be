"""What raw documents really contain, and where that has drifted from the field mapping."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    count_distinct,
    create_map,
    explode,
    lit,
    make_valid_utf8,
)

from terrace.functions.outsized_json import JsonNumber, parse_json_objects
from terrace.operators.documents import (
    DOCUMENT,
    ELEMENT,
    SOURCE_COLUMN,
    flatten,
    parse_documents,
)
from terrace.plans.spec import FeedSpec

# The JSON type of each Python type in a document that was read.
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}

_PATH_STATS_SCHEMA = (
    "json_path string, json_type string, occurrences bigint, document_count bigint, "
    "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
)


def profile_json_paths(raw: DataFrame) -> DataFrame:
    """Every ``json_path`` and ``json_type`` at any depth: how often, in how many documents, and when.

    A path is written like ``/products/*/sku``. SQL can't recurse within a row, and would have to
    shuffle every path of every document to count documents. Walking each Arrow batch in Python
    needs one pass whatever the depth, and shuffles only one row for each path and batch.
    """
    return (
        raw.select(make_valid_utf8(SOURCE_COLUMN).alias(SOURCE_COLUMN), "loaded_at")
        .mapInArrow(_profile_batches, _PATH_STATS_SCHEMA)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("document_count").alias("document_count"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def detect_header_drift(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """For each store, the element keys that are ``unmapped`` and the mapped ones that are ``missing``.

    Nearly all elements of an upload have the same keys, so each list of keys is compared with the
    mapping once for each upload.
    """
    mapped = lit([field.path[0] for field in spec.fields if field.in_element])
    upload = ("store_id", "raw_id", "loaded_at")
    shapes = (
        flatten(parse_documents(raw), DOCUMENT.at(*spec.array), *upload)
        .groupBy(*upload, ELEMENT.keys().alias("keys"))
        .count()
    )
    drift = create_map(
        lit("unmapped"),
        array_except("keys", mapped),
        lit("missing"),
        array_except(mapped, "keys"),
    )
    return (
        shapes.select("*", explode(drift).alias("drift_kind", "headers"))
        .withColumn("header", explode("headers"))
        .groupBy("store_id", "header", "drift_kind")
        .agg(
            F.sum("count").alias("element_count"),
            count_distinct("raw_id").alias("upload_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # In order of arrival, a path's first and last sightings are its least and greatest times.
        batch = batch.sort_by("loaded_at")
        values, documents, first, last = Counter(), Counter(), {}, {}
        for position, document in enumerate(parse_json_objects(batch[SOURCE_COLUMN])):
            found = _extract_typed_paths(document or {})
            values.update(found)
            for typed_path in set(found):
                documents[typed_path] += 1
                first.setdefault(typed_path, position)
                last[typed_path] = position
        if values:
            yield pa.record_batch(
                {
                    # A key may hold half of a surrogate pair, which UTF-8 has no form for.
                    "json_path": [
                        path.encode(errors="replace").decode() for path, _ in values
                    ],
                    "json_type": [kind for _, kind in values],
                    "occurrences": list(values.values()),
                    "document_count": [documents[key] for key in values],
                    "first_loaded_at": batch["loaded_at"].take(
                        [first[key] for key in values]
                    ),
                    "last_loaded_at": batch["loaded_at"].take(
                        [last[key] for key in values]
                    ),
                }
            )


def _extract_typed_paths(document: dict) -> list[tuple[str, str]]:
    found, unopened = [], [("", document)]
    while unopened:
        path, parent = unopened.pop()
        children = (
            parent.items()
            if isinstance(parent, dict)
            else (("*", item) for item in parent)
        )
        for key, value in children:
            found.append((f"{path}/{key}", _JSON_TYPES[type(value)]))
            if isinstance(value, (dict, list)):
                unopened.append((f"{path}/{key}", value))
    return found
