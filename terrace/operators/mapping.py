"""Normalize JSON documents into columns using a field mapping, then cast the columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from terrace.functions.casts import Cast
from terrace.functions.json_values import JsonValue, PathSegment
from terrace.functions.quoting import quote_name
from terrace.operators.documents import (
    DOCUMENT,
    ELEMENT,
    SOURCE_COLUMN,
    flatten,
    is_readable,
    parse_documents,
)


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON path to an output column, with an optional cast."""

    name: str
    path: tuple[PathSegment, ...]
    in_element: bool
    cast: Cast | None = None


def from_document(name: str, *path: PathSegment, cast: Cast | None = None) -> Field:
    """Define a document-level field, repeated for each element. ``path`` defaults to ``name``."""
    return Field(name, path or (name,), False, cast)


def from_element(name: str, *path: PathSegment, cast: Cast | None = None) -> Field:
    """Define a field extracted from each array element. ``path`` defaults to ``name``."""
    return Field(name, path or (name,), True, cast)


def project(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract ``fields`` from each raw row's document and append them as uncast string columns."""
    field_cols = (DOCUMENT.at(*field.path).text().alias(field.name) for field in fields)
    return parse_documents(raw_df).select(*raw_df.columns, *field_cols)


def normalize(
    raw_df: DataFrame,
    array_path: Sequence[PathSegment],
    fields: Sequence[Field],
    outer: bool = False,
    corrupt_col: str | None = None,
) -> DataFrame:
    """Explode each document's array at ``array_path`` and extract ``fields`` as uncast strings.

    For traceability, rows keep all raw columns except ``src`` and gain ``element_index``.
    With ``outer``, a document with no elements also produces one row. No shuffle is required.

    ``corrupt_col`` names an optional corrupt record column. If set, each unparseable raw row
    produces one row with a struct of its ``src`` in that column, which is null for all other rows.
    """
    keep_cols = [name for name in raw_df.columns if name != SOURCE_COLUMN]
    document_cols = _texts(
        DOCUMENT, [field for field in fields if not field.in_element]
    )
    element_cols = _texts(ELEMENT, [field for field in fields if field.in_element])
    output_cols = [*keep_cols, "element_index", *(field.name for field in fields)]
    parsed_df = parse_documents(raw_df)
    if corrupt_col is None:
        elements_df = flatten(
            parsed_df.filter(is_readable()),
            DOCUMENT.at(*array_path),
            *keep_cols,
            *document_cols,
            outer=outer,
        )
    else:
        corrupt_record = when(~is_readable(), struct(SOURCE_COLUMN)).alias(corrupt_col)
        elements_df = flatten(
            parsed_df,
            DOCUMENT.at(*array_path),
            *keep_cols,
            *document_cols,
            corrupt_record,
            outer=True,
        )
        elements_df = elements_df.filter(
            lit(outer) | isnotnull("element_index") | isnotnull(corrupt_col)
        )
        output_cols.append(corrupt_col)
    return elements_df.select("*", *element_cols).select(*map(quote_name, output_cols))


def cast_fields(
    df: DataFrame, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Cast the ``fields`` present in ``df`` and pass all other columns through.

    Values that can't be cast become null, or fail the job if ``strict`` is set.
    """
    cast_fn = _cast_or_fail if strict else _cast
    return df.withColumns(
        {field.name: cast_fn(field) for field in _get_castable_fields(df, fields)}
    )


def find_cast_errors(
    df: DataFrame, fields: Sequence[Field], *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``column_name`` and ``bad_value`` for each value that fails a strict cast."""
    error_structs = (
        struct(
            lit(f.name).alias("column_name"),
            when(_is_cast_failure(f), df[f.name]).alias("bad_value"),
        )
        for f in _get_castable_fields(df, fields)
    )
    return df.select(*keep_cols, inline(array(*error_structs))).filter(
        col("bad_value").isNotNull()
    )


def _texts(value: JsonValue, fields: Sequence[Field]) -> list[Column]:
    return (
        [value.texts([tuple(f.path) for f in fields]).alias(*(f.name for f in fields))]
        if fields
        else []
    )


def _get_castable_fields(df: DataFrame, fields: Sequence[Field]) -> list[Field]:
    return [field for field in fields if field.cast and field.name in df.columns]


def _cast(field: Field) -> Column:
    return field.cast(field.name)


def _is_cast_failure(field: Field) -> Column:
    return col(field.name).isNotNull() & _cast(field).isNull()


def _cast_or_fail(field: Field) -> Column:
    error_message = concat(lit(f"{field.name} can't be cast from: "), col(field.name))
    return coalesce(
        _cast(field), when(col(field.name).isNotNull(), raise_error(error_message))
    )
