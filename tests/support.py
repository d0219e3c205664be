"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.sources.catalog import CatalogEntry
from terrace.sources.table import Table


def get_data_dir(name: str) -> str:
    """Return the path of a data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, optionally selecting DataFrame columns first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = _table_to_multiset(actual)
    expected_rows = _table_to_multiset(expected)
    extra = _sort_rows(actual_rows - expected_rows)
    missing = _sort_rows(expected_rows - actual_rows)
    assert len(extra) == len(
        missing
    ), f"{len(actual)} rows for {len(expected)}: {extra[:3]} {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_after(command: str, table: Table, suffix: str = "") -> Iterator[None]:
    """Inject and expect a crash right after a catalog command on a table or its auxiliary table."""
    original_method = getattr(CatalogEntry, command)

    def run_then_crash(entry: CatalogEntry, *args, **kwargs) -> None:
        original_method(entry, *args, **kwargs)
        if entry.name == table.name + suffix:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(CatalogEntry, command, run_then_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def files_of(table: Table, *partitions: str) -> set[tuple]:
    """Return the name and modification time of each file in a table or the given partitions."""
    df = table.read(partitions or None)
    return set(
        to_multiset(df, "_metadata.file_name", "_metadata.file_modification_time")
    )


def rewritten_share(table: Table, files_before: set[tuple]) -> float:
    """Return the fraction of a table's rows stored in files that are not in ``files_before``."""
    row_counts = to_multiset(
        table.read(), "_metadata.file_name", "_metadata.file_modification_time"
    )
    return (
        sum(count for file, count in row_counts.items() if file not in files_before)
        / row_counts.total()
    )


def at(text: str) -> datetime:
    """Parse an ISO timestamp with the year omitted as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _table_to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Counter) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows.elements(), key=sort_key)


def _close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
