"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.llm.kernels.arrays import run_start_mask, lengths_to_offsets

BATCH_SIZE = 1 << 20

Columns = Mapping[str, Any]
Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object that is lazily initialized once per Python worker and reused across tasks.

    Its arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary. The
    object may cache state for performance, but that state must not affect results.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, creating it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, casting its output to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        # Workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Apply ``func`` to batches containing about ``size`` bytes or list elements of the column ``by``.

    Oversized rows are not split. Columns in ``schema`` that ``func`` doesn't return are passed through.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, by, size):
            yield {**dict(zip(batch.column_names, batch.columns)), **func(batch)}

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    key: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Apply ``func`` to batches of about ``size`` bytes, sorted by the integer column ``key``.

    Groups are never split, so the caller must bound their size. Unlike with ``applyInArrow``, small
    groups are batched into a single call.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        remainder = None
        for batch in batches:
            buffer = (
                batch if remainder is None else pa.concat_batches([remainder, batch])
            )
            offsets = np.append(
                np.flatnonzero(run_start_mask(buffer[key].to_numpy())), buffer.num_rows
            )
            *complete_ranges, (last_start, _) = split_ranges_by_size(
                np.diff(offsets) * (buffer.nbytes // buffer.num_rows), size
            )
            for start, end in complete_ranges:
                yield func(buffer[offsets[start] : offsets[end]])
            remainder = buffer[offsets[last_start] :]
        if remainder is not None:
            yield func(remainder)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns | None],
    schema: str,
    key: str,
) -> DataFrame:
    """Cogroup both sides by ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Either batch may be empty, and ``func`` may return None to emit no rows.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(table: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            [column.combine_chunks() for column in table.columns], table.column_names
        )

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if (columns := func(to_batch(left_table), to_batch(right_table))) is None:
            return arrow_schema.empty_table()
        return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
            arrow_schema
        )

    # Re-alias the right side's columns to avoid ambiguous references when it is derived from the left.
    return (
        left.groupBy(key)
        .cogroup(right.toDF(*right.columns).groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes or list elements of the column ``by``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        for start, end in split_ranges_by_size(
            length_fn(batch[by]).fill_null(0).to_numpy(), size
        ):
            yield batch[start:end]


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into index ranges that each total less than ``limit``, excluding the range's last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))
