"""Gathering the small files that frequent appends leave into one partition for each day."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from terrace.errors import ReconciliationError
from terrace.functions.amounts import total
from terrace.functions.quoting import quote_name
from terrace.operators.joins import broadcast_if_few, lookup
from terrace.session import materialize
from terrace.sources.layout import PARTITION_COLUMN, Layout
from terrace.sources.table import Table

TARGET_FILE_BYTES = 256 * 2**20

# The names of the partitions that a compaction writes.
COMPACTED_PARTITION_PATTERN = r"^(\d{4}-\d\d-\d\d|none)$"

_VARIABLE_LENGTH_TYPES = (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)


def get_daily_file_stats(rows: DataFrame, time: str) -> DataFrame:
    """For each ``day`` of a table scan: its ``row_count``, its ``files`` and its share of ``bytes``.

    ``memory_bytes`` is about what its rows take up when they aren't compressed.
    """
    pieces = rows.groupBy(
        col(time).cast("date").alias("day"),
        "_metadata.file_path",
        "_metadata.file_size",
    ).agg(
        count("*").alias("count"),
        F.sum(_estimate_row_bytes(rows)).alias("memory_bytes"),
    )
    files = pieces.groupBy("file_path").agg(F.sum("count").alias("file_rows"))
    return (
        pieces.join(files, "file_path")
        .groupBy("day")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("files"),
            F.sum(col("count") / col("file_rows") * col("file_size")).alias("bytes"),
            F.sum("memory_bytes").alias("memory_bytes"),
        )
    )


def get_uncompacted_partitions(table: Table) -> set[str]:
    """The partitions that wait to be compacted, without a batch that its writer may write again."""
    last_batch = table.marks().get("last_batch")
    unfinished = {str(last_batch + 1)} if last_batch is not None else set()
    return {
        name
        for name in table.partitions()
        if not re.match(COMPACTED_PARTITION_PATTERN, name)
    } - unfinished


def compact_by_day(
    table: Table,
    time: str,
    file_bytes: int = TARGET_FILE_BYTES,
    loose: set[str] | None = None,
) -> None:
    """Move the rows of all or some ``loose`` partitions into partitions named after the day of ``time``.

    Days that were compacted before and gained no rows are left alone. A day gets as many files as
    its size calls for, but never more than it had. The rewrite is counted against the original
    before it is published, and a stop at any point leaves a complete table. Partitions that are
    added meanwhile stay as they are.

    Each file is written by a task of its own, which holds the file's rows in memory. So ``file_bytes``
    bounds their size before compression as well as after it.

    A stream takes rewritten files for new ones; :func:`terrace.streaming.capture.compact_raw` sees
    to it that a feed's capture doesn't.
    """
    loose = get_uncompacted_partitions(table) if loose is None else loose
    if not loose:
        return
    scope = loose | Layout.by_day(time).partitions_of(table.read(loose))
    arranged = _repartition_by_day(table.read(scope), time, file_bytes)
    # The promotion copies these files, and would make several of one that its tasks could share.
    compacted = replace(table.sibling("_compacted"), splittable=False).replace(arranged)
    before = table.read(scope).count()
    after = compacted.read().count()
    if before != after:
        raise ReconciliationError(
            f"compacting {table.name} turned {before} rows into {after}"
        )
    table.promote(compacted, scope)


def _repartition_by_day(rows: DataFrame, time: str, file_bytes: int) -> DataFrame:
    """Give rows their day's partition and bring together those that are to share a file."""
    file_counts = materialize(get_daily_file_stats(rows, time)).select(
        Layout.by_day("day").partition().alias(PARTITION_COLUMN),
        least("files", ceil(greatest("bytes", "memory_bytes") / file_bytes)).alias(
            "_files"
        ),
    )
    days, files = file_counts.agg(count("*"), total("_files")).first()
    # The files are numbered through, as a hash would deal some tasks several. This window has a row a day.
    file_counts = file_counts.withColumn(
        "_first", F.sum("_files").over(Window.orderBy(PARTITION_COLUMN)) - col("_files")
    )
    # The position in the old file spreads a day's rows evenly, even if many of them are equal.
    position = xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = rows.withColumns(
        {PARTITION_COLUMN: Layout.by_day(time).partition(), "_position": position}
    )
    return (
        lookup(placed, broadcast_if_few(file_counts, days), [PARTITION_COLUMN], "inner")
        .repartitionById(
            max(files, 1), (col("_first") + pmod("_position", "_files")).cast("int")
        )
        .drop("_position", "_files", "_first")
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """About the size of a row in memory: eight bytes for each column, and its longer values as text."""
    names = (
        quote_name(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    lengths = (
        coalesce(octet_length(col(name).cast("string")), lit(0)) for name in names
    )
    return sum(lengths, lit(8 * len(rows.columns)).cast("bigint"))
