"""Partitioning schemes for stored tables. A partition is the unit of rewrite."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, pmod, xxhash64

from terrace.functions.quoting import quote_name

PARTITION_COLUMN = "partition_key"


@dataclass(frozen=True)
class Layout:
    """Derives a row's partition name from a *prefix*, such as a month, and a hash bucket of its ``keys``.

    ``expression`` computes the prefix from ``columns``. With more than one bucket, the name is
    ``<prefix>.<bucket>``. ``buckets`` is the initial bucket count; keyed writes increase it as the
    table grows, and the current count is stored in the table's metadata.

    The partition count is bounded by the date range and the bucket count, never by the row count,
    so partition lists are small enough to collect when planning a write.
    """

    columns: tuple[str, ...]
    expression: str
    keys: tuple[str, ...] = ()
    buckets: int = 1

    @classmethod
    def by_day(cls, column: str) -> Layout:
        """Partition by day, formatted as ``yyyy-MM-dd``."""
        return cls((column,), f"CAST({quote_name(column)} AS DATE)")

    @classmethod
    def by_month(cls, column: str) -> Layout:
        """Partition by month, formatted as ``yyyy-MM``."""
        return cls(
            (column,), f"left(CAST(CAST({quote_name(column)} AS DATE) AS STRING), 7)"
        )

    @classmethod
    def by_value(cls, column: str) -> Layout:
        """Partition by a low-cardinality column, such as a load number."""
        return cls((column,), quote_name(column))

    @classmethod
    def by_hash(cls, *keys: str, buckets: int = 1) -> Layout:
        """Partition by hash bucket only, for tables whose changes don't cluster in time."""
        return cls((), "'all'", keys, buckets)

    def bucketed(self, *keys: str, buckets: int = 1) -> Layout:
        """Return this layout sub-partitioned by a hash of ``keys``, so updating a key rewrites less data."""
        return replace(self, keys=keys, buckets=buckets)

    def partition(self) -> Column:
        """Return the partition name expression. The prefix is ``none`` where ``expression`` is null."""
        return concat(self._section(), self._bucket())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return _collect_distinct_values(df, self.partition())

    def is_decided_by(self, keys: Collection[str]) -> bool:
        """Return whether rows with equal ``keys`` always belong to the same partition."""
        return {*self.columns, *(self.keys if self.buckets > 1 else ())} <= set(keys)

    def possible(
        self, partitions: set[str], batch_df: DataFrame, keys: Collection[str]
    ) -> set[str]:
        """Prune ``partitions`` to those that may contain rows matching ``batch_df`` on ``keys``."""
        if self.is_decided_by(keys):
            return partitions & self.partitions_of(batch_df)
        if self.buckets > 1 and set(self.keys) <= set(keys):
            buckets = _collect_distinct_values(batch_df, self._bucket())
            return {name for name in partitions if name[name.rindex(".") :] in buckets}
        if self.columns and set(self.columns) <= set(keys):
            prefixes = _collect_distinct_values(batch_df, self._section())
            return {name for name in partitions if self._section_of(name) in prefixes}
        return partitions

    def overlapping(
        self, partitions: set[str], column: str, start_date: date, end_date: date
    ) -> set[str]:
        """Prune ``partitions`` to those that may contain ``column`` values in the inclusive date range."""
        if self.bucketed() not in (Layout.by_day(column), Layout.by_month(column)):
            return partitions
        start = start_date.isoformat()
        end = end_date.isoformat()
        prefixes = {name: self._section_of(name) for name in partitions}
        return {
            name
            for name, prefix in prefixes.items()
            if start[: len(prefix)] <= prefix <= end[: len(prefix)]
        }

    def _section(self) -> Column:
        return expr(f"coalesce(CAST({self.expression} AS STRING), 'none')")

    def _section_of(self, partition: str) -> str:
        return partition.rpartition(".")[0] if self.buckets > 1 else partition

    def _bucket(self) -> Column:
        if self.buckets == 1:
            return lit("")
        # Cast to string so a key hashes the same whether a batch has it as an int or as a long.
        bucket_id = pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), self.buckets
        )
        return concat(lit("."), bucket_id.cast("string"))


def _collect_distinct_values(df: DataFrame, column: Column) -> set[str]:
    return {value for (value,) in df.select(column).distinct().collect()}


# For tables appended to in numbered batches, with one partition per batch until they are compacted
# by day. Rows written in any other way go to a single default partition.
BATCH_LAYOUT = Layout((), "'base'")
