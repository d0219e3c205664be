"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

_MOST_BROADCAST_ROWS = 200_000


def broadcast_if_few(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few short columns if ``row_count`` is small enough.

    Use this when Spark can't estimate the size until it has started shuffling the other side.
    """
    return broadcast(narrow_df) if row_count <= _MOST_BROADCAST_ROWS else narrow_df


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, (isnotnull(column) for column in columns))


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with null-safe equality. Keys in ``lookup_df`` must be unique.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is small enough and otherwise
    shuffles both sides, splitting the skewed partitions of ``df``. That skew join optimization needs
    both sides to come directly from a shuffle, which isn't the case if ``lookup_df`` was just
    aggregated by the join key. A null-safe comparison hashes differently from that aggregation,
    so it preserves the optimization at the cost of one extra shuffle of the small side.
    """
    aliases = {key: f"_entry_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df``, excluding any that contain a null."""
    return df.select(*keys).filter(all_not_null(keys)).distinct()


def semi_join(df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``batch_df``. Keys containing a null never match."""
    return lookup(
        df.filter(all_not_null(keys)), distinct_keys(batch_df, keys), keys, "left_semi"
    )


def lacking_keys(df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key isn't in ``batch_df``. Keys containing a null never match."""
    return lookup(df, distinct_keys(batch_df, keys), keys, "left_anti")
