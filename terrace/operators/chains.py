"""Resolve the root of each parent-child chain using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from terrace.operators.joins import lookup
from terrace.session import materialize


def find_chain_roots(edges_df: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each ``id`` to its root. Ids must be unique and non-null.

    ``outcome`` is ``complete`` if the path ends at an id with no parent, ``broken`` if it ends at
    an id whose parent is missing, and ``loop`` if it enters a cycle. ``root_id`` is the last id on
    the path and ``depth`` is the number of hops; both are null for a cycle.

    Each iteration extends every unresolved path with the path that starts at its current node, so
    a chain of length n takes about log2(n) iterations. Only ids with a parent are iterated over.
    """
    edges_df = materialize(edges_df)
    roots_df = edges_df.filter(isnull("parent")).select(
        "id",
        lit("complete").alias("outcome"),
        col("id").alias("at"),
        lit(0).alias("depth"),
    )
    paths_df, unresolved_count = _store(_init_walks(edges_df))
    previous_count = None
    # Each iteration resolves at least one path as long as any acyclic path is unresolved.
    # If the count stops changing, all remaining paths lead into cycles.
    while unresolved_count and unresolved_count != previous_count:
        previous_count = unresolved_count
        paths_df, unresolved_count = _store(_pointer_jump(paths_df))

    is_resolved = isnotnull("outcome")
    return roots_df.unionByName(paths_df).select(
        "id",
        coalesce("outcome", lit("loop")).alias("outcome"),
        when(is_resolved, col("at")).alias("root_id"),
        when(is_resolved, col("depth")).cast("int").alias("depth"),
    )


def _init_walks(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.select(
        col("id").alias("parent"), isnull(edges_df.parent).alias("is_original")
    )
    parent_exists = isnotnull("is_original")
    return lookup(edges_df.filter(isnotnull("parent")), parents_df, ["parent"]).select(
        "id",
        when(~parent_exists, "broken")
        .when(col("is_original"), "complete")
        .alias("outcome"),
        when(parent_exists, col("parent")).otherwise(col("id")).alias("at"),
        parent_exists.cast("bigint").alias("depth"),
    )


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    successors_df = paths_df.select(
        col("id").alias("at"), struct("outcome", "at", "depth").alias("ahead")
    )
    extended_df = lookup(
        paths_df.filter(isnull("outcome")), successors_df, ["at"], "inner"
    ).select(
        "id",
        "ahead.outcome",
        "ahead.at",
        (col("depth") + col("ahead.depth")).alias("depth"),
    )
    # Rebalance so that the union doesn't increase the partition count on every iteration.
    return (
        paths_df.filter(isnotnull("outcome")).unionByName(extended_df).hint("rebalance")
    )


def _store(paths_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the paths to truncate their lineage, and return them with the unresolved count."""
    paths_df = materialize(paths_df)
    return paths_df, paths_df.filter(isnull("outcome")).count()
