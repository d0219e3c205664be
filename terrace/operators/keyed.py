"""Key-based table operations: delete-insert, replace-if-newer, upsert and deduplication.

Keys are compared exactly. A key containing a null never matches, so writes never delete such rows.
These rows also bypass the write joins, where they would all be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when

from terrace.errors import DuplicateKeyError
from terrace.operators.joins import all_not_null, lacking_keys, lookup

LOAD_NO = "load_no"


def keep_greatest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the rows with the maximum ``order_by`` per key, including ties. Nulls sort lowest.

    All rows with a null key are kept. The maximum is aggregated and joined back because a window
    would send all rows of a hot key to one task.
    """
    return (
        flag_max_by_key(df, keys, *order_by).filter("is_greatest").drop("is_greatest")
    )


def flag_max_by_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Add an ``is_greatest`` flag marking the rows that :func:`keep_greatest` keeps."""
    max_df = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.max(_sort_key(order_by)).alias("_top"))
    )
    is_greatest = ~all_not_null(keys) | _sort_key(order_by).eqNullSafe(col("_top"))
    return lookup(df, max_df, keys).withColumn("is_greatest", is_greatest).drop("_top")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return one row with the maximum ``order_by`` per key. Rows with a null key are dropped."""
    values = struct(*(name for name in df.columns if name not in keys))
    max_record = max_by(values, struct(*order_by)).alias("_winner")
    deduplicated_df = df.filter(all_not_null(keys)).groupBy(*keys).agg(max_record)
    return deduplicated_df.select(*keys, "_winner.*").select(*df.columns)


def delete_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key isn't in ``batch_df``."""
    return _transform_keyed_rows(
        target_df, keys, lambda df: lacking_keys(df, batch_df, keys)
    )


def replace_keys(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    inserted: DataFrame | None = None,
) -> DataFrame:
    """Delete the target rows whose key is in ``batch_df``, then append ``inserted`` (default: the batch).

    All target rows for a matching key are replaced. Duplicates within the batch are preserved.
    """
    inserted = batch_df if inserted is None else inserted
    return delete_keys(target_df, batch_df, keys).unionByName(
        inserted, allowMissingColumns=True
    )


def replace_if_newer(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Like :func:`replace_keys`, but keep each key's rows with the maximum ``order_by`` across both sides.

    A late or redelivered old version can't overwrite a newer one. Keys absent from the batch
    keep all their rows.
    """
    combined_df = target_df.unionByName(
        batch_df.withColumn("_sent", lit(True)), allowMissingColumns=True
    )
    batch_keys_df = (
        combined_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.max(_sort_key(order_by)).alias("_top"),
            bool_or("_sent").alias("_contested"),
        )
        .filter("_contested")
    )
    should_keep = isnull("_contested") | _sort_key(order_by).eqNullSafe(col("_top"))
    retained_df = _transform_keyed_rows(
        combined_df,
        keys,
        lambda df: lookup(df, batch_keys_df, keys).filter(should_keep),
    )
    return retained_df.drop("_sent", "_top", "_contested")


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    outcome_col: str | None = None,
) -> DataFrame:
    """Upsert the source: set ``update_cols`` on matched rows, even to null, and insert unmatched rows.

    Source keys must be unique (see :func:`require_unique`); the target may contain duplicate keys.
    ``outcome_col`` names an output column set to ``updated``, ``inserted`` or ``kept``. Uses a left
    join and an anti join because a full outer join supports neither broadcast nor skew splitting.
    """
    updates_df = source_df.filter(all_not_null(keys)).select(
        *keys, struct(*update_cols).alias("_change")
    )
    is_matched = col("_change").isNotNull()
    assignments = {
        name: when(is_matched, col("_change")[name]).otherwise(col(name))
        for name in update_cols
    }
    inserted = delete_keys(source_df, target_df, keys)
    if outcome_col:
        assignments[outcome_col] = when(is_matched, "updated").otherwise("kept")
        inserted = inserted.withColumn(outcome_col, lit("inserted"))
    existing_df = _transform_keyed_rows(
        target_df, keys, lambda df: lookup(df, updates_df, keys)
    )
    return (
        existing_df.withColumns(assignments)
        .drop("_change")
        .unionByName(inserted, allowMissingColumns=True)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.filter(all_not_null(keys)).groupBy(*keys).count().filter(col("count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key occurs more than once."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"a merge source must hold each key once: {duplicate.asDict()}"
        )


def _transform_keyed_rows(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to rows with a non-null key. Other rows pass through with nulls in any new columns."""
    has_key = all_not_null(keys)
    return transform(df.filter(has_key)).unionByName(
        df.filter(~has_key), allowMissingColumns=True
    )


def _sort_key(order_by: Sequence[str]) -> Column:
    # A single column can use hash aggregation, whereas a struct forces sort-based aggregation.
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
