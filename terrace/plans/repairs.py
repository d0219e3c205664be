"""Repair past loads without a backfill: roll back a load or replay unreadable documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from terrace.errors import FeedStateError
from terrace.operators.documents import SOURCE_COLUMN
from terrace.operators.joins import semi_join, lookup
from terrace.operators.keyed import LOAD_NO
from terrace.operators.records import repair_records
from terrace.plans import keyed_writes
from terrace.plans.feed import Feed, get_lineage_columns
from terrace.plans.incremental import require_no_pending_load, require_no_pending_replay
from terrace.session import materialize
from terrace.sources.table import Table

RESTORED_BY = "restored_by"


def roll_back_load(feed: Feed, load_no: int) -> None:
    """Roll back one load from history and staging, preserving later loads.

    The load's documents stay in raw, but backfills and replays exclude them, and late-arriving rows
    are no longer assigned to the load. Safe to retry if interrupted.
    """
    claim = require_no_pending_load(feed)
    require_no_pending_replay(feed)
    if not 0 < load_no <= claim.last_load:
        raise FeedStateError(f"feed {feed.spec.name} hasn't had a load {load_no}")
    feed.taken.mark(withdrawn=sorted({*get_rolled_back_loads(feed), load_no}))
    if load_no == claim.last_load:
        feed.staging.mark(claim=claim._replace(arrived_before=None))
    other_loads_df = feed.live_spec().transform(
        feed.history.read().filter(~col(LOAD_NO).eqNullSafe(load_no))
    )
    if feed.adopted.exists():
        other_loads_df = other_loads_df.unionByName(
            feed.adopted.read(), allowMissingColumns=True
        )
    restore_replaced_rows(feed.staging, other_loads_df, feed.spec.load_key, load_no)
    for table in filter(Table.exists, (feed.history, feed.unreadable)):
        table.delete(col(LOAD_NO) == load_no)


def get_rolled_back_loads(feed: Feed) -> list[int]:
    """Return the load numbers that have been rolled back."""
    return feed.taken.marks().get("withdrawn", [])


def restore_replaced_rows(
    staging: Table, other_loads_df: DataFrame, keys: Sequence[str], load_no: int
) -> None:
    """Remove a load's rows from ``staging`` and restore each key's latest rows from ``other_loads_df``.

    Keys overwritten by a later load are unchanged. Restored rows have ``restored_by`` set to ``load_no``.
    """
    staging.recover()
    is_rolled_back = col(LOAD_NO).eqNullSafe(load_no)
    rolled_back_df = staging.read().filter(is_rolled_back)
    latest_loads = other_loads_df.groupBy(*keys).agg(F.max(LOAD_NO).alias(LOAD_NO))
    previous_df = lookup(
        other_loads_df,
        semi_join(latest_loads, rolled_back_df, keys),
        [*keys, LOAD_NO],
        "left_semi",
    )
    restored_df = materialize(previous_df.withColumn(RESTORED_BY, lit(load_no)))

    def apply_rollback(df: DataFrame) -> DataFrame:
        return df.filter(~is_rolled_back).unionByName(
            restored_df, allowMissingColumns=True
        )

    layout = staging.stored_layout()
    changed_df = rolled_back_df.unionByName(restored_df, allowMissingColumns=True)
    keyed_writes.rewrite(
        staging, layout and layout.partitions_of(changed_df), apply_rollback
    )


def replay_unreadable(feed: Feed) -> None:
    """Repair unreadable documents where possible and reprocess them under their original load numbers.

    All their items are written to history. Staging receives only items whose key has no later load,
    and only those keys are rewritten. Repaired documents are persisted first and removed from the
    unreadable table last, so a retry completes an interrupted replay with the same documents.
    """
    require_no_pending_load(feed)
    if not feed.unreadable.exists():
        return
    feed.unreadable.recover()
    spec = feed.live_spec()
    unreadable_df = feed.unreadable.read()
    replay_no = feed.unreadable.marks().get("replays", 0) + 1
    if not feed.recovered.has_had(replay_no):
        repaired_df = (
            repair_records(unreadable_df)
            .withColumn(SOURCE_COLUMN, col("repaired_src"))
            .filter(isnotnull(SOURCE_COLUMN))
        )
        feed.recovered.append_once(
            repaired_df.select(*unreadable_df.columns), replay_no
        )
    recovered_df = feed.recovered.read_batches([replay_no])

    # Load runs use positive history batch numbers, so replays use negative ones to avoid collisions.
    feed.history.put_batch(spec.normalize(recovered_df), -replay_no)
    if feed.staging.marks().get("replays", 0) < replay_no:
        items = spec.transform(feed.history.read_batches([-replay_no]))
        keyed_writes.replace_if_newer(
            feed.staging, items, spec.load_key, LOAD_NO, replays=replay_no
        )
    feed.unreadable.replace(
        lookup(
            unreadable_df, recovered_df, get_lineage_columns(unreadable_df), "left_anti"
        ),
        replays=replay_no,
    )
