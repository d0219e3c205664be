"""The backfill: five tasks that rebuild history and staging from the full raw table.

Run it after a column or business rule changes. Both tables are rebuilt as shadow tables, reconciled
against the live ones, and promoted only if both match; until then the live tables are unchanged.

Raw is read through a *new* stream cursor, which first consumes all existing raw data. The cursor
then points just past the rebuilt rows, so a feed that resumes from it has no gaps or duplicates,
even if data arrived during the backfill. The cursor of a rejected rebuild is never used.

Each raw row keeps its original load number, and rows not yet loaded form one additional load.
Staging keeps only each key's latest load, so the rebuild does not restore superseded rows.
"""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from terrace.errors import FeedStateError, ReconciliationError
from terrace.functions.amounts import to_decimal
from terrace.functions.clock import slot_start
from terrace.operators.documents import SOURCE_COLUMN, once
from terrace.operators.joins import broadcast_if_few, lookup
from terrace.operators.keyed import LOAD_NO, keep_greatest
from terrace.operators.mapping import cast_fields
from terrace.operators.reconcile import TableComparison, require_passed
from terrace.plans.feed import (
    ARRIVAL_COLUMN,
    Feed,
    with_load_number,
    get_lineage_columns,
)
from terrace.plans.incremental import Claim, require_no_pending_replay, get_loaded_rows
from terrace.plans.repairs import get_rolled_back_loads
from terrace.plans.spec import Versions
from terrace.session import materialize
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob, stop_stream

_REBUILDING = "rebuilding"
_PROMOTING = "promoting"
_TICK_TIMEOUT = timedelta(minutes=30)

# Amounts are summed at this decimal scale before the totals are compared in cents.
_AMOUNT_SCALE = 8

log = logging.getLogger(__name__)


def run_backfill(feed: Feed, checked: bool = True) -> None:
    """Rebuild, reconcile and promote the history and staging tables.

    Raises :class:`ReconciliationError` on a mismatch; the feed then resumes unchanged, and the shadow
    tables are kept for inspection. Pass ``checked=False`` if the rebuild is expected to differ.
    """
    rebuild_history(feed)
    complete_backfill(feed, checked)


def complete_backfill(feed: Feed, checked: bool = True) -> None:
    """Run the four tasks that follow the history rebuild."""
    rebuild_staging(feed)
    if checked:
        check_history(feed)
        check_staging(feed)
    promote(feed, checked)


def rebuild_history(feed: Feed) -> None:
    """Pause captures and loads, then normalize all raw data into the history shadow table."""
    if feed.progress().hold == _PROMOTING:
        promote(feed)
    require_no_pending_replay(feed)
    raw_stream = feed.raw.stream()
    feed.buffer.ensure_like(raw_stream)
    feed.hold(_REBUILDING)
    _await_current_tick(feed)
    stop_stream(feed.warehouse.spark, feed.stream_name)

    feed.staging.shadow.drop()
    history_shadow = feed.history.shadow.create_like(
        feed.spec.normalize(with_load_number(raw_stream, None))
    )
    lineage_shadow = feed.taken.shadow.create_like(
        with_load_number(raw_stream, None).drop(SOURCE_COLUMN)
    )
    rolled_back_loads = get_rolled_back_loads(feed)

    def append_to_history(df: DataFrame) -> None:
        history_shadow.append(
            feed.spec.normalize(
                df.filter(~col(LOAD_NO).isin(rolled_back_loads).eqNullSafe(True))
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        documents_df = _exclude_quarantined(feed, batch_df)
        lineage_shadow.append(
            _with_load_numbers(feed, documents_df.drop(SOURCE_COLUMN))
        )
        append_to_history(
            _assign_load_numbers_by_slot(feed, documents_df, lineage_shadow.read())
        )

    cursor = feed.new_cursor()
    StreamJob(raw_stream, feed.checkpoint(cursor), process_batch).catch_up()
    if feed.recovered.exists():
        append_to_history(feed.recovered.read())
    lineage_shadow.mark(withdrawn=rolled_back_loads)
    history_shadow.mark(cursor=cursor)


def check_history(feed: Feed) -> None:
    """Reconcile the history shadow table against the live table."""
    _require_rebuilt(feed, feed.history)
    # Evaluate the version timestamp once; the settled-rows filter would otherwise repeat its cast.
    version_time_col = feed.spec.versions.time
    live_df, rebuilt_df = (
        cast_fields(table.read(), feed.spec.fields).withColumn(
            version_time_col, once(col(version_time_col))
        )
        for table in (feed.history, feed.history.shadow)
    )
    _approve(feed, feed.history, live_df, rebuilt_df)


def rebuild_staging(feed: Feed) -> None:
    """Transform the history shadow table into the staging shadow table."""
    _require_rebuilt(feed, feed.history)
    spec = feed.live_spec() if feed.spec.enabled_rules is None else feed.spec
    staging_df = spec.transform(feed.history.shadow.read())
    claim = Claim.of(feed.staging)
    if not feed.spec.rebuild_every_version:
        if feed.adopted.exists():
            staging_df = staging_df.unionByName(
                feed.adopted.read(), allowMissingColumns=True
            )
        staging_df = keep_greatest(staging_df, feed.spec.load_key, LOAD_NO)
        if (
            not feed.taken.shadow.read()
            .filter(col(LOAD_NO) > claim.last_load)
            .isEmpty()
        ):
            claim = claim._replace(last_load=claim.last_load + 1, arrived_before=None)
    num_buckets = max(
        feed.staging.stored_layout().buckets, feed.spec.staging_layout.buckets
    )
    feed.staging.shadow.replace(
        staging_df, claim=claim, rules=spec.enabled_rules, buckets=num_buckets
    )


def check_staging(feed: Feed) -> None:
    """Reconcile the staging shadow table against the live table."""
    _require_rebuilt(feed, feed.staging)
    _approve(feed, feed.staging, feed.staging.read(), feed.staging.shadow.read())


def promote(feed: Feed, checked: bool = True) -> None:
    """Swap in both shadow tables, truncate the buffer, then update the cursor and resume the feed.

    An interrupted call is completed by the next one. This is a no-op if there is no rebuild.
    """
    tables = (feed.history, feed.staging)
    hold_reason = feed.progress().hold
    if not (hold_reason or feed.history.shadow.exists()):
        return
    if hold_reason != _PROMOTING:
        for table in tables:
            _require_rebuilt(feed, table)
            if checked and not table.shadow.marks().get("approved"):
                raise FeedStateError(
                    f"{table.shadow.name} hasn't passed its reconciliation"
                )
        feed.hold(_PROMOTING)
    for table in (*tables, feed.taken):
        table.promote(table.shadow)
    feed.normalized.drop()
    feed.transformed.drop()
    feed.buffer.truncate()
    feed.buffer.mark(released_run=Claim.of(feed.staging).run)
    feed.hold(
        None, cursor=feed.history.marks()["cursor"], rules=feed.staging.marks()["rules"]
    )
    log.info("feed %s is rebuilt", feed.spec.name)


def abandon(feed: Feed) -> None:
    """Abort a backfill that hasn't started promotion, resuming the feed unchanged."""
    if feed.progress().hold == _REBUILDING:
        feed.hold(None)
    feed.require_running()


def promote_if_equal(table: Table, versions: Versions, amount: Column) -> None:
    """Promote a table's shadow if the two match on settled versions and on ``amount``.

    Otherwise raise :class:`ReconciliationError` and leave both tables unchanged.
    """
    comparison = TableComparison(
        table.read(), table.shadow.read(), versions.keys, versions.time
    )
    require_passed(comparison.counts(amount), table.name)
    table.promote(table.shadow)


def _await_current_tick(feed: Feed) -> None:
    """Wait for the long-running job to finish the tick that was in progress when the feed was paused."""
    deadline = time.monotonic() + _TICK_TIMEOUT.total_seconds()
    while feed.progress().busy:
        if time.monotonic() > deadline:
            abandon(feed)
            raise FeedStateError(
                f"the standing job of feed {feed.spec.name} doesn't end its turn; restart it"
            )
        time.sleep(0.1)


def _exclude_quarantined(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Drop quarantined rows from ``raw_df``, unless every version is being rebuilt."""
    if feed.spec.rebuild_every_version or not feed.quarantine.exists():
        return raw_df
    lineage_cols = get_lineage_columns(raw_df)
    return lookup(
        raw_df,
        feed.quarantine.read().select(*lineage_cols).distinct(),
        lineage_cols,
        "left_anti",
    )


def _assign_load_numbers_by_slot(
    feed: Feed, raw_df: DataFrame, lineage_df: DataFrame
) -> DataFrame:
    """Return the same result as :func:`_with_load_numbers`, reusing the load numbers in ``lineage_df``.

    ``lineage_df`` must already cover every row of ``raw_df``. Most arrival slots belong to a single
    load, so their documents get its number without a shuffle. Only documents in slots shared by
    several loads are shuffled for a row-level join.
    """
    if (
        feed.spec.rebuild_every_version
        or not feed.taken.exists()
        or ARRIVAL_COLUMN not in raw_df.columns
    ):
        return _with_load_numbers(feed, raw_df)
    slot = slot_start(col(ARRIVAL_COLUMN), feed.spec.slot).alias("_slot")
    loads_by_slot = lineage_df.select(slot, LOAD_NO).distinct().groupBy("_slot")
    slots_df = materialize(
        loads_by_slot.agg(
            F.max(LOAD_NO).alias(LOAD_NO), (count("*") > 1).alias("_shared")
        )
    )
    num_slots, has_shared_slots = slots_df.agg(count("*"), bool_or("_shared")).first()
    joined_df = lookup(
        raw_df.select("*", slot),
        broadcast_if_few(slots_df, num_slots),
        ["_slot"],
        "inner",
    )
    single_load_df = joined_df.filter(~col("_shared")).drop("_slot", "_shared")
    if not has_shared_slots:
        return single_load_df
    return single_load_df.unionByName(
        _with_load_numbers(
            feed, joined_df.filter("_shared").drop("_slot", "_shared", LOAD_NO)
        )
    )


def _with_load_numbers(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Add each row's original ``load_no``, or the next load number if it hasn't been loaded yet."""
    if feed.spec.rebuild_every_version:
        return with_load_number(raw_df, None)
    lineage_cols = get_lineage_columns(raw_df)
    next_load_no = Claim.of(feed.staging).last_load + 1
    if not feed.taken.exists():
        return with_load_number(raw_df, next_load_no)
    # Rows from the initial load have a null load number, so a flag distinguishes them from unloaded rows.
    loaded_df = (
        get_loaded_rows(feed)
        .groupBy(*lineage_cols)
        .agg(F.max(LOAD_NO).alias(LOAD_NO), lit(True).alias("_taken"))
    )
    load_no = when(col("_taken"), col(LOAD_NO)).otherwise(next_load_no)
    return (
        lookup(raw_df, loaded_df, lineage_cols)
        .withColumn(LOAD_NO, load_no)
        .drop("_taken")
    )


def _approve(
    feed: Feed, table: Table, live_df: DataFrame, rebuilt_df: DataFrame
) -> None:
    versions = feed.spec.versions
    comparison = TableComparison(live_df, rebuilt_df, versions.keys, versions.time)
    try:
        require_passed(
            comparison.counts(to_decimal(expr(versions.amount), _AMOUNT_SCALE)),
            table.name,
        )
    except ReconciliationError:
        abandon(feed)
        raise
    table.shadow.mark(approved=True)


def _require_rebuilt(feed: Feed, table: Table) -> None:
    # Neither shadow table has any metadata marks until all of its rows are written.
    if feed.progress().hold != _REBUILDING or not table.shadow.marks():
        raise FeedStateError(f"no running backfill has built {table.shadow.name}")
