"""Incremental load: five tasks that move buffered rows into history and staging.

Each task depends only on persisted tables, so it can run in a separate process. An interrupted task
can be retried, and an interrupted load can be restarted, without losing or duplicating rows:

* Each load is written to history as one numbered batch, which a retry overwrites.
* A *claim* records which buffer rows the load consumed. It is stored in the work tables' metadata
  and committed with the new staging rows; that write is the load's commit point.
* Only rows covered by staging's claim are removed from the buffer, so later captures are retained.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from terrace.errors import FeedStateError, ValidationError
from terrace.functions.clock import time_literal
from terrace.operators.documents import SOURCE_COLUMN
from terrace.operators.keyed import LOAD_NO, keep_greatest
from terrace.operators.rules import Suite
from terrace.plans import keyed_writes
from terrace.plans.audit import log_outcomes
from terrace.plans.compaction import compact_by_day, get_uncompacted_partitions
from terrace.plans.feed import ARRIVAL_COLUMN, Feed, with_load_number
from terrace.sources.layout import PARTITION_COLUMN
from terrace.sources.table import Table

# Holds unreadable documents in the normalized work table, to avoid a second parse to find them.
_UNREADABLE = "_unreadable"

log = logging.getLogger(__name__)


class Claim(NamedTuple):
    """The input of a ``run``: loads ``first_load`` to ``last_load`` consume captures up to ``last_capture``.

    If ``arrived_before`` is set, only rows that reached raw before that time are included. A run's
    first load may be the previous run's last load, in which case it adds late-arriving rows to it.
    """

    run: int = 0
    first_load: int = 0
    last_load: int = 0
    last_capture: int = -1
    arrived_before: str | None = None

    @classmethod
    def of(cls, table: Table) -> Claim:
        """Read the claim from the metadata of ``table``."""
        return cls(*table.marks().get("claim", ()))

    @property
    def is_one_load(self) -> bool:
        """Whether the claim covers exactly one load."""
        return self.first_load == self.last_load


def run_load(feed: Feed) -> None:
    """Run all five tasks to load the buffer, regardless of the load threshold."""
    extract(feed)
    complete_load(feed)


def complete_load(feed: Feed) -> None:
    """Run the four tasks that follow the extract."""
    validate_extract(feed)
    transform(feed)
    validate_transform(feed)
    load(feed)


def plan_next_load(feed: Feed) -> tuple[DataFrame, Claim]:
    """Return the captured rows that are not yet loaded, and a claim covering all of them."""
    progress = feed.require_running()
    _require_table(feed.buffer, "capture or bootstrap")
    committed_claim = Claim.of(feed.staging)
    if progress.released_run < committed_claim.run:
        _release_claim(feed, committed_claim)
    claim = Claim(
        committed_claim.run + 1,
        committed_claim.last_load + 1,
        committed_claim.last_load + 1,
        progress.last_capture,
    )
    return feed.buffer.read_batches(_get_claimed_captures(feed, claim)), claim


def extract(feed: Feed) -> None:
    """Normalize the buffer into a work table and append the result to history."""
    documents, claim = plan_next_load(feed)
    extract_claimed(feed, with_load_number(documents, claim.last_load), claim)


def extract_claimed(feed: Feed, documents: DataFrame, claim: Claim) -> None:
    """Run the extract on buffer rows that are already claimed and assigned a ``load_no``."""
    feed.transformed.drop()
    feed.normalized.drop()
    feed.normalized.replace(
        feed.spec.normalize(
            documents, _UNREADABLE if feed.spec.set_aside_unreadable else None
        )
    )
    feed.history.put_batch(_items(feed.normalized), claim.run)
    feed.taken.put_batch(documents.drop(SOURCE_COLUMN), claim.run)
    if feed.spec.set_aside_unreadable:
        unreadable_df = feed.normalized.read().filter(isnotnull(_UNREADABLE))
        unreadable_df = unreadable_df.withColumn(
            SOURCE_COLUMN, col(_UNREADABLE)[SOURCE_COLUMN]
        )
        feed.unreadable.put_batch(unreadable_df.select(*documents.columns), claim.run)
    feed.normalized.mark(claim=claim)


def validate_extract(feed: Feed) -> None:
    """Run the feed's validation rules on the uncast rows and log the results."""
    _validate(
        feed,
        _require_table(feed.normalized, "extract"),
        feed.spec.extract_suite,
        step=0,
    )


def transform(feed: Feed) -> None:
    """Cast the normalized rows into a second work table and drop the first."""
    if feed.transformed.exists() and not feed.normalized.exists():
        return
    claim = Claim.of(feed.normalized)
    if not claim.run:
        raise FeedStateError(
            f"{feed.normalized.name} is missing or unfinished; run extract first"
        )
    feed.transformed.replace(
        feed.live_spec().transform(_items(feed.normalized)), claim=claim
    )
    feed.normalized.drop()


def validate_transform(feed: Feed) -> None:
    """Run the feed's validation rules on the typed rows and log the results."""
    _validate(
        feed,
        _require_table(feed.transformed, "transform"),
        feed.spec.transform_suite,
        step=1,
    )


def load(feed: Feed) -> None:
    """Replace the batch's keys in staging, then clear the claimed buffer rows and drop the work table."""
    feed.require_running()
    committed_claim = Claim.of(feed.staging)
    if committed_claim.run and not (
        feed.transformed.exists() or feed.normalized.exists()
    ):
        return
    batch_df = _require_table(feed.transformed, "transform").read()
    claim = Claim.of(feed.transformed)
    keys = feed.spec.load_key
    if claim != committed_claim and claim.first_load == committed_claim.last_load:
        # Add late-arriving rows without replacing those already staged by the same load.
        keyed_writes.replace_if_newer(
            feed.staging, batch_df, keys, LOAD_NO, claim=claim
        )
    elif claim != committed_claim:
        feed.staging.ensure_like(batch_df)
        # When several loads run together, keep only the latest load's rows for each key.
        latest_df = (
            batch_df if claim.is_one_load else keep_greatest(batch_df, keys, LOAD_NO)
        )
        keyed_writes.replace_keys(feed.staging, batch_df, keys, latest_df, claim=claim)
    _release_claim(feed, claim)
    log.info("feed %s has finished load %d", feed.spec.name, claim.last_load)


def compact_history(feed: Feed) -> None:
    """Compact the capture and load batches in history and its related tables into daily partitions.

    Backfill output is skipped because it is already in large files.
    """
    require_no_pending_load(feed)
    require_no_pending_replay(feed)
    time_columns = {
        feed.history: ARRIVAL_COLUMN,
        feed.taken: ARRIVAL_COLUMN,
        feed.quarantine: ARRIVAL_COLUMN,
        feed.unreadable: ARRIVAL_COLUMN,
    }
    for table, time_column in {**time_columns, feed.audit_log: "logged_at"}.items():
        if table.exists():
            compact_by_day(
                table,
                time_column,
                loose=get_uncompacted_partitions(table)
                & set(map(str, table.batches())),
            )


def require_no_pending_load(feed: Feed) -> Claim:
    """Return staging's claim; raise :class:`FeedStateError` if a load is unfinished or the feed is paused."""
    feed.require_running()
    claim = Claim.of(feed.staging)
    if feed.history.has_batch(claim.run + 1):
        raise FeedStateError(
            f"a load of feed {feed.spec.name} is unfinished and may be written again"
        )
    return claim


def require_no_pending_replay(feed: Feed) -> None:
    """Raise :class:`FeedStateError` if a replay of unreadable documents is unfinished."""
    if feed.recovered.has_batch(feed.unreadable.marks().get("replays", 0) + 1):
        raise FeedStateError(
            f"a replay of feed {feed.spec.name} is unfinished; run it again first"
        )


def get_loaded_rows(feed: Feed) -> DataFrame:
    """Return the raw rows consumed by committed loads and backfills, without the document text."""
    pending_run = Claim.of(feed.staging).run + 1
    return feed.taken.read(
        feed.taken.partitions() - {str(pending_run)}
        if feed.taken.has_batch(pending_run)
        else None
    )


def _items(work_table: Table) -> DataFrame:
    """Read a work table, excluding rows that represent unreadable documents."""
    df = work_table.read()
    return (
        df.filter(isnull(_UNREADABLE)).drop(_UNREADABLE)
        if _UNREADABLE in df.columns
        else df
    )


def _validate(feed: Feed, work_table: Table, suite: Suite, step: int) -> None:
    """Validate each load in ``work_table`` and log it idempotently; a single load is logged even if empty."""
    claim = Claim.of(work_table)
    if claim.is_one_load:
        outcomes = suite.evaluate(_items(work_table)).withColumn(
            LOAD_NO, lit(claim.last_load)
        )
    else:
        outcomes = suite.evaluate(_items(work_table), by=[LOAD_NO])
    log_outcomes(
        feed.audit_log, feed.spec.name, outcomes, batch_no=2 * claim.run + step
    )
    if feed.spec.stop_on_failure and not outcomes.filter("NOT success").isEmpty():
        raise ValidationError(f"suite {suite.name} failed; see {feed.audit_log.name}")


def _release_claim(feed: Feed, claim: Claim) -> None:
    """Clean up after a load is committed to staging, removing its rows from the buffer."""
    feed.staging.recover()
    captures = _get_claimed_captures(feed, claim)
    if claim.arrived_before is None:
        feed.buffer.drop_batches(captures)
    else:
        is_unclaimed = col(ARRIVAL_COLUMN) >= time_literal(claim.arrived_before)
        remaining_df = feed.buffer.read_batches(captures).filter(is_unclaimed)
        feed.buffer.replace(
            remaining_df.withColumn(
                PARTITION_COLUMN, lit(str(claim.last_capture))
            ).hint("rebalance"),
            {str(capture_no) for capture_no in (*captures, claim.last_capture)},
        )
    feed.transformed.drop()
    feed.buffer.mark(released_run=claim.run)


def _get_claimed_captures(feed: Feed, claim: Claim) -> list[int]:
    return [
        capture_no
        for capture_no in feed.buffer.batches()
        if capture_no <= claim.last_capture
    ]


def _require_table(table: Table, upstream_task: str) -> Table:
    if not table.exists():
        raise FeedStateError(f"{table.name} doesn't exist; run {upstream_task} first")
    return table
