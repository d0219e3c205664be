"""Change capture: copy each new raw row into the buffer exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from terrace.errors import FeedStateError
from terrace.plans.compaction import (
    COMPACTED_PARTITION_PATTERN,
    compact_by_day,
    get_uncompacted_partitions,
)
from terrace.plans.feed import ARRIVAL_COLUMN, Feed
from terrace.session import materialize
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob, stop_stream

BatchFilter = Callable[[DataFrame], DataFrame]


def capture(
    feed: Feed, screen: BatchFilter | None = None, in_turn: bool = False
) -> StreamJob:
    """Build a job that streams raw rows from the feed's cursor and appends them to the buffer.

    ``screen`` validates each batch; rows it gives a non-null ``reason`` are quarantined instead.
    The job fails while a backfill has the feed on hold, and must be recreated after a backfill moves
    the cursor. Set ``in_turn`` when running inside :meth:`Feed.turn`, where neither can happen.
    """
    cursor = feed.require_running().cursor
    # Skip compacted partitions: they only contain rows that have already been captured.
    raw_df = (
        feed.raw.stream(skipping=COMPACTED_PARTITION_PATTERN)
        if isinstance(feed.raw, Table)
        else feed.raw.stream()
    )
    feed.buffer.ensure_like(raw_df)
    if screen:
        feed.quarantine.ensure_like(screen(raw_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not in_turn and feed.require_running().cursor != cursor:
            raise FeedStateError(
                f"the cursor of feed {feed.spec.name} has moved; restart capture"
            )
        capture_id = cursor.first_capture + batch_id
        if screen:
            batch_df = materialize(screen(batch_df))
            feed.quarantine.append_once(
                batch_df.filter(isnotnull("reason")), capture_id
            )
            batch_df = batch_df.filter(isnull("reason")).drop("reason")
        feed.buffer.append_once(batch_df, capture_id)

    return StreamJob(raw_df, feed.checkpoint(cursor), write_batch, feed.stream_name)


def compact_raw(feed: Feed) -> None:
    """Compact the raw table of a live feed without moving its cursor.

    Batches are listed before capture runs, and only the listed batches are compacted. Rows that
    arrive after the listing, or after an interrupted call, are captured as usual.
    """
    stop_stream(feed.warehouse.spark, feed.stream_name)
    uncompacted_partitions = get_uncompacted_partitions(feed.raw)
    capture(feed).catch_up()
    compact_by_day(feed.raw, ARRIVAL_COLUMN, loose=uncompacted_partitions)
