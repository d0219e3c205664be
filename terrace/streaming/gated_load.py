"""Long-running jobs that capture new rows and load them once the buffer exceeds a threshold.

Rows are counted by arrival time bucket, not by micro-batch. Late rows for an already loaded
bucket are added to the latest load. Loads therefore don't depend on when a job ran or where it was
interrupted, and no load waits for later rows. A job that has fallen behind applies all due loads
in one pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from terrace.errors import FeedOnHoldError
from terrace.functions.clock import slot_start
from terrace.operators.joins import broadcast_if_few, lookup
from terrace.operators.keyed import LOAD_NO
from terrace.plans import incremental
from terrace.plans.feed import ARRIVAL_COLUMN, Feed
from terrace.plans.shared_buffer import SharedBuffer
from terrace.streaming.capture import BatchFilter, capture
from terrace.streaming.job import ClockJob, StreamJob

log = logging.getLogger(__name__)


def gated_load(
    feed: Feed, screen: BatchFilter | None = None, loading: bool = True
) -> ClockJob:
    """Build a periodic job that captures new rows and runs any loads that are due.

    The job skips ticks while a backfill has the feed on hold, then resumes with the cursor and rules
    that the backfill set. If ``loading`` is false, it only captures. A low-volume source may never
    exceed the threshold; use :func:`incremental.run_load` to force a load.
    """
    feed.buffer.ensure_like(feed.raw.read())

    def capture_and_load() -> None:
        try:
            with feed.turn():
                capture(feed, screen, in_turn=True).catch_up()
                if loading:
                    load_due(feed)
        except FeedOnHoldError as exc:
            log.info("%s", exc)

    return ClockJob(feed.warehouse.spark, capture_and_load)


def build_shared_gate_job(
    stream_df: DataFrame,
    buffer: SharedBuffer,
    get_registry: Callable[[], DataFrame],
    checkpoint: str,
) -> ClockJob:
    """Build a periodic job that captures rows for many jobs and checks every buffer, even without new rows.

    ``get_registry`` is called on each tick to get the currently registered jobs.
    """
    capture_job = StreamJob(stream_df, checkpoint, buffer.create_for(stream_df).capture)

    def capture_and_load() -> None:
        capture_job.catch_up()
        buffer.load_by_ticks(get_registry())

    return ClockJob(stream_df.sparkSession, capture_and_load)


def load_due(feed: Feed) -> int:
    """Run all loads that are due for the buffered rows and return the number of new loads."""
    pending_df, claim = incremental.plan_next_load(feed)
    prev_claim = incremental.Claim.of(feed.staging)
    spec = feed.spec
    pending_df = pending_df.withColumn(
        "_slot", slot_start(col(ARRIVAL_COLUMN), spec.slot)
    )

    # Safe to collect: the time range bounds the bucket count, at about 100,000 for a year's backlog.
    load_by_bucket = {}
    pending_buckets = []
    pending_count = 0
    last_load = prev_claim.last_load
    for bucket, row_count in sorted(pending_df.groupBy("_slot").count().collect()):
        if str(bucket) < (prev_claim.arrived_before or ""):
            load_by_bucket[bucket] = last_load
            continue
        pending_buckets.append(bucket)
        pending_count += row_count
        if pending_count > spec.threshold:
            last_load += 1
            load_by_bucket |= dict.fromkeys(pending_buckets, last_load)
            pending_buckets, pending_count = [], 0

    if load_by_bucket:
        arrow_table = pa.table(
            {"_slot": list(load_by_bucket), LOAD_NO: list(load_by_bucket.values())}
        )
        buckets_df = pending_df.sparkSession.createDataFrame(
            arrow_table, f"_slot timestamp_ntz, {LOAD_NO} bigint"
        )
        documents_df = lookup(
            pending_df,
            broadcast_if_few(buckets_df, len(load_by_bucket)),
            ["_slot"],
            "inner",
        ).drop("_slot")
        cutoff = max(
            str(max(load_by_bucket) + spec.slot), prev_claim.arrived_before or ""
        )
        claim = claim._replace(
            first_load=min(load_by_bucket.values()),
            last_load=last_load,
            arrived_before=cutoff,
        )
        incremental.extract_claimed(feed, documents_df, claim)
        incremental.complete_load(feed)
    return last_load - prev_claim.last_load
