"""Micro-batch and periodic jobs that can run indefinitely or catch up once."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrace.errors import TerraceError
from terrace.operators.gate import CAPTURE_INTERVAL
from terrace.session import new_scratch_path

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that can run indefinitely, or catch up once and stop, from the same checkpoint.

    After a restart Spark may replay the last batch with the same batch ID, so ``on_batch`` must be
    idempotent.
    """

    rows: DataFrame
    checkpoint: str
    on_batch: Callable[[DataFrame, int], object]
    name: str | None = None

    def start(self, every: timedelta = CAPTURE_INTERVAL) -> StreamingQuery:
        """Poll for new rows at each trigger interval until the query is stopped."""
        return self._start(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )

    def catch_up(self) -> None:
        """Process all currently available rows, then return."""
        with _limit_listing_parallelism(self.rows.sparkSession):
            self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = self.rows.writeStream.foreachBatch(self.on_batch).trigger(**trigger)
        return writer.start(queryName=self.name, checkpointLocation=self.checkpoint)


@dataclass(frozen=True)
class ClockJob:
    """A job that runs at a fixed interval, even when no new data arrives.

    ``on_tick`` depends only on persisted state, so the job needs no checkpoint of its own to resume.
    """

    spark: SparkSession
    on_tick: Callable[[], object]

    def start(self, every: timedelta = CAPTURE_INTERVAL) -> StreamingQuery:
        """Run now and at each whole multiple of the interval, until the query is stopped."""
        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return StreamJob(
            ticks_df, new_scratch_path(self.spark), lambda *_: self.on_tick()
        ).start(every)

    def catch_up(self) -> None:
        """Run once."""
        self.on_tick()


def await_tick(query: StreamingQuery) -> None:
    """Block until a running :class:`ClockJob` completes a tick that began after this call."""

    def count_completed_ticks() -> int:
        progress = query.lastProgress
        return progress.batchId + 1 if progress else 0

    target_ticks = count_completed_ticks() + 2
    while count_completed_ticks() < target_ticks:
        if not query.isActive:
            raise query.exception() or TerraceError("the job was stopped")
        time.sleep(0.05)


def stop_stream(spark: SparkSession, name: str) -> None:
    """Stop the session's active streaming query with the given name, if any."""
    for query in spark.streams.active:
        if query.name == name:
            query.stop()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at one task per core; Spark's default is one task per file."""
    original_value = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING,
        min(int(original_value), spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_value)
