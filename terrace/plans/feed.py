"""The tables that make up a feed in one deployment stage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from terrace.errors import FeedOnHoldError
from terrace.operators.documents import SOURCE_COLUMN
from terrace.operators.keyed import LOAD_NO
from terrace.plans.spec import FeedSpec
from terrace.sources.layout import BATCH_LAYOUT
from terrace.sources.parquet import ParquetSource
from terrace.sources.warehouse import Warehouse

ARRIVAL_COLUMN = "loaded_at"


class Cursor(NamedTuple):
    """A read position in the raw table: a stream id and the capture number of that stream's batch 0."""

    id: str
    first_capture: int


class FeedProgress(NamedTuple):
    """A feed's state, read from the metadata marks on its buffer and control tables.

    Attributes:
        cursor: Points just past the raw rows that were captured or rebuilt.
        last_capture: The number of the last completed capture.
        released_run: The number of the last load run whose rows were removed from the buffer.
        busy: Whether the long-running job has a tick in progress.
        hold: The reason a backfill has paused captures and loads, or None if not paused.
    """

    cursor: Cursor
    last_capture: int
    released_run: int
    busy: bool
    hold: str | None


class Feed:
    """A stateless handle to a feed's tables. All progress is persisted with the tables.

    Raw is a warehouse table unless ``raw`` points to externally written Parquet files.
    In addition to the layers, ``taken`` maps each raw row to its load, ``adopted`` holds imported
    staging rows with no raw source, ``unreadable`` holds the documents that loads rejected, and
    ``recovered`` holds those that a replay has since loaded.
    """

    def __init__(
        self, warehouse: Warehouse, spec: FeedSpec, raw: ParquetSource | None = None
    ):
        self.warehouse = warehouse
        self.spec = spec
        self.raw = raw or warehouse.raw(spec.name, BATCH_LAYOUT)
        self.history = warehouse.processed(spec.name, BATCH_LAYOUT)
        self.buffer = self.history.sibling("_streamed")
        self.quarantine = self.history.sibling("_quarantine")
        self.taken = self.history.sibling("_taken")
        self.unreadable = self.history.sibling("_unreadable")
        self.recovered = self.history.sibling("_recovered")
        self.audit_log = self.history.sibling("_validation_raw")
        self.normalized = warehouse.processed(f"{spec.name}_normalized_temp")
        self.transformed = warehouse.processed(f"{spec.name}_transformed_temp")
        self.adopted = warehouse.processed(f"{spec.name}_adopted")
        self.staging = warehouse.analytics(f"stg_{spec.name}", spec.staging_layout)
        self.registry = warehouse.processed("etl_registry")
        # Only backfills write this table's marks, so they never race with a capture updating the buffer's.
        self._control = warehouse.processed(f"{spec.name}_control")

    @property
    def stream_name(self) -> str:
        """The streaming query name of the feed's capture within a Spark session."""
        return f"capture {self.buffer.name}"

    def live_spec(self) -> FeedSpec:
        """Return the feed spec with the optional rules enabled by the last backfill."""
        rules = self._control.marks().get("rules", self.spec.enabled_rules)
        return replace(self.spec, enabled_rules=tuple(rules or ()))

    def progress(self) -> FeedProgress:
        """Read the feed's current progress from its table metadata."""
        marks = self.buffer.marks() | self._control.marks()
        return FeedProgress(
            cursor=Cursor(*marks.get("cursor", ("first", 0))),
            last_capture=marks.get("last_batch", -1),
            released_run=marks.get("released_run", 0),
            busy=marks.get("busy", False),
            hold=marks.get("hold"),
        )

    def require_running(self) -> FeedProgress:
        """Return the feed's progress, or raise :class:`FeedOnHoldError` if it is paused."""
        progress = self.progress()
        if progress.hold:
            raise FeedOnHoldError(f"feed {self.spec.name} is on hold: {progress.hold}")
        return progress

    def hold(self, reason: str | None, **marks: Any) -> None:
        """Pause captures and loads, or resume them if ``reason`` is None. ``marks`` are set in the same write."""
        self._control.ensure_like(self.warehouse.spark.range(0)).mark(
            hold=reason, **marks
        )

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Mark the feed busy so that a backfill waits, or raise :class:`FeedOnHoldError` if it is paused.

        Each side sets its own flag before reading the other's, so at least one detects the conflict.
        """
        self.require_running()
        self.buffer.mark(busy=True)
        try:
            self.require_running()
            yield
        finally:
            self.buffer.mark(busy=False)

    def new_cursor(self) -> Cursor:
        """Create a cursor at the start of the raw table. It takes effect once a backfill commits it."""
        return Cursor(uuid.uuid4().hex, self.progress().last_capture + 1)

    def checkpoint(self, cursor: Cursor) -> str:
        """Return the checkpoint directory where the cursor's stream tracks the raw files it has read."""
        return self.warehouse.checkpoint(f"{self.spec.name}-{cursor.id}")

    def adopt_staging(self, seed_df: DataFrame | None = None) -> Feed:
        """Initialize staging from externally built rows, or as an empty table, instead of from raw.

        Document and load lineage columns are null in the imported rows. The rows are also stored
        separately for rollbacks and backfills. This is a no-op if the staging table already exists.
        """
        if self.staging.exists():
            return self
        empty_history_df = self.spec.normalize(
            with_load_number(self.raw.read().limit(0), None)
        )
        self.history.ensure_like(empty_history_df)
        empty_staging_df = self.spec.transform(empty_history_df)
        if seed_df is None:
            self.staging.create_like(empty_staging_df)
        else:
            self.staging.replace(
                empty_staging_df.unionByName(
                    self.adopted.replace(seed_df).read(), allowMissingColumns=True
                )
            )
        return self


def with_load_number(raw_df: DataFrame, load_no: int | None) -> DataFrame:
    """Add the load number column, which is null for rows not ingested by an incremental load."""
    return raw_df.withColumn(LOAD_NO, lit(load_no).cast("bigint"))


def get_lineage_columns(raw_df: DataFrame) -> list[str]:
    """Return the columns that identify a raw row in downstream layers: all except the source document."""
    return [name for name in raw_df.columns if name != SOURCE_COLUMN]
