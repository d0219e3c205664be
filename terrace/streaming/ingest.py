"""Ingest landing files into raw tables, with one unmodified document per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from terrace.functions.clock import utc_now
from terrace.operators.records import validate_records, split_records
from terrace.plans.feed import ARRIVAL_COLUMN
from terrace.plans.spec import FeedSpec
from terrace.session import materialize
from terrace.sources.landing import LandingFolder
from terrace.sources.layout import BATCH_LAYOUT, PARTITION_COLUMN
from terrace.sources.warehouse import Warehouse
from terrace.streaming.job import ClockJob

_RAW_SCHEMA = "file_path string, feed string, store_id bigint, line_no bigint, src string, loaded_at timestamp_ntz"


class Ingest:
    """Loads one landing folder into the raw tables of some feeds, each file exactly once.

    Nothing is thrown away: records that aren't strict JSON objects go to ``quarantine``, and the
    documents of feeds that weren't named go to ``unrouted``. The table ``files`` has each batch's
    files and is written first, so a batch that was stopped is read again from just the same ones.
    With an ``archive`` folder, ingested files are moved there and need not be listed again.
    """

    def __init__(
        self,
        landing: LandingFolder,
        warehouse: Warehouse,
        specs: Sequence[FeedSpec],
        archive: str | None = None,
    ):
        self.landing = landing
        self.archive = archive
        self.whole_file_feeds = [spec.name for spec in specs if spec.whole_file]
        self.files = warehouse.raw("landing_files", BATCH_LAYOUT)
        self.raw = {spec.name: warehouse.raw(spec.name, BATCH_LAYOUT) for spec in specs}
        self.unrouted = warehouse.raw("landing_unrouted", BATCH_LAYOUT)
        self.quarantine = warehouse.raw("landing_quarantine", BATCH_LAYOUT)
        self._routed = warehouse.raw("landing_routed_temp", BATCH_LAYOUT)

    def job(self) -> ClockJob:
        """Create any missing output tables and return a periodic job that ingests new files."""
        empty_df = self.landing.spark.createDataFrame([], _RAW_SCHEMA)
        for table in (*self.raw.values(), self.unrouted, self.quarantine):
            table.ensure_like(empty_df)
        return ClockJob(self.landing.spark, self._take_new_files)

    def file_states(self) -> DataFrame:
        """Return every landed file with an ``ingested`` flag, without modifying any state."""
        files_df = self.landing.files().withColumn("ingested", lit(False))
        if not self.files.exists():
            return files_df
        ingested_df = self.files.read(
            self.files.partitions() - {str(self._next_batch())}
        )
        pending_df = files_df.join(ingested_df, "path", "left_anti")
        return pending_df.unionByName(
            ingested_df.drop(ARRIVAL_COLUMN).withColumn("ingested", lit(True))
        )

    def _next_batch(self) -> int:
        return self.files.marks().get("ingested_batches", 0)

    def _take_new_files(self) -> None:
        if self.files.has_batch(self._next_batch()):
            self._store(self._next_batch())
        files_df = (
            self.landing.files()
            .filter("NOT unfinished")
            .withColumn(ARRIVAL_COLUMN, utc_now())
        )
        ingested_df = (
            self.files.ensure_like(files_df)
            .read()
            .select("path", lit(True).alias("known"))
        )
        files_df = materialize(files_df.join(ingested_df, "path", "left"))
        new_files_df = files_df.filter(isnull("known")).drop("known")
        if not new_files_df.isEmpty():
            self.files.put_batch(new_files_df, self._next_batch())
            self._store(self._next_batch())
        if self.archive:
            self.landing.move(files_df, self.archive)

    def _store(self, batch_id: int) -> None:
        """Read and validate a batch's files once, stage one partition per target table, then append each."""
        chunks_df = self.landing.read(
            self.files.read_batches([batch_id]), col("feed").isin(self.whole_file_feeds)
        )
        lines_df = split_records(chunks_df, self.whole_file_feeds).withColumn(
            "line_no", expr("line_no + lines_before")
        )
        tables = {
            table.name: table
            for table in (*self.raw.values(), self.unrouted, self.quarantine)
        }
        route = when(~col("readable"), self.quarantine.name)
        for feed, table in self.raw.items():
            route = route.when(col("feed") == feed, table.name)

        records_df = validate_records(
            lines_df.select(*self.unrouted.read().columns)
        ).filter(isnotnull("readable"))
        self._routed.replace(
            records_df.withColumn(
                PARTITION_COLUMN, route.otherwise(self.unrouted.name)
            ).drop("readable")
        )
        for name in sorted(self._routed.partitions()):
            tables[name].append_once(self._routed.read([name]), batch_id)
        self.files.mark(ingested_batches=batch_id + 1)
        self._routed.drop()
