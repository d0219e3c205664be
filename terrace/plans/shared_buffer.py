"""Load many small jobs from one shared buffer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, max_by

from terrace.functions.amounts import total
from terrace.functions.clock import slot_start
from terrace.operators.documents import DOCUMENT, ELEMENT, flatten, parse_documents
from terrace.operators.gate import (
    CAPTURE_INTERVAL,
    LOAD_THRESHOLD,
    assign_loads,
    find_due_jobs,
)
from terrace.operators.joins import lookup
from terrace.operators.keyed import LOAD_NO
from terrace.session import materialize
from terrace.sources.layout import BATCH_LAYOUT, PARTITION_COLUMN, Layout
from terrace.sources.warehouse import Warehouse

_JOB_KEYS = ["etl_name"]
_LOADS_SCHEMA = "etl_name string, load_no bigint, due_at timestamp_ntz, buffer_rows bigint, run_no bigint"


class SharedBuffer:
    """Buffer, history and ``loads`` tables shared by many jobs.

    The buffer is bucketed by job, and each capture adds its own partitions to the buckets. A run
    rewrites only the partitions it initially listed in the due jobs' buckets, preserving other
    buckets and concurrent captures. The buffer rewrite is the run's commit point; batches that an
    interrupted run left in history and ``loads`` are overwritten by the next run.

    Payload schemas differ between jobs, so history stores each element as a JSON string.
    """

    def __init__(
        self, warehouse: Warehouse, threshold: int = LOAD_THRESHOLD, buckets: int = 16
    ):
        self.threshold = threshold
        self.buffer = warehouse.processed(
            "etl_buffer", Layout.by_hash(*_JOB_KEYS, buckets=buckets)
        )
        self.history = warehouse.processed("etl_history", BATCH_LAYOUT)
        self.loads = warehouse.processed("etl_loads", BATCH_LAYOUT)
        self.loads.ensure_like(warehouse.spark.createDataFrame([], _LOADS_SCHEMA))

    def create_for(self, df: DataFrame) -> SharedBuffer:
        """Create the buffer and history tables from the schema of ``df`` if they don't exist."""
        self.buffer.ensure_like(df)
        self.history.ensure_like(
            _flatten_elements(df.withColumn(LOAD_NO, lit(0).cast("bigint")))
        )
        return self

    def capture(self, df: DataFrame, capture_no: int) -> None:
        """Idempotently append the next sequentially numbered batch to the buffer."""
        if not self.create_for(df).buffer.has_had(capture_no):
            partition = concat(
                self.buffer.stored_layout().partition(), lit(f"+{capture_no}")
            )
            self.buffer.put_partitions(
                df.withColumn(PARTITION_COLUMN, partition).hint(
                    "rebalance", PARTITION_COLUMN
                )
            )
            self.buffer.mark(last_batch=capture_no)

    def load_due(self, registry: DataFrame) -> None:
        """Load all buffered rows of each registered job that currently exceeds the threshold."""
        partitions = self._captured()
        due_jobs = find_due_jobs(self.buffer.read(partitions), registry, self.threshold)
        loads = self._with_last_load(due_jobs).select(
            *_JOB_KEYS,
            (col("last_load") + 1).alias(LOAD_NO),
            lit(None).cast("timestamp_ntz").alias("due_at"),
            col("buffered_rows").alias("count"),
        )
        self._run(partitions, loads, _JOB_KEYS)

    def load_by_ticks(self, registry: DataFrame) -> None:
        """Run the loads that would be triggered by checking each registered job at every scheduler tick.

        A row counts from the first tick at or after its ``captured_at``. Late rows for an already
        loaded tick are assigned to the job's last load, so this can run at any time or frequency.
        """
        partitions = self._captured()
        tick_counts = (
            _with_tick(self.buffer.read(partitions)).groupBy(*_JOB_KEYS, "tick").count()
        )
        tick_counts = materialize(
            self._with_last_load(tick_counts.join(registry, _JOB_KEYS, "left_semi"))
        )
        is_late = coalesce(col("tick") <= col("last_due"), lit(False))
        late_ticks = tick_counts.filter(is_late).withColumns(
            {LOAD_NO: col("last_load"), "due_at": col("last_due")}
        )

        assigned_ticks = assign_loads(
            tick_counts.filter(~is_late), _JOB_KEYS, ["tick"], "count", self.threshold
        )
        due_loads = assigned_ticks.filter("fills").select(
            *_JOB_KEYS, LOAD_NO, col("tick").alias("due_at")
        )
        new_load_ticks = assigned_ticks.join(
            due_loads, [*_JOB_KEYS, LOAD_NO]
        ).withColumn(LOAD_NO, col(LOAD_NO) + col("last_load"))
        self._run(
            partitions,
            late_ticks.unionByName(new_load_ticks.drop("fills")),
            [*_JOB_KEYS, "tick"],
        )

    def report(self) -> DataFrame:
        """Return each load's ``due_at``, ``buffer_rows``, ``history_rows`` and ``loaded`` flag.

        Rows still in a job's buffer are reported as its next load.
        """
        load_keys = [*_JOB_KEYS, LOAD_NO]
        committed_loads = self._published_loads().withColumn("loaded", lit(True))
        history_counts = (
            self.history.read()
            .groupBy(*load_keys)
            .agg(count("*").alias("history_rows"))
        )
        buffer_counts = (
            self.buffer.read().groupBy(*_JOB_KEYS).agg(count("*").alias("buffer_rows"))
        )
        pending_loads = self._with_last_load(buffer_counts).withColumn(
            LOAD_NO, col("last_load") + 1
        )
        combined_df = committed_loads.unionByName(
            history_counts, allowMissingColumns=True
        ).unionByName(pending_loads, allowMissingColumns=True)
        return combined_df.groupBy(*load_keys).agg(
            F.max("due_at").alias("due_at"),
            total("buffer_rows").alias("buffer_rows"),
            total("history_rows").alias("history_rows"),
            (count("loaded") > 0).alias("loaded"),
        )

    def _run(
        self, partitions: set[str], loads: DataFrame, join_keys: Sequence[str]
    ) -> None:
        """Move the buffered rows that match ``loads`` on ``join_keys`` into history."""
        loads = materialize(loads.select(*join_keys, LOAD_NO, "due_at", "count"))
        buckets = self.buffer.stored_layout().partitions_of(loads)
        if not buckets:
            return
        affected_partitions = {
            name for name in partitions if name.partition("+")[0] in buckets
        }
        buffered_df = _with_tick(self.buffer.read(affected_partitions))
        run_no = self._last_run() + 1
        self.history.put_batch(
            _flatten_elements(lookup(buffered_df, loads, join_keys, "inner")), run_no
        )
        load_counts = loads.groupBy(*_JOB_KEYS, LOAD_NO, "due_at").agg(
            F.sum("count").alias("buffer_rows")
        )
        self.loads.put_batch(load_counts.withColumn("run_no", lit(run_no)), run_no)
        self.buffer.replace(
            lookup(buffered_df, loads, join_keys, "left_anti").drop("tick"),
            affected_partitions | buckets,
            last_run=run_no,
        )

    def _captured(self) -> set[str]:
        """Return the buffer's partitions, excluding uncommitted captures that a retry may overwrite."""
        partitions = self.buffer.partitions()
        last_capture = self.buffer.marks().get("last_batch", -1)
        return {
            name
            for name in partitions
            if int(name.partition("+")[2] or -1) <= last_capture
        }

    def _last_run(self) -> int:
        return self.buffer.marks().get("last_run", 0)

    def _published_loads(self) -> DataFrame:
        return self.loads.read().filter(col("run_no") <= self._last_run())

    def _with_last_load(self, df: DataFrame) -> DataFrame:
        agg_exprs = F.max(LOAD_NO).alias("last_load"), max_by("due_at", LOAD_NO).alias(
            "last_due"
        )
        return df.join(
            self._published_loads().groupBy(*_JOB_KEYS).agg(*agg_exprs),
            _JOB_KEYS,
            "left",
        ).fillna({"last_load": 0})


def _with_tick(df: DataFrame) -> DataFrame:
    shifted_time = col("captured_at") - lit(timedelta(microseconds=1))
    return df.withColumn(
        "tick", slot_start(shifted_time, CAPTURE_INTERVAL) + lit(CAPTURE_INTERVAL)
    )


def _flatten_elements(documents: DataFrame) -> DataFrame:
    passthrough_columns = (
        *_JOB_KEYS,
        LOAD_NO,
        "captured_at",
        DOCUMENT.at("ts_sent").text().alias("ts_sent"),
    )
    elements = flatten(
        parse_documents(documents), DOCUMENT.at("payload"), *passthrough_columns
    )
    return elements.withColumn("element_json", ELEMENT.json()).drop(ELEMENT.column)
