"""Ingestion metrics per capture interval, updated incrementally from the raw stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, octet_length

from terrace.functions.amounts import total
from terrace.functions.clock import slot_start
from terrace.functions.json_values import PathSegment
from terrace.operators.documents import (
    DOCUMENT,
    SOURCE_COLUMN,
    is_readable,
    parse_documents,
)
from terrace.operators.gate import CAPTURE_INTERVAL
from terrace.plans import keyed_writes
from terrace.sources.layout import Layout
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob
from terrace.streaming.state import update_state

_SLOT_KEYS = ["slot_start"]
_SLOT_STORE_KEYS = ["slot_start", "store_id"]
_METRIC_COLUMNS = ("raw_rows", "src_bytes", "unreadable", "item_count")


def build_capture_metrics_job(
    raw_df: DataFrame,
    array_path: Sequence[PathSegment],
    metrics: Table,
    checkpoint: str,
) -> StreamJob:
    """Build a job that maintains one row in ``metrics`` per five-minute time bucket of ``loaded_at``.

    It counts ``raw_rows``, distinct stores, ``src_bytes``, ``unreadable`` documents and the elements
    at ``array_path``. A late row updates its own time bucket. Distinct counts aren't additive, so
    state is kept per time bucket and store, and each batch re-aggregates the buckets it affects.
    """
    row_metrics_df = parse_documents(raw_df).select(
        slot_start(col("loaded_at"), CAPTURE_INTERVAL).alias("slot_start"),
        "store_id",
        lit(1).alias("raw_rows"),
        octet_length(SOURCE_COLUMN).alias("src_bytes"),
        (~is_readable()).cast("int").alias("unreadable"),
        DOCUMENT.at(*array_path).length().alias("item_count"),
    )
    store_metrics = metrics.sibling(
        "_by_store", Layout.by_day("slot_start").bucketed(*_SLOT_KEYS)
    )
    store_metrics.ensure_like(_sum_by_store(row_metrics_df))
    metrics.ensure_like(_sum_by_slot(store_metrics.read()))

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = update_state(
            store_metrics, batch_df, _SLOT_STORE_KEYS, _sum_by_store, batch_id
        )
        totals_df = _sum_by_slot(
            keyed_writes.read_keys(store_metrics, updated_df, _SLOT_KEYS)
        )
        keyed_writes.replace_keys(metrics, updated_df, _SLOT_KEYS, inserted=totals_df)

    return StreamJob(row_metrics_df, checkpoint, update_metrics)


def _sum_by_store(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SLOT_STORE_KEYS).agg(
        *(total(name).alias(name) for name in _METRIC_COLUMNS)
    )


def _sum_by_slot(store_metrics_df: DataFrame) -> DataFrame:
    row_count, *other_totals = (total(name).alias(name) for name in _METRIC_COLUMNS)
    return store_metrics_df.groupBy(*_SLOT_KEYS).agg(
        row_count, count("store_id").alias("store_count"), *other_totals
    )
