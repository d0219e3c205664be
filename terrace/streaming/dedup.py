"""Streaming deduplication: emit each record version once, however often or late it is redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from terrace.operators.joins import all_not_null, lacking_keys
from terrace.plans.spec import Versions
from terrace.session import materialize
from terrace.sources.layout import Layout
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob


def build_dedup_job(
    stream_df: DataFrame, versions: Versions, output: Table, checkpoint: str
) -> StreamJob:
    """Build a job that appends one row per version to ``output``, dropping rows with a null key or time.

    A watermark would evict old versions, and the state store would shuffle every duplicate of a
    version to one task. Instead, duplicates are aggregated before the shuffle, and seen versions are
    tracked in a narrow table partitioned by day. Each batch reads only the days it has rows for.
    """
    dedup_keys = [*versions.keys, versions.time]
    value_columns = [name for name in stream_df.columns if name not in dedup_keys]
    seen_versions = output.sibling("_seen", Layout.by_day(versions.time))
    seen_versions.ensure_like(stream_df.select(*dedup_keys))
    output.ensure_like(stream_df)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(all_not_null(dedup_keys))
        aggregated_df = valid_df.groupBy(*dedup_keys).agg(
            F.min(struct(*value_columns)).alias("_delivery")
        )
        deduped_df = materialize(aggregated_df.select(*dedup_keys, "_delivery.*"))
        seen_df = seen_versions.read(seen_versions.layout.partitions_of(deduped_df))
        output.append_once(lacking_keys(deduped_df, seen_df, dedup_keys), batch_id)
        # This table is only used for membership checks, so duplicates from a replay are harmless.
        seen_versions.append(output.read_batches([batch_id]).select(*dedup_keys))

    return StreamJob(stream_df, checkpoint, deduplicate_batch)
