"""Report a feed's current row counts, backlog and lag."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, when

from terrace.functions.amounts import total
from terrace.functions.clock import seconds_between, utc_now
from terrace.operators.joins import lookup
from terrace.operators.keyed import LOAD_NO
from terrace.plans.feed import ARRIVAL_COLUMN, Feed
from terrace.plans.incremental import get_loaded_rows
from terrace.streaming.ingest import Ingest

_STEPS = ["ingest", "capture", "load"]
_FILE_KEYS = ["feed", "store_id", "file_path"]
_RECORD_KEYS = [*_FILE_KEYS, "line_no"]
# Processing states of a raw row, in pipeline order.
_IN_RAW, _QUARANTINED, _BUFFERED, _LOADED = range(4)


def get_layer_status(feed: Feed) -> DataFrame:
    """Return ``row_count``, ``newest_arrival`` and ``last_load`` for each existing ``layer``.

    The difference between two layers' newest arrivals is the downstream layer's lag. Work tables
    appear only while a load is in progress or after one was interrupted.
    """
    tables = {
        "buffer": feed.buffer,
        "quarantine": feed.quarantine,
        "normalized": feed.normalized,
        "history": feed.history,
        "transformed": feed.transformed,
        "staging": feed.staging,
    }
    summaries = (
        _summarize_layer(name, table.read())
        for name, table in tables.items()
        if table.exists()
    )
    return reduce(DataFrame.union, summaries, _summarize_layer("raw", feed.raw.read()))


def get_feed_lag(
    ingest: Ingest,
    feeds: Sequence[Feed],
    notifications: DataFrame | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Return the ``handled`` and ``waiting`` counts and the lag for each ``feed`` and ``step_name``.

    ``ingest`` counts files, ``capture`` raw rows and ``load`` captured rows. Each layer is compared
    with the next rather than with a cursor, so skipped records stay in the backlog regardless of age.
    ``oldest_landed_at`` is the landing time of the oldest file in the backlog, and ``lag_seconds`` is
    measured from then to ``now``. Landing times come from ``notifications`` if given, otherwise
    from file modification times.
    """
    files = ingest.file_states().filter(
        col("feed").isin([feed.spec.name for feed in feeds])
    )
    states = [
        files.select(
            *_FILE_KEYS, lit("ingest").alias("step_name"), col("ingested").alias("done")
        )
    ]
    states += (df for feed in feeds for df in _iter_record_states(feed))
    counts_by_file = (
        reduce(DataFrame.union, states)
        .groupBy(*_FILE_KEYS, "step_name", "done")
        .count()
    )
    landing_times = (
        (files if notifications is None else notifications)
        .groupBy(*_FILE_KEYS)
        .agg(F.min("landed_at").alias("landed_at"))
    )

    steps = files.sparkSession.range(1).select(
        explode(lit([feed.spec.name for feed in feeds])).alias("feed")
    )
    steps = steps.withColumn("step_name", explode(lit(_STEPS)))
    is_done = col("done")
    oldest_landed_at = F.min(when(~col("done"), col("landed_at")))
    return (
        lookup(counts_by_file, landing_times, _FILE_KEYS)
        .unionByName(steps, allowMissingColumns=True)
        .groupBy("feed", "step_name")
        .agg(
            total(when(is_done, col("count"))).alias("handled"),
            total(when(~is_done, col("count"))).alias("waiting"),
            oldest_landed_at.alias("oldest_landed_at"),
        )
        .withColumn(
            "lag_seconds",
            seconds_between(col("oldest_landed_at"), utc_now() if now is None else now),
        )
    )


def _iter_record_states(feed: Feed) -> Iterator[DataFrame]:
    """Yield a DataFrame with each raw row's capture status and each captured row's load status."""
    if not feed.raw.exists():
        return
    layers = {feed.raw: _IN_RAW, feed.quarantine: _QUARANTINED, feed.buffer: _BUFFERED}
    layer_dfs = [
        table.read().withColumn("layer", lit(layer))
        for table, layer in layers.items()
        if table.exists()
    ]
    if feed.taken.exists():
        layer_dfs.append(get_loaded_rows(feed).withColumn("layer", lit(_LOADED)))
    records = reduce(
        DataFrame.union, (df.select(*_RECORD_KEYS, "layer") for df in layer_dfs)
    )
    latest_states = records.groupBy(*_RECORD_KEYS).agg(F.max("layer").alias("layer"))
    layer = col("layer")
    step_flags = latest_states.withColumns(
        {"capture": layer > _IN_RAW, "load": when(layer >= _BUFFERED, layer == _LOADED)}
    )
    yield step_flags.unpivot(
        _FILE_KEYS, ["capture", "load"], "step_name", "done"
    ).filter(isnotnull("done"))


def _summarize_layer(layer: str, df: DataFrame) -> DataFrame:
    arrival, load_no = (
        name if name in df.columns else lit(None) for name in (ARRIVAL_COLUMN, LOAD_NO)
    )
    return df.agg(
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        F.max(arrival).cast("timestamp_ntz").alias("newest_arrival"),
        F.max(load_no).cast("bigint").alias("last_load"),
    )
