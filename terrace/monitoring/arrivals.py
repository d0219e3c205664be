"""Reports on what reaches the landing folder and the raw layer, and when."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    when,
)

from terrace.functions.clock import seconds_between, time_bucket_index
from terrace.functions.json_values import PathSegment
from terrace.operators.documents import (
    DOCUMENT,
    SOURCE_COLUMN,
    is_readable,
    once,
    parse_documents,
)
from terrace.operators.gate import CAPTURE_INTERVAL
from terrace.operators.mapping import Field, project
from terrace.operators.records import validate_records, split_records
from terrace.session import materialize

# A day is considered settled once the latest document is dated this many days later.
_SETTLEMENT_DAYS = 2

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def summarize_file_outcomes(
    notifications: DataFrame, whole_file_feeds: Sequence[str]
) -> DataFrame:
    """Return loaded and rejected record counts and the first rejected line for each notified file.

    Notifications for the same file are duplicates, so its counts are divided by the number of
    notifications. This avoids shuffling the file contents to deduplicate them.
    """
    readable = col("readable")
    counts = (
        validate_records(split_records(notifications, whole_file_feeds))
        .groupBy("file_path", "feed")
        .agg(
            count_if(col("line_no") == 1).alias("notices"),
            count_if(readable).alias("loaded"),
            count_if(~readable).alias("rejected"),
            F.min(when(~readable, col("line_no"))).alias("first_rejected_line"),
        )
        .withColumns(
            {name: expr(f"{name} DIV notices") for name in ("loaded", "rejected")}
        )
    )
    none_loaded = col("loaded") == 0
    none_rejected = col("rejected") == 0
    outcome = (
        when(none_loaded & none_rejected, "empty")
        .when(none_rejected, "loaded")
        .when(none_loaded, "failed")
        .otherwise("partial")
    )
    return counts.withColumn("outcome", outcome)


def count_flatten_outcomes(
    raw_df: DataFrame, array_path: Sequence[PathSegment]
) -> DataFrame:
    """Count the outcomes of flattening the array at ``array_path``, per store and arrival date.

    Each raw row is ``unreadable``, ``without_elements`` or ``flattened``; only flattened rows are
    written to history. ``odd_elements`` counts non-object elements, which produce only nulls.
    """
    elements = DOCUMENT.at(*array_path)
    documents = parse_documents(raw_df).select(
        "store_id",
        col("loaded_at").cast("date").alias("loaded_date"),
        is_readable().alias("readable"),
        elements.length().alias("length"),
        elements.object_count().alias("objects"),
    )
    readable = col("readable")
    length = col("length").cast("bigint")
    return documents.groupBy("store_id", "loaded_date").agg(
        count("*").alias("raw_rows"),
        count_if(~readable).alias("unreadable"),
        count_if(readable & (length == 0)).alias("without_elements"),
        count_if(length > 0).alias("flattened"),
        F.sum(length).alias("history_rows"),
        F.sum(length - col("objects")).alias("odd_elements"),
        F.max(length).alias("longest_array"),
    )


def get_first_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return each document's first delivery, with its ``deliveries`` count and last delivery time.

    Rows are deduplicated by store and exact ``src``. Using the full text as the key means distinct
    documents never collide. The text is shuffled once, after map-side aggregation has combined
    duplicates. Rows with a null ``src`` are dropped.
    """
    documents = (
        raw_df.filter(isnotnull(SOURCE_COLUMN))
        .groupBy("store_id", SOURCE_COLUMN)
        .agg(
            F.min(struct("loaded_at", "raw_id")).alias("first"),
            count("*").alias("deliveries"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return documents.select(
        "first.raw_id",
        "store_id",
        "first.loaded_at",
        "deliveries",
        "last_loaded_at",
        SOURCE_COLUMN,
    )


def compute_arrival_delays(raw_df: DataFrame, event_time: Field) -> DataFrame:
    """Return each document's ``received_date``, derived from ``event_time``, and its ``delay`` in seconds."""
    documents = project(raw_df, [event_time]).withColumn(
        "received", once(event_time.cast(event_time.name))
    )
    return documents.filter(isnotnull("received")).select(
        "store_id",
        "loaded_at",
        col("received").cast("date").alias("received_date"),
        seconds_between(col("received"), col("loaded_at")).alias("delay"),
    )


def lateness_by_day(
    delays: DataFrame, late_after: timedelta = CAPTURE_INTERVAL
) -> DataFrame:
    """Count late and post-settlement documents per store and day from :func:`compute_arrival_delays`.

    A document that arrives after its day has settled causes the next reconciliation to fail.
    """
    days_late = datediff(col("loaded_at").cast("date"), "received_date")
    return delays.groupBy("store_id", "received_date").agg(
        count("*").alias("document_count"),
        count_if(col("delay") > late_after.total_seconds()).alias("late_count"),
        count_if(days_late >= _SETTLEMENT_DAYS).alias("after_settled_count"),
        F.max("delay").alias("max_delay_seconds"),
    )


def delay_quantiles(
    delays: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarize :func:`compute_arrival_delays` per store: approximate quantiles, exact count and maximum."""
    probabilities = [percentile / 100 for percentile in percentiles]
    store_stats = delays.groupBy("store_id").agg(
        count("*").alias("document_count"),
        percentile_approx("delay", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("delay").alias("max_delay_seconds"),
    )
    quantile_cols = (
        col("quantiles")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return store_stats.select(
        "store_id", "document_count", *quantile_cols, "max_delay_seconds"
    )


def find_arrival_gaps(
    raw_df: DataFrame,
    gap_threshold: timedelta = timedelta(hours=12),
    catch_up_period: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find gaps in each store's arrivals and count the rows received in the ``catch_up_period`` after each.

    A gap still open at the latest arrival across all stores has a null ``silent_until``.
    No reported gap fits inside a time bucket of length ``gap_threshold``, so each store's arrivals are
    pre-aggregated to the first and last per bucket; by default the window sees at most two rows a day.
    """
    if catch_up_period > gap_threshold:
        raise ValueError(
            "the catch-up period can't be longer than the shortest silence"
        )
    loaded_at = col("loaded_at")
    buckets = raw_df.groupBy(
        "store_id", time_bucket_index(loaded_at, gap_threshold)
    ).agg(F.min(loaded_at).alias("first"), F.max(loaded_at).alias("silent_from"))
    next_arrival = lead("first").over(Window.partitionBy("store_id").orderBy("first"))
    gap_end = coalesce("silent_until", raw_df.agg(F.max(loaded_at)).scalar())
    gaps = materialize(
        buckets.select("store_id", "silent_from", next_arrival.alias("silent_until"))
        .filter(gap_end - col("silent_from") > lit(gap_threshold))
        .withColumn("silent_seconds", seconds_between(col("silent_from"), gap_end))
    )
    catch_up_counts = _count_arrivals_after(
        raw_df, gaps.select("store_id", "silent_until"), catch_up_period
    )
    return gaps.join(catch_up_counts, ["store_id", "silent_until"], "left").select(
        *gaps.columns, coalesce("count", lit(0)).alias("catch_up_rows")
    )


def detect_volume_anomalies(raw_df: DataFrame, z_threshold: float = 4) -> DataFrame:
    """Return ``row_count``, ``expected_rows`` and a ``verdict`` for each store and arrival date.

    Counts are modelled as Poisson with mean ``store factor * date factor``, whose maximum
    likelihood estimate is ``store total * date total / grand total``. A day that is busy for every
    store is therefore not flagged. A count is ``high`` or ``low`` if it is more than ``z_threshold``
    standard deviations from the expected value.
    """
    counts = materialize(
        raw_df.groupBy(
            "store_id", col("loaded_at").cast("date").alias("loaded_date")
        ).count()
    )
    daily_totals = counts.groupBy("loaded_date").agg(F.sum("count").alias("day_rows"))
    # The calendar has only one entry per day, so it is small enough to attach to every store.
    calendar = daily_totals.agg(
        collect_list(struct("loaded_date", "day_rows"))
    ).scalar()
    expected_rows = (
        col("store_rows").cast("double")
        * col("day_rows")
        / counts.agg(F.sum("count")).scalar()
    )
    store_date_grid = (
        counts.groupBy("store_id")
        .agg(F.sum("count").alias("store_rows"))
        .withColumn("calendar", calendar)
        .select("store_id", "store_rows", inline("calendar"))
    )
    fitted_df = store_date_grid.join(
        counts, ["store_id", "loaded_date"], "left"
    ).select(
        "store_id",
        "loaded_date",
        coalesce("count", lit(0)).alias("row_count"),
        expected_rows.alias("expected_rows"),
    )
    residual = col("row_count") - col("expected_rows")
    tolerance = z_threshold * sqrt("expected_rows")
    verdict = (
        when(residual > tolerance, "high")
        .when(-residual > tolerance, "low")
        .otherwise("normal")
    )
    return fitted_df.withColumn("verdict", verdict)


def _count_arrivals_after(
    raw_df: DataFrame, gap_ends: DataFrame, period: timedelta
) -> DataFrame:
    """Count arrivals in the ``period`` after each gap, using an equi-join on the two time buckets it spans."""
    loaded_at = col("loaded_at")
    gap_end = col("silent_until")
    first_bucket = time_bucket_index(gap_end, period)
    gap_buckets = gap_ends.withColumn(
        "slot", explode(sequence(first_bucket, first_bucket + 1))
    )
    return (
        raw_df.withColumn("slot", time_bucket_index(loaded_at, period))
        .join(gap_buckets, ["store_id", "slot"])
        .filter((loaded_at >= gap_end) & (loaded_at < gap_end + lit(period)))
        .groupBy("store_id", "silent_until")
        .count()
    )
