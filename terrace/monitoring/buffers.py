"""Reports on the backlog in each job's buffer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from terrace.functions.clock import seconds_between
from terrace.operators.gate import LOAD_THRESHOLD, get_buffer_sizes


def get_backlog_states(
    buffer: DataFrame,
    registry: DataFrame,
    threshold: int = LOAD_THRESHOLD,
    stale_after: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the backlog size, wait time and state of each buffered or registered job.

    ``backlog_state`` is the first match among ``unregistered`` (will never be loaded), ``empty``,
    ``due``, ``stale`` (a low-volume source that needs a forced load) and ``waiting``. Wait time
    is measured up to the latest capture across all jobs.
    """
    registry_counts = registry.groupBy("etl_name").agg(
        count("*").alias("registry_rows")
    )
    latest_captured_at = buffer.agg(F.max("captured_at")).scalar()
    jobs = (
        get_buffer_sizes(buffer)
        .join(registry_counts, "etl_name", "full")
        .select(
            "etl_name",
            coalesce("buffered_rows", lit(0)).alias("buffered_rows"),
            coalesce("registry_rows", lit(0)).alias("registry_rows"),
            seconds_between(col("oldest_captured_at"), latest_captured_at).alias(
                "wait_seconds"
            ),
        )
    )
    state = (
        when(col("registry_rows") == 0, "unregistered")
        .when(col("buffered_rows") == 0, "empty")
        .when(col("buffered_rows") > threshold, "due")
        .when(col("wait_seconds") > stale_after.total_seconds(), "stale")
        .otherwise("waiting")
    )
    return jobs.withColumn("backlog_state", state)
