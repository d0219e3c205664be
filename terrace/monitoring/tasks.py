"""Reports on the run history of scheduled tasks: captures, and the triggers that check the buffer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from terrace.functions.clock import time_bucket_index
from terrace.operators.gate import CAPTURE_INTERVAL, LOAD_THRESHOLD, assign_loads
from terrace.operators.joins import lookup
from terrace.session import materialize

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

_TASK_KEYS = ["etl_name", "task_name"]
_RUN_ORDER = ["scheduled_time", "run_id"]


def get_task_states(
    runs: DataFrame, stalled_after: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return the latest run, failure counts and a ``stalled`` flag for each job and task.

    A task is stalled if its latest run is more than ``stalled_after`` older than the latest run
    across all tasks.
    """
    sort_key = struct(*_RUN_ORDER)
    state = col("run_state")
    task_stats = materialize(
        runs.groupBy(*_TASK_KEYS).agg(
            F.max(struct(*_RUN_ORDER, "run_state", "error_message")).alias("last"),
            F.max(when(state == SUCCEEDED, sort_key)).alias("last_success"),
            count("*").alias("runs"),
            count_if(state == FAILED).alias("failures"),
        )
    )
    failures_since_success = (
        lookup(
            runs.filter(state == FAILED),
            task_stats.select(*_TASK_KEYS, "last_success"),
            _TASK_KEYS,
        )
        .filter(isnull("last_success") | (sort_key > col("last_success")))
        .groupBy(*_TASK_KEYS)
        .count()
    )
    latest_run_time = task_stats.agg(F.max("last.scheduled_time")).scalar()
    return task_stats.join(failures_since_success, _TASK_KEYS, "left").select(
        *_TASK_KEYS,
        "last.scheduled_time",
        "last.run_state",
        "last.error_message",
        "runs",
        "failures",
        coalesce("count", lit(0)).alias("failures_since_success"),
        (col("last.scheduled_time") < latest_run_time - lit(stalled_after)).alias(
            "stalled"
        ),
    )


def compute_load_schedule(
    runs: DataFrame, threshold: int = LOAD_THRESHOLD
) -> DataFrame:
    """Group each job's captures into loads and return each load's size and due time.

    Any captures still pending at the end form a final load with a null ``due_at``.
    """
    captures = _filter_successful_runs(runs, "capture").filter(col("rows_inserted") > 0)
    captures = captures.select("etl_name", *_RUN_ORDER, "rows_inserted")
    loads = assign_loads(captures, ["etl_name"], _RUN_ORDER, "rows_inserted", threshold)
    return loads.groupBy("etl_name", col("load_no").cast("int").alias("load_no")).agg(
        count("*").alias("captures"),
        F.sum("rows_inserted").alias("row_count"),
        F.min("scheduled_time").alias("first_captured_at"),
        F.max(when(col("fills"), col("scheduled_time"))).alias("due_at"),
    )


def find_untriggered_captures(
    runs: DataFrame, timeout: timedelta = CAPTURE_INTERVAL
) -> DataFrame:
    """Find successful captures not followed by a successful trigger of the same job before ``timeout`` elapses.

    Runs are grouped into time buckets of that length, so only the last trigger in the capture's bucket
    and the first in the next need checking. Each capture therefore joins to at most one row, regardless
    of the number of triggers.
    """
    scheduled_time = col("scheduled_time")
    bucket = time_bucket_index(scheduled_time, timeout)
    bucket_offset = col("ahead")
    triggers = (
        _filter_successful_runs(runs, "trigger")
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy("etl_name", (bucket - bucket_offset).alias("slot"))
        .agg(
            F.max(when(bucket_offset == 0, scheduled_time)).alias("last_in_slot"),
            F.min(when(bucket_offset == 1, scheduled_time)).alias("first_in_next"),
        )
    )
    captures = _filter_successful_runs(runs, "capture").withColumn("slot", bucket)
    has_trigger = (col("last_in_slot") >= scheduled_time) | (
        col("first_in_next") < scheduled_time + lit(timeout)
    )
    return (
        lookup(captures, triggers, ["etl_name", "slot"])
        .filter(~has_trigger.eqNullSafe(True))
        .select("run_id", "etl_name", "scheduled_time", "rows_inserted")
    )


def _filter_successful_runs(runs: DataFrame, task_name: str) -> DataFrame:
    return runs.filter(
        (col("task_name") == task_name) & (col("run_state") == SUCCEEDED)
    )
