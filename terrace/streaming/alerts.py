"""Alerts for captures not followed by a buffer check, updated from the task run stream."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from terrace.monitoring.tasks import SUCCEEDED, find_untriggered_captures
from terrace.operators.gate import CAPTURE_INTERVAL
from terrace.plans.keyed_writes import read_range, replace_range
from terrace.sources.layout import Layout
from terrace.sources.table import Table
from terrace.streaming.job import StreamJob

_TIME_COLUMN = "scheduled_time"


def build_missed_triggers_job(
    runs_df: DataFrame,
    alerts: Table,
    checkpoint: str,
    max_delay: timedelta = CAPTURE_INTERVAL,
) -> StreamJob:
    """Build a job that alerts on successful captures with no successful trigger within ``max_delay``.

    The high-water mark is the latest scheduled time seen, and a capture raises no alert while a
    trigger could still follow it in time. Runs may arrive out of order: each batch recomputes
    ``alerts`` for its time range, so a late-arriving trigger retracts an alert.
    """
    runs_df = runs_df.select(
        "run_id", "etl_name", "task_name", _TIME_COLUMN, "run_state", "rows_inserted"
    )
    successful_runs = alerts.sibling("_runs", Layout.by_day(_TIME_COLUMN)).ensure_like(
        runs_df
    )
    alerts.ensure_like(find_untriggered_captures(successful_runs.read(), max_delay))

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        earliest, latest = batch_df.agg(
            F.min(_TIME_COLUMN), F.max(_TIME_COLUMN)
        ).first()
        if earliest is None or alerts.has_had(batch_id):
            return
        successful_runs.append(batch_df.filter(col("run_state") == SUCCEEDED))

        prev_high_water_mark = datetime.fromisoformat(
            alerts.marks().get("clock", str(earliest))
        )
        high_water_mark = max(prev_high_water_mark, latest)
        start = min(earliest, prev_high_water_mark) - max_delay
        end = min(latest, high_water_mark - max_delay)
        # A batch interrupted after the append above is appended again on retry, so deduplicate the alerts.
        missed_df = find_untriggered_captures(
            read_range(successful_runs, _TIME_COLUMN, start, end + max_delay), max_delay
        )
        replace_range(
            alerts,
            missed_df.distinct(),
            _TIME_COLUMN,
            start,
            end,
            clock=str(high_water_mark),
            last_batch=batch_id,
        )

    return StreamJob(runs_df, checkpoint, update_alerts)
