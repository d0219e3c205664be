"""Scheduler entry point: each call runs the single task specified in its run event."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from terrace.plans import backfill, incremental
from terrace.plans.feed import Feed
from terrace.plans.spec import FeedSpec
from terrace.sources.warehouse import Warehouse

END = "end"

INCREMENTAL_TASKS = {
    "extract": incremental.extract,
    "extract_validation": incremental.validate_extract,
    "transform": incremental.transform,
    "transform_validation": incremental.validate_transform,
    "load": incremental.load,
}
BACKFILL_TASKS = {
    "extract": backfill.rebuild_history,
    "extract_validation": backfill.check_history,
    "transform": backfill.rebuild_staging,
    "transform_validation": backfill.check_staging,
    "load": backfill.promote,
}

_REQUIRED_KEYS = {"stage", "env", "task", "mode"}

log = logging.getLogger(__name__)


def handle_event(
    event: Mapping[str, Any], warehouse: Warehouse, spec: FeedSpec
) -> dict[str, Any]:
    """Run the event's ``task`` in its ``stage`` and return the event for the next call.

    A ``mode`` of ``backfill`` selects the backfill tasks; any other selects the incremental tasks.
    After ``load`` the returned task is ``end``. Other event keys are passed through unchanged.
    """
    if missing_keys := _REQUIRED_KEYS - event.keys():
        raise ValueError(f"the run event lacks {sorted(missing_keys)}")
    tasks = BACKFILL_TASKS if event["mode"] == "backfill" else INCREMENTAL_TASKS
    task = event["task"]
    if task not in tasks:
        raise ValueError(f"unknown task {task!r}; expected one of {list(tasks)}")

    log.info(
        "feed %s: running %s in %s on %s", spec.name, task, event["stage"], event["env"]
    )
    tasks[task](Feed(warehouse.for_stage(event["stage"]), spec))
    next_tasks = dict(zip(tasks, [*list(tasks)[1:], END]))
    return {**event, "task": next_tasks[task]}
