"""Job registry, which stores the run event that triggers each job."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace

from terrace.errors import TerraceError
from terrace.functions.json_values import json_escape
from terrace.plans import keyed_writes
from terrace.plans.feed import Feed
from terrace.sources.table import Table

_NAME_PLACEHOLDER = "<name>"


def build_initial_event(etl_name: str, stage: str) -> dict:
    """Build the run event that triggers a job's incremental load."""
    # The job schedulers expect these keys and values.
    return {
        "stage": stage,
        "env": "aws",
        "task": "extract",
        "mode": "nobackfill",
        "lambdaName": f"{stage}-{etl_name}-lambda",
        "hasExtraction": True,
        "kwarg": "null",
        "data": {},
    }


def register_jobs(
    registry: Table, jobs: DataFrame, stage: str, stamped: bool = False
) -> None:
    """Upsert the initial run event for each ``etl_name`` in ``jobs``."""
    template = json.dumps(build_initial_event(_NAME_PLACEHOLDER, stage))
    event_json = replace(
        lit(template), lit(_NAME_PLACEHOLDER), json_escape(col("etl_name"))
    )
    events = jobs.select("etl_name").distinct().withColumn("run_input", event_json)
    keyed_writes.merge(
        registry.ensure_like(events), events, ["etl_name"], ["run_input"], stamped
    )


def get_due_event(feed: Feed) -> dict | None:
    """Return the feed's registered run event if its buffer exceeds the threshold, otherwise None."""
    if not feed.registry.exists():
        return None
    entries = feed.registry.read().filter(col("etl_name") == feed.spec.name)
    entry_count, event_json = entries.agg(count("*"), F.max("run_input")).first()
    if not entry_count or feed.buffer.read().count() <= feed.spec.threshold:
        return None
    try:
        return json.loads(event_json or "")
    except ValueError as error:
        raise TerraceError(
            f"job {feed.spec.name} is due, but its registered run event is no JSON"
        ) from error
