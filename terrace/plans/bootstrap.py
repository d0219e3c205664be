"""Feed setup: the initial load and the dev stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from terrace.operators.joins import all_not_null
from terrace.plans.backfill import run_backfill
from terrace.plans.feed import Feed
from terrace.plans.registry import register_jobs

_SAMPLE_BUCKETS = 1_000_000


def bootstrap(feed: Feed) -> Feed:
    """Build history, an empty buffer and staging from raw, initialize the cursor and register the job.

    This is a backfill of every version without reconciliation, so rerunning it overwrites the tables.
    """
    run_backfill(
        Feed(feed.warehouse, replace(feed.spec, rebuild_every_version=True), feed.raw),
        checked=False,
    )
    job_df = feed.warehouse.spark.sql(
        "SELECT :name AS etl_name", args={"name": feed.spec.name}
    )
    register_jobs(feed.registry, job_df, feed.warehouse.stage)
    return feed


def clone_to_dev(prod_feed: Feed) -> Feed:
    """Clone the production raw table to the dev stage and bootstrap the feed from that copy."""
    dev_feed = Feed(prod_feed.warehouse.for_stage("dev"), prod_feed.spec)
    dev_feed.raw.clone_from(prod_feed.raw)
    return bootstrap(dev_feed)


def sample_by_key(df: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Return all rows for about ``fraction`` of the keys, for a dev stage too small for a full clone.

    Sampling depends only on the key's hash, so the same keys are selected in every table and run.
    """
    bucket = pmod(xxhash64(*keys), _SAMPLE_BUCKETS)
    return df.filter(all_not_null(keys) & (bucket < fraction * _SAMPLE_BUCKETS))
