"""The command line: run a ready-made job, or operate a feed in a lasting warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from terrace.errors import TerraceError
from terrace.jobs.index import all_jobs
from terrace.plans import backfill
from terrace.plans.bootstrap import bootstrap, clone_to_dev
from terrace.plans.compaction import compact_by_day
from terrace.plans.events import handle_event
from terrace.plans.feed import Feed
from terrace.plans.incremental import compact_history, run_load
from terrace.plans.registry import get_due_event
from terrace.plans.repairs import replay_unreadable, roll_back_load
from terrace.plans.spec import FeedSpec
from terrace.plans.status import get_feed_lag, get_layer_status
from terrace.retail.feeds import FEEDS
from terrace.session import get_spark_session
from terrace.sources.landing import LandingFolder
from terrace.sources.layout import BATCH_LAYOUT
from terrace.sources.warehouse import STAGES, Warehouse
from terrace.streaming.capture import capture, compact_raw
from terrace.streaming.gated_load import gated_load
from terrace.streaming.ingest import Ingest
from terrace.streaming.job import ClockJob

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if the library refused it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("terrace").setLevel(logging.INFO)
    try:
        options.run(options)
    except TerraceError as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _jobs(options: Options) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _job(options: Options) -> None:
    """Run a ready-made job over a data folder."""
    job = all_jobs()[options.name]
    if options.root is None:
        result = job(get_spark_session(options.name), options.data)
    elif "warehouse" in inspect.signature(job).parameters:
        warehouse = _build_warehouse(options)
        result = job(warehouse.spark, options.data, warehouse=warehouse)
    else:
        raise TerraceError(
            f"{options.name} keeps nothing from run to run, so it takes no --root"
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _ingest(options: Options) -> None:
    """Load landed files into the raw tables of their feeds."""
    warehouse = _build_warehouse(options)
    landing = LandingFolder(warehouse.spark, options.landing)
    _run_stream(
        Ingest(landing, warehouse, options.feeds, options.archive).job(), options
    )


def _bootstrap(options: Options) -> None:
    """Build a feed's tables from raw; in dev, from a fresh clone of prod's raw."""
    prod = Feed(_build_warehouse(options).for_stage("prod"), options.feed)
    if options.stage == "dev":
        clone_to_dev(prod)
    else:
        bootstrap(prod)


def _follow(options: Options) -> None:
    """Capture new raw rows and load them whenever enough are waiting."""
    _run_stream(gated_load(_build_feed(options)), options)


def _load(options: Options) -> None:
    """Capture new raw rows and load them now, however few they are."""
    feed = _build_feed(options)
    capture(feed).catch_up()
    run_load(feed)


def _capture(options: Options) -> None:
    """Capture new raw rows and leave the loads to a scheduler."""
    _run_stream(gated_load(_build_feed(options), loading=False), options)


def _due(options: Options) -> None:
    """Print the run event that starts a load, if enough rows are waiting."""
    if event := get_due_event(_build_feed(options)):
        print(json.dumps(event))


def _task(options: Options) -> None:
    """Run the task that a run event names and print the next event."""
    print(
        json.dumps(handle_event(options.event, _build_warehouse(options), options.feed))
    )


def _backfill(options: Options) -> None:
    """Rebuild history and staging from raw, and swap them in if they reconcile."""
    spec = (
        options.feed
        if options.rules is None
        else replace(options.feed, enabled_rules=tuple(options.rules))
    )
    backfill.run_backfill(
        Feed(_build_warehouse(options), spec), checked=not options.unchecked
    )


def _withdraw(options: Options) -> None:
    """Make history and staging as if one load had never run."""
    roll_back_load(_build_feed(options), options.load)


def _replay(options: Options) -> None:
    """Bring in the documents that loads have set aside and that can be repaired."""
    replay_unreadable(_build_feed(options))


def _abandon(options: Options) -> None:
    """Give up a stopped backfill and let the feed go on as it was."""
    backfill.abandon(_build_feed(options))


def _compact(options: Options) -> None:
    """Gather the small files of a feed's raw table, history and logs by day."""
    feed = _build_feed(options)
    compact_raw(feed)
    compact_history(feed)


def _compact_table(options: Options) -> None:
    """Gather by day the batches of a table that belongs to no feed, such as the landing quarantine."""
    if options.layer == "raw" and not options.table.startswith("landing_"):
        raise TerraceError(
            "a feed's raw table must be captured before it is compacted; use compact"
        )
    compact_by_day(
        getattr(_build_warehouse(options), options.layer)(options.table, BATCH_LAYOUT),
        options.by,
    )


def _lag(options: Options) -> None:
    """Show the files and rows that wait for each feed's ingestion, capture and load."""
    warehouse = _build_warehouse(options)
    ingest = Ingest(
        LandingFolder(warehouse.spark, options.landing), warehouse, options.feeds
    )
    get_feed_lag(ingest, [Feed(warehouse, spec) for spec in options.feeds]).orderBy(
        "feed", "step_name"
    ).show()


def _status(options: Options) -> None:
    """Show how many rows each of a feed's layers holds and how current it is."""
    feed = _build_feed(options)
    print(f"{feed.spec.name}: {feed.progress().hold or 'running'}")
    get_layer_status(feed).show()


def _build_warehouse(options: Options) -> Warehouse:
    # A feed's progress is kept in the catalog, which therefore has to outlive the process.
    spark = get_spark_session(settings={"spark.sql.catalogImplementation": "hive"})
    return Warehouse(spark, options.root, options.stage, options.suffix)


def _build_feed(options: Options) -> Feed:
    return Feed(_build_warehouse(options), options.feed)


def _run_stream(job: ClockJob, options: Options) -> None:
    if options.once:
        job.catch_up()
    else:
        job.start(timedelta(minutes=options.every)).awaitTermination()


def _feed_spec(name: str) -> FeedSpec:
    known = {spec.name: spec for spec in FEEDS}
    try:
        return known.get(name) or pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"expected {', '.join(known)} or module:NAME"
        ) from error


def _build_warehouse_parser(required: bool) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--root",
        required=required,
        help="the warehouse's folder, as a full path or URI",
    )
    options.add_argument("--stage", choices=STAGES, default="prod")
    options.add_argument(
        "--suffix", default="", help="added to the name of every namespace"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    stored = _build_warehouse_parser(required=True)
    feed = argparse.ArgumentParser(add_help=False, parents=[stored])
    feed.add_argument(
        "feed", type=_feed_spec, help="orders, targets or module:NAME of a FeedSpec"
    )
    landing = argparse.ArgumentParser(add_help=False, parents=[stored])
    landing.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    landing.add_argument("--feeds", type=_feed_spec, nargs="+", default=FEEDS)
    standing = argparse.ArgumentParser(add_help=False)
    standing.add_argument("--once", action="store_true", help="catch up, then stop")
    standing.add_argument("--every", type=float, default=5, metavar="MINUTES")

    parser = argparse.ArgumentParser(prog="terrace", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Options], None], *parents) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_jobs)
    job = command(_job, _build_warehouse_parser(required=False))
    job.add_argument("name", choices=all_jobs(), metavar="NAME")
    job.add_argument("--data", required=True, help="the folder of Parquet inputs")
    job.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    command(_ingest, landing, standing).add_argument(
        "--archive", help="a folder to move ingested files to"
    )
    command(_bootstrap, feed)
    command(_follow, feed, standing)
    command(_load, feed)
    command(_capture, feed, standing)
    command(_due, feed)
    command(_task, feed).add_argument(
        "--event", type=json.loads, required=True, metavar="JSON"
    )
    rebuild = command(_backfill, feed)
    rebuild.add_argument("--unchecked", action="store_true")
    rebuild.add_argument(
        "--rules",
        nargs="*",
        metavar="NAME",
        help="the optional rules to apply from now on",
    )
    command(_withdraw, feed).add_argument(
        "--load", type=int, required=True, metavar="NUMBER"
    )
    command(_replay, feed)
    command(_abandon, feed)
    command(_compact, feed)
    table = command(_compact_table, stored)
    table.add_argument("layer", choices=("raw", "processed"))
    table.add_argument("table")
    table.add_argument(
        "--by",
        default="loaded_at",
        metavar="COLUMN",
        help="the time that gives a row its day",
    )
    command(_status, feed)
    command(_lag, landing)
    return parser
