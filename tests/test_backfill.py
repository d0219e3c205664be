"""Tests for bootstrapping and backfilling a live feed."""

import json
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest

from terrace.errors import FeedStateError, ReconciliationError, TerraceError
from terrace.jobs.backfills import orders_backfill, staging_promote_checked
from terrace.operators.mapping import from_document
from terrace.plans import backfill
from terrace.plans.bootstrap import bootstrap
from terrace.plans.events import handle_event
from terrace.plans.feed import Feed
from terrace.plans.incremental import run_load
from terrace.plans.registry import get_due_event, build_initial_event
from terrace.plans.spec import FeedSpec
from terrace.retail.feeds import ORDERS
from terrace.streaming.capture import capture, compact_raw
from terrace.streaming.gated_load import gated_load
from terrace.streaming.job import await_tick
from tests.orders import ITEM_SCHEMA, make_order_document, make_item_row, make_raw_df
from tests.support import to_multiset, files_of, make_df, settings, stopped_after

ORDERS_WITH_COUPON = ORDERS.with_fields(from_document("coupon"))


@pytest.fixture
def feed(spark, warehouse):
    """Return a feed bootstrapped with one settled order and one recent order."""
    feed = Feed(warehouse, ORDERS)
    feed.raw.append(
        make_raw_df(
            spark,
            make_order_document("1", "07-01", "a", coupon="TEN"),
            make_order_document("2", "07-05", "b"),
        )
    )
    return bootstrap(feed)


def append_raw_order(feed, raw_id, order_id, received_at):
    feed.raw.append(
        make_raw_df(
            feed.warehouse.spark,
            make_order_document(order_id, received_at, "c"),
            first_id=raw_id,
        )
    )


def get_buffered_raw_ids(feed):
    return sorted(raw_id for (raw_id,) in feed.buffer.read().select("raw_id").collect())


def test_bootstrap_is_idempotent(feed):
    staged_rows = to_multiset(feed.staging.read())
    bootstrap(feed)
    assert to_multiset(feed.staging.read()) == staged_rows
    assert feed.buffer.read().schema == feed.raw.read().schema
    assert dict(feed.history.read().dtypes)["quantity"] == "string"
    assert to_multiset(feed.registry.read()) == to_multiset(
        [("orders", json.dumps(build_initial_event("orders", "prod")))]
    )
    append_raw_order(feed, 3, "3", "07-06")
    capture(feed).catch_up()
    assert get_buffered_raw_ids(feed) == [3]
    events = [
        get_due_event(Feed(feed.warehouse, replace(ORDERS, threshold=n)))
        for n in (1, 0)
    ]
    assert events == [None, build_initial_event("orders", "prod")]
    feed.registry.replace(
        feed.registry.read().selectExpr("etl_name", "string(NULL) AS run_input")
    )
    with pytest.raises(TerraceError, match="job orders is due"):
        get_due_event(Feed(feed.warehouse, replace(ORDERS, threshold=0)))


def test_event_driven_backfill_pauses_feed_without_data_loss(feed):
    append_raw_order(feed, 3, "3", "07-06")
    capture(feed).catch_up()
    stale_capture = capture(feed)

    event = handle_event(
        {**build_initial_event("orders", "prod"), "mode": "backfill"},
        feed.warehouse,
        ORDERS_WITH_COUPON,
    )
    append_raw_order(feed, 4, "4", "07-07")
    for blocked_operation in (capture, run_load, backfill.promote):
        with pytest.raises(FeedStateError):
            blocked_operation(feed)
    while event["task"] != "end":
        event = handle_event(event, feed.warehouse, ORDERS_WITH_COUPON)

    assert to_multiset(feed.staging.read(), "id", "coupon") == to_multiset(
        [("1", "TEN"), ("2", None), ("3", None)]
    )
    assert (
        get_buffered_raw_ids(feed)
        == feed.history.leftovers()
        == feed.staging.leftovers()
        == []
    )
    with pytest.raises(Exception, match="has moved"):
        stale_capture.catch_up()
    capture(feed).catch_up()
    assert get_buffered_raw_ids(feed) == [4]


def test_failed_reconciliation_leaves_feed_unchanged(feed):
    append_raw_order(feed, 3, "late", "07-02")
    capture(feed).catch_up()
    live_tables = (feed.history, feed.staging, feed.buffer)
    state_before = [*map(files_of, live_tables), feed.progress()]
    with pytest.raises(ReconciliationError):
        backfill.run_backfill(Feed(feed.warehouse, ORDERS_WITH_COUPON))
    assert [*map(files_of, live_tables), feed.progress()] == state_before
    with pytest.raises(FeedStateError):
        backfill.promote(feed, checked=False)


def test_interrupted_promotion_keeps_feed_paused_until_completed(feed):
    append_raw_order(feed, 3, "1", "07-06")
    capture(feed).catch_up()
    with stopped_after("rename", feed.staging):
        backfill.run_backfill(feed, checked=False)
    for blocked_operation in (run_load, backfill.abandon):
        with pytest.raises(FeedStateError):
            blocked_operation(feed)
    backfill.promote(feed)
    backfill.promote(feed)
    assert to_multiset(feed.history.read(), "raw_id") == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(feed.staging.read(), "raw_id") == to_multiset([(2,), (3,)])
    assert (get_buffered_raw_ids(feed), feed.progress().hold) == ([], None)


def test_late_order_for_settled_day_blocks_promotion(spark, tmp_path):
    live_df = make_raw_df(
        spark,
        make_order_document("1", "07-01", "a", coupon="TEN"),
        make_order_document("2", "07-09", "b"),
    )
    late_df = make_raw_df(
        spark, make_order_document("3", "07-02", "c"), loaded="07-25", first_id=3
    )
    live_df.union(late_df).write.parquet(str(tmp_path / "raw_orders.parquet"))
    staging_df = orders_backfill(spark, str(tmp_path))
    assert to_multiset(staging_df, "id", "coupon", "promoted") == to_multiset(
        [("1", None, False), ("2", None, False)]
    )


def test_rebuild_is_promoted_when_only_recent_days_differ(spark, tmp_path):
    live_rows = [make_item_row("1", "06-01"), make_item_row("2", "06-09")]
    tables = {
        "stg_order_items": live_rows,
        "stg_order_items_backfill": [*live_rows, make_item_row("3", "06-08")],
    }
    for name, rows in tables.items():
        make_df(spark, rows, ITEM_SCHEMA).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert to_multiset(
        staging_promote_checked(spark, str(tmp_path)), "order_count", "promoted"
    ) == to_multiset([(3, True)])


@pytest.mark.parametrize(
    ("command", "suffix"), [("insert", "_compacted__draft"), ("rename", "_compacted")]
)
def test_rows_arriving_during_interrupted_compaction_are_captured_exactly_once(
    feed, command, suffix
):
    append_raw_order(feed, 3, "3", "07-06")
    with stopped_after(command, feed.raw, suffix):
        compact_raw(feed)
    append_raw_order(feed, 4, "4", "07-07")
    compact_raw(feed)
    assert feed.raw.partitions() == {"2024-07-10"}
    append_raw_order(feed, 5, "5", "07-08")
    capture(feed).catch_up()
    assert get_buffered_raw_ids(feed) == [3, 4, 5]
    assert feed.raw.read().count() == 5


def test_backfill_reconciles_after_loads_without_restoring_superseded_rows(spark, feed):
    redelivered = make_order_document("1", "07-02", "again")
    batches = [
        [
            redelivered,
            make_order_document("two", "07-01", "v1"),
            make_order_document("two", "07-02", "v2"),
            make_order_document("late", "07-03", "new"),
        ],
        [
            redelivered,
            make_order_document("late", "07-01", "old"),
            make_order_document("recent", "07-20", "z"),
        ],
    ]
    for load_no, documents in enumerate(batches, 1):
        feed.raw.append(make_raw_df(spark, *documents, first_id=10 * load_no))
        capture(feed).catch_up()
        run_load(feed)
    staged_rows = to_multiset(feed.staging.read())

    backfill.run_backfill(Feed(feed.warehouse, ORDERS_WITH_COUPON))
    assert to_multiset(feed.staging.read().drop("coupon")) == staged_rows
    assert to_multiset(feed.staging.read(), "sku", "load_no", "coupon") == to_multiset(
        (sku, load_no, None)
        for sku, load_no in {
            "b": None,
            "v1": 1,
            "v2": 1,
            "again": 2,
            "old": 2,
            "z": 2,
        }.items()
    )


def test_streaming_job_pauses_during_backfill_and_applies_new_rule(spark, feed):
    query = gated_load(Feed(feed.warehouse, replace(ORDERS, threshold=0))).start(
        timedelta(milliseconds=200)
    )
    feed_with_rule = Feed(
        feed.warehouse, replace(ORDERS, enabled_rules=("tidy_status",))
    )
    try:
        backfill.rebuild_history(feed_with_rule)
        feed.raw.append(
            make_raw_df(
                spark,
                make_order_document("3", "07-06", "c", status=" PAID "),
                first_id=3,
            )
        )
        await_tick(query)
        assert get_buffered_raw_ids(feed) == [] and feed.staging.read().count() == 2
        backfill.complete_backfill(feed_with_rule)
        await_tick(query)
    finally:
        query.stop()
    assert to_multiset(feed.staging.read(), "raw_id", "status") == to_multiset(
        [(1, "paid"), (2, "paid"), (3, "paid")]
    )
    assert feed.history.read().count() == 3


@pytest.mark.parametrize(
    "second_arrival, shuffled", [("07-11 12:00", False), ("07-10 12:01", True)]
)
def test_rebuild_shuffles_documents_only_when_loads_share_time_bucket(
    spark, feed, second_arrival, shuffled, capsys
):
    feed.raw.append(
        make_raw_df(
            spark,
            make_order_document("3", "07-06", "c"),
            loaded=second_arrival,
            first_id=3,
        )
    )
    capture(feed).catch_up()
    run_load(feed)
    feed.raw.append(
        make_raw_df(
            spark,
            make_order_document("4", "07-07", "d"),
            loaded="07-12 12:00",
            first_id=4,
        )
    )
    original_normalize = FeedSpec.normalize

    def explain_and_normalize(spec, documents_df):
        documents_df.explain()
        return original_normalize(spec, documents_df)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with mock.patch.object(FeedSpec, "normalize", explain_and_normalize):
            backfill.rebuild_history(feed)
    assert to_multiset(feed.history.shadow.read(), "id", "load_no") == to_multiset(
        [("1", None), ("2", None), ("3", 1), ("4", 2)]
    )
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffled


def test_check_history_casts_timestamp_once_per_side(feed, capsys):
    backfill.rebuild_history(feed)
    with mock.patch.object(
        backfill, "require_passed", wraps=backfill.require_passed
    ) as require_passed_spy:
        backfill.check_history(feed)
    require_passed_spy.call_args.args[0].explain("formatted")
    assert capsys.readouterr().out.count("RLIKE(ts_received") == 2
