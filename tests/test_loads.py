"""Tests for incremental loads: end to end, task by task, and interrupted between writes."""

from dataclasses import replace
from unittest import mock

import pytest

from terrace.errors import FeedStateError, ValidationError
from terrace.plans import backfill, incremental
from terrace.plans.audit import read_logged_results
from terrace.plans.events import handle_event
from terrace.plans.feed import Feed
from terrace.plans.registry import build_initial_event
from terrace.plans.repairs import replay_unreadable, roll_back_load
from terrace.plans.shared_buffer import SharedBuffer
from terrace.plans.typed_loads import TypedLoadQueue
from terrace.retail.feeds import ORDERS
from terrace.sources.catalog import CatalogEntry
from terrace.streaming.capture import capture
from tests.orders import ITEM_SCHEMA, make_order_document, make_item_row, make_raw_df
from tests.support import at, to_multiset, files_of, make_df, stopped_after

BATCH_ROWS = [("1", "new"), ("1", "other"), (None, "keyless")]
EXPECTED_ROWS = [*BATCH_ROWS, ("2", "old"), (None, "old")]


@pytest.fixture
def feed(spark, warehouse):
    """Return a feed with three staging rows and a buffered batch that replaces one of them."""
    feed = Feed(warehouse, ORDERS)
    documents = (
        make_order_document("1", "07-01", "new", "other"),
        make_order_document(None, "07-01", "keyless"),
        None,
    )
    feed.buffer.append_once(feed.raw.append(make_raw_df(spark, *documents)).read(), 0)
    staging_rows = [
        make_item_row(order_id, "06-01", "old") for order_id in ("1", "2", None)
    ]
    return feed.adopt_staging(make_df(spark, staging_rows, ITEM_SCHEMA).drop("load_no"))


def assert_loaded(feed):
    assert to_multiset(feed.history.read(), "id", "sku") == to_multiset(BATCH_ROWS)
    assert to_multiset(feed.staging.read(), "id", "sku") == to_multiset(EXPECTED_ROWS)
    assert not feed.normalized.exists() and not feed.transformed.exists()


@pytest.mark.parametrize(
    ("command", "table", "suffix"),
    [
        ("insert", "history", ""),
        ("insert", "staging", "__draft"),
        ("rename", "staging", "__draft"),
        ("drop_partitions", "buffer", ""),
    ],
)
def test_interrupted_load_can_be_retried(feed, command, table, suffix):
    with stopped_after(command, getattr(feed, table), suffix):
        incremental.run_load(feed)
    incremental.run_load(feed)
    assert_loaded(feed)
    assert feed.buffer.read().isEmpty()
    assert set(
        to_multiset(
            read_logged_results(feed.audit_log), "load_no", "suite", "name"
        ).values()
    ) == {1}


def test_tasks_are_idempotent_across_spark_sessions(spark, feed):
    event = {**build_initial_event("orders", "prod"), "data": {"kept": 1}}
    tasks = []
    while event["task"] != "end":
        tasks.append(event["task"])
        for _ in range(2):
            next_event = handle_event(
                event, replace(feed.warehouse, spark=spark.newSession()), ORDERS
            )
        assert next_event == {**event, "task": next_event["task"]}
        event = next_event
    assert tasks == [
        "extract",
        "extract_validation",
        "transform",
        "transform_validation",
        "load",
    ]
    assert_loaded(feed)
    failures_df = read_logged_results(feed.audit_log).filter("NOT success")
    assert to_multiset(
        failures_df, "load_no", "suite", "name", "failed"
    ) == to_multiset([(1, "extract", "id_present", 1)])


def test_rows_captured_during_load_stay_in_buffer(spark, feed):
    incremental.extract(feed)
    feed.buffer.append_once(
        make_raw_df(spark, make_order_document("3", "07-02", "later"), first_id=9), 1
    )
    incremental.complete_load(feed)
    assert_loaded(feed)
    assert to_multiset(feed.buffer.read(), "raw_id") == to_multiset([(9,)])


def test_history_is_compacted_only_between_loads(feed):
    incremental.extract(feed)
    with pytest.raises(FeedStateError):
        incremental.compact_history(feed)
    incremental.complete_load(feed)
    incremental.compact_history(feed)
    assert feed.history.partitions() == feed.taken.partitions() == {"2024-07-10"}
    assert feed.audit_log.batches() == [] and feed.audit_log.read().count() == 2
    assert_loaded(feed)


def test_stop_on_failure_aborts_load_when_validation_fails(feed):
    files_before = files_of(feed.staging)
    with pytest.raises(ValidationError):
        incremental.run_load(
            Feed(feed.warehouse, replace(ORDERS, stop_on_failure=True))
        )
    assert (files_of(feed.staging), feed.buffer.read().count()) == (files_before, 3)
    assert feed.audit_log.read().count() == 1


def test_rejects_invalid_events_and_out_of_order_tasks(feed):
    event = build_initial_event("orders", "prod")
    for invalid_event in (
        {**event, "task": "end"},
        {**event, "stage": "test"},
        {"task": "extract"},
    ):
        with pytest.raises(ValueError):
            handle_event(invalid_event, feed.warehouse, ORDERS)
    for task in ("transform", "load"):
        with pytest.raises(FeedStateError):
            handle_event({**event, "task": task}, feed.warehouse, ORDERS)


def test_typed_load_rollback_removes_its_rows_and_restores_previous_versions(
    spark, warehouse
):
    ids_by_load = {
        None: ["a", "d", None],
        1: ["b", None],
        2: ["a", "b", "c", "d", None],
        3: ["d"],
    }
    items_df = make_df(
        spark,
        [
            make_item_row(key, "06-01", load_no=n)
            for n, ids in ids_by_load.items()
            for key in ids
        ],
        ITEM_SCHEMA,
    )
    loads = TypedLoadQueue(warehouse, ORDERS)
    loads.start(items_df.filter("load_no IS NULL").drop("load_no"))
    loads.queue.replace(items_df.filter("load_no > 0"))
    loads.run()
    with stopped_after("rename", loads.staging):
        loads.withdraw(2)
    loads.withdraw(2)
    assert loads.history.batches() == [1, 3]
    assert to_multiset(
        loads.staging.read(), "id", "load_no", "restored_by"
    ) == to_multiset(
        [
            ("a", None, 2),
            ("b", 1, 2),
            ("d", 3, None),
            (None, None, None),
            (None, 1, None),
        ]
    )


def load_documents(feed, first_id, *documents):
    feed.raw.append(make_raw_df(feed.warehouse.spark, *documents, first_id=first_id))
    capture(feed).catch_up()
    incremental.run_load(feed)


def test_feed_load_rollback_persists_after_backfill(spark, warehouse):
    feed = Feed(warehouse, ORDERS)
    feed.raw.create_like(make_raw_df(spark))
    feed.adopt_staging(
        make_df(spark, [make_item_row("a", "06-01", "adopted")], ITEM_SCHEMA).drop(
            "load_no"
        )
    )
    for load_no, ids in {1: "b", 2: ["a", "b", "c", "d", None], 3: "d"}.items():
        load_documents(
            feed,
            10 * load_no,
            *(
                make_order_document(key, f"07-0{3 * load_no}", f"load {load_no}")
                for key in ids
            ),
        )
    incremental.compact_history(feed)
    with stopped_after("rename", feed.staging, "__draft"):
        roll_back_load(feed, 2)

    for step in (lambda: roll_back_load(feed, 2), lambda: backfill.run_backfill(feed)):
        step()
        assert to_multiset(feed.staging.read(), "id", "sku") == to_multiset(
            [("a", "adopted"), ("b", "load 1"), ("d", "load 3")]
        )
        assert to_multiset(feed.history.read(), "load_no") == to_multiset([(1,), (3,)])


def test_repaired_documents_are_replayed_into_original_load_exactly_once(
    spark, warehouse
):
    def make_trailing_comma_document(order_id):
        return make_order_document(order_id, "07-01", "repaired")[:-1] + ",}"

    # The malformed documents are synthetic.
    feed = Feed(warehouse, replace(ORDERS, set_aside_unreadable=True))
    load_documents(feed, 10, make_order_document("replaces", "07-01", "earlier"))
    malformed_documents = map(
        make_trailing_comma_document, ("replaces", "joins", "superseded", None)
    )
    load_documents(
        feed,
        20,
        make_order_document("joins", "07-01", "same load"),
        *malformed_documents,
        '{"id": "cut',
    )
    load_documents(feed, 30, make_order_document("superseded", "07-09", "later"))
    with stopped_after("rename", feed.staging, "__draft"):
        replay_unreadable(feed)
    assert feed.unreadable.read().count() == 5

    expected_rows = [
        ("replaces", "repaired"),
        ("joins", "repaired"),
        ("joins", "same load"),
        (None, "repaired"),
    ]
    for step in (replay_unreadable, replay_unreadable, backfill.run_backfill):
        step(feed)
        assert to_multiset(feed.staging.read(), "id", "sku") == to_multiset(
            [*expected_rows, ("superseded", "later")]
        )
        assert (
            feed.history.read().count(),
            to_multiset(feed.unreadable.read(), "raw_id"),
        ) == (7, to_multiset([(25,)]))


@pytest.mark.parametrize("keep_empty", [False, True])
def test_extract_parses_json_once_for_items_and_unreadable_documents(
    spark, warehouse, keep_empty, capsys
):
    # The malformed documents are synthetic.
    malformed_documents = ['{"id": "cut', None, None]
    raw_df = make_raw_df(
        spark,
        make_order_document("1", "07-01", "a", "b"),
        make_order_document("2", "07-01"),
        *malformed_documents,
    )
    feed = Feed(
        warehouse, replace(ORDERS, set_aside_unreadable=True, keep_empty=keep_empty)
    )
    feed.buffer.append_once(raw_df.drop("raw_id"), 0)
    with mock.patch.object(
        CatalogEntry, "insert", autospec=True, side_effect=CatalogEntry.insert
    ) as insert_spy:
        incremental.extract(feed)
    for call in insert_spy.call_args_list:
        call.args[1].explain("formatted")
    assert capsys.readouterr().out.count("parseJson") == 1

    incremental.complete_load(feed)
    expected_items = [("1", "a"), ("1", "b")] + [("2", None)] * keep_empty
    assert (
        to_multiset(feed.history.read(), "id", "sku")
        == to_multiset(feed.staging.read(), "id", "sku")
        == to_multiset(expected_items)
    )
    assert feed.history.read().columns == [
        "store_id",
        "loaded_at",
        "load_no",
        "element_index",
        *ORDERS.columns,
    ]
    assert to_multiset(feed.unreadable.read()) == to_multiset(
        (1, at("07-10 12:00"), text, 1) for text in malformed_documents
    )
    assert read_logged_results(feed.audit_log).filter(
        "name = 'id_present'"
    ).first().checked == len(expected_items)


def make_captured_df(spark, **times_by_job):
    rows = [
        (name, at(f"07-01 00:{time}"), '{"payload": [1, null]}')
        for name in times_by_job
        for time in times_by_job[name]
    ]
    return make_df(
        spark, rows, "etl_name string, captured_at timestamp_ntz, src string"
    )


def make_registry_df(spark, *job_names):
    return make_df(
        spark, [(name, None) for name in job_names], "etl_name string, run_input string"
    )


def test_due_jobs_load_exactly_once_and_other_jobs_stay_buffered(spark, warehouse):
    shared_buffer = SharedBuffer(warehouse, threshold=2, buckets=64)
    registry_df = make_registry_df(spark, "due", "waits")
    shared_buffer.capture(
        make_captured_df(
            spark, due=["00"] * 3, waits=["00"] * 2, unregistered=["00"] * 3
        ),
        0,
    )
    buffer_files_before = files_of(shared_buffer.buffer)
    with stopped_after("insert", shared_buffer.loads):
        shared_buffer.load_due(registry_df)
    shared_buffer.load_due(registry_df)
    history_files = files_of(shared_buffer.history)
    shared_buffer.load_due(registry_df)

    assert (
        files_of(shared_buffer.history) == history_files
        and files_of(shared_buffer.buffer) <= buffer_files_before
    )
    assert to_multiset(
        shared_buffer.history.read(), "etl_name", "element_json"
    ) == to_multiset([("due", "1"), ("due", "null")] * 3)
    assert to_multiset(
        shared_buffer.report(), "etl_name", "buffer_rows", "loaded"
    ) == to_multiset(
        [("due", 3, True), ("waits", 2, False), ("unregistered", 3, False)]
    )


def test_rows_captured_during_load_stay_in_shared_buffer(spark, warehouse, monkeypatch):
    shared_buffer = SharedBuffer(warehouse, threshold=1)
    shared_buffer.capture(make_captured_df(spark, job=["00", "01"]), 0)
    snapshot = shared_buffer._captured()
    shared_buffer.capture(make_captured_df(spark, job=["09"]), 1)
    monkeypatch.setattr(shared_buffer, "_captured", lambda: snapshot)
    shared_buffer.load_due(make_registry_df(spark, "job"))
    assert to_multiset(shared_buffer.buffer.read(), "captured_at") == to_multiset(
        [(at("07-01 00:09"),)]
    )


def test_load_by_ticks_ignores_batch_boundaries_within_a_tick(spark, warehouse):
    shared_buffer = SharedBuffer(warehouse, threshold=2)
    registry_df = make_registry_df(spark, "job", "job")
    batches = [["00", "00:01", "04"], ["05", "05:01", "11", "12", "19"]]
    for capture_no, times in enumerate(batches):
        shared_buffer.capture(
            make_captured_df(spark, job=times, unregistered=times), capture_no
        )
        shared_buffer.load_by_ticks(registry_df)
    assert to_multiset(shared_buffer.report().drop("loaded")) == to_multiset(
        [
            ("job", 1, at("07-01 00:05"), 4, 8),
            ("job", 2, at("07-01 00:15"), 3, 6),
            ("job", 3, None, 1, 0),
            ("unregistered", 1, None, 8, 0),
        ]
    )
