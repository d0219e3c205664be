"""Tests for streaming jobs with out-of-order micro-batches and simulated crashes before each commit."""

import os
from dataclasses import replace
from datetime import timedelta
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from terrace.jobs.index import result_sql
from terrace.plans.audit import read_logged_results
from terrace.plans.bootstrap import bootstrap
from terrace.plans.feed import Feed
from terrace.plans.incremental import run_load
from terrace.retail import live_orders
from terrace.retail.feeds import ORDERS, screen_orders
from terrace.sources.layout import BATCH_LAYOUT, Layout
from terrace.sources.parquet import ParquetSource, read_table
from terrace.streaming.alerts import build_missed_triggers_job
from terrace.streaming.capture import capture
from terrace.streaming.dedup import build_dedup_job
from terrace.streaming.gated_load import gated_load, load_due
from terrace.streaming.job import await_tick
from terrace.streaming.metrics import build_capture_metrics_job
from terrace.streaming.state import build_latest_records_job
from tests.orders import (
    ITEM_SCHEMA,
    RAW_SCHEMA,
    make_order_document,
    make_item_row,
    make_raw_df,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    to_multiset,
    files_of,
    make_df,
    rewritten_share,
    run_sql,
    stopped_after,
)


def run_batches_with_replay(warehouse, batches, make_job):
    """Append each batch and run the job, crashing before the commit so that the batch is replayed."""
    source_table = warehouse.raw("arrivals")
    for batch_df in batches:
        job = make_job(
            source_table.append(batch_df).stream(), warehouse.checkpoint("job")
        )

        def process_then_crash(df, batch_id, process_batch=job.on_batch):
            process_batch(df, batch_id)
            raise SimulatedCrash("stopped on purpose")

        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            replace(job, on_batch=process_then_crash).catch_up()
        job.catch_up()


def split_into_unordered_batches(df):
    """Split rows by hash into two batches that each span the full range of timestamps and keys."""
    return [df.filter(pmod(xxhash64(*df.columns), 2) == bucket) for bucket in range(2)]


def assert_matches_reference_sql(table, job_name, data_dir):
    assert_same_rows(table.read().toArrow(), run_sql(result_sql()[job_name], data_dir))


def test_latest_orders_are_independent_of_batch_boundaries(spark, warehouse, data_dir):
    orders = warehouse.analytics("orders", live_orders.ORDER_LAYOUT)
    batches = split_into_unordered_batches(read_table(spark, data_dir, "order_batches"))
    run_batches_with_replay(
        warehouse,
        batches,
        lambda df, checkpoint: live_orders.build_latest_orders_job(
            df, orders, checkpoint
        ),
    )
    assert_matches_reference_sql(orders, "stream_latest_orders", data_dir)

    tables = (orders, orders.sibling("_items"))
    files_before = list(map(files_of, tables))
    source_table = warehouse.raw("arrivals").append(
        make_df(spark, [make_item_row("one more", "06-01")], ITEM_SCHEMA)
    )
    live_orders.build_latest_orders_job(
        source_table.stream(), orders, warehouse.checkpoint("job")
    ).catch_up()
    assert all(0 < share < 0.1 for share in map(rewritten_share, tables, files_before))


def test_metrics_are_independent_of_batch_boundaries(spark, warehouse, data_dir):
    metrics = warehouse.processed("metrics", Layout.by_day("slot_start"))
    batches = split_into_unordered_batches(read_table(spark, data_dir, "raw_orders"))
    run_batches_with_replay(
        warehouse,
        batches,
        lambda df, checkpoint: build_capture_metrics_job(
            df, ORDERS.array, metrics, checkpoint
        ),
    )
    assert_matches_reference_sql(metrics, "stream_capture_metrics", data_dir)


def test_alerts_fire_after_event_time_deadline_and_are_retracted_by_late_triggers(
    spark, warehouse
):
    def make_runs_df(*rows):
        schema = "run_id bigint, task_name string, scheduled_time timestamp_ntz, run_state string"
        parsed_rows = [
            (run_id, task, at(f"07-{time}"), state)
            for run_id, task, time, state in rows
        ]
        return make_df(spark, parsed_rows, schema).selectExpr(
            "*", "'job' AS etl_name", "1L AS rows_inserted"
        )

    batches_by_expected_run_ids = {
        (1,): make_runs_df(
            (1, "capture", "01 23:58", "SUCCEEDED"),
            (2, "capture", "03 10:00", "SUCCEEDED"),
        ),
        (): make_runs_df((3, "trigger", "02 00:02:59", "SUCCEEDED")),
        (2,): make_runs_df(
            (4, "trigger", "03 10:05", "SUCCEEDED"),
            (5, "trigger", "03 10:01", "FAILED"),
        ),
    }
    alerts = warehouse.processed("alerts", Layout.by_day("scheduled_time"))
    for expected_run_ids, batch_df in batches_by_expected_run_ids.items():
        run_batches_with_replay(
            warehouse,
            [batch_df],
            lambda df, checkpoint: build_missed_triggers_job(df, alerts, checkpoint),
        )
        assert tuple(row.run_id for row in alerts.read().collect()) == expected_run_ids


def test_target_attainment_retracts_revenue_of_moved_or_cancelled_orders(
    spark, warehouse
):
    first_batch = [
        make_item_row("moves", "06-01"),
        make_item_row("cancels", "06-02", day="06-02"),
        make_item_row("stays", "06-09", day="06-03"),
    ]
    second_batch = [
        make_item_row("moves", "06-05", quantity=2, day="06-03"),
        make_item_row("cancels", "06-05", status=" Cancelled", day="06-02"),
        make_item_row("stays", "06-09", day="06-03", load_no=2),
        make_item_row("stays", "06-09", sku="b", day="06-03"),
        make_item_row("stays", None, quantity=50, day="06-04"),
    ]
    schema = "store_id bigint, target_date date, uploaded_at timestamp_ntz, gross_revenue double"
    targets_df = make_df(spark, [(1, at("06-03").date(), None, 80.0)], schema)
    daily_table = warehouse.analytics("daily", live_orders.SALES_DAY_LAYOUT)
    run_batches_with_replay(
        warehouse,
        [make_df(spark, batch, ITEM_SCHEMA) for batch in (first_batch, second_batch)],
        lambda df, checkpoint: live_orders.build_target_attainment_job(
            df, targets_df, daily_table, checkpoint
        ),
    )
    assert to_multiset(daily_table.read()) == to_multiset(
        [(1, at("06-03").date(), 40.0, 80.0, 0.5)]
    )


def test_dedup_emits_each_version_once_despite_late_duplicates(spark, warehouse):
    january, july = at("01-01"), at("07-01")
    batches = [
        [(1, "a", january), (2, "a", january), (3, None, july), (4, "b", july)],
        [(5, "a", january), (6, "a", july), (7, "c", january), (8, "c", None)],
    ]
    output_table = warehouse.processed("versions", BATCH_LAYOUT)
    run_batches_with_replay(
        warehouse,
        [
            make_df(spark, batch, "raw_id int, id string, ts_received timestamp_ntz")
            for batch in batches
        ],
        lambda df, checkpoint: build_dedup_job(
            df, ORDERS.versions, output_table, checkpoint
        ),
    )
    assert to_multiset(output_table.read(), "raw_id") == to_multiset(
        [(1,), (4,), (6,), (7,)]
    )


def test_keeps_latest_record_per_key_including_null_values(spark, warehouse):
    batches = [
        [("a", 1, "old"), ("b", 5, "kept")],
        [("a", 2, None), ("b", None, "late"), (None, 9, "x")],
    ]
    latest_table = warehouse.analytics("current")
    run_batches_with_replay(
        warehouse,
        [make_df(spark, batch, "k string, t int, v string") for batch in batches],
        lambda df, checkpoint: build_latest_records_job(
            df, ["k"], ["t"], latest_table, checkpoint
        ),
    )
    assert to_multiset(latest_table.read()) == to_multiset(
        [("a", 2, None), ("b", 5, "kept")]
    )


def test_capture_routes_each_row_to_buffer_or_quarantine_exactly_once(spark, warehouse):
    feed = Feed(warehouse, ORDERS)
    feed.raw.append(make_raw_df(spark, make_order_document("1", "07-01", "a"), None))
    with stopped_after("insert", feed.buffer):
        capture(feed, screen_orders).catch_up()

    query = capture(feed, screen_orders).start(every=timedelta(milliseconds=100))
    feed.raw.append(
        make_raw_df(
            spark,
            make_order_document("2", "07-01", "a"),
            make_order_document("3", "07-01"),
            first_id=3,
        )
    )
    query.processAllAvailable()
    query.stop()
    assert to_multiset(feed.buffer.read(), "raw_id") == to_multiset([(1,), (3,)])
    assert to_multiset(feed.quarantine.read(), "raw_id", "reason") == to_multiset(
        [(2, "unreadable"), (4, "no_products")]
    )


def test_gated_loads_align_with_time_buckets_not_batch_boundaries(spark, warehouse):
    # More than two rows trigger a load, giving three loads: the buckets at minutes 0 and 5 together, then 10, then 15.
    arrivals = [
        (0, "a"),
        (4, "b"),
        (5, "c"),
        (9, None),
        (10, "a"),
        (11, "d"),
        (14, None),
    ]
    arrivals += [(15, "d"), (16, "e"), (17, "e"), (20, "b")]
    rows = [
        (
            raw_id,
            1,
            at("07-01") + timedelta(minutes=minute),
            make_order_document(order_id, "07-01", "x"),
        )
        for raw_id, (minute, order_id) in enumerate(arrivals)
    ]
    feed = Feed(warehouse, replace(ORDERS, threshold=2))

    feed.raw.append(make_df(spark, rows[:3], RAW_SCHEMA))
    gated_load(feed).catch_up()
    assert to_multiset(feed.staging.read(), "load_no") == to_multiset([(1,)] * 3)
    feed.raw.append(make_df(spark, rows[3:], RAW_SCHEMA))
    with stopped_after("rename", feed.staging, "__draft"):
        gated_load(feed).catch_up()
    gated_load(feed).catch_up()

    expected_load_by_raw_id = {1: 1, 2: 1, 3: 1, 4: 2, 6: 2, 7: 3, 8: 3, 9: 3}
    assert load_due(feed) == 0
    assert to_multiset(feed.staging.read(), "raw_id", "load_no") == to_multiset(
        expected_load_by_raw_id.items()
    )
    assert to_multiset(feed.buffer.read(), "raw_id") == to_multiset([(10,)])
    assert not feed.transformed.exists() and not feed.staging.leftovers()

    run_load(feed)
    assert to_multiset(
        feed.staging.read().filter("id = 'b'"), "raw_id", "load_no"
    ) == to_multiset([(10, 4)])
    assert to_multiset(feed.history.read(), "raw_id") == to_multiset(
        (raw_id,) for raw_id in range(len(rows))
    )
    checks_df = read_logged_results(feed.audit_log).filter("name = 'id_present'")
    assert to_multiset(checks_df, "load_no", "checked") == to_multiset(
        [(1, 3), (1, 1), (2, 3), (3, 3), (4, 1)]
    )


@pytest.mark.parametrize("cuts", [(700,), (550, 150), (500, 200)])
def test_burst_forms_single_load_for_any_batch_split_without_later_data(
    spark, warehouse, cuts
):
    feed, rows_sent = Feed(warehouse, ORDERS), 0
    for batch_size in cuts:
        documents = (
            make_order_document(str(n % 600), "07-01", "a")
            for n in range(rows_sent, rows_sent + batch_size)
        )
        feed.raw.append(make_raw_df(spark, *documents, first_id=rows_sent))
        gated_load(feed).catch_up()
        rows_sent += batch_size
        assert feed.staging.exists() == (rows_sent > 500)
    assert to_multiset(feed.staging.read(), "raw_id", "load_no") == to_multiset(
        (n, 1) for n in range(700)
    )
    assert (feed.history.read().count(), feed.buffer.read().count()) == (700, 0)


@pytest.mark.parametrize("in_catalog", [True, False])
def test_capture_ingests_files_regardless_of_modification_time(
    spark, warehouse, tmp_path, in_catalog
):
    feed = Feed(
        warehouse,
        ORDERS,
        None if in_catalog else ParquetSource(spark, str(tmp_path / "raw")),
    )

    def append_and_list_files(raw_id):
        raw_df = make_raw_df(spark, "{}", first_id=raw_id)
        (
            feed.raw.append(raw_df)
            if in_catalog
            else raw_df.write.parquet(feed.raw.path, mode="append")
        )
        return set(feed.raw.read().inputFiles())

    initial_files = append_and_list_files(1)
    capture(feed).catch_up()
    for file_uri in append_and_list_files(2) - initial_files:
        os.utime(urlparse(file_uri).path, (1, 1))
    append_and_list_files(3)
    capture(feed).catch_up()
    assert to_multiset(feed.buffer.read(), "raw_id") == to_multiset([(1,), (2,), (3,)])


def test_feed_can_start_with_empty_source(spark, warehouse):
    feed = Feed(warehouse, ORDERS)
    raw_df = make_raw_df(spark, make_order_document("1", "07-01", "a"))
    feed.raw.create_like(raw_df)
    query = gated_load(bootstrap(feed)).start(every=timedelta(milliseconds=100))
    feed.raw.append_once(raw_df, 0)
    await_tick(query)
    query.stop()
    assert to_multiset(feed.buffer.read()) == to_multiset(raw_df)
