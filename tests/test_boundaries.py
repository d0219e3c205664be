"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from terrace.jobs.index import all_jobs
from terrace.retail.feeds import TARGETS
from tests.orders import ITEM_SCHEMA, RAW_SCHEMA, make_order_document, make_item_row
from tests.support import at, to_multiset, make_df

STAGED_TARGET_SCHEMA = "store_id bigint, target_date date, uploaded_at timestamp_ntz, gross_revenue double, aov string"
SCHEMAS = {
    "raw_orders": RAW_SCHEMA,
    "raw_targets": RAW_SCHEMA,
    "order_batches": ITEM_SCHEMA,
    "stg_order_items": ITEM_SCHEMA,
    "stg_targets": STAGED_TARGET_SCHEMA,
    "etl_buffer": "etl_name string, captured_at timestamp_ntz",
    "etl_registry": "etl_name string, run_input string",
    "task_history": (
        "run_id bigint, etl_name string, task_name string, scheduled_time timestamp_ntz, "
        "run_state string, error_message string"
    ),
}


def parse_date(text):
    return at(text).date()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a data directory containing only the given tables."""

    def run_job(job_name, *args, **tables):
        for table_name, rows in tables.items():
            arrow_table = make_df(spark, rows, SCHEMAS[table_name]).toArrow()
            input_table = (
                arrow_table.drop_columns("load_no")
                if table_name == "stg_order_items"
                else arrow_table
            )
            pq.write_table(input_table, tmp_path / f"{table_name}.parquet")
        return all_jobs()[job_name](spark, str(tmp_path), *args)

    return run_job


def test_task_monitor_flags_stalls_after_15_minutes_and_breaks_ties_by_run_id(run):
    runs = [
        (1, "job", "on time", at("07-01 11:45"), "FAILED", "first"),
        (2, "job", "on time", at("07-01 11:45"), "SUCCEEDED", None),
        (3, "job", "on time", at("07-01 11:45"), "FAILED", "second"),
        (4, "job", "late", at("07-01 11:44:59"), "FAILED", None),
        (5, "Job", "late", at("07-01 12:00"), "SKIPPED", None),
    ]
    assert to_multiset(run("task_monitor", task_history=runs)) == to_multiset(
        [
            (*runs[2][1:], 3, 2, 1, False),
            (*runs[3][1:], 1, 1, 1, True),
            (*runs[4][1:], 1, 0, 0, False),
        ]
    )


def test_buffer_is_due_above_500_rows_and_stale_after_one_day(run):
    ages = {
        "full": [86_400] * 500,
        "over": [90_000] * 501,
        "old": [86_401],
        "stray": [0],
    }
    buffer_rows = [
        (name, at("07-09") - timedelta(seconds=age))
        for name in ages
        for age in ages[name]
    ]
    registry_rows = [(name, None) for name in ("full", "over", "over", "old", "idle")]
    assert to_multiset(
        run("backlog_report", etl_buffer=buffer_rows, etl_registry=registry_rows)
    ) == to_multiset(
        [
            ("full", 500, 1, 86_400, "waiting"),
            ("over", 501, 2, 90_000, "due"),
            ("old", 1, 1, 86_401, "stale"),
            ("stray", 1, 0, 0, "unregistered"),
            ("idle", 0, 1, None, "empty"),
        ]
    )


@pytest.mark.parametrize(
    ("sent", "busy", "silent"), [(32, "normal", "normal"), (34, "high", "low")]
)
def test_volume_is_anomalous_when_deviation_exceeds_four_times_sqrt_of_expected(
    run, sent, busy, silent
):
    raw_rows = [
        (100 * store_id + n, store_id, at(f"07-0{store_id}"), None)
        for store_id in (1, 2)
        for n in range(sent)
    ]
    assert to_multiset(
        run("feed_volume_anomalies", raw_orders=raw_rows).filter("store_id = 1")
    ) == to_multiset(
        [
            (1, parse_date("07-01"), sent, sent / 2, busy),
            (1, parse_date("07-02"), 0, sent / 2, silent),
        ]
    )


def test_load_is_stale_only_for_earlier_non_null_timestamp(run):
    staged_rows = [
        make_item_row("older", "06-02"),
        make_item_row("older", "06-01"),
        make_item_row("same", "06-02"),
        make_item_row("timeless", "06-02"),
    ]
    first_batch = [
        make_item_row("older", "06-01"),
        make_item_row("same", "06-02"),
        make_item_row("timeless", None),
        make_item_row("new", "06-03"),
    ]
    batches = [
        *first_batch,
        make_item_row(None, "06-01"),
        make_item_row("new", "06-02", load_no=3),
        make_item_row(None, "06-01", load_no=3),
    ]
    assert to_multiset(
        run("load_change_counts", stg_order_items=staged_rows, order_batches=batches)
    ) == to_multiset([(1, 4, 5, 5, 1, 3, 1), (3, 1, 2, 6, 0, 1, 1)])


def test_row_is_superseded_only_by_later_load(run):
    batches = [make_item_row("a", "06-09", quantity=2)] * 2 + [
        make_item_row(None, None)
    ]
    batches += [make_item_row("a", None, quantity=None, day=None, load_no=2)]
    assert to_multiset(
        run("backfill_superseded_rows", order_batches=batches)
    ) == to_multiset(
        [(1, parse_date("06-01"), 3, 1, 1, 50.0, 10.0), (1, None, 1, 1, 0, 0.0, 0.0)]
    )


def test_load_keys_collide_only_for_equal_strings_on_different_dates(run):
    rows = [
        (1, "07-01", ""),
        (1, "07-01", ""),
        (2, "07-03", ""),
        (1, "07-01", "310"),
        (1, "07-02", "310.00"),
    ]
    rows += [
        (1, "07-01", "310"),
        (2, None, "310"),
        (1, "07-01", None),
        (2, "07-02", None),
    ]
    targets = [
        (store_id, date and parse_date(date), None, None, aov)
        for store_id, date, aov in rows
    ]
    assert to_multiset(run("load_key_collisions", stg_targets=targets)) == to_multiset(
        [("", 3, 2, 2, parse_date("07-01"), parse_date("07-03"))]
    )


def test_concatenated_keys_can_collide(run):
    staged_rows = [
        make_item_row("1", None, sku="23"),
        make_item_row("12", None, sku="3"),
        make_item_row(None, None),
    ]
    assert to_multiset(
        run("distinct_key_count", ("id", "sku"), stg_order_items=staged_rows)
    ) == to_multiset([(2, 2, 1)])


def test_snapshots_use_end_of_day_order_status(run):
    status_by_time = {
        "05-20": " Paid ",
        "06-29 23:59:59": None,
        "06-30": "shipped",
        "07-01": "returned",
    }
    batches = [
        make_item_row("a", received_at, status=status)
        for received_at, status in status_by_time.items()
    ]
    assert to_multiset(
        run("order_status_snapshots", order_batches=batches)
    ) == to_multiset(
        [
            *((parse_date(f"06-{n:02}"), 1, "paid", 1, 0) for n in range(1, 29)),
            (parse_date("06-29"), 1, "unknown", 1, 1),
            (parse_date("06-30"), 1, "shipped", 1, 1),
        ]
    )


def with_customer(customer_ref, row):
    return (*row[:6], customer_ref, *row[7:])


ORDER_ITEM_ROWS = [
    with_customer(
        "kim", make_item_row("cancelled", "02-01", status=" CANCELLED", day="02-01")
    ),
    with_customer("kim", make_item_row("first", None, quantity=9, day="02-01")),
    *[
        with_customer(
            "kim",
            make_item_row("first", "02-02", quantity=3, status="Returned", day="02-02"),
        )
    ]
    * 2,
    make_item_row("guest", "02-02", quantity=None, status=None, day="02-02"),
    with_customer("kim", make_item_row("second", "02-29", day="02-29")),
]
TARGET_ROWS = [
    (1, parse_date("02-02"), None, 999.0, None),
    (1, parse_date("02-02"), at("01-05"), 50.0, None),
    (1, parse_date("02-02"), at("01-05"), 60.0, None),
    (1, parse_date("02-03"), at("01-05"), 0.0, None),
    (1, parse_date("02-04"), at("01-05"), 20.0, None),
]


def test_actuals_count_each_current_item_once(run):
    assert to_multiset(
        run("daily_actuals", stg_order_items=ORDER_ITEM_ROWS)
    ) == to_multiset(
        [
            (1, parse_date("02-02"), 30.0, 2, 1, 15.0, 1, 0),
            (1, parse_date("02-29"), 10.0, 1, 0, 10.0, 0, 1),
        ]
    )


def test_targets_vs_actuals_keeps_days_with_only_target_or_only_sales(run):
    assert to_multiset(
        run(
            "targets_vs_actuals",
            stg_order_items=ORDER_ITEM_ROWS,
            stg_targets=TARGET_ROWS,
        )
    ) == to_multiset(
        [
            (1, parse_date("02-02"), 60.0, 30.0, 0.5),
            (1, parse_date("02-03"), 0.0, 0.0, None),
            (1, parse_date("02-04"), 20.0, 0.0, 0.0),
            (1, parse_date("02-29"), None, 10.0, None),
        ]
    )


def test_pacing_covers_every_day_of_leap_year_february(run):
    month_to_date = {
        1: (0.0, 0.0, 80.0, None),
        2: (30.0, 60.0, 80.0, 0.5),
        3: (30.0, 60.0, 80.0, 0.5),
    }
    month_to_date |= {
        **dict.fromkeys(range(4, 29), (30.0, 80.0, 80.0, 0.375)),
        29: (40.0, 80.0, 80.0, 0.5),
    }
    assert to_multiset(
        run(
            "target_month_pacing",
            stg_order_items=ORDER_ITEM_ROWS,
            stg_targets=TARGET_ROWS,
        )
    ) == to_multiset(
        (1, parse_date(f"02-{n:02}"), *metrics) for n, metrics in month_to_date.items()
    )


def test_target_revisions_track_value_changes_in_upload_order(run):
    def make_upload_row(raw_id, sent_at, *revenues):
        payload = [
            {"Date": "2024-07-02", "Gross Revenue": revenue} for revenue in revenues
        ]
        return (
            raw_id,
            1,
            at("07-09"),
            json.dumps({"ts_sent": str(at(sent_at)), "payload": payload}),
        )

    raw_rows = [
        make_upload_row(1, "07-03", 10),
        make_upload_row(2, "07-02 23:59:59", "10.0", "#N/A", 20),
        make_upload_row(3, "07-01", 10),
    ]
    assert to_multiset(run("target_revisions", raw_targets=raw_rows)) == to_multiset(
        [
            (1, parse_date("07-02"), 1, at("07-02 23:59:59"), 2, 10.0, 20.0, False),
            (1, parse_date("07-02"), 2, at("07-03"), 1, 20.0, 10.0, True),
        ]
    )


def test_header_drift_is_case_sensitive_and_ignores_null_values(run):
    complete_record = {
        field.path[0]: None for field in TARGETS.fields if field.in_element
    }
    drifted_record = {key.replace("AOV", "aov"): None for key in complete_record}
    raw_rows = [
        (
            n,
            1,
            at(f"07-0{n}"),
            json.dumps({"payload": [complete_record, 5, *[drifted_record] * n]}),
        )
        for n in (1, 2)
    ]
    assert to_multiset(
        run("targets_header_drift", raw_targets=raw_rows)
    ) == to_multiset(
        (1, header, drift_type, 3, 2, at("07-01"), at("07-02"))
        for header, drift_type in (("AOV", "missing"), ("aov", "unmapped"))
    )


def test_row_accounting_classifies_every_raw_row_by_feed_array_path(run):
    texts = [
        None,
        "[]",
        "{}",
        '{"products": []}',
        '{"products": {"a": 1}}',
        '{"products": [{}, null, 1]}',
    ]
    raw_rows = [(n, 1, at("07-01 23:59:59"), text) for n, text in enumerate(texts)]
    assert to_multiset(
        run("layer_row_accounting", raw_orders=raw_rows, raw_targets=raw_rows)
    ) == to_multiset(
        [
            ("orders", 1, parse_date("07-01"), 6, 2, 3, 1, 3, 2, 3),
            ("targets", 1, parse_date("07-01"), 6, 2, 4, 0, 0, 0, 0),
        ]
    )


def test_document_is_late_after_300_seconds_and_affects_settled_day_from_second_midnight(
    run,
):
    arrival_times = [
        "07-01 11:59:59.500",
        "07-01 12:05:00.999",
        "07-01 12:05:01",
        "07-02 23:59:59",
        "07-03",
    ]
    raw_rows = [
        (n, min(n, 1), at(loaded_at), make_order_document("1", "07-01 12:00"))
        for n, loaded_at in enumerate(arrival_times)
    ]
    assert to_multiset(run("arrival_lateness", raw_orders=raw_rows)) == to_multiset(
        [
            (0, parse_date("07-01"), 1, 0, 0, -1),
            (1, parse_date("07-01"), 4, 3, 1, 36 * 3600),
        ]
    )
