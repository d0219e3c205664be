"""The landing folder and the command line. File names and broken lines are made up for the tests."""

import json
import os
import uuid

import pytest

from terrace.cli import main
from terrace.functions.clock import time_literal
from terrace.plans.feed import Feed
from terrace.plans.incremental import run_load
from terrace.plans.registry import build_initial_event
from terrace.plans.status import get_feed_lag
from terrace.retail.feeds import FEEDS, ORDERS
from terrace.sources.landing import LandingFolder
from terrace.sources.warehouse import Warehouse
from terrace.streaming.capture import capture
from terrace.streaming.ingest import Ingest
from tests.orders import make_order_document, make_raw_df
from tests.support import to_multiset, make_df, stopped_after

NOTIFICATION_SCHEMA = "file_path string, feed string, store_id bigint, body string"


def write_file(folder, name, content):
    path = folder / "feed=orders" / "store_id=7" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def test_landing_folder_preserves_special_file_names(spark, warehouse, tmp_path):
    names = [
        "a b/c+d%20e.json",
        "_hidden",
        ".dot",
        "../up",
        "x",
        "x/y",
        "a:b*[c]{d}?.gz",
        "é" * 300,
    ]
    names += ["f._COPYING_", "feed=other/store_id=9/z", ""]
    landing = LandingFolder(spark, str(tmp_path / "landing folder"))
    landing.deliver(
        make_df(
            spark,
            [(name, "orders", -1, "{}") for name in names * 2],
            NOTIFICATION_SCHEMA,
        )
    )
    ingest = Ingest(landing, warehouse, FEEDS)
    ingest.job().catch_up()
    assert to_multiset(
        ingest.raw["orders"].read(), "file_path", "store_id"
    ) == to_multiset((name, -1) for name in names)


def test_ingests_each_file_exactly_once_without_data_loss(spark, warehouse, tmp_path):
    landing = LandingFolder(spark, str(tmp_path))
    notifications = [
        ("1", "orders", 1, "{}\r\n\nbad\n{}"),
        ("2", "targets", 1, "{\n}"),
        ("3", "odd feed", 1, "{}"),
    ]
    landing.deliver(
        make_df(
            spark,
            [*notifications, ("4", "orders", 1, ""), ("5", "orders", 1, None)],
            NOTIFICATION_SCHEMA,
        )
    )
    ingest = Ingest(landing, warehouse, FEEDS)
    with stopped_after("insert", ingest.raw["targets"]):
        ingest.job().catch_up()

    landing.deliver(make_df(spark, notifications, NOTIFICATION_SCHEMA))
    os.utime(write_file(tmp_path, "day/100% old.json", '{"a": 1}'), (0, 0))
    (tmp_path / "misplaced.json").write_text("{}")
    ingest.job().catch_up()

    record_columns = ("file_path", "line_no", "src")
    assert to_multiset(ingest.raw["orders"].read(), *record_columns) == to_multiset(
        [("1", 1, "{}"), ("1", 4, "{}"), ("day/100% old.json", 1, '{"a": 1}')]
    )
    assert to_multiset(ingest.raw["targets"].read(), *record_columns) == to_multiset(
        [("2", 1, "{\n}")]
    )
    assert to_multiset(ingest.quarantine.read(), *record_columns) == to_multiset(
        [("1", 3, "bad")]
    )
    assert to_multiset(ingest.unrouted.read(), "feed", "store_id") == to_multiset(
        [("odd feed", 1), ("", None)]
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 64])
def test_chunked_read_preserves_lines_and_line_numbers(
    spark, warehouse, tmp_path, piece_bytes
):
    lines = [
        json.dumps({"é": "x" * (n * n % 150)}, ensure_ascii=False) if n % 4 else ""
        for n in range(22)
    ]
    write_file(
        tmp_path, "large.json", "\r\n".join(lines[:9]) + "\n" + "\n".join(lines[9:])
    )
    ingest = Ingest(LandingFolder(spark, str(tmp_path), piece_bytes), warehouse, FEEDS)
    ingest.job().catch_up()
    assert to_multiset(ingest.raw["orders"].read(), "line_no", "src") == to_multiset(
        row for row in enumerate(lines, 1) if row[1]
    )
    assert ingest.quarantine.read().isEmpty()


def test_quarantines_only_the_oversized_record(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("terrace.sources.landing._LONGEST_RECORD", 1000)
    write_file(tmp_path, "endless.json", "{}\n{}" + " " * 200_000 + "\n{}")
    ingest = Ingest(
        LandingFolder(spark, str(tmp_path), piece_bytes=50_000), warehouse, FEEDS
    )
    ingest.job().catch_up()
    assert to_multiset(ingest.raw["orders"].read(), "line_no") == to_multiset(
        [(1,), (3,)]
    )
    assert to_multiset(ingest.quarantine.read(), "line_no") == to_multiset([(2,)])


def test_directly_written_files_are_ingested_and_archived_unless_partial(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    ingest = Ingest(
        LandingFolder(spark, str(landing_dir)),
        warehouse,
        FEEDS,
        archive=str(tmp_path / "archive"),
    )
    for _ in range(2):
        for name in ("_b.json", "_day/[c]*.json", ".partial", "d.json._COPYING_"):
            write_file(landing_dir, name, "{}")
        ingest.job().catch_up()

    assert to_multiset(ingest.raw["orders"].read(), "file_path") == to_multiset(
        [("_b.json",), ("_day/[c]*.json",)]
    )
    assert to_multiset(
        ingest.file_states().filter("NOT ingested"), "file_path"
    ) == to_multiset([(".partial",), ("d.json._COPYING_",)])
    assert ingest.landing.files().count() == 2
    assert (
        tmp_path / "archive" / "feed=orders" / "store_id=7" / "_b.json"
    ).read_text() == "{}"


def test_lag_report_shows_backlog_at_each_step(spark, warehouse, tmp_path):
    ingest = Ingest(LandingFolder(spark, str(tmp_path)), warehouse, FEEDS)
    feeds = [Feed(warehouse, spec) for spec in FEEDS]

    def write_with_mtime(mtime, content):
        os.utime(write_file(tmp_path, f"{mtime}.json", content), (mtime, mtime))

    for mtime, content in {
        10: make_order_document("1", "07-01", "a") + "\n{}",
        20: "{}",
        30: "{}\n{}\n{}",
        35: "",
    }.items():
        write_with_mtime(mtime, content)
        ingest.job().catch_up()
        capture(feeds[0]).catch_up()
        if mtime == 10:
            run_load(feeds[0])
    # Simulate a capture that lost its rows even though the cursor advanced past them.
    feeds[0].buffer.drop_batches([1])
    write_with_mtime(5, "{}")

    lag_df = get_feed_lag(ingest, feeds, now=time_literal("1970-01-01 00:01:00"))
    assert to_multiset(lag_df.drop("oldest_landed_at")) == to_multiset(
        [
            ("orders", "ingest", 4, 1, 55),
            ("orders", "capture", 5, 1, 40),
            ("orders", "load", 2, 3, 30),
            *(("targets", step, 0, 0, None) for step in ("ingest", "capture", "load")),
        ]
    )


def test_cli_runs_feed_lifecycle(spark, tmp_path, capsys):
    warehouse = Warehouse(
        spark, str(tmp_path / "hourly"), suffix=f"_{uuid.uuid4().hex}"
    )
    common_args = ["--root", warehouse.root, "--suffix", warehouse.suffix]

    def write_and_ingest(name, *documents):
        write_file(tmp_path / "landing", name, "\n".join(documents))
        assert (
            main(
                [
                    "ingest",
                    "--landing",
                    str(tmp_path / "landing"),
                    "--once",
                    *common_args,
                ]
            )
            == 0
        )

    write_and_ingest(
        "first",
        make_order_document("1", "07-01", "a"),
        make_order_document("2", "07-09", "b"),
    )
    assert main(["bootstrap", "orders", *common_args]) == 0
    write_and_ingest("second", make_order_document("1", "07-02", "c"))
    assert main(["backfill", "orders", *common_args]) == 1
    assert "differs" in capsys.readouterr().err
    assert main(["load", "orders", *common_args]) == 0
    assert to_multiset(
        Feed(warehouse, ORDERS).staging.read(), "sku", "file_path"
    ) == to_multiset([("b", "first"), ("c", "second")])

    for backfill_args in (["--rules", "tidy_status"], ["--unchecked"]):
        assert main(["backfill", "orders", *backfill_args, *common_args]) == 0
        assert Feed(warehouse, ORDERS).live_spec().enabled_rules == ("tidy_status",)
    for command in (
        "replay orders",
        "compact-table raw landing_files",
        f"lag --landing {tmp_path}/landing",
    ):
        assert main([*command.split(), *common_args]) == 0
    assert "|orders|load|3|0|" in capsys.readouterr().out.replace(" ", "")

    assert (
        main(
            [
                "task",
                "orders",
                "--event",
                json.dumps(build_initial_event("orders", "prod")),
                *common_args,
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["task"] == "extract_validation"
    assert main(["status", "orders", *common_args]) == 0
    assert "|history|3|" in capsys.readouterr().out.replace(" ", "")
    assert main(["withdraw", "orders", "--load", "1", *common_args]) == 1
    assert "unfinished" in capsys.readouterr().err

    for command in (
        "bootstrap",
        "capture --once",
        "follow --once",
        "due",
        "compact",
        "abandon",
    ):
        assert main([*command.split(), "orders", "--stage", "dev", *common_args]) == 0
    dev_feed = Feed(warehouse.for_stage("dev"), ORDERS)
    assert (dev_feed.staging.read().count(), dev_feed.buffer.read().count()) == (3, 0)


def test_streaming_job_resumes_in_persistent_warehouse(spark, tmp_path):
    input_dir = tmp_path / "retail data"
    common_args = [
        "--data",
        str(input_dir),
        "--root",
        str(tmp_path / "root"),
        "--suffix",
        f"_{uuid.uuid4().hex}",
    ]
    for run_no in (1, 2):
        make_raw_df(spark, "{}", first_id=run_no).write.parquet(
            str(input_dir / "raw_orders.parquet"), mode="append"
        )
        assert (
            main(
                [
                    "job",
                    "orders_stream_capture",
                    "--output",
                    str(tmp_path / str(run_no)),
                    *common_args,
                ]
            )
            == 0
        )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "2")), "raw_id"
    ) == to_multiset([(1,), (2,)])
    assert main(["job", "task_monitor", *common_args]) == 1


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "backlog_report" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(["job", "reconcile_counts", "--data", data_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1
    with pytest.raises(SystemExit):
        main(["load", "unknown", "--root", str(tmp_path)])
