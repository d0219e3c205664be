"""Tests for table publishing, crash recovery, appends and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from terrace.errors import FeedStateError
from terrace.plans.compaction import compact_by_day
from terrace.sources.layout import BATCH_LAYOUT, Layout
from terrace.sources.warehouse import Warehouse
from tests.orders import make_raw_df
from tests.support import to_multiset, files_of, make_df, settings, stopped_after

SCHEMA = "part int, v string"
EXISTING_ROWS = [(1, "old"), (2, "old"), (3, "old")]


@pytest.fixture
def table(spark, warehouse):
    partitioned_table = warehouse.analytics("rows", Layout.by_value("part"))
    return partitioned_table.replace(make_df(spark, EXISTING_ROWS, SCHEMA), version=1)


def test_table_can_be_replaced_from_itself(table):
    table.replace(table.read().filter("part > 1"))
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS[1:])
    assert table.leftovers() == []


def test_failed_replace_preserves_existing_rows(table):
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("v", raise_error("no").cast("string")))
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)
    assert to_multiset(
        table.replace(table.read().filter("part = 1")).read()
    ) == to_multiset(EXISTING_ROWS[:1])


@pytest.mark.parametrize(
    ("partitions", "command", "suffix", "published"),
    [
        (None, "insert", "__draft", False),
        (None, "rename", "__draft", True),
        (None, "rename", "", True),
        (None, "rename", "__next", True),
        (["1", "2"], "set_marks", "__draft", False),
        (["1", "2"], "rename", "__draft", True),
        (["1", "2"], "insert", "", True),
        (["1", "2"], "set_marks", "", True),
    ],
)
def test_replace_updates_rows_and_metadata_atomically(
    spark, table, partitions, command, suffix, published
):
    with stopped_after(command, table, suffix):
        table.replace(make_df(spark, [(1, "new")], SCHEMA), partitions, version=2)
    updated_rows = [(1, "new"), (3, "old")] if partitions else [(1, "new")]
    expected = (
        (to_multiset(updated_rows), {"version": 2})
        if published
        else (to_multiset(EXISTING_ROWS), {"version": 1})
    )
    assert (to_multiset(table.read()), table.marks()) == expected
    table.recover()
    assert (
        to_multiset(spark.table(table.name), "part", "v"),
        table.marks(),
    ) == expected
    assert table.leftovers() == ([] if published else [f"{table.name}__draft"])


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.replace(make_df(spark, [(2, "new")], SCHEMA), ["1"])
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_append_matches_columns_by_name_and_evolves_schema_without_rewrite(
    spark, table
):
    files_before = files_of(table)
    table.append(make_df(spark, [(True, 1)] * 2, "flag boolean, part int"))
    assert to_multiset(table.read()) == to_multiset(
        [*((*row, None) for row in EXISTING_ROWS), *[(1, None, True)] * 2]
    )
    assert files_before < files_of(table)


def test_clone_is_independent_of_source(warehouse, table):
    clone = warehouse.for_stage("dev").analytics("rows").clone_from(table)
    table.truncate()
    assert (table.read().count(), table.marks()) == (0, {"version": 1})
    table.drop()
    assert not table.exists()
    assert to_multiset(clone.read()) == to_multiset(EXISTING_ROWS)
    clone.truncate()
    assert clone.read().isEmpty()


def test_append_once_is_idempotent_and_does_not_rewrite_files(spark, warehouse):
    log_table = warehouse.raw("log", BATCH_LAYOUT)
    df = make_df(spark, EXISTING_ROWS, SCHEMA)
    log_table.append_once(df, 0)
    with stopped_after("insert", log_table):
        log_table.append_once(df, 1)
    files_before = files_of(log_table)
    log_table.append_once(df, 1)
    log_table.append_once(df, 1)
    assert (
        log_table.batches(),
        files_of(log_table),
        to_multiset(log_table.read()),
    ) == ([0, 1], files_before, to_multiset(EXISTING_ROWS * 2))
    with pytest.raises(FeedStateError):
        log_table.append_once(df, 0)


def test_rejects_invalid_table_names_and_stages(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.raw("two words")
    with pytest.raises(ValueError):
        Warehouse(spark, warehouse.root, stage="test")


def test_compaction_merges_files_by_day_and_skips_unchanged_partitions(
    spark, warehouse
):
    raw_table = warehouse.raw("orders", BATCH_LAYOUT)
    for batch_id, loaded_at in enumerate(["07-01 08:00", "07-01 09:00", "07-02 08:00"]):
        raw_table.append_once(
            make_raw_df(spark, "same", "same", None, loaded=loaded_at), batch_id
        )
    original_rows = to_multiset(raw_table.read())
    with stopped_after("rename", raw_table, "_compacted"):
        compact_by_day(raw_table, "loaded_at")
    assert to_multiset(raw_table.read()) == original_rows
    compact_by_day(raw_table, "loaded_at")
    first_day_files = files_of(raw_table, "2024-07-01")

    late_df = make_raw_df(spark, "late", loaded="07-02 09:00")
    raw_table.append_once(late_df, 3)
    compact_by_day(raw_table, "loaded_at")
    assert (to_multiset(raw_table.read()), raw_table.partitions()) == (
        original_rows + to_multiset(late_df),
        {"2024-07-01", "2024-07-02"},
    )
    assert len(files_of(raw_table)) == 2 and first_day_files < files_of(raw_table)
    assert raw_table.has_had(3)


def test_large_file_is_splittable_and_remains_one_file_after_compaction(
    spark, warehouse
):
    digest_expr = "concat(sha2(string(id), 512), sha2(string(~id), 512)) AS src"
    df = spark.range(0, 80_000, numPartitions=1).selectExpr(
        digest_expr, "DATE '2024-07-01' AS day"
    )
    table = warehouse.raw("orders", BATCH_LAYOUT).append(df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        rows_per_partition = dict(
            table.read().groupBy(spark_partition_id()).count().collect()
        ).values()
        compact_by_day(table, "day")
    assert sum(rows_per_partition) == 80_000 and max(rows_per_partition) < 40_000
    assert [
        row_count
        for _, row_count in table.read()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ] == [80_000]


@pytest.mark.parametrize("file_bytes, files", [(2**20, 7), (2**17, 28)])
def test_compaction_writes_one_file_per_task_with_bounded_uncompressed_size(
    spark, warehouse, file_bytes, files
):
    day_expr = "date_add(DATE '2024-07-01', int(id % 7)) AS day"
    df = spark.range(0, 3500, numPartitions=6).selectExpr(
        "id", "repeat('x', 1000) AS src", day_expr
    )
    table = warehouse.raw("orders", BATCH_LAYOUT).append(df)
    with stopped_after("rename", table, "_compacted__draft"):
        compact_by_day(table, "day", file_bytes)
    task_ids = [
        path.split("/part-")[1][:5]
        for path in table.sibling("_compacted").read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == files
    compact_by_day(table, "day", file_bytes)
    assert to_multiset(table.read()) == to_multiset(df)
