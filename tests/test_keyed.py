"""Tests for keyed DataFrame operators and the equivalent writes to stored tables."""

from datetime import date

import pytest

from terrace.errors import DuplicateKeyError
from terrace.operators import keyed
from terrace.plans import keyed_writes
from terrace.sources.layout import Layout
from terrace.streaming.state import update_state
from tests.support import to_multiset, files_of, make_df, rewritten_share, stopped_after

KEY_VALUE_SCHEMA = "k string, v int"
DATED_SCHEMA = "k string, day date, v int"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 10) for month in (1, 2, 3, 4))
EXISTING_ROWS = [
    ("a", JANUARY, 1),
    ("b", FEBRUARY, 2),
    ("c", MARCH, 3),
    ("d", APRIL, 4),
    (None, None, 5),
]


@pytest.fixture
def monthly(spark, warehouse):
    return warehouse.analytics("rows", Layout.by_month("day")).replace(
        make_df(spark, EXISTING_ROWS, DATED_SCHEMA)
    )


def test_replace_keys_replaces_all_matching_rows_and_keeps_batch_duplicates(spark):
    target_df = make_df(
        spark, [("a", 1), ("a", 2), ("A", 3), ("", 7), (None, 4)], KEY_VALUE_SCHEMA
    )
    batch_rows = [("a", 9), ("c", 5), ("c", 5), (None, 6)]
    result_df = keyed.replace_keys(
        target_df, make_df(spark, batch_rows, KEY_VALUE_SCHEMA), ["k"]
    )
    assert to_multiset(result_df) == to_multiset(
        [("A", 3), ("", 7), (None, 4), *batch_rows]
    )


def test_filter_max_keeps_ties_and_null_keys_but_deduplicate_drops_them(spark):
    expected_rows = [("a", 2), ("a", 2), ("b", None), (None, 1), (None, 2)]
    df = make_df(spark, [*expected_rows, ("a", 1), ("a", None)], KEY_VALUE_SCHEMA)
    assert to_multiset(keyed.keep_greatest(df, ["k"], "v")) == to_multiset(
        expected_rows
    )
    assert to_multiset(keyed.deduplicate_by_key(df, ["k"], "v")) == to_multiset(
        [("a", 2), ("b", None)]
    )


def test_older_version_does_not_overwrite_newer(spark):
    target_df = make_df(
        spark, [("a", 5), ("a", 4), ("b", 1), ("c", 1), ("c", 2)], KEY_VALUE_SCHEMA
    )
    batch_df = make_df(spark, [("a", 3), ("b", 2), (None, 0)], KEY_VALUE_SCHEMA)
    assert to_multiset(
        keyed.replace_if_newer(target_df, batch_df, ["k"], "v")
    ) == to_multiset([("a", 5), ("b", 2), ("c", 1), ("c", 2), (None, 0)])


def test_merge_updates_every_match_even_to_null(spark):
    target_df = make_df(
        spark, [("a", 1), ("b", 2), ("b", 3), (None, 4)], KEY_VALUE_SCHEMA
    )
    source_df = make_df(spark, [("b", None), ("c", 3), (None, 5)], KEY_VALUE_SCHEMA)
    assert to_multiset(
        keyed.merge(target_df, source_df, ["k"], ["v"], "outcome")
    ) == to_multiset(
        [
            ("a", 1, "kept"),
            *[("b", None, "updated")] * 2,
            (None, 4, "kept"),
            ("c", 3, "inserted"),
            (None, 5, "inserted"),
        ]
    )


def test_merge_rejects_duplicate_source_keys(spark, monthly):
    files_before = files_of(monthly)
    with pytest.raises(DuplicateKeyError):
        keyed_writes.merge(
            monthly,
            make_df(spark, [("b", 1), ("b", 2)], KEY_VALUE_SCHEMA),
            ["k"],
            ["v"],
        )
    assert files_of(monthly) == files_before


def test_merge_accepts_source_without_partition_column(spark, monthly):
    keyed_writes.merge(
        monthly, make_df(spark, [("a", 8), ("e", 9)], KEY_VALUE_SCHEMA), ["k"], ["v"]
    )
    assert to_multiset(monthly.read()) == to_multiset(
        [("a", JANUARY, 8), ("e", None, 9), *EXISTING_ROWS[1:]]
    )


def test_only_affected_partitions_are_rewritten(spark, monthly):
    unaffected_partitions = ("2024-03", "2024-04", "none")
    files_before = files_of(monthly, *unaffected_partitions)
    keyed_writes.replace_keys(
        monthly, make_df(spark, [("a", FEBRUARY, 9)], DATED_SCHEMA), ["k"]
    )
    assert to_multiset(monthly.read()) == to_multiset(
        [("a", FEBRUARY, 9), *EXISTING_ROWS[1:]]
    )
    assert monthly.partitions() == {"2024-02", *unaffected_partitions}
    assert files_of(monthly, *unaffected_partitions) == files_before


@pytest.mark.parametrize(
    "layout", [None, Layout.by_month("day")], ids=["rewritten whole", "patched"]
)
def test_outcomes_reflect_latest_merge_for_full_and_partial_rewrites(
    spark, warehouse, layout
):
    table = warehouse.analytics("rows", layout).replace(
        make_df(spark, EXISTING_ROWS, DATED_SCHEMA)
    )
    for source_rows in ([("a", 8), ("e", 8)], [("b", 9), ("f", 9)]):
        keyed_writes.merge(
            table,
            make_df(spark, source_rows, KEY_VALUE_SCHEMA),
            ["k"],
            ["v"],
            stamped=True,
        )
    outcomes = dict(
        keyed_writes.with_merge_outcome(table).select("k", "outcome").collect()
    )
    assert outcomes == {
        **dict.fromkeys(["a", "c", "d", "e", None], "kept"),
        "b": "updated",
        "f": "inserted",
    }


def test_large_table_is_bucketed_to_limit_write_amplification(
    spark, warehouse, monkeypatch
):
    def make_dated_df(ids_df, value):
        return ids_df.selectExpr(
            "string(id) AS k", "make_date(2024, 1 + id % 3, 1) AS day", f"{value} AS v"
        )

    monkeypatch.setattr(keyed_writes, "KEYS_PER_PARTITION", 200)
    table = warehouse.analytics("rows", Layout.by_month("day").bucketed("k")).replace(
        make_dated_df(spark.range(3000), 0)
    )
    keyed_writes.replace_keys(table, make_dated_df(spark.range(3), 1), ["k"])
    assert table.stored_layout().buckets == 16

    files_before = files_of(table)
    moved_df = make_df(spark, [("7", APRIL, 2)], DATED_SCHEMA)
    keyed_writes.replace_keys(
        table, make_dated_df(spark.range(1000, 1006), 2).union(moved_df), ["k"]
    )
    assert rewritten_share(table, files_before) < 0.2
    assert to_multiset(table.read(), "v") == {(0,): 2990, (1,): 3, (2,): 7}
    assert (
        keyed_writes.read_range(table, "day", date(2024, 2, 1), FEBRUARY).count() == 999
    )
    assert to_multiset(
        keyed_writes.read_keys(table.append(moved_df), moved_df, ["k"])
    ) == to_multiset([("7", APRIL, 2)] * 2)


def test_delete_keys_accepts_different_batch_key_names(spark, monthly):
    batch_df = make_df(spark, [("b",), ("b",), ("unknown",), (None,)], "parent string")
    for _ in range(2):
        keyed_writes.delete_keys(monthly, ["k"], batch_df, ["parent"])
        assert to_multiset(monthly.read()) == to_multiset(
            row for row in EXISTING_ROWS if row[0] != "b"
        )


def test_replace_range_deletes_rows_without_replacements(spark, monthly):
    files_before = files_of(monthly, "2024-04", "none")
    rebuilt_df = make_df(
        spark,
        [("x", date(2024, 1, 11), 7), ("y", APRIL, 8), ("z", None, 9)],
        DATED_SCHEMA,
    )
    for _ in range(2):
        keyed_writes.replace_range(monthly, rebuilt_df, "day", date(2024, 1, 11), MARCH)
        assert to_multiset(monthly.read(), "k") == to_multiset(
            [("a",), ("x",), ("d",), (None,)]
        )
    assert files_of(monthly, "2024-04", "none") == files_before


@pytest.mark.parametrize("layout", [None, Layout.by_hash("k", buckets=16)])
def test_update_state_applies_replayed_batch_exactly_once(spark, warehouse, layout):
    def sum_by_key(df):
        return df.groupBy("k").sum("v").toDF("k", "v")

    first_batch_df = make_df(
        spark, [(key, 1) for key in "aabcdefg"], "k string, v bigint"
    )
    second_batch_df = make_df(spark, [("a", 10), ("z", 5)], "k string, v bigint")
    state_table = warehouse.analytics("sums", layout).create_like(first_batch_df)
    update_state(state_table, first_batch_df, ["k"], sum_by_key, 0)
    with stopped_after("rename", state_table, "__draft"):
        update_state(state_table, second_batch_df, ["k"], sum_by_key, 1)
    assert to_multiset(
        update_state(state_table, second_batch_df, ["k"], sum_by_key, 1)
    ) == to_multiset([("a", 12), ("z", 5)])
    assert dict(state_table.read().collect()) == {
        "a": 12,
        "z": 5,
        **dict.fromkeys("bcdefg", 1),
    }
    assert state_table.leftovers() == []
