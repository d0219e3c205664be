"""Test block-wise windows, load thresholds and parent chains against plain Python reference implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from terrace.operators.chains import find_chain_roots
from terrace.operators.gate import assign_loads, find_due_jobs
from terrace.operators.ordered import collapse_runs, with_lag_and_lead, with_running_sum
from tests.support import at, to_multiset, make_df

SERIES_SCHEMA = "k string, t int, v bigint"


def generate_series(seed, values):
    """Generate time-ordered values for one very large group, one constant group and several small groups."""
    rng = random.Random(seed)
    group_sizes = {"large": 300, None: 40, **{f"small{n}": n for n in range(1, 9)}}
    series = {key: rng.choices(values, k=size) for key, size in group_sizes.items()}
    return {**series, "constant": [values[0]] * 120}


def make_series_df(spark, series):
    return make_df(
        spark,
        [
            (k, t, v)
            for k, group_values in series.items()
            for t, v in enumerate(group_values)
        ],
        SERIES_SCHEMA,
    )


def test_lag_and_lead_cross_block_boundaries(spark, many_blocks):
    series = generate_series(1, [1, 2, 3, None])
    assert to_multiset(
        with_lag_and_lead(make_series_df(spark, series), ["k"], ["t"], "v")
    ) == to_multiset(
        (key, t, *row)
        for key, group_values in series.items()
        for t, row in enumerate(
            zip(group_values, [None, *group_values], [*group_values[1:], None])
        )
    )


def test_running_sums_cross_block_boundaries(spark, many_blocks):
    series = generate_series(2, [5, -7, 0, None])
    assert to_multiset(
        with_running_sum(make_series_df(spark, series), ["k"], ["t"], col("v"))
    ) == to_multiset(
        (key, t, group_values[t], running_sum, sum(filter(None, group_values)))
        for key, group_values in series.items()
        for t, running_sum in enumerate(accumulate(v or 0 for v in group_values))
    )


@pytest.mark.parametrize("values", [[1, 2, None], [1] * 30 + [2]])
def test_runs_cross_block_boundaries(spark, many_blocks, values):
    series, expected = generate_series(3, values), []
    for key, group_values in series.items():
        start = 0
        for value, run in groupby(group_values):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    value,
                    start,
                    end - 1,
                    end - start,
                    end if end < len(group_values) else None,
                )
            )
            start = end
    assert to_multiset(
        collapse_runs(make_series_df(spark, series), ["k"], "t", "v")
    ) == to_multiset(expected)


@pytest.mark.parametrize("sizes", [[1, 2, 3], [250, 1, 500, 501, 90], [2**62, 7]])
def test_assign_loads_matches_sequential_buffering(spark, many_blocks, sizes):
    series, expected = generate_series(4, sizes), []
    for key, group_values in series.items():
        buffer_size, load_no = 0, 1
        for t, size in enumerate(group_values):
            buffer_size += size
            expected.append((key, t, size, load_no, buffer_size > 500))
            if buffer_size > 500:
                buffer_size, load_no = 0, load_no + 1
    assert to_multiset(
        assign_loads(make_series_df(spark, series), ["k"], ["t"], "v")
    ) == to_multiset(expected)


def test_job_is_due_only_above_500_documents(spark):
    document_counts = {"waits": 500, "due": 501, "unregistered": 600}
    rows = [
        (name, at("07-01"))
        for name, count in document_counts.items()
        for _ in range(count)
    ]
    buffer_df = make_df(spark, rows, "etl_name string, captured_at timestamp_ntz")
    registry_rows = [("waits", "1"), ("due", "2"), ("due", None), ("UNREGISTERED", "3")]
    registry_df = make_df(spark, registry_rows, "etl_name string, run_input string")
    assert to_multiset(find_due_jobs(buffer_df, registry_df)) == to_multiset(
        [("due", 501, at("07-01"), "2")]
    )


def test_find_chain_roots_handles_long_chains_cycles_and_orphans(spark):
    parents = {f"long{n}": f"long{n - 1}" if n else None for n in range(130)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 5}" for n in range(5)}
    parents |= {
        "self": "self",
        "tail": "ring0",
        "orphan": "gone",
        "child": "orphan",
        "alone": None,
    }

    def find_root(start_id):
        current_id, depth = start_id, 0
        while parents[current_id] in parents:
            current_id, depth = parents[current_id], depth + 1
            if depth > len(parents):
                return start_id, "loop", None, None
        return (
            start_id,
            "broken" if parents[current_id] else "complete",
            current_id,
            depth,
        )

    edges_df = make_df(spark, parents.items(), "id string, parent string")
    assert to_multiset(find_chain_roots(edges_df)) == to_multiset(
        map(find_root, parents)
    )
