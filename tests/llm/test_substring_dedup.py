"""Tests for the FM-index and substring deduplication against brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm import jobs, substring_dedup
from terrace.llm.kernels.arrays import lengths_to_offsets
from terrace.llm.kernels.fm_index import FmIndex
from terrace.llm.kernels.suffix_array import build_suffix_array
from terrace.llm.result_sql import REPEATED_SUBSTRINGS_SQL
from terrace.llm.substring_dedup import (
    remove_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_intervals,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, to_multiset, run_sql

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=25)

hypothesis_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def reference_dedup(rows, window_size):
    def enumerate_windows(text):
        words = split_words(text)
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window.update(
            (window, doc_id) for _, window in enumerate_windows(text)
        )
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate_windows(text)
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {i + shift for i in starts for shift in range(window_size)}
        yield doc_id, " ".join(
            w for i, w in enumerate(split_words(text)) if i not in removed_positions
        ), len(split_words(text)), len(removed_positions)


def assert_matches_reference(spark, rows, window_size=13, **options):
    actual = remove_duplicate_spans(
        make_documents_df(spark, rows), window_size, **options
    ).collect()
    normalized = (
        (doc_id, " ".join(split_words(text)), *counts)
        for doc_id, text, *counts in actual
    )
    assert to_multiset(normalized) == to_multiset(reference_dedup(rows, window_size))


@hypothesis_settings
@given(text=SEQUENCES, depth=st.integers(1, 7))
def test_suffix_array_is_sorted_with_and_without_depth_limit(text, depth):
    assert build_suffix_array(np.array(text))[0].tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    prefixes = [text[i : i + depth] for i in range(len(text))]
    assert build_suffix_array(np.array(text), depth)[1].tolist() == [
        sorted(prefixes).index(p) + 1 for p in prefixes
    ]


@hypothesis_settings
@given(
    texts=st.lists(st.tuples(st.integers(-2, 2), SEQUENCES), max_size=6),
    query=SEQUENCES,
    before=st.integers(-2, 3),
)
def test_matching_statistics_returns_longest_matches_in_earlier_documents(
    texts, query, before
):
    doc_ids, sequences = zip((9, [0, 1, 2]), *texts)
    index = FmIndex(
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
        np.array(doc_ids),
    )
    ends = np.arange(len(query)) + 1
    match_lengths = index.matching_statistics(
        np.array(query), 0 * ends, ends, np.full(len(ends), before)
    )

    earlier_texts = [bytes(text) for doc_id, text in texts if doc_id < before]
    matches_by_end = [
        [
            any(bytes(query[start:end]) in text for text in earlier_texts)
            for start in range(end)
        ]
        for end in ends
    ]
    assert match_lengths.tolist() == [sum(matches) for matches in matches_by_end]


@pytest.mark.parametrize(("size", "frequent"), [(13, 1000), (13, 2), (5, 3), (1, 4)])
def test_dedup_matches_reference_on_repetitive_random_text(spark, size, frequent):
    rng = random.Random(size)
    rows = [
        (rng.randrange(40), " ".join(rng.choices(["a", "A"], k=rng.randrange(90))))
        for _ in range(60)
    ]
    assert_matches_reference(spark, rows, size, frequent=frequent)


def test_dedup_handles_small_shards_spanning_batches(spark, many_blocks, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 900)
    shared_words = generate_words(40, 0)
    assert_matches_reference(
        spark,
        [
            (
                n,
                " ".join(
                    [
                        *generate_words(n, n),
                        *shared_words[n % 9 :],
                        *generate_words(3, -n),
                    ]
                ),
            )
            for n in range(1, 25)
        ],
    )


def test_dedup_handles_edge_case_rows(spark):
    long_doc = generate_words(100_000, 1)
    short_doc = generate_words(20, 2)
    rows = [
        *EDGE_CASE_ROWS,
        (7, " ".join(long_doc)),
        (6, " ".join(long_doc[-13:])),
        (8, " ".join(long_doc[500:512])),
    ]
    rows += [
        (None, " ".join(long_doc[:20] + short_doc)),
        (9, " ".join(short_doc)),
        (9, " ".join(short_doc)),
    ]
    assert_matches_reference(
        spark, [*rows, (11, "same " * 30_000), (12, "same " * 14 + "end")]
    )
    assert (
        remove_duplicate_spans(
            make_documents_df(spark, []).drop("text").selectExpr("*", "NULL AS text")
        ).collect()
        == []
    )


def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch):
    routed_dfs = []
    monkeypatch.setattr(
        substring_dedup, "map_groups", lambda df, *_, **__: routed_dfs.append(df)
    )
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(6, n),
                    *generate_words(15, 0),
                    *generate_words(6, n + 5000),
                ]
            ),
        )
        for n in range(1, 1500)
    ]
    find_duplicate_intervals(make_documents_df(spark, rows), frequent=50)
    assert routed_dfs[0].groupBy("route").count().agg({"count": "max"}).first()[0] < 100


def test_dedup_preserves_schema_and_whitespace_in_remaining_text(spark):
    passage = " ".join(generate_words(13, 1))
    rows = [
        (1, f" {passage}\n"),
        (2, f"Über  uns\n{passage}\nEnde.\n"),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "-1 AS n_chars")
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text", "n_chars") == to_multiset(
        [
            (1, f" {passage}\n", -1),
            (2, "Über  uns\nEnde.\n", 16),
            (4, None, -1),
            (5, " ", -1),
        ]
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.repeated_substrings(spark, data_dir).toArrow(),
        run_sql(REPEATED_SUBSTRINGS_SQL, data_dir),
    )
