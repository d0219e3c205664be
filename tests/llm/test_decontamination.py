"""Tests for benchmark overlap detection against brute-force alignment. All benchmarks are synthetic."""

import random
import re

import pytest

from terrace.errors import TerraceError
from terrace.llm import jobs
from terrace.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
    find_overlaps,
)
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support import to_multiset, make_df, run_sql

BENCHMARK_ITEM = generate_words(30, 1)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def max_matching_words(doc_words, item_words):
    def max_matches_at_shift(shift):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        return max(sum(matches[start : start + 13]) for start in range(len(item_words)))

    return max(map(max_matches_at_shift, range(-len(item_words), len(doc_words) + 1)))


def test_seed_search_matches_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(7, 24)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(150)]
    expected = {
        (doc_id, item_id, n_matches)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n_matches := max_matching_words(text, item)) >= min(11, len(item))
    }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert len(expected) > 20
    assert to_multiset(
        find_overlaps(docs_df, benchmark_df), "doc_id", "item_id", "equal_words"
    ) == to_multiset(expected)


def test_detects_overlap_despite_word_case_and_punctuation_changes(spark):
    every_sixth_replaced = [
        "other" if i % 6 == 5 else word for i, word in enumerate(BENCHMARK_ITEM)
    ]
    every_third_replaced = [
        "other" if i % 3 == 2 else word for i, word in enumerate(BENCHMARK_ITEM)
    ]
    rows = [
        (20, "Quiz: " + ", ".join(BENCHMARK_ITEM).upper()),
        (21, " ".join(generate_words(100_000, 2) + every_sixth_replaced)),
        (22, " ".join(BENCHMARK_ITEM[-11:])),
        (23, " ".join(BENCHMARK_ITEM[:10])),
        (24, " ".join(every_third_replaced)),
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(
            spark, [(5, " ".join(BENCHMARK_ITEM)), (6, " ".join(BENCHMARK_ITEM))]
        ),
    )
    assert to_multiset(
        flags_df, "doc_id", "contaminated", "item_id", "equal_words"
    ) == to_multiset(
        [
            (20, True, 5, 13),
            (21, True, 5, 11),
            (22, True, 5, 11),
            (23, False, None, None),
            (24, False, None, None),
        ]
    )


def test_edge_case_rows_are_flagged_independently(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (4, leaked_text), (None, leaked_text), (None, leaked_text)],
    )
    benchmark_df = make_benchmark_df(
        spark, [(None, leaked_text), (1, None), (2, ""), (3, "one id")]
    )
    assert to_multiset(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "contaminated"
    ) == to_multiset(
        [
            *((doc_id, False) for doc_id, _ in EDGE_CASE_ROWS),
            (4, True),
            (None, True),
            (None, True),
        ]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert to_multiset(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == to_multiset(docs_df)
    assert flag_contaminated(make_documents_df(spark, []), benchmark_df).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(masks=("11001011",))
    with pytest.raises(TerraceError, match="no mask fits"):
        OverlapRule(masks=("11111",))


def test_job_flags_documents_containing_benchmark_items_without_python_udfs(
    spark, data_dir, capsys
):
    contaminated_sql = "SELECT DISTINCT doc_id FROM documents AS d JOIN benchmark AS b ON contains(d.text, b.text)"
    flags_df = jobs.benchmark_contamination(spark, data_dir)
    assert {row.doc_id for row in flags_df.collect() if row.contaminated} == set(
        run_sql(contaminated_sql, data_dir)[0].to_pylist()
    )
    flags_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
