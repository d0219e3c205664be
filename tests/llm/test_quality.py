"""Tests for quality metrics, filter policies and rule ablations. All low-quality samples are synthetic."""

import re

import pytest

from terrace.errors import TerraceError
from terrace.llm import jobs
from terrace.llm.quality import (
    BASE_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    drop_rejected,
    apply_policy,
    compute_quality_metrics,
    rule_bits,
)
from terrace.llm.result_sql import QUALITY_VERDICTS_SQL
from terrace.sources.parquet import read_table
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support import assert_same_rows, to_multiset, make_df, run_sql

CLEAN_WORDS = generate_words(100, 1)
CLEAN_LINES = [" ".join(CLEAN_WORDS[start : start + 20]) for start in range(0, 100, 20)]
EXPECTED_FAILURES = {
    " ".join(CLEAN_WORDS[:50]): [],
    " ".join(CLEAN_WORDS[:49]): ["too_few_words"],
    " ".join(CLEAN_WORDS[:75] + CLEAN_WORDS[:25]): ["many_repeated_words"],
    " ".join(CLEAN_WORDS[:74] + CLEAN_WORDS[:26]): [
        "many_repeated_words",
        "mostly_repeated_words",
    ],
    " ".join(word * 4 for word in CLEAN_WORDS): ["odd_word_length"],
    "$ ".join(CLEAN_WORDS): ["many_symbols"],
    " - ".join(CLEAN_WORDS): ["many_letterless_words"],
    " ".join(CLEAN_WORDS).upper(): ["mostly_upper_case"],
    "\n".join([*CLEAN_LINES[:4], *CLEAN_LINES[:1] * 2, *CLEAN_LINES[4:]]): [
        "many_repeated_words"
    ],
    "\nx\n".join(CLEAN_LINES): ["many_repeated_lines"],
    "\nx\n".join([*CLEAN_LINES, *CLEAN_LINES[:1] * 2]): [
        "many_repeated_lines",
        "many_repeated_words",
        "mostly_repeated_lines",
    ],
}


def test_metrics_match_hand_computed_values(spark):
    text = "a b c a b\n\n \t\na b c a b\n \t\n#1 ÉTÉ, <é>\xa0| 42\r"
    (metrics,) = (
        compute_quality_metrics(make_documents_df(spark, [(1, text)]))
        .drop("failed_bits")
        .collect()
    )
    assert metrics.asDict() == {
        "doc_id": 1,
        "n_words": 14,
        "word_chars": 23,
        "n_symbols": 4,
        "n_letterless_words": 2,
        "n_upper_words": 1,
        "n_repeat_words": 10,
        "n_lines": 3,
        "n_dup_lines": 1,
    }


def test_each_rule_sets_failure_bit_at_threshold(spark):
    metrics_df = compute_quality_metrics(
        make_documents_df(spark, enumerate(EXPECTED_FAILURES))
    )
    assert to_multiset(metrics_df, "doc_id", "failed_bits") == to_multiset(
        enumerate(map(rule_bits, EXPECTED_FAILURES.values()))
    )


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    soft_rules = ["many_repeated_words", "many_repeated_lines"]
    failures = [
        [],
        soft_rules[:1],
        soft_rules,
        ["many_symbols"],
        ["many_symbols"],
        ["many_symbols", "too_few_words"],
    ]
    metrics_df = make_df(
        spark,
        [(10 + n, rule_bits(f)) for n, f in enumerate(failures)],
        "n_words long, failed_bits long",
    )
    assert [row.kept for row in apply_policy(metrics_df).collect()] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row.kept for row in apply_policy(metrics_df, BASE_POLICY).collect()] == [
        True
    ] * 5 + [False]

    ablations = {
        row[:2]: row[2:] for row in compute_rule_ablations(metrics_df).collect()
    }
    assert ablations[2, "many_symbols"] == (2, 3, 2, 27)
    assert ablations[2, "many_repeated_words"] == (2, 2, 1, 12)
    assert (ablations[2, "too_few_words"], ablations[1, "too_few_words"]) == (
        (2, 1, 0, 0),
        (5, 1, 1, 15),
    )
    with pytest.raises(TerraceError, match="misspelt"):
        apply_policy(metrics_df, QualityPolicy(3, hard=("misspelt",)))


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, " ".join(generate_words(150_000, 2))),
            (10, "again\n" * 100_000),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.quality_filter_results(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql(QUALITY_VERDICTS_SQL, str(tmp_path)))
    assert drop_rejected(docs_df).dtypes == docs_df.dtypes
    assert to_multiset(drop_rejected(docs_df), "doc_id", "kept") == to_multiset(
        [(9, 7)]
    )
    assert (
        compute_rule_ablations(
            compute_quality_metrics(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_metrics_are_computed_once_in_jvm_without_shuffle(spark, data_dir, capsys):
    drop_rejected(read_table(spark, data_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_job_matches_reference_sql_and_labels(spark, data_dir):
    results_df = jobs.quality_filter_results(spark, data_dir)
    assert_same_rows(results_df.toArrow(), run_sql(QUALITY_VERDICTS_SQL, data_dir))
    labelled_df = results_df.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
