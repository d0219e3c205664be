"""Tests for the toxicity classifier, using synthetic insults and labels."""

import numpy as np
import pytest

from terrace.llm import jobs
from terrace.llm.kernels.logistic import fit_logistic, sigmoid
from terrace.llm.toxicity import train_toxicity_model
from terrace.sources.parquet import read_table
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support import to_multiset, get_data_dir, make_df

LABEL_SCHEMA = "doc_id long, toxic int"
TRAINING_ROWS = [
    (n, " ".join([*generate_words(30, n), "blockhead" * (n % 4 == 0)]))
    for n in range(100, 300)
]
TRAINING_LABELS = [(n, int(n % 4 == 0)) for n, _ in TRAINING_ROWS]


def test_fit_logistic_converges_to_near_zero_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(400, 5))
    labels = np.arange(400) % 2 == 0
    features[labels, 0] += 2
    weights, bias = fit_logistic(
        np.arange(401) * 5, np.tile(np.arange(5), 400), features.ravel(), labels, 5, 1.0
    )
    residuals = sigmoid(features @ weights + bias) - labels
    assert (
        weights[0] > 1
        and np.abs(features.T @ residuals + weights).max() < 2
        and abs(residuals.sum()) < 2
    )


def test_score_uses_full_text_and_character_features(spark):
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 0),
        (4, 1),
        (999, 1),
        *TRAINING_LABELS[:9],
    ]
    labels_df = make_df(spark, TRAINING_LABELS + edge_case_labels, LABEL_SCHEMA)
    model = train_toxicity_model(
        make_documents_df(spark, TRAINING_ROWS + EDGE_CASE_ROWS), labels_df
    )
    long_text = " ".join(generate_words(100_000, 1))
    rows = [
        (10, "You BLOCKHEADS!!"),
        (11, "a calm remark"),
        (12, long_text),
        (13, long_text + " blockhead" * 50),
    ]
    scores = model.score(make_documents_df(spark, rows + EDGE_CASE_ROWS)).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows + EDGE_CASE_ROWS
    )
    score_by_id = dict(scores)
    assert score_by_id[10] > 0.9 and score_by_id[13] > score_by_id[12]
    assert (
        0 < score_by_id[1] == score_by_id[2] == score_by_id[11] < 0.1
        and score_by_id[12] < 0.5
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_model_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, TRAINING_ROWS)
    labels_df = make_df(spark, TRAINING_LABELS, LABEL_SCHEMA)
    model_a, model_b = (
        train_toxicity_model(
            docs_df.repartition(n), labels_df, max_rows=80, max_features=5
        )
        for n in (1, 5)
    )
    assert len(model_a.buckets) == 5 and (model_a.ratios > 1).all()
    assert (
        model_a.buckets.tolist() == model_b.buckets.tolist()
        and model_a.weights.tolist() == model_b.weights.tolist()
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1 / 3),
        ([(100, 0)], 1 / 5),
        ([(100, 1)], 3 / 5),
        ([(1, 0), (2, 0), (3, 1)], 1 / 3),
    ],
)
def test_score_falls_back_to_prior_without_training_signal(spark, labels, expected):
    docs_df = make_documents_df(spark, TRAINING_ROWS[:3] + EDGE_CASE_ROWS)
    scores_df = train_toxicity_model(
        docs_df, make_df(spark, labels, LABEL_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [expected] * docs_df.count()
    )


def test_job_has_high_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scores_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
