"""Tests for the discriminant and factorization machine classifiers, using NumPy references and held-out data."""

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wordweir.llm import queries
from wordweir.llm.quality_classifier import fit_discriminant, score_quality
from wordweir.llm.tables import SCHEMAS
from wordweir.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)

FAST_TRAINING_CONFIG = TrainingConfig(max_terms=512, steps=400)


def score_toxicity(docs, labels):
    return fit_factorization_machine(docs, labels, FAST_TRAINING_CONFIG).score(docs)


def test_discriminant_scores_match_gaussian_densities(spark):
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(0, 2, (40, 6)), rng.normal(0.5, 1, (80, 6))])
    y = np.repeat([0, 1], [40, 80])
    class_covariances = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]

    def unnormalized_posterior(label):
        blended = (
            0.8 * class_covariances[label]
            + 0.2 * (class_covariances[0] + 2 * class_covariances[1]) / 3
        )
        covariance = 0.7 * blended + np.diag(0.3 * np.diag(blended) + 1e-4)
        centered = x - x[y == label].mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            (sum(y == label) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    features_df = spark.createDataFrame(
        list(enumerate(x.tolist())), "doc_id BIGINT, x ARRAY<DOUBLE>"
    )
    model = fit_discriminant(
        features_df,
        create_df(spark, enumerate(y.tolist()), LABELS_SCHEMA),
        pooling=0.2,
        shrinkage=0.3,
    )
    assert [
        score for _, score in collect_sorted_rows(model.score(features_df))
    ] == pytest.approx(
        unnormalized_posterior(1)
        / (unnormalized_posterior(0) + unnormalized_posterior(1))
    )


def test_quality_classifier_is_accurate_on_held_out_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        len(rows) == len(read_sample_rows(sample_dir, "documents"))
        and np.mean(correct) >= 0.9
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, query, folds, fold
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % folds == fold

    labels = [row.values() for row in read_sample_rows(sample_dir, "labels")]
    modified_tables = {
        "labels": [
            (doc_id, *(label ^ is_held_out(doc_id) for label in doc_labels))
            for doc_id, *doc_labels in labels
        ],
        "documents": [
            (row["doc_id"], row["text"], None, None, 0)
            for row in read_sample_rows(sample_dir, "documents")
        ],
    }
    for name, rows in modified_tables.items():
        create_df(spark, rows[::-1], SCHEMAS[name]).repartition(3).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    scores = collect_sorted_rows(query(spark, sample_dir))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == [
        pytest.approx(row) for row in scores
    ]
    assert all(
        held_out == is_held_out(doc_id) and label == (score >= 0.5)
        for doc_id, held_out, score, label in scores
    )


def test_factorization_machine_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(10)
    model = FactorizationMachine(
        np.arange(9), -1.0, rng.normal(size=9), rng.normal(size=(9, 4))
    )
    for term_mask in rng.integers(0, 2, (20, 9)):
        terms = np.flatnonzero(term_mask)
        interaction_sum = sum(
            model.vectors[i] @ model.vectors[j] for i, j in combinations(terms, 2)
        )
        assert model.log_odds(term_mask[None])[0] == pytest.approx(
            -1 + model.weights[terms].sum() + interaction_sum
        )


def test_factorization_machine_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic data: each insult is toxic with one group and harmless with the other.
    rng = Random(11)
    insults = ["zorpish", "blargy"]
    groups = ["martians", "venusians"]
    index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1000)]
    texts = [
        f"{generate_text(rng, 12)} {insults[a].upper()}, {generate_text(rng, 12)} {groups[b]}!"
        for a, b in index_pairs
    ]
    true_labels = [int(a == b) for a, b in index_pairs]
    docs = documents(spark, enumerate(texts))
    labels = create_df(spark, enumerate(true_labels[:800]), LABELS_SCHEMA)

    def evaluate_accuracy(config):
        scores = collect_sorted_rows(
            fit_factorization_machine(docs, labels, config).score(docs)
        )[800:]
        return np.mean(
            [(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores]
        )

    assert evaluate_accuracy(TrainingConfig(max_rows=700)) >= 0.97
    assert evaluate_accuracy(TrainingConfig(max_terms=512, steps=400, factors=0)) <= 0.7


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_all_edge_case_rows(spark, score):
    labels = [
        (-10, 0),
        (-7, 0),
        (-6, 1),
        (-20, 1),
        (-20, 0),
        (-21, 1),
        (-21, 1),
        (-9, None),
        (None, 1),
        (99, 7),
    ]
    rows = collect_sorted_rows(
        score(
            documents(spark, edge_case_texts()),
            with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
        )
    )
    assert len(rows) == len(edge_case_texts()) and all(
        0 <= value <= 1 for _, value in rows
    )
    assert dict(rows)[-10] == dict(rows)[-9] == dict(rows)[-8]


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
@pytest.mark.parametrize(
    "texts", [[], [(1, "some words")]], ids=["no documents", "no labels"]
)
def test_returns_neutral_scores_without_labels(spark, score, texts):
    assert collect_sorted_rows(
        score(documents(spark, texts), create_df(spark, [], LABELS_SCHEMA))
    ) == [(doc_id, 0.5) for doc_id, _ in texts]
