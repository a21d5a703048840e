"""Tests for the quality classifier, using deliberately corrupted texts as low-quality examples."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest

from mastwatch.llm import quality
from mastwatch.llm.arrays import RaggedArray
from mastwatch.llm.factorisation import FactorisationMachine, fit_machine, sigmoid
from mastwatch.llm.plans import quality_scores, read_table
from mastwatch.llm.quality import fit_quality, score_quality
from mastwatch.session import create_small_df
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"
FEATURES = RaggedArray(np.array([0, 2, 3, 5, 1, 4, 5]), np.array([0, 4, 5, 7]))
FEATURE_VALUES = np.linspace(-1, 2, 7)


def junk(seed: int, words: int = 80) -> str:
    return prose(seed, words).upper().replace(" ", "$$$ ")


def test_linear_time_logits_match_pairwise_sum():
    model = FactorisationMachine(0.3, np.random.default_rng(0).normal(size=(4, 6)))
    for row, logit in enumerate(model.logits(FEATURES, FEATURE_VALUES)):
        terms = (
            model.parameters[:, FEATURES[row]]
            * FEATURES.with_values(FEATURE_VALUES)[row]
        ).T
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert logit == pytest.approx(0.3 + terms[:, 0].sum() + pairwise_sum)


def test_gradient_matches_finite_difference_of_log_loss():
    parameters, direction = np.random.default_rng(1).normal(size=(2, 4, 6))
    labels = np.array([1, 0, 1])

    def loss(step: float) -> float:
        scores = sigmoid(
            FactorisationMachine(0.3, parameters + step * direction).logits(
                FEATURES, FEATURE_VALUES
            )
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradient = FactorisationMachine(0.3, parameters).gradient(
        FEATURES, FEATURE_VALUES, labels
    )
    assert (gradient * direction).sum() == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_learns_interaction_between_words_and_metadata(spark):
    """The label is the XOR of word and origin, which no linear model can fit."""
    rows = [
        (n, ("red", "tan")[n % 2], ("web", None)[n // 2 % 2], n % 2 ^ n // 2 % 2)
        for n in range(40)
    ]
    docs = create_small_df(
        spark, rows, "doc_id long, text string, origin string, quality int"
    )
    assert (
        score_quality(docs, fit_quality(docs, docs, ["origin"]))
        .filter("predicted != quality")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    training_rows = [(n, (junk, prose)[n % 2](n, 20 + 9 * n)) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
        (60, 0),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, training_rows * 2 + [(60, None), (None, "no id")])
    )
    model = fit_quality(
        docs, with_conflicting_columns(create_small_df(spark, labels, LABEL_SCHEMA))
    )
    mostly_junk = f"{prose(1, 2000)} {junk(2, 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (None, junk(77)),
        (4, mostly_junk),
        (5, prose(3, 200_000)),
        *[(6, prose(78))] * 2,
    ]
    scored = (
        score_quality(with_conflicting_columns(make_documents_df(spark, rows)), model)
        .select("score", "predicted")
        .collect()
    )
    assert 0 <= scored[0].score == scored[1].score <= 1
    assert [row.predicted for row in scored[2:]] == [0, 0, 1, 1, 1]
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_model_without_labels_gives_neutral_score_and_predicts_positive(spark):
    model = fit_quality(
        make_documents_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(make_documents_df(spark, [(1, "text")]), model).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_training_sample_is_bounded_and_deterministic(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        quality,
        "fit_machine",
        lambda *args: samples.append(args[0]) or fit_machine(*args),
    )
    docs = make_documents_df(spark, [(n, prose(n)) for n in range(30)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    fit_quality(docs, labels, max_rows=7)
    fit_quality(docs.repartition(3), labels, max_rows=7)
    fit_quality(docs, labels, max_entries=500)
    assert (
        len(samples[0]) == 7
        and samples[0].values.tolist() == samples[1].values.tolist()
    )
    assert 400 < len(samples[2].values) <= 500


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0
