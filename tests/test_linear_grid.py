"""Tests for fitting multiple linear models in shared passes over the data."""

from dataclasses import replace

import numpy as np
import pytest

from staylens.ml import linear
from staylens.ml.linear import SupportVectorClassifier
from staylens.ml.training import NO_FOLD
from tests.brute_force import collect_rows_and_features


def test_batched_fit_hinge_loss_is_no_worse_than_mllib(visits):
    training = visits.training
    estimator = SupportVectorClassifier(cost=10.0)
    train_pdf, features = collect_rows_and_features(training.rows, training.preparation)

    def compute_objective(*candidates):
        scorer = SupportVectorClassifier._fit_all(
            training, [(candidate, NO_FOLD) for candidate in candidates]
        )[estimator, NO_FOLD]
        margins = (2 * train_pdf.label - 1) * (
            features @ scorer.weights + scorer.intercept
        )
        return (
            estimator.cost * np.maximum(1 - margins, 0).sum()
            + np.square(scorer.weights).sum() / 2
        )

    assert compute_objective(
        estimator, replace(estimator, cost=0.1)
    ) <= 1.001 * compute_objective(estimator)


def test_kernel_features_are_never_materialized(awkward_visits, monkeypatch):
    monkeypatch.setattr(
        linear, "materialize", lambda df: pytest.fail(f"stored {df.columns}")
    )
    scores_df = SupportVectorClassifier.held_out_scores(
        awkward_visits.training, [SupportVectorClassifier(kernel="rbf", wave_count=16)]
    )
    assert scores_df.dropna().count() == awkward_visits.training.size()
