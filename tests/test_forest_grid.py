"""Random forest grid search trains individual trees in Spark tasks and scores them like MLlib forests."""

from dataclasses import replace

import numpy as np
import pytest

from staylens.ml import forest_grid
from staylens.ml.forest import MAX_MLLIB_DEPTH, UNLIMITED_DEPTH, Forest
from staylens.ml.models import RiskModel
from tests import brute_force
from tests.support import assert_same_table, collect_sorted_tuples


def test_grid_search_builds_no_full_forest_and_is_independent_of_task_size(
    awkward_visits, monkeypatch
):
    monkeypatch.setattr(
        Forest, "_grow", lambda *_: pytest.fail("a whole forest was assembled")
    )
    training = awkward_visits.training
    candidates = [Forest(5, UNLIMITED_DEPTH), Forest(2, 2), Forest(3, min_leaf_rows=4)]
    baseline_scores = Forest.held_out_scores(training, candidates).toArrow()
    assert len(baseline_scores) == len(candidates) * training.size()
    monkeypatch.setattr(forest_grid, "TREES_PER_TASK", 3)
    monkeypatch.setattr(forest_grid, "SCORED_CELLS_PER_TASK", 500)
    assert_same_table(
        Forest.held_out_scores(training, candidates).toArrow(), baseline_scores
    )


def test_grid_search_does_not_leak_held_out_labels(awkward_visits):
    training = awkward_visits.training
    candidates = [Forest(2), Forest(5)]
    flipped_df = training.rows.selectExpr(
        "row_key", "if(fold = 0, 1 - label, label) AS label", "fold", "numbers", "codes"
    )
    scores = [
        Forest.held_out_scores(dataset, candidates)
        for dataset in (training, replace(training, rows=flipped_df))
    ]
    assert collect_sorted_tuples(
        scores[0].filter("fold = 0"), "score"
    ) == collect_sorted_tuples(scores[1].filter("fold = 0"), "score")


def test_unlimited_depth_forest_is_saved_as_table_and_scores_match_after_reload(
    spark, visits, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Forest, "_grow", lambda *_: pytest.fail("a whole forest was assembled")
    )
    fitted_model = RiskModel.fit(
        Forest(50, UNLIMITED_DEPTH, min_split_rows=10, min_leaf_rows=4), visits.training
    )
    fitted_model.save(spark, str(tmp_path))
    loaded_model = RiskModel.load(spark, str(tmp_path))
    scores = [
        collect_sorted_tuples(
            model.scorer.score(visits.test_rows), "label", "probability"
        )
        for model in (fitted_model, loaded_model)
    ]
    assert (
        scores[0] == scores[1]
        and 0.74 < brute_force.area_under_curve(*np.transpose(scores[0])) < 0.9
    )
    assert "n_inpatient" in [name for _, name, _ in loaded_model.top_features(3)]
    assert sum(loaded_model.scorer.feature_weights()) == pytest.approx(1)


@pytest.mark.parametrize("min_leaf_rows", [1, 4])
def test_splits_maximize_gini_gain_and_candidate_limits_prune_branches(min_leaf_rows):
    rng = np.random.default_rng(0)
    features, labels, bootstrap_counts = (
        rng.integers(0, 12, (300, 2)) / 2,
        rng.integers(0, 2, 300),
        rng.poisson(1, 300),
    )
    tree = forest_grid.BinnedRows(features, labels, 128).grow(
        bootstrap_counts, MAX_MLLIB_DEPTH, min_leaf_rows, rng
    )
    features, labels = features.repeat(bootstrap_counts, axis=0), labels.repeat(
        bootstrap_counts
    )
    candidates = [
        Forest(1, UNLIMITED_DEPTH),
        Forest(1, 3),
        Forest(1, UNLIMITED_DEPTH, min_split_rows=20),
    ]
    expected = np.zeros((len(candidates), len(labels)))

    def check_subtree(
        node: int, row_indices: np.ndarray, depth: int, parent_row_count: int
    ):
        node_labels = labels[row_indices]
        for probabilities, candidate in zip(expected, candidates):
            if (
                depth <= candidate.depth_limit
                and parent_row_count >= candidate.min_split_rows
            ):
                probabilities[row_indices] = node_labels.mean()
        best_gain = brute_force.best_split_gain(
            features[row_indices],
            node_labels,
            np.ones(len(node_labels)),
            min_weight=min_leaf_rows,
        )
        if tree.left[node] == node:
            assert best_gain < 1e-9
            return
        right_mask = features[row_indices, tree.feature[node]] > tree.threshold[node]
        indices_by_child = row_indices[~right_mask], row_indices[right_mask]
        assert sum(
            len(indices) * (labels[indices].mean() - node_labels.mean()) ** 2
            for indices in indices_by_child
        ) == pytest.approx(best_gain)
        for child, indices in enumerate(indices_by_child, tree.left[node]):
            check_subtree(child, indices, depth + 1, len(row_indices))

    check_subtree(0, np.arange(len(labels)), 0, len(labels))
    assert forest_grid.predict_probabilities(
        [tree], features, candidates
    ) == pytest.approx(expected)


def test_empty_bootstrap_sample_produces_single_leaf():
    features = np.ones((1, 2))
    rng = np.random.default_rng(0)
    tree = forest_grid.BinnedRows(features, np.array([1]), 128).grow(
        np.array([0]), MAX_MLLIB_DEPTH, 1, rng
    )
    assert forest_grid.predict_probabilities(
        [tree], features, [Forest(1)]
    ).tolist() == [[0]]
