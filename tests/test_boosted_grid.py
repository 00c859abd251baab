"""Tests for the computational cost of fitting one boosted tree in a grid search."""

import numpy as np
import pytest

from staylens.ml import boosted_grid
from staylens.ml.boosting import Boosting


def test_deep_tree_histograms_avoid_full_scan_per_level_and_category(monkeypatch):
    rng = np.random.default_rng(0)
    input_sizes = []
    original_bincount = np.bincount
    features = np.hstack(np.eye(4)[rng.integers(0, 4, (4, 2000))])
    labels = features[:, 0] * features[:, 5] * (1 - features[:, 10])
    monkeypatch.setattr(
        np,
        "bincount",
        lambda bin_ids, *args: input_sizes.append(len(bin_ids))
        or original_bincount(bin_ids, *args),
    )
    (tree,) = boosted_grid.fit_boosted_trees(
        features, labels, Boosting(tree_count=1, max_depth=7)
    )
    assert sum(input_sizes) < 10 * len(features)
    assert boosted_grid.predict_tree_margins(features.T.copy(), *tree) == pytest.approx(
        2 * labels - 1
    )
