"""Tests for the number of Spark tasks used in five-fold cross-validation of a single model."""

import pytest

from staylens.ml import trees
from staylens.ml.forest import Forest
from staylens.ml.split import N_FOLDS


def test_forest_cross_validation_splits_cores_across_folds(
    spark, awkward_visits, monkeypatch
):
    task_counts, original_grow = [], Forest._grow
    monkeypatch.setattr(trees, "CELLS_PER_TASK", 1)
    monkeypatch.setattr(
        Forest,
        "_grow",
        lambda *args: task_counts.append(args[2].rdd.getNumPartitions())
        or original_grow(*args),
    )
    assert (
        Forest.held_out_scores(awkward_visits.training, [Forest(2, 2)]).count()
        == awkward_visits.training.size()
    )
    assert (
        len(task_counts) == N_FOLDS
        and sum(task_counts) < spark.sparkContext.defaultParallelism + N_FOLDS
    )
