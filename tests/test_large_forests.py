"""Tests for the partitioning and scheduling of forest cross-validation fits on large training sets."""

import time
from dataclasses import replace

from staylens.ml.forest import UNLIMITED_DEPTH, Forest


def record_fit_calls(training, estimator, monkeypatch):
    """Return each fit's row count, partition count, start and end time, with the reported training size inflated 10,000x."""
    fit_calls, original_grow = [], Forest._grow

    def grow_spy(self, features, vectors):
        start = time.monotonic()
        scorer = original_grow(self, features, vectors)
        fit_calls.append(
            (vectors.count(), vectors.rdd.getNumPartitions(), start, time.monotonic())
        )
        return scorer

    monkeypatch.setattr(Forest, "_grow", grow_spy)
    large_training = replace(
        training, counts={key: 10_000 * count for key, count in training.counts.items()}
    )
    estimator = replace(estimator, max_fit_rows=large_training.size())
    assert (
        estimator.held_out_scores(large_training, [estimator]).count()
        == training.size()
    )
    assert sum(row_count for row_count, *_ in fit_calls) == 4 * training.size()
    return fit_calls


def test_unlimited_depth_tree_uses_few_partitions_on_large_input(
    awkward_visits, monkeypatch
):
    fit_calls = record_fit_calls(
        awkward_visits.training,
        Forest(1, UNLIMITED_DEPTH, randomized=False),
        monkeypatch,
    )
    assert max(partition_count for _, partition_count, _, _ in fit_calls) <= 2


def test_forests_that_fill_the_cache_are_trained_sequentially(
    awkward_visits, monkeypatch
):
    monkeypatch.setattr("staylens.ml.forest.CACHED_BYTES_PER_CORE", 2**20)
    intervals = sorted(
        call[2:]
        for call in record_fit_calls(awkward_visits.training, Forest(3, 1), monkeypatch)
    )
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(intervals, intervals[1:])
    )
