"""Cross-validate a parameter grid of gradient-boosted trees, fitting each model within a single task.

MLlib runs a Spark job for every level of every tree, which would mean 180,000 jobs for the standard grid. Because
``max_fit_rows`` caps the training data per model, this module parallelizes over models instead of rows. Each task
implements MLlib's algorithm, so candidates rank as they would in MLlib; the best one is then refitted with MLlib.
Every held-out row is scored, whether or not it was sampled for training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.ml.centres import to_matrix
from staylens.ml.training import HELD_OUT_SCHEMA, TrainingSet, held_out_batch
from staylens.runtime import materialize, ship_package

if TYPE_CHECKING:
    from staylens.ml.boosting import Boosting

SCORED_PER_TASK = 25_000
# Maximum number of distinct bin combinations for adjacent features to be bundled into one histogram.
_BUNDLE_BINS = 256
# Trees are stored in level order: node n has children 2n + 1 and 2n + 2. Leaves route all rows to the left.
_TREE_SCHEMA = "fit int, fold int, tree int, feature array<long>, threshold array<double>, step array<double>"


def screen_grid(training: TrainingSet, candidates: Sequence["Boosting"]) -> DataFrame:
    """Cross-validate all candidates and return their held-out scores."""
    by_input: dict[tuple, dict[int, Boosting]] = {}
    for candidate_id, settings in enumerate(
        candidates if training.usable_folds else ()
    ):
        by_input.setdefault(settings.input_settings, {})[candidate_id] = settings
    return reduce(
        DataFrame.union,
        (_screen(training, group) for group in by_input.values()),
        training.no_scores(),
    )


def _screen(training: TrainingSet, candidates: dict[int, "Boosting"]) -> DataFrame:
    """Cross-validate candidates that share the same input settings.

    A smaller ensemble is a prefix of a larger one, so among candidates that differ only in tree count, only the
    largest is fitted.
    """
    groups: dict[Boosting, dict[int, int]] = {}
    for candidate_id, settings in candidates.items():
        groups.setdefault(replace(settings, tree_count=0), {})[candidate_id] = (
            settings.tree_count
        )
    fits = [
        (replace(base, tree_count=max(counts.values())), counts)
        for base, counts in groups.items()
    ]
    inputs = fits[0][0].fold_inputs(training)
    folds = training.usable_folds
    fit_id_col = F.explode(F.lit(list(range(len(fits))))).alias("fit")

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        (fit_id, fold), rows = (part.as_py() for part in key), rows.sort_by("place")
        trees = fit_boosted_trees(
            to_matrix(rows["values"]), rows["label"].to_numpy(), fits[fit_id][0]
        )
        columns = zip(
            *(
                (np.int32(fit_id), np.int32(fold), np.int32(i), *tree)
                for i, tree in enumerate(trees)
            )
        )
        return pa.table(
            list(map(list, columns)),
            ["fit", "fold", "tree", "feature", "threshold", "step"],
        )

    def score(key: tuple, rows: pa.Table, trees: pa.Table) -> pa.Table:
        fold = key[0].as_py()
        labels = rows["label"].to_numpy()
        scores = []
        by_feature = np.ascontiguousarray(to_matrix(rows["values"]).T)
        for fit_id, (_, tree_counts) in enumerate(fits):
            model, margins = trees.filter(pc.field("fit") == fit_id).sort_by(
                "tree"
            ), np.zeros(len(rows))
            for count, tree in enumerate(
                zip(
                    *(to_matrix(model[col]) for col in ("feature", "threshold", "step"))
                ),
                1,
            ):
                margins = margins + predict_tree_margins(by_feature, *tree)
                completed = (
                    candidate
                    for candidate, tree_count in tree_counts.items()
                    if tree_count == count
                )
                scores += [
                    held_out_batch(candidate, fold, labels, margins)
                    for candidate in completed
                ]
        return pa.Table.from_batches(scores)

    ship_package(training.spark)
    values = vector_to_array(F.col("features")).alias("values")
    n_buckets = 1 + training.size() // len(folds) // SCORED_PER_TASK
    n_tasks = min(
        len(fits) * len(folds), 4 * training.spark.sparkContext.defaultParallelism
    )
    train_df = reduce(
        DataFrame.union,
        (df.withColumn("fold", F.lit(fold)) for fold, (_, df) in inputs.items()),
    )
    train_df = train_df.select(
        F.monotonically_increasing_id().alias("place"), "label", "fold", values
    )
    train_df = train_df.select("*", fit_id_col)
    trees = materialize(
        train_df.repartition(n_tasks, "fit", "fold")
        .groupBy("fit", "fold")
        .applyInArrow(fit, _TREE_SCHEMA)
    )

    bucket = F.pmod(F.hash("row_key"), F.lit(n_buckets)).alias("piece")
    fold_dfs = (
        features.with_vector(training.rows.filter(f"fold = {fold}"))
        for fold, (features, _) in inputs.items()
    )
    cogroup_dfs = (
        reduce(DataFrame.union, fold_dfs).select("label", "fold", bucket, values),
        trees.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        ),
    )
    keys = ["fold", "piece"]
    held_out, trees = (
        df.repartition(2 * len(folds) * n_buckets, *keys).groupBy(*keys)
        for df in cogroup_dfs
    )
    return held_out.cogroup(trees).applyInArrow(score, HELD_OUT_SCHEMA)


def fit_boosted_trees(
    values: np.ndarray, labels: np.ndarray, settings: "Boosting"
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield boosted trees fitted with MLlib's algorithm.

    The first is a least-squares tree on labels mapped to -1 and 1. Later trees fit the negative gradient of the loss
    and are scaled by the learning rate.
    """
    by_feature = np.ascontiguousarray(values.T)
    splits = _Splits(by_feature, settings.max_bins)
    signs = 2.0 * labels - 1
    margins = np.zeros(len(labels))
    rng = np.random.default_rng(settings.seed)
    for tree_id in range(settings.tree_count):
        targets = 2 * signs * (1 - np.tanh(signs * margins)) if tree_id else signs
        sample = np.flatnonzero(rng.random(len(labels)) < settings.row_share)
        feature, threshold, leaf_means, leaf = _grow(
            by_feature, splits, targets, sample, settings
        )
        steps = leaf_means * (settings.learning_rate if tree_id else 1)
        margins += steps[leaf]
        yield feature, threshold, steps


def predict_tree_margins(
    by_feature: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Return one tree's contribution to each row's margin. ``by_feature`` has shape (n_features, n_rows)."""
    node = np.zeros(by_feature.shape[1], np.int64)
    for depth in range(len(feature).bit_length() if len(node) else 0):
        level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
        node = _descend_level(by_feature, node, feature[level], threshold[level])
    return steps[node]


def _descend_level(
    by_feature: np.ndarray, node: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Apply one level's splits and return each row's node index within the next level."""
    if len(feature) == 1:
        return (by_feature[feature[0]] > threshold[0]).astype(np.int64)
    flat_indices = (feature * len(node))[node]
    flat_indices += np.arange(len(node))
    return 2 * node + (by_feature.ravel()[flat_indices] > threshold[node])


def split_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return a feature's candidate split thresholds, ending with an infinite sentinel.

    Thresholds are midpoints between adjacent distinct values. With more than ``max_bins`` distinct values, only the
    midpoints at quantiles are used.
    """
    distinct = np.unique(column)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(distinct) <= max_bins:
        return midpoints
    return midpoints[
        np.unique(
            np.searchsorted(
                midpoints, np.quantile(column, np.arange(1, max_bins + 1) / max_bins)
            )
        )
    ]


class _Splits:
    """Candidate splits as ``feature`` and ``threshold`` arrays. Bundled features (e.g. one-hot) share a histogram."""

    def __init__(self, by_feature: np.ndarray, max_bins: int):
        edges = [split_thresholds(column, max_bins) for column in by_feature]
        self.feature = np.repeat(np.arange(len(edges)), list(map(len, edges)))
        self.threshold = np.concatenate(edges)
        bundles: list[tuple[list[int], np.ndarray]] = []
        for feature, (feature_edges, column) in enumerate(zip(edges, by_feature)):
            feature_ids, bins = [feature], np.searchsorted(feature_edges, column)
            if bundles:
                combinations, joint_bins = np.unique(
                    bundles[-1][1] * len(feature_edges) + bins, return_inverse=True
                )
                if len(combinations) <= _BUNDLE_BINS:
                    feature_ids, bins = bundles.pop()[0] + feature_ids, joint_bins
            bundles.append((feature_ids, bins))
        self._bundles = []
        for feature_ids, bins in bundles:
            _, first_rows, bins = np.unique(
                bins, return_index=True, return_inverse=True
            )
            is_right = [
                by_feature[feature, first_rows][:, None] > edges[feature]
                for feature in feature_ids
            ]
            self._bundles.append((bins, np.hstack(is_right, dtype=float)))

    def sums(
        self, rows: np.ndarray, node: np.ndarray, targets: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Aggregate ``rows`` into target sums and row counts, with shape (2, n_nodes, n_splits + 1).

        The last axis holds the right child's total for each split, followed by the total for the whole node.
        """
        row_targets, right_sums = targets[rows], []
        for bins, is_right in self._bundles:
            bin_indices = bins[rows]
            n_bins = n_nodes * len(is_right)
            if n_nodes > 1:
                bin_indices += node * len(is_right)
            histogram = np.append(
                np.bincount(bin_indices, row_targets, n_bins),
                np.bincount(bin_indices, None, n_bins),
            )
            histogram = histogram.reshape(2 * n_nodes, -1)
            right_sums.append(histogram @ is_right)
        return np.column_stack([*right_sums, histogram.sum(axis=1)]).reshape(
            2, n_nodes, -1
        )


def _grow(
    by_feature: np.ndarray,
    splits: _Splits,
    targets: np.ndarray,
    sample: np.ndarray,
    settings: "Boosting",
) -> tuple[np.ndarray, ...]:
    """Fit a least-squares tree and return its split features, thresholds, leaf means and each row's leaf index."""
    node, features, thresholds = np.zeros(len(targets), np.int64), [], []
    sums = splits.sums(sample, node[sample], targets, 1)
    for n_nodes in 2 ** np.arange(settings.max_depth):
        (total, count), (right_total, right_count), level = (
            sums[..., -1:],
            sums[..., :-1],
            np.arange(n_nodes),
        )
        count_product = right_count * (count - right_count)
        gain = (right_total * count - total * right_count) ** 2 / np.maximum(
            count_product * count**2, 1
        )
        gain[np.minimum(right_count, count - right_count) < settings.min_leaf_rows] = 0
        # Treat gains within floating-point tolerance as ties and pick the first split.
        best = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
        is_split = gain[level, best] > 1e-12
        features.append(splits.feature[best])
        thresholds.append(np.where(is_split, splits.threshold[best], np.inf))
        node = _descend_level(by_feature, node, features[-1], thresholds[-1])
        if len(features) < settings.max_depth:
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent's sums.
            smaller_child = 2 * level + (
                ~is_split | (2 * right_count[level, best] < count[:, 0])
            )
            child_rows = sample.compress(
                (np.arange(2 * n_nodes) == smaller_child.repeat(2))[node[sample]]
            )
            child_sums = splits.sums(
                child_rows, node[child_rows] >> 1, targets, n_nodes
            )
            sums = sums.repeat(2, axis=1)
            sums[:, smaller_child] = child_sums
            sums[:, smaller_child ^ 1] -= child_sums
    total, count = (
        np.bincount(node[sample], weights, 2**settings.max_depth)
        for weights in (targets[sample], None)
    )
    return (
        np.concatenate(features),
        np.concatenate(thresholds),
        total / np.maximum(count, 1),
        node,
    )
