"""Train random forest grids and unlimited-depth random forests, fitting a batch of trees per task.

MLlib shuffles one histogram per task and node and assembles each forest in a single process, which means tens of
millions of nodes for the standard grid. Because trees are independent and ``max_fit_rows`` caps their training data,
this module parallelizes over trees. Fitted trees stay in a DataFrame that is cogrouped with hash buckets of the
held-out rows. Every candidate scores every held-out row.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.ml.boosted_grid import split_thresholds
from staylens.ml.centres import to_matrix
from staylens.ml.training import HELD_OUT_SCHEMA, TrainingSet, held_out_batch
from staylens.runtime import materialize, ship_package

if TYPE_CHECKING:
    from staylens.ml.forest import Forest

TREES_PER_TASK = 25
# Target size of a scoring task, measured as held-out rows * (features + scores per row).
SCORED_CELLS_PER_TASK = 2**24
_SCORING_BATCH_SIZE = 2**15
_TREE_SCHEMA = (
    "fold long, min_leaf_rows long, tree long, "
    "feature array<int>, threshold array<double>, left array<int>, size array<int>, ones array<int>"
)


class Tree(NamedTuple):
    """Decision tree stored as level-order node arrays. The right child is ``left + 1``; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    size: np.ndarray
    ones: np.ndarray

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``values``."""
        leaf = np.zeros(len(values), np.int64)
        rows = np.arange(len(values))
        left = self.left.astype(np.int64)
        while len(rows):
            node, offsets = leaf[rows], rows * values.shape[1]
            for _ in range(4):
                node = left.take(node) + (
                    values.take(offsets + self.feature.take(node))
                    > self.threshold.take(node)
                )
            leaf[rows] = node
            rows = rows.compress(left.take(node) != node)
        return leaf

    def shares(self, pruning_limits: Sequence[tuple[int, int]]) -> np.ndarray:
        """Return each node's positive-class probability under each ``(depth_limit, min_split_rows)`` pair.

        A pruned node inherits the probability of its nearest remaining ancestor.
        """
        depth_limits, min_split_rows = np.transpose(pruning_limits)
        probs = np.repeat(
            (self.ones / np.maximum(self.size, 1))[:, None], len(pruning_limits), axis=1
        )
        level = np.array([0])
        depth = 0
        while len(parents := level[self.left[level] != level]):
            level = np.append(self.left[parents], self.left[parents] + 1)
            parents = np.tile(parents, 2)
            is_pruned = (depth >= depth_limits) | (
                self.size[parents, None] < min_split_rows
            )
            probs[level] = np.where(is_pruned, probs[parents], probs[level])
            depth += 1
        return probs

    def gains(self, feature_count: int, min_split_rows: int) -> np.ndarray:
        """Return the total reduction in squared error from the splits on each feature."""
        parents = np.flatnonzero(
            (self.left != np.arange(len(self.left))) & (self.size >= min_split_rows)
        )
        children = np.append(self.left[parents], self.left[parents] + 1)
        parents = np.tile(parents, 2)
        mean_diffs = (
            self.ones[children] / self.size[children]
            - self.ones[parents] / self.size[parents]
        )
        return np.bincount(
            self.feature[parents], self.size[children] * mean_diffs**2, feature_count
        )


def superset_forest(candidates: Sequence["Forest"]) -> "Forest":
    """Return the settings for a forest that can be pruned to any of the candidates."""
    return replace(
        candidates[0],
        tree_count=max(settings.tree_count for settings in candidates),
        max_depth=max(settings.depth_limit for settings in candidates),
        min_split_rows=min(settings.min_split_rows for settings in candidates),
    )


def cross_validate_forests(
    training: TrainingSet, candidates: Sequence["Forest"]
) -> DataFrame:
    """Cross-validate all candidates and return their held-out scores. Candidates must be ``randomized``."""
    by_input: dict[tuple, dict[int, Forest]] = {}
    for candidate_id, settings in enumerate(
        candidates if training.usable_folds else ()
    ):
        by_input.setdefault(settings.input_settings, {})[candidate_id] = settings
    return reduce(
        DataFrame.union,
        (_screen(training, group) for group in by_input.values()),
        training.no_scores(),
    )


def fit_forests(
    vectors: Mapping[int, DataFrame], forests: Sequence["Forest"]
) -> DataFrame:
    """Fit the forests on each fold's training rows and return a materialized DataFrame with one row per tree.

    The forests must share their input settings and have distinct ``min_leaf_rows`` values.
    """

    def fit_tree_batch(key: tuple, rows: pa.Table) -> pa.Table:
        (fold, batch_start), rows, trees = (
            (part.as_py() for part in key),
            rows.sort_by("place"),
            [],
        )
        binned = BinnedRows(
            to_matrix(rows["values"]), rows["label"].to_numpy(), forests[0].max_bins
        )
        for forest in forests:
            for tree_id in range(
                batch_start, min(batch_start + batch_size, forest.tree_count)
            ):
                rng = np.random.default_rng([forest.seed % 2**64, tree_id])
                tree = binned.grow(
                    rng.poisson(1, len(rows)),
                    forest.depth_limit,
                    forest.min_leaf_rows,
                    rng,
                )
                trees.append((fold, forest.min_leaf_rows, tree_id, *tree))
        return pa.table(
            list(map(list, zip(*trees))),
            ["fold", "min_leaf_rows", "tree", *Tree._fields],
        )

    batch_size = TREES_PER_TASK
    values = vector_to_array(F.col("features")).alias("values")
    batch_starts = list(
        range(0, max(forest.tree_count for forest in forests), batch_size)
    )
    train_df = reduce(
        DataFrame.union,
        (df.withColumn("fold", F.lit(fold)) for fold, df in vectors.items()),
    )
    train_df = train_df.select(
        F.monotonically_increasing_id().alias("place"), "label", "fold", values
    )
    train_df = train_df.withColumn("first", F.explode(F.lit(batch_starts)))
    ship_package(train_df.sparkSession)
    # Use more partitions than groups so that few groups hash to the same task.
    groups = train_df.repartition(
        4 * len(vectors) * len(batch_starts), "fold", "first"
    ).groupBy("fold", "first")
    return materialize(groups.applyInArrow(fit_tree_batch, _TREE_SCHEMA))


def read_forest(trees: pa.Table) -> list[Tree]:
    """Deserialize one forest produced by :func:`fit_forests`, ordered by tree ID."""
    sort_order = np.argsort(trees["tree"].to_numpy())
    return [
        Tree(*(trees[name][i].values.to_numpy() for name in Tree._fields))
        for i in sort_order
    ]


def _screen(training: TrainingSet, candidates: Mapping[int, "Forest"]) -> DataFrame:
    """Cross-validate candidates that share input settings, fitting one superset forest per ``min_leaf_rows`` value."""
    families: dict[int, dict[int, Forest]] = {}
    for candidate_id, settings in candidates.items():
        families.setdefault(settings.min_leaf_rows, {})[candidate_id] = settings
    forests = [superset_forest(list(family.values())) for family in families.values()]

    def score(key: tuple, rows: pa.Table, trees: pa.Table) -> pa.Table:
        fold, min_leaf_rows, _ = (part.as_py() for part in key)
        family = families[min_leaf_rows]
        labels = rows["label"].to_numpy()
        scores = predict_probabilities(
            read_forest(trees), to_matrix(rows["values"]), list(family.values())
        )
        return pa.Table.from_batches(
            [held_out_batch(i, fold, labels, probs) for i, probs in zip(family, scores)]
        )

    inputs = forests[0].fold_inputs(training)
    values = vector_to_array(F.col("features")).alias("values")
    trees = fit_forests(
        {fold: vectors for fold, (_, vectors) in inputs.items()}, forests
    )
    features, _ = next(iter(inputs.values()))
    cells_per_row = features.count + max(map(len, families.values()))
    n_buckets = (
        1 + training.size() * cells_per_row // len(inputs) // SCORED_CELLS_PER_TASK
    )
    to_score = (
        encoder.with_vector(training.rows.filter(f"fold = {fold}"))
        for fold, (encoder, _) in inputs.items()
    )
    bucket = F.pmod(F.hash("row_key"), F.lit(n_buckets)).alias("piece")
    to_score = reduce(DataFrame.union, to_score).select(
        "label", F.col("fold").cast("long"), bucket, values
    )
    cogroup_dfs = (
        to_score.withColumn(
            "min_leaf_rows", F.explode(F.lit(list(families)).cast("array<long>"))
        ),
        trees.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        ),
    )
    keys = ["fold", "min_leaf_rows", "piece"]
    n_tasks = 4 * len(inputs) * len(families) * n_buckets
    held_out, trees = (
        df.repartition(n_tasks, *keys).groupBy(*keys) for df in cogroup_dfs
    )
    return held_out.cogroup(trees).applyInArrow(score, HELD_OUT_SCHEMA)


def predict_probabilities(
    forest: Sequence[Tree], values: np.ndarray, candidates: Sequence["Forest"]
) -> np.ndarray:
    """Return probabilities with shape (n_candidates, n_rows). ``forest`` must be a superset of every candidate."""
    pruning_limits = sorted(
        {(settings.depth_limit, settings.min_split_rows) for settings in candidates}
    )
    totals = np.zeros((len(values), len(pruning_limits)))
    scores = np.zeros((len(candidates), len(values)))
    for count, tree in enumerate(forest, 1):
        probs = tree.shares(pruning_limits)
        for batch in (
            slice(i, i + _SCORING_BATCH_SIZE)
            for i in range(0, len(values), _SCORING_BATCH_SIZE)
        ):
            totals[batch] += probs.take(tree.leaves(values[batch]), axis=0)
        for index, settings in enumerate(candidates):
            if settings.tree_count == count:
                scores[index] = (
                    totals[
                        :,
                        pruning_limits.index(
                            (settings.depth_limit, settings.min_split_rows)
                        ),
                    ]
                    / count
                )
    return scores


class BinnedRows:
    """Training rows encoded as histogram indices: ``2 * bin + label`` for each feature."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, max_bins: int):
        edges = [split_thresholds(column, max_bins) for column in values.T]
        self._labels = labels
        self._thresholds = np.concatenate(edges)
        self._widths = np.array(list(map(len, edges)))
        self._cells = np.empty(
            values.shape, np.min_scalar_type(2 * self._widths.max() - 1)
        )
        for feature, feature_edges in enumerate(edges):
            self._cells[:, feature] = (
                2 * np.searchsorted(feature_edges, values[:, feature]) + labels
            )

    def grow(
        self,
        sample_counts: np.ndarray,
        depth_limit: int,
        min_leaf_rows: int,
        rng: np.random.Generator,
    ) -> Tree:
        """Fit a tree on rows weighted by bootstrap ``sample_counts``, sampling sqrt(n_features) features per node."""
        rows = np.flatnonzero(sample_counts)
        feature_count = len(self._widths)
        node = np.zeros(len(rows), np.int64)
        weights = sample_counts[rows].astype(float)
        counts = np.bincount(self._labels[rows], weights, 2)[None]
        offset = 0
        levels = []
        while width := len(counts):
            feature = np.zeros(width, np.int64)
            threshold = np.full(width, np.inf)
            left = offset + np.arange(width)
            levels.append((feature, threshold, left, counts.sum(axis=1), counts[:, 1]))
            if len(levels) > depth_limit:
                break
            subsets = rng.random((width, feature_count)).argsort(axis=1)[
                :, : math.ceil(math.sqrt(feature_count))
            ]
            is_split, best, split_bin, left_counts = self._best_splits(
                rows, node, weights, counts, subsets, min_leaf_rows
            )
            child = 2 * (is_split.cumsum() - 1)
            offset = offset + width
            feature[is_split], left[is_split] = best[is_split], offset + child[is_split]
            threshold[is_split] = self._thresholds[
                (self._widths.cumsum() - self._widths)[best] + split_bin
            ][is_split]
            if not is_split.all():
                active = np.flatnonzero(is_split.take(node))
                rows = rows.take(active)
                node = node.take(active)
                weights = weights.take(active)
            goes_right = self._cells.take(rows * feature_count + best.take(node)) > (
                2 * split_bin + 1
            ).take(node)
            node = child.take(node) + goes_right
            counts = np.hstack([left_counts, counts - left_counts])[is_split].reshape(
                -1, 2
            )
        feature, threshold, *int_fields = map(np.concatenate, zip(*levels))
        return Tree(
            feature.astype(np.int32),
            threshold,
            *(field.astype(np.int32) for field in int_fields),
        )

    def _best_splits(
        self,
        rows: np.ndarray,
        node: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        subsets: np.ndarray,
        min_leaf_rows: int,
    ) -> tuple[np.ndarray, ...]:
        """Find each node's best split among its sampled features in ``subsets``.

        Return, per node, whether the split reduces Gini impurity, and its feature, bin and left-child class counts.
        """
        n_bins = self._widths[subsets.T]
        row_offsets = rows * len(self._widths)
        histograms = []
        for features, n_cells in zip(subsets.T.copy(), 2 * n_bins):
            cells = (n_cells.cumsum() - n_cells).take(node)
            cells += self._cells.take(row_offsets + features.take(node))
            histograms.append(np.bincount(cells, weights, n_cells.sum()))
        # Concatenate the histograms of all (sampled feature, node) pairs. Only non-empty bins can be split points.
        histogram = np.concatenate(histograms).reshape(-1, 2)
        starts = n_bins.cumsum() - n_bins.ravel()
        is_candidate = histogram[:, 0] + histogram[:, 1] > 0
        is_candidate[starts] = True
        bins = np.flatnonzero(is_candidate)
        segment = np.repeat(
            np.arange(n_bins.size),
            np.add.reduceat(is_candidate, starts, dtype=np.int64),
        )
        totals = np.tile(counts, (len(n_bins), 1))
        left_counts = histogram.take(bins, axis=0).cumsum(axis=0) - (
            totals.cumsum(axis=0) - totals
        ).take(segment, axis=0)
        (left_neg, left_pos), (right_neg, right_pos) = (
            left_counts.T,
            (totals.take(segment, axis=0) - left_counts).T,
        )
        left_size = left_neg + left_pos
        right_size = right_neg + right_pos
        gain = (left_pos * right_size - right_pos * left_size) ** 2 / np.maximum(
            left_size * right_size, 1
        )
        gain *= np.minimum(left_size, right_size) >= min_leaf_rows
        split_node = segment % len(counts)
        max_gain = np.zeros(len(counts))
        np.maximum.at(max_gain, split_node, gain)
        ties = np.flatnonzero(gain == max_gain.take(split_node))
        best = ties[np.unique(split_node[ties], return_index=True)[1]]
        return (
            max_gain > 0,
            subsets.T.ravel()[segment[best]],
            bins[best] - starts[segment[best]],
            left_counts[best],
        )
