"""Decision trees and random forests trained with MLlib.

The models are regression trees on the 0/1 label. The variance of a binary label is half its Gini impurity, so the
splits match a classifier's, and a leaf's mean is its positive-class probability. MLlib's classifier would merge sibling
leaves that predict the same class, losing the difference between their probabilities.

Random forest grids and unlimited-depth forests have too many nodes for MLlib; see :mod:`staylens.ml.forest_grid`.
"""

import math
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.ml.centres import to_matrix
from staylens.ml.forest_grid import (
    superset_forest,
    fit_forests,
    predict_probabilities,
    read_forest,
    cross_validate_forests,
)
from staylens.ml.split import N_FOLDS
from staylens.ml.training import NO_FOLD, TrainingSet
from staylens.ml.trees import TreeClassifier, TreeFeatures, TreeScorer
from staylens.runtime import run_in_parallel, materialize, new_run_dir, ship_package
from staylens.sources.formats import write_files

UNLIMITED_DEPTH = 0
# Maximum tree depth supported by MLlib.
MAX_MLLIB_DEPTH = 30
# Each task shuffles one histogram per node, and an unlimited-depth tree has a node for every few rows, so use
# partitions as large as memory comfortably allows.
ROWS_PER_DEEP_TASK = 1_000_000
# Per-core cache budget shared by the concurrent fits of one cross-validation run.
CACHED_BYTES_PER_CORE = 384 * 2**20


@dataclass(frozen=True)
class Forest(TreeClassifier):
    """Forest classifier that averages positive-class leaf probabilities across trees.

    If ``randomized``, each tree uses a bootstrap sample and each split considers sqrt(n_features) random features.
    A ``max_depth`` of 0 means unlimited depth, capped only by :data:`MAX_MLLIB_DEPTH`.
    """

    tree_count: int = 100
    max_depth: int = 10
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    randomized: bool = True

    @property
    def depth_limit(self) -> int:
        return min(self.max_depth or MAX_MLLIB_DEPTH, MAX_MLLIB_DEPTH)

    def fit(self, training: TrainingSet) -> TreeScorer:
        features, vectors = self.fitting_input(training)
        if self.depth_limit == MAX_MLLIB_DEPTH and self._can_spread_trees(training):
            return DeepForestScorer(
                features, fit_forests({NO_FOLD: vectors}, [self]), self.min_split_rows
            )
        return self._grow(features, vectors)

    @classmethod
    def held_out_scores(
        cls, training: TrainingSet, candidates: Sequence[Self]
    ) -> DataFrame:
        """Cross-validate the candidates and return their held-out scores.

        Candidates that differ only in tree count, depth or minimum split size are pruned from a single fitted forest.
        """
        if len(candidates) > 1 and all(
            settings._can_spread_trees(training) for settings in candidates
        ):
            return cross_validate_forests(training, candidates)
        families: dict[Forest, dict[int, Forest]] = {}
        for i, settings in enumerate(candidates):
            families.setdefault(
                replace(settings, tree_count=0, max_depth=0, min_split_rows=0), {}
            )[i] = settings
        scores = []
        for base, family in families.items():
            inputs = base.fold_inputs(training)
            fits = [
                partial(_score_held_out_fold, training, *inputs[fold], family, fold)
                for fold in inputs
            ]
            tree_count = max(settings.tree_count for settings in family.values())
            scores += run_in_parallel(
                training.spark,
                fits,
                replace(base, tree_count=tree_count)._fits_at_once(training),
            )
        return reduce(DataFrame.union, scores, training.no_scores())

    def _can_spread_trees(self, training: TrainingSet) -> bool:
        """Return whether the forest is randomized and its training rows fit in a single task.

        A task can hold up to the default ``max_fit_rows``. Larger inputs fall back to MLlib.
        """
        return (
            self.randomized
            and min(training.size(), self.max_fit_rows) <= Forest.max_fit_rows
        )

    def _fits_at_once(self, training: TrainingSet) -> int:
        """Return the number of concurrent fits allowed by the cache budget.

        For each row, MLlib caches one bin per feature, plus a bootstrap count and two node IDs per tree.
        """
        preparation = training.preparation
        cores = training.spark.sparkContext.defaultParallelism
        feature_count = preparation.number_count + sum(
            min(size, self.max_bins) for size in preparation.category_sizes
        )
        bytes_per_fit = min(training.size(), self.max_fit_rows) * (
            100 + 4 * feature_count + 12 * self.tree_count
        )
        return max(1, cores * CACHED_BYTES_PER_CORE // bytes_per_fit)

    def _grow(self, features: TreeFeatures, vectors: DataFrame) -> "ForestScorer":
        estimator = RandomForestRegressor(
            numTrees=self.tree_count,
            maxDepth=self.depth_limit,
            minInstancesPerNode=self.min_leaf_rows,
            bootstrap=self.randomized,
            featureSubsetStrategy="sqrt" if self.randomized else "all",
            maxBins=self.max_bins,
            seed=self.seed,
            cacheNodeIds=True,
            predictionCol="probability",
        )
        scorer = ForestScorer(features, estimator.fit(vectors))
        needs_pruning = self.min_split_rows > 2 * self.min_leaf_rows
        return (
            scorer.cut_short(vectors.sparkSession, self.min_split_rows)
            if needs_pruning
            else scorer
        )


@dataclass(frozen=True)
class ForestScorer(TreeScorer):
    """MLlib forest scorer. MLlib has no minimum split size, so ``min_split_rows`` prunes branches at scoring time."""

    model_type = RandomForestRegressionModel
    min_split_rows: int | None = None
    importances: Sequence[float] | None = None

    def score(self, prepared: DataFrame) -> DataFrame:
        if self.min_split_rows is None:
            return self.model.transform(self.features.with_vector(prepared)).drop(
                "features"
            )
        config = Forest(self.model.getNumTrees, UNLIMITED_DEPTH, self.min_split_rows)
        return (
            self.score_cuts(prepared, [config])
            .withColumn("probability", F.col("scores")[0])
            .drop("scores")
        )

    def score_cuts(self, prepared: DataFrame, configs: Sequence[Forest]) -> DataFrame:
        """Add a ``scores`` array column with the probability from this forest pruned to each of ``configs``."""
        spark = prepared.sparkSession
        ship_package(spark)
        broadcast_probs = spark.sparkContext.broadcast(
            _leaf_probabilities(self.nodes(spark), configs)
        )

        @F.arrow_udf("array<double>")
        def average_leaf_probs(leaves: pa.Array) -> pa.Array:
            leaf_offsets, leaf_probs = broadcast_probs.value
            leaf_ids = to_matrix(leaves).astype(np.int64) + leaf_offsets
            means = [
                probs[leaf_ids[:, : config.tree_count]].mean(axis=1)
                for config, probs in zip(configs, leaf_probs)
            ]
            return pa.array(np.transpose(means).tolist(), pa.list_(pa.float64()))

        leaf_only_params = {self.model.predictionCol: "", self.model.leafCol: "leaves"}
        leaves_df = self.model.transform(
            self.features.with_vector(prepared), leaf_only_params
        )
        return leaves_df.select(
            *prepared.columns,
            average_leaf_probs(vector_to_array(F.col("leaves"))).alias("scores"),
        )

    def nodes(self, spark: SparkSession) -> pa.Table:
        """Return the model's nodes in MLlib's saved format, sorted by tree ID and depth-first node ID."""
        model_dir = new_run_dir(spark, "forest")
        self.model.write().session(spark).save(model_dir)
        nodes_df = spark.read.parquet(posixpath.join(model_dir, "data")).select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.select("*", "split.*").drop("split", "impurityStats").toArrow()
        return nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])

    def _importances(self) -> np.ndarray:
        return (
            super()._importances()
            if self.importances is None
            else np.array(self.importances)
        )

    def cut_short(self, spark: SparkSession, min_split_rows: int) -> Self:
        """Return a copy that prunes splits with fewer than ``min_split_rows`` rows, with importances recomputed."""
        splits = self.nodes(spark).filter(
            (pc.field("leftChild") >= 0) & (pc.field("rawCount") >= min_split_rows)
        )
        feature, gain, counts = (
            splits[name].to_numpy() for name in ("featureIndex", "gain", "rawCount")
        )
        gains = np.bincount(feature, gain * counts, self.model.numFeatures)
        return replace(
            self,
            min_split_rows=min_split_rows,
            importances=(gains / (gains.sum() or 1)).tolist(),
        )


@dataclass(frozen=True)
class DeepForestScorer(TreeScorer):
    """Scorer for an unlimited-depth random forest. ``model`` is a DataFrame with one row per tree."""

    model: DataFrame
    min_split_rows: int

    def score(self, prepared: DataFrame) -> DataFrame:
        spark = prepared.sparkSession
        forest = read_forest(self.model.toArrow())
        ship_package(spark)
        broadcast = spark.sparkContext.broadcast(forest)
        config = Forest(len(forest), UNLIMITED_DEPTH, self.min_split_rows)

        @F.arrow_udf("double")
        def predict_batch(values: pa.Array) -> pa.Array:
            return pa.array(
                predict_probabilities(broadcast.value, to_matrix(values), [config])[0]
            )

        probability = predict_batch(vector_to_array(F.col("features"))).alias(
            "probability"
        )
        return (
            self.features.with_vector(prepared)
            .select("*", probability)
            .drop("features")
        )

    def _importances(self) -> np.ndarray:
        gains = sum(
            tree.gains(self.features.count, self.min_split_rows)
            for tree in read_forest(self.model.toArrow())
        )
        return gains / (gains.sum() or 1)

    def _write_model(self, spark: SparkSession, path: str) -> None:
        write_files(self.model, f"{path}.parquet")

    @classmethod
    def _read_model(cls, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(f"{path}.parquet")


def _leaf_probabilities(
    nodes: pa.Table, configs: Sequence[Forest]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each tree's leaf offset and, for each config, every leaf's positive-class probability.

    A pruned leaf inherits the probability of its nearest remaining ancestor.
    """
    node_id, counts, left, right = (
        nodes[name].to_numpy() for name in ("id", "rawCount", "leftChild", "rightChild")
    )
    tree_offset = np.arange(len(nodes)) - node_id
    roots = np.flatnonzero(node_id == 0)
    is_leaf = left < 0
    leaf_probs = {}
    for depth_limit, min_split_rows in {
        (c.depth_limit, c.min_split_rows) for c in configs
    }:
        probs = nodes["prediction"].to_numpy().copy()
        level = roots
        for depth in range(MAX_MLLIB_DEPTH):
            parents = level[~is_leaf[level]]
            level = np.concatenate(
                [child[parents] + tree_offset[parents] for child in (left, right)]
            )
            parents = np.tile(parents, 2)
            is_pruned = (depth >= depth_limit) | (counts[parents] < min_split_rows)
            probs[level[is_pruned]] = probs[parents[is_pruned]]
        leaf_probs[depth_limit, min_split_rows] = probs[is_leaf]
    return (np.cumsum(is_leaf) - is_leaf)[roots], [
        leaf_probs[c.depth_limit, c.min_split_rows] for c in configs
    ]


def _score_held_out_fold(
    training: TrainingSet,
    features: TreeFeatures,
    vectors: DataFrame,
    family: Mapping[int, Forest],
    fold: int,
) -> DataFrame:
    """Fit one superset forest and use it to score the held-out fold for every candidate in ``family``."""
    candidates = list(family.values())
    superset = superset_forest(candidates)
    fit_rows = min(training.size(fold), superset.max_fit_rows)
    if superset.depth_limit == MAX_MLLIB_DEPTH and fit_rows > Forest.max_fit_rows:
        vectors = vectors.coalesce(math.ceil(fit_rows / ROWS_PER_DEEP_TASK))
    elif fit_rows <= Forest.max_fit_rows:
        # Concurrent folds already use all cores. More partitions would only shuffle more histograms per node.
        vectors = vectors.coalesce(
            math.ceil(training.spark.sparkContext.defaultParallelism / N_FOLDS)
        )
    scorer = superset._grow(features, vectors)
    held_out_df = training.rows.filter(f"fold = {fold}")
    if len(candidates) == 1:
        scored_df = scorer.score(held_out_df).withColumn(
            "scores", F.array("probability")
        )
    else:
        scored_df = scorer.score_cuts(held_out_df, candidates)
    by_candidate = F.explode(F.map_from_arrays(F.lit(list(family)), "scores")).alias(
        "candidate", "score"
    )
    return materialize(
        scored_df.select("fold", "label", by_candidate).select(
            "candidate", "fold", "label", "score"
        )
    )
