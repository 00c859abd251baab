"""Gradient-boosted tree classification with log loss, using MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.ml.boosted_grid import screen_grid
from staylens.ml.training import TrainingSet
from staylens.ml.trees import TreeClassifier, TreeFeatures, TreeScorer
from staylens.runtime import run_in_parallel, materialize


@dataclass(frozen=True)
class Boosting(TreeClassifier):
    """Gradient-boosted tree classifier.

    ``row_share`` is the subsampling rate per tree, and ``min_leaf_rows`` the minimum number of sampled rows per leaf.
    """

    tree_count: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    row_share: float = 1.0
    min_leaf_rows: int = 1

    def fit(self, training: TrainingSet) -> "BoostedScorer":
        return self._boost(*self.fitting_input(training))

    def fit_and_validate(
        self, training: TrainingSet
    ) -> tuple["BoostedScorer", DataFrame]:
        """Fit with MLlib and cross-validate, using :func:`screen_grid` if the training rows fit in a single task."""
        if min(training.size(), self.max_fit_rows) > Boosting.max_fit_rows:
            return super().fit_and_validate(training)
        actions = [partial(self.fit, training), partial(screen_grid, training, [self])]
        scorer, scores = run_in_parallel(training.spark, actions)
        return scorer, scores

    @classmethod
    def held_out_scores(
        cls, training: TrainingSet, candidates: Sequence[Self]
    ) -> DataFrame:
        """Cross-validate the candidates and return their held-out scores.

        MLlib is used only for a single candidate, as a grid has too many trees; see :mod:`staylens.ml.boosted_grid`.
        """
        if len(candidates) > 1:
            return screen_grid(training, candidates)
        (settings,) = candidates
        inputs = settings.fold_inputs(training)

        def validate_fold(fold: int) -> DataFrame:
            features, vectors = inputs[fold]
            scorer = settings._boost(features, materialize(vectors))
            scored_df = scorer.score(training.rows.filter(f"fold = {fold}"))
            return materialize(
                scored_df.selectExpr(
                    "0 AS candidate", "fold", "label", "probability AS score"
                )
            )

        scores = run_in_parallel(
            training.spark,
            [partial(validate_fold, fold) for fold in training.usable_folds],
        )
        return reduce(DataFrame.union, scores, training.no_scores())

    def _boost(self, features: TreeFeatures, vectors: DataFrame) -> "BoostedScorer":
        estimator = GBTClassifier(
            maxIter=self.tree_count,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_share,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return BoostedScorer(features, estimator.fit(vectors))


@dataclass(frozen=True)
class BoostedScorer(TreeScorer):
    model_type = GBTClassificationModel

    def score(self, prepared: DataFrame) -> DataFrame:
        scored_df = self.model.transform(self.features.with_vector(prepared))
        return scored_df.select(
            *prepared.columns,
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )
