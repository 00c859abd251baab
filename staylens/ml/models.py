"""The seven risk models, their hyperparameter grids, and persistence for fitted models."""

import posixpath
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.ml.boosting import BoostedScorer, Boosting
from staylens.ml.forest import UNLIMITED_DEPTH, DeepForestScorer, Forest, ForestScorer
from staylens.ml.linear import LinearScorer, Logistic, SupportVectorClassifier
from staylens.ml.neighbors import Neighbors, NeighborScorer
from staylens.ml.preparation import Preparation
from staylens.ml.training import Classifier, Scorer, TrainingSet, with_row_key
from staylens.runtime import run_in_parallel
from staylens.sources import files

CLASSIFIERS: dict[str, Classifier] = {
    "logistic_regression": Logistic(),
    "decision_tree": Forest(tree_count=1, max_depth=UNLIMITED_DEPTH, randomized=False),
    "random_forest": Forest(),
    "gradient_boosting": Boosting(),
    "nearest_neighbors": Neighbors(),
    "calibrated_svm": SupportVectorClassifier(),
    "regularized_boosting": Boosting(
        learning_rate=0.3, max_depth=6, row_share=0.8, min_leaf_rows=20
    ),
}

# Hyperparameter search grids for each model.
_NODE_SIZE_GRID = {"min_split_rows": (2, 5, 10), "min_leaf_rows": (1, 2, 4)}
_BOOSTING_GRID = {
    "tree_count": (50, 100, 200),
    "learning_rate": (0.01, 0.1, 0.2),
    "max_depth": (3, 5, 7),
}
GRIDS = {
    "logistic_regression": {
        "inverse_strength": (0.01, 0.1, 1.0, 10.0, 100.0),
        "penalty": ("l1", "l2"),
    },
    "decision_tree": {"max_depth": (3, 5, 7, 10, UNLIMITED_DEPTH), **_NODE_SIZE_GRID},
    "random_forest": {
        "tree_count": (50, 100, 200),
        "max_depth": (5, 10, UNLIMITED_DEPTH),
        **_NODE_SIZE_GRID,
    },
    "gradient_boosting": _BOOSTING_GRID,
    "nearest_neighbors": {
        "neighbor_count": (3, 5, 7, 9, 11),
        "weighting": ("uniform", "distance"),
        "metric": ("euclidean", "manhattan"),
    },
    "calibrated_svm": {"cost": (0.1, 1.0, 10.0)},
    "regularized_boosting": {**_BOOSTING_GRID, "row_share": (0.8, 0.9, 1.0)},
}
KERNEL_GRID = {
    **GRIDS["calibrated_svm"],
    "kernel": ("linear", "rbf"),
    "gamma": ("scale", "auto"),
}

_SCORERS = {
    "linear": LinearScorer,
    "forest": ForestScorer,
    "deep_forest": DeepForestScorer,
    "boosted": BoostedScorer,
    "neighbors": NeighborScorer,
}


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier and its feature preprocessing."""

    preparation: Preparation
    scorer: Scorer

    @classmethod
    def fit(cls, classifier: Classifier, training: TrainingSet) -> "RiskModel":
        return cls(training.preparation, classifier.fit(training))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        metadata = files.read_json(spark, posixpath.join(folder, "model.json"))
        scorer = _SCORERS[metadata["kind"]].load(spark, folder, metadata["scorer"])
        return cls(
            Preparation.load(spark, posixpath.join(folder, "preparation")), scorer
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new folder. ``model.json`` is written last, so a partially saved model cannot be loaded."""
        kind = next(
            kind
            for kind, scorer_cls in _SCORERS.items()
            if isinstance(self.scorer, scorer_cls)
        )
        save_preparation = partial(
            self.preparation.save, posixpath.join(folder, "preparation")
        )
        scorer_metadata, _ = run_in_parallel(
            spark, [partial(self.scorer.save, spark, folder), save_preparation]
        )
        files.write_json(
            spark,
            posixpath.join(folder, "model.json"),
            {"kind": kind, "scorer": scorer_metadata},
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to raw input rows. All models except nearest neighbours support streaming input."""
        keyed_df = with_row_key(df) if isinstance(self.scorer, NeighborScorer) else df
        return self.scorer.score(self.preparation.apply(keyed_df)).select(
            *df.columns, "probability"
        )

    def top_features(self, count: int) -> list[tuple[int, str, float]]:
        """Return the top (rank, name, coefficient or importance) by absolute weight; empty if the model has no weights."""
        weights = self.scorer.feature_weights()
        if weights is None:
            return []
        names_df = self.preparation.feature_names()
        weights_df = names_df.sparkSession.createDataFrame(
            pa.table({"feature": range(len(weights)), "weight": weights})
        )
        top_rows = (
            names_df.join(weights_df, "feature")
            .orderBy(F.abs("weight").desc(), "feature_name")
            .take(count)
        )
        return [
            (rank, row.feature_name, row.weight)
            for rank, row in enumerate(top_rows, start=1)
        ]
