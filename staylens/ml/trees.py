"""Shared code for random forests and boosting: MLlib input, scoring, persistence and feature importances."""

import math
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import ClassVar, Self

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.ml.preparation import (
    MAX_DENSE_FEATURES,
    dense_features,
    feature_vector,
    one_hot_index_by_category,
    active_one_hot_indices,
)
from staylens.ml.rare_values import fit_target_encoding, with_target_encoding
from staylens.ml.split import SEED
from staylens.ml.training import NO_FOLD, Classifier, Scorer, TrainingSet
from staylens.runtime import run_in_parallel, materialize
from staylens.sources.formats import write_files

# MLlib stores a bin for every row and feature, so tasks are sized by row count times feature count.
CELLS_PER_TASK = 2**19
_LEVELS_FILE = "levels.parquet"


@dataclass(frozen=True)
class TreeFeatures:
    """Feature layout for trees: numeric features, target-encoded ``wide_columns``, then one-hot ``indicators``.

    ``indicators`` holds feature indices, and ``wide_columns`` the positions of high-cardinality categorical columns.
    ``levels`` holds the target encoding of every value without an indicator; see :mod:`staylens.ml.rare_values`.
    """

    number_count: int
    category_sizes: Sequence[int]
    indicators: Sequence[int]
    wide_columns: Sequence[int] = ()
    levels: DataFrame | None = None

    @property
    def count(self) -> int:
        return self.number_count + len(self.wide_columns) + len(self.indicators)

    @property
    def wide_features(self) -> list[tuple[int, range]]:
        """The (categorical column index, feature index range) of each target-encoded column."""
        ranges = _feature_ranges(self.number_count, self.category_sizes)
        return [(col_index, ranges[col_index]) for col_index in self.wide_columns]

    def with_vector(
        self, prepared_df: DataFrame, out_of_fold: bool = False
    ) -> DataFrame:
        """Add the MLlib ``features`` vector column."""
        df = prepared_df
        dense_values = F.col("numbers")
        dense_count = self.number_count + len(self.wide_columns)
        if self.wide_columns:
            df = with_target_encoding(
                prepared_df, self.levels, self.wide_features, out_of_fold
            )
            dense_values = F.concat(dense_values, "_levels")
        if 0 < dense_count + len(self.indicators) <= MAX_DENSE_FEATURES:
            ranges = _feature_ranges(self.number_count, self.category_sizes)
            codes = [
                [
                    index - col_range.start
                    for index in self.indicators
                    if index in col_range
                ]
                for col_range in ranges
            ]
            return df.select("*", dense_features(dense_values, codes)).drop("_levels")
        selected_indices = F.from_json(F.lit(str(list(self.indicators))), "array<int>")
        active_indices = active_one_hot_indices(self.number_count, self.category_sizes)
        positions = F.array_remove(
            F.transform(
                active_indices, lambda index: F.array_position(selected_indices, index)
            ),
            0,
        )
        vector_indices = F.transform(
            positions, lambda position: position + (dense_count - 1)
        )
        vector = feature_vector(
            dense_count,
            vector_indices,
            dense_count + len(self.indicators),
            dense_values,
        )
        return df.select("*", vector).drop("_levels")


def _feature_ranges(number_count: int, category_sizes: Sequence[int]) -> list[range]:
    offsets = list(accumulate(category_sizes, initial=number_count))
    return list(map(range, offsets, offsets[1:]))


@dataclass(frozen=True, kw_only=True)
class TreeClassifier(Classifier):
    """Hyperparameters shared by all tree models.

    Two of them control the candidate splits. A numeric feature has a threshold after each distinct value if it has at
    most ``max_bins``, and at that many quantiles otherwise. A categorical column with at most ``max_bins`` values is
    one-hot encoded. Above that, only values in at least ``min_category_share`` of the training rows are one-hot
    encoded, and the rest are target-encoded into one extra feature, so trees can use every training value.

    Models are copied to every task and unbounded trees grow with the row count, so fitting uses a sample of at most
    about ``max_fit_rows`` training rows, selected by key hash. Scoring always covers every row.
    """

    max_bins: int = 128
    min_category_share: float = 0.001
    max_fit_rows: int = 100_000
    seed: int = SEED

    @property
    def input_settings(self) -> tuple:
        """The settings that determine :meth:`fitting_input`. Models with equal settings have the same input."""
        return self.max_bins, self.min_category_share, self.max_fit_rows, self.seed

    def fitting_input(self, training: TrainingSet) -> tuple[TreeFeatures, DataFrame]:
        """Return the feature layout and the materialized training sample (``label``, ``fold``, ``features``)."""
        return self._input_without(training, *self._choose_features(training), NO_FOLD)

    def fold_inputs(
        self, training: TrainingSet
    ) -> dict[int, tuple[TreeFeatures, DataFrame]]:
        """Return a :meth:`fitting_input` per usable fold that excludes its rows and does not leak its labels."""
        (features, fold_stats_df), folds = (
            self._choose_features(training),
            training.usable_folds,
        )
        build_input = partial(self._input_without, training, features, fold_stats_df)
        if features.wide_columns:
            return dict(
                zip(
                    folds,
                    run_in_parallel(
                        training.spark, [partial(build_input, fold) for fold in folds]
                    ),
                )
            )
        _, vectors_df = build_input(NO_FOLD)
        return {
            fold: (features, vectors_df.filter(f"fold <> {fold}")) for fold in folds
        }

    def _choose_features(
        self, training: TrainingSet
    ) -> tuple[TreeFeatures, DataFrame | None]:
        """Return the feature layout without ``levels``, and per-fold label counts for the values to target-encode."""
        layout = training.preparation.number_count, training.preparation.category_sizes
        ranges = _feature_ranges(*layout)
        fold_stats_df = None
        indicators = {
            feature
            for col_range in ranges
            if len(col_range) <= self.max_bins
            for feature in col_range
        }
        if any(len(col_range) > self.max_bins for col_range in ranges):
            feature = F.explode(one_hot_index_by_category(*layout)).alias("feature")
            exploded_df = training.rows.select("fold", "label", feature).dropna(
                subset="feature"
            )
            aggregates = F.count("*").alias("rows"), F.sum("label").alias("ones")
            fold_stats_df = materialize(
                exploded_df.groupBy("feature", "fold").agg(*aggregates)
            )
            counts_df = fold_stats_df.groupBy("feature").agg(
                F.sum("rows").alias("rows")
            )
            frequent_values = counts_df.filter(
                F.col("rows") >= self.min_category_share * training.size()
            ).collect()
            indicators |= {row.feature for row in frequent_values}
            fold_stats_df = fold_stats_df.filter(~F.col("feature").isin(indicators))
        wide_columns = [
            col_index
            for col_index, col_range in enumerate(ranges)
            if not indicators.issuperset(col_range)
        ]
        return TreeFeatures(*layout, sorted(indicators), wide_columns), fold_stats_df

    def _input_without(
        self,
        training: TrainingSet,
        features: TreeFeatures,
        fold_stats_df: DataFrame | None,
        held_out_fold: int,
    ) -> tuple[TreeFeatures, DataFrame]:
        if features.wide_columns:
            features = replace(
                features,
                levels=materialize(
                    fit_target_encoding(
                        fold_stats_df, training, held_out_fold, self.max_bins
                    )
                ),
            )
        df = training.rows.filter(f"fold <> {held_out_fold}")
        sample_size = min(training.size(), self.max_fit_rows)
        df = df.filter(
            f"pmod(xxhash64({self.seed}, 'fit', row_key), {training.size()}) < {sample_size}"
        )
        cell_count = sample_size * (features.count + 1)
        num_partitions = min(
            math.ceil(cell_count / CELLS_PER_TASK),
            training.spark.sparkContext.defaultParallelism,
        )
        partitioned_df = features.with_vector(df, out_of_fold=True).repartition(
            num_partitions, "row_key"
        )
        return features, materialize(
            partitioned_df.sortWithinPartitions("row_key").select(
                "label", "fold", "features"
            )
        )


@dataclass(frozen=True)
class TreeScorer(Scorer):
    """A fitted MLlib model of ``model_type`` and its feature layout."""

    model_type: ClassVar[type]
    features: TreeFeatures
    model: Model

    def feature_weights(self) -> list[float]:
        """Return each feature's importance as its share of the total impurity decrease.

        A target-encoded feature's importance is split among its rare values by their contribution to its variance.
        """
        features = self.features
        importances = self._importances()
        numeric_count = features.number_count
        dense_count = features.number_count + len(features.wide_columns)
        weights = np.zeros(numeric_count + sum(features.category_sizes))
        weights[:numeric_count], weights[list(features.indicators)] = (
            importances[:numeric_count],
            importances[dense_count:],
        )
        if features.wide_columns:
            rare_values = features.levels.selectExpr(
                "feature", "`rows` * level * level AS spread"
            ).toArrow()
            sum_squares = np.zeros(len(weights))
            sum_squares[rare_values["feature"].to_numpy()] = rare_values[
                "spread"
            ].to_numpy()
            for (_, col_range), importance in zip(
                features.wide_features, importances[numeric_count:]
            ):
                contributions = (
                    sum_squares[col_range]
                    if sum_squares[col_range].any()
                    else ~np.isin(col_range, features.indicators)
                )
                weights[col_range] += importance * contributions / contributions.sum()
        return weights.tolist()

    def _importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()

    def _write_model(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)

    @classmethod
    def _read_model(cls, spark: SparkSession, path: str) -> Model:
        return cls.model_type.read().session(spark).load(path)

    def save(self, spark: SparkSession, folder: str) -> dict:
        self._write_model(spark, posixpath.join(folder, "trees"))
        fields = {name: value for name, value in vars(self).items() if name != "model"}
        if self.features.wide_columns:
            write_files(
                self.features.levels.drop("fold_levels"),
                posixpath.join(folder, _LEVELS_FILE),
            )
        return fields | {"features": vars(replace(self.features, levels=None))}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: Mapping) -> Self:
        model = cls._read_model(spark, posixpath.join(folder, "trees"))
        features = TreeFeatures(**saved["features"])
        if features.wide_columns:
            features = replace(
                features,
                levels=spark.read.parquet(posixpath.join(folder, _LEVELS_FILE)),
            )
        return cls(**{**saved, "features": features, "model": model})
