"""Logistic regression and support vector classifiers.

MLlib handles single hyperparameter settings and grids on high-dimensional data. Other grids, and RBF kernel models,
whose features are too large to materialize, are fitted in shared passes; see :mod:`staylens.ml.linear_grid`.
"""

import math
import posixpath
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.ml.centres import to_list_array, to_matrix
from staylens.ml.linear_grid import Objective, log_loss, minimise, rounded_hinge
from staylens.ml.preparation import (
    MAX_DENSE_FEATURES,
    dense_features,
    materialize_feature_vectors,
)
from staylens.ml.split import N_FOLDS, SEED
from staylens.ml.training import NO_FOLD, Classifier, Scorer, TrainingSet
from staylens.operators.skew import BYTES_PER_ENTRY, lookup_join
from staylens.runtime import run_in_parallel, materialize, ship_package
from staylens.sources.formats import write_files

# Magnitude of the constant margin used when the training data contains only one class.
SATURATION_MARGIN = 30.0
# A shared pass costs O(features^2) per row. Above this limit, MLlib's sparse passes are cheaper.
MAX_SHARED_FEATURES = 256
# Newton's method needs curvature, so the hinge loss is approximated with progressively less smoothing.
_SMOOTHED_HINGE_LOSSES = tuple(
    partial(rounded_hinge, width) for width in (1.0, 0.2, 0.04, 0.008)
)


@dataclass(frozen=True)
class RadialKernel:
    """Random Fourier features that approximate the RBF kernel ``exp(-gamma * distance**2)`` (Rahimi and Recht, 2007).

    A linear model on these features approximates the exact kernel model, whose cost is quadratic in the row count.
    Frequencies are seeded by feature index, so a task only samples them for the categories present in its data.
    """

    gamma: float
    wave_count: int
    seed: int = SEED

    def margins(
        self, spark: SparkSession, sizes: Sequence[int], weights: np.ndarray
    ) -> Column:
        """Return an array of dot products between a prepared row's kernel features and each column of ``weights``."""
        ship_package(spark)

        @F.arrow_udf("array<double>")
        def compute_margins(numbers: pa.Array, codes: pa.Array) -> pa.Array:
            return to_list_array(
                np.einsum(
                    "ij,jk->ik",
                    self.waves(to_matrix(numbers), to_matrix(codes), sizes),
                    weights,
                )
            )

        return compute_margins("numbers", "codes")

    def waves(
        self,
        numbers: np.ndarray,
        codes: np.ndarray,
        sizes: Sequence[int],
        dtype: type = float,
    ) -> np.ndarray:
        """Compute the random Fourier features of prepared rows."""
        offset = numbers.shape[1]
        phases = np.random.default_rng(self.seed).uniform(
            0, 2 * math.pi, self.wave_count
        )
        angles = numbers.astype(dtype) @ self._frequencies(range(offset)).astype(
            dtype
        ) + phases.astype(dtype)
        for column, size in zip(codes.T, sizes):
            unique_codes, inverse = np.unique(column, return_inverse=True)
            angles += (
                self._frequencies(offset + unique_codes)
                * (unique_codes < size)[:, None]
            ).astype(dtype)[inverse]
            offset += size
        return math.sqrt(2 / self.wave_count) * np.cos(angles)

    def _frequencies(self, features: Sequence[int]) -> np.ndarray:
        samples = [
            np.random.default_rng([self.seed, feature + 1]).standard_normal(
                self.wave_count
            )
            for feature in features
        ]
        return math.sqrt(2 * self.gamma) * np.reshape(
            samples, (len(features), self.wave_count)
        )


@dataclass(frozen=True)
class LinearScorer(Scorer):
    """Scores rows as the sigmoid of a linear function of the prepared features or their kernel features."""

    weights: Sequence[float]
    intercept: float
    category_sizes: Sequence[int]
    kernel: RadialKernel | None = None

    def score(self, prepared_df: DataFrame) -> DataFrame:
        scored_df = _with_margin(prepared_df, [self], F.lit(0))
        return scored_df.withColumn(
            "probability", 1 / (1 + F.exp(-F.col("_margin")))
        ).drop("_scorer", "_margin")

    def feature_weights(self) -> Sequence[float] | None:
        return None if self.kernel else self.weights

    def save(self, spark: SparkSession, folder: str) -> dict:
        weights_df = spark.createDataFrame(
            pa.table({"feature": range(len(self.weights)), "weight": self.weights})
        )
        write_files(weights_df.coalesce(1), posixpath.join(folder, "weights.parquet"))
        return asdict(replace(self, weights=()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: Mapping) -> Self:
        weights = (
            spark.read.parquet(posixpath.join(folder, "weights.parquet"))
            .toArrow()
            .sort_by("feature")["weight"]
        )
        kernel = saved["kernel"] and RadialKernel(**saved["kernel"])
        return cls(
            weights.to_pylist(), saved["intercept"], saved["category_sizes"], kernel
        )


def _with_margin(
    prepared_df: DataFrame, scorers: Sequence[LinearScorer], scorer_index: Column
) -> DataFrame:
    """Add ``scorer_index`` as ``_scorer`` and that scorer's margin as ``_margin``. All scorers must share a kernel.

    Category weights are joined first, so ``scorer_index`` may explode a row into several.
    """
    spark = prepared_df.sparkSession
    sizes = scorers[0].category_sizes
    kernel = scorers[0].kernel
    weights = np.array([scorer.weights for scorer in scorers]).T
    intercepts = [scorer.intercept for scorer in scorers]
    if kernel:
        df = prepared_df.withColumn(
            "_sums", kernel.margins(spark, sizes, weights)
        ).withColumn("_scorer", scorer_index)
        margin = F.get("_sums", "_scorer") + F.get(F.lit(intercepts), "_scorer")
        return df.select(*prepared_df.columns, "_scorer", margin.alias("_margin"))
    offset = len(weights) - sum(sizes)
    # Each scorer's numeric weights followed by its intercept, which is multiplied by 1 via the coalesce below.
    weights_sql = f"from_json('{np.vstack([weights[:offset], intercepts]).T.tolist()}', 'array<array<double>>')"
    terms_sql = f"zip_with({weights_sql}[_scorer], numbers, (weight, x) -> weight * coalesce(x, 1))"
    margin = F.expr(f"aggregate({terms_sql}, 0D, (total, term) -> total + term)")
    df = prepared_df.withColumn(
        "_salt", F.xxhash64(*(f"`{name}`" for name in prepared_df.columns))
    )
    for i, size in enumerate(sizes):
        codes = np.arange(size, dtype=np.int32)
        category_weights = to_list_array(weights[offset : offset + size])
        lookup = pa.table({"_code": codes, f"_weights_{i}": category_weights})
        df = df.withColumn("_code", F.col("codes")[i])
        lookup_bytes = lookup.nbytes + size * BYTES_PER_ENTRY
        df = lookup_join(
            df,
            spark.createDataFrame(lookup),
            ["_code"],
            "_salt",
            lookup_bytes=lookup_bytes,
        )
        margin = margin + F.expr(f"coalesce(_weights_{i}[_scorer], 0D)")
        offset = offset + size
    return df.withColumn("_scorer", scorer_index).select(
        *prepared_df.columns, "_scorer", margin.alias("_margin")
    )


def _assemble_vectors(training: TrainingSet) -> DataFrame:
    """Materialize the training rows with an MLlib ``features`` vector."""
    preparation = training.preparation
    if preparation.feature_count > MAX_DENSE_FEATURES:
        return materialize_feature_vectors(
            training.rows,
            ["label", "fold"],
            preparation.number_count,
            preparation.category_sizes,
        )
    features = dense_features(
        "numbers", [range(size) for size in preparation.category_sizes]
    )
    return materialize(training.rows.select("label", "fold", features))


def _build_dense_features(
    numbers: np.ndarray, codes: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    return np.hstack(
        [
            numbers,
            *(
                column[:, None] == np.arange(size)
                for column, size in zip(codes.T, sizes)
            ),
        ]
    )


class _LinearClassifier(Classifier):
    def _kernel(self, training: TrainingSet) -> RadialKernel | None:
        return None

    @abstractmethod
    def _estimator(self, row_count: int) -> LogisticRegression | LinearSVC:
        """Build the MLlib estimator. MLlib averages the loss, so the regularization strength depends on ``row_count``."""

    @abstractmethod
    def _objective(self) -> Objective:
        """Return the objective that :meth:`_estimator` minimises, for use in shared passes."""

    def _fit_on(
        self, training: TrainingSet, vectors_df: DataFrame, held_out_fold: int
    ) -> LinearScorer:
        model = self._estimator(training.size(held_out_fold)).fit(
            vectors_df.filter(f"fold <> {held_out_fold}")
        )
        return LinearScorer(
            model.coefficients.toArray().tolist(),
            model.intercept,
            training.preparation.category_sizes,
        )

    @classmethod
    def _fit_all(
        cls, training: TrainingSet, fits: Sequence[tuple[Self, int]]
    ) -> dict[tuple[Self, int], LinearScorer]:
        """Fit each distinct (candidate, held-out fold) pair once, in parallel."""
        preparation = training.preparation
        fitted = dict.fromkeys(fits)
        fits_by_kernel = {}
        for candidate, fold in fitted:
            if (positives := training.size(fold, [1])) in (0, training.size(fold)):
                zero_weights = [0.0] * preparation.feature_count
                margin = SATURATION_MARGIN if positives else -SATURATION_MARGIN
                fitted[candidate, fold] = LinearScorer(
                    zero_weights, margin, preparation.category_sizes
                )
            else:
                fits_by_kernel.setdefault(candidate._kernel(training), []).append(
                    (candidate, fold)
                )
        actions = [
            partial(cls._fit_alike, training, kernel, kernel_fits)
            for kernel, kernel_fits in fits_by_kernel.items()
        ]
        for kernel_fits, scorers in zip(
            fits_by_kernel.values(), run_in_parallel(training.spark, actions)
        ):
            fitted.update(zip(kernel_fits, scorers))
        return fitted

    @classmethod
    def _fit_alike(
        cls,
        training: TrainingSet,
        kernel: RadialKernel | None,
        fits: Sequence[tuple[Self, int]],
    ) -> list[LinearScorer]:
        """Fit models that share a kernel. Each model's training rows must contain both classes."""
        sizes = training.preparation.category_sizes
        feature_count = training.preparation.feature_count
        is_grid = len({candidate for candidate, _ in fits}) > 1
        if not kernel and (not is_grid or feature_count > MAX_SHARED_FEATURES):
            df = _assemble_vectors(training)
            return run_in_parallel(
                training.spark,
                [
                    partial(candidate._fit_on, training, df, fold)
                    for candidate, fold in fits
                ],
            )
        featurize = (
            partial(kernel.waves, dtype=np.float32) if kernel else _build_dense_features
        )
        solutions = minimise(
            training.rows.select("label", "fold", "numbers", "codes"),
            lambda batch: featurize(
                to_matrix(batch["numbers"]), to_matrix(batch["codes"]), sizes
            ),
            kernel.wave_count if kernel else feature_count,
            [(candidate._objective(), fold) for candidate, fold in fits],
        )
        return [
            LinearScorer(solution[:-1].tolist(), float(solution[-1]), sizes, kernel)
            for solution in solutions
        ]

    @classmethod
    def held_out_scores(
        cls, training: TrainingSet, candidates: Sequence[Self]
    ) -> DataFrame:
        fitted = cls._fit_all(
            training,
            [(candidate, fold) for candidate in candidates for fold in range(N_FOLDS)],
        )
        scorers_by_candidate = [
            [fitted[candidate, fold] for fold in range(N_FOLDS)]
            for candidate in candidates
        ]
        return _held_out_margins(training, scorers_by_candidate)


def _held_out_margins(
    training: TrainingSet, scorers: list[list[LinearScorer]]
) -> DataFrame:
    """Compute out-of-fold margins. ``scorers`` is indexed by candidate, then by held-out fold."""
    scorers_by_kernel: dict[RadialKernel | None, dict[int, LinearScorer]] = {}
    for fit_id, scorer in enumerate(
        scorer for fold_scorers in scorers for scorer in fold_scorers
    ):
        scorers_by_kernel.setdefault(scorer.kernel, {})[fit_id] = scorer
    score_dfs = []
    for scorers_by_id in scorers_by_kernel.values():
        indices = [
            [i for i, fit_id in enumerate(scorers_by_id) if fit_id % N_FOLDS == fold]
            for fold in range(N_FOLDS)
        ]
        scorer_index = F.explode(
            F.expr(f"from_json('{indices}', 'array<array<int>>')[fold]")
        )
        candidate = F.get(
            F.lit([fit_id // N_FOLDS for fit_id in scorers_by_id]), "_scorer"
        ).alias("candidate")
        scored_df = _with_margin(
            training.rows, list(scorers_by_id.values()), scorer_index
        )
        score_dfs.append(
            scored_df.select(
                candidate, "fold", "label", F.col("_margin").alias("score")
            )
        )
    return reduce(DataFrame.union, score_dfs)


@dataclass(frozen=True)
class Logistic(_LinearClassifier):
    """Minimises ``inverse_strength`` times the summed log loss plus an 'l1' or 'l2' penalty on the weights."""

    inverse_strength: float = 1.0
    penalty: str = "l2"
    max_iterations: int = 1000

    def _estimator(self, row_count: int) -> LogisticRegression:
        return LogisticRegression(
            regParam=1 / (self.inverse_strength * row_count),
            elasticNetParam={"l1": 1.0, "l2": 0.0}[self.penalty],
            standardization=False,
            maxIter=self.max_iterations,
        )

    def _objective(self) -> Objective:
        is_l1 = {"l1": True, "l2": False}[self.penalty]
        return Objective(
            self.inverse_strength,
            is_l1,
            [log_loss],
            tolerance=1e-6,
            max_passes=self.max_iterations,
        )

    def fit(self, training: TrainingSet) -> LinearScorer:
        (scorer,) = self._fit_all(training, [(self, NO_FOLD)]).values()
        return _centre_indicator_weights(scorer) if self.penalty == "l2" else scorer


def _centre_indicator_weights(scorer: LinearScorer) -> LinearScorer:
    """Centre each categorical column's one-hot weights, adding their mean to the intercept.

    This minimises the L2 penalty without changing any training margin. The optimizer would need many more passes to
    converge to this solution, because the loss is flat in these directions.
    """
    weights = np.array(scorer.weights)
    intercept = scorer.intercept
    offset = len(weights) - sum(scorer.category_sizes)
    for size in scorer.category_sizes:
        mean = float(weights[offset : offset + size].mean())
        weights[offset : offset + size] -= mean
        intercept += mean
        offset += size
    return replace(scorer, weights=weights.tolist(), intercept=intercept)


@dataclass(frozen=True)
class SupportVectorClassifier(_LinearClassifier):
    """A support vector classifier with probabilities calibrated by Platt scaling (Platt, 1999).

    ``kernel`` is 'linear' or 'rbf'. For 'rbf', ``gamma`` is 'auto' (1 / feature count) or 'scale' (also divided by the
    variance of all prepared matrix entries), and ``wave_count`` random Fourier features approximate the kernel.
    """

    cost: float = 1.0
    kernel: str = "linear"
    gamma: str = "scale"
    wave_count: int = 256

    def _estimator(self, row_count: int) -> LinearSVC:
        return LinearSVC(
            regParam=1 / (self.cost * row_count), standardization=False, tol=1e-4
        )

    def _objective(self) -> Objective:
        return Objective(
            self.cost, False, _SMOOTHED_HINGE_LOSSES, tolerance=1e-4, max_passes=100
        )

    def _kernel(self, training: TrainingSet) -> RadialKernel | None:
        if not {"linear": False, "rbf": True}[self.kernel]:
            return None
        preparation = training.preparation
        feature_count = preparation.feature_count
        categorical_count = len(preparation.category_sizes)
        # Each categorical feature contributes a single 1 per row; non-constant numeric features have mean 0 and variance 1.
        nonconstant_count = sum(
            stats.deviation > 0 for stats in preparation.profile.numbers.values()
        )
        variance = (nonconstant_count + categorical_count) / feature_count - (
            categorical_count / feature_count
        ) ** 2
        return RadialKernel(
            1 / (feature_count * {"auto": 1.0, "scale": variance or 1.0}[self.gamma]),
            self.wave_count,
        )

    @classmethod
    def held_out_scores(
        cls, training: TrainingSet, candidates: Sequence[Self]
    ) -> DataFrame:
        # The linear kernel ignores gamma, so reset it to deduplicate fits that differ only in gamma.
        normalized = [
            replace(svc, gamma=cls.gamma) if svc.kernel == "linear" else svc
            for svc in candidates
        ]
        return super().held_out_scores(training, normalized)

    def fit(self, training: TrainingSet) -> LinearScorer:
        return self.fit_and_validate(training)[0]

    def fit_and_validate(self, training: TrainingSet) -> tuple[LinearScorer, DataFrame]:
        """Fit the classifier, calibrate it on out-of-fold margins, and return the scorer and those margins."""
        scorer, *fold_scorers = self._fit_all(
            training, [(self, fold) for fold in (NO_FOLD, *range(N_FOLDS))]
        ).values()
        margins_df = materialize(_held_out_margins(training, [fold_scorers]))
        if training.size(labels=[1]) in (0, training.size()):
            return scorer, margins_df
        # Weak regularization keeps the slope finite when the margins perfectly separate the classes.
        calibrator = LogisticRegression(
            regParam=1 / training.size(), standardization=False
        ).fit(
            margins_df.select(
                "label", array_to_vector(F.array("score")).alias("features")
            )
        )
        slope = float(calibrator.coefficients[0])
        weights = [slope * weight for weight in scorer.weights]
        return (
            replace(
                scorer,
                weights=weights,
                intercept=slope * scorer.intercept + calibrator.intercept,
            ),
            margins_df,
        )
