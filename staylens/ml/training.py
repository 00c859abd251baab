"""Training data preparation and the base interfaces for classifiers and scorers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from staylens.ml.preparation import Preparation
from staylens.ml.split import N_FOLDS, SEED, assign_splits
from staylens.operators.skew import configured_chunk_rows, lookup_join
from staylens.runtime import run_in_parallel, create_local_df, materialize

# Sentinel fold number meaning that no fold is held out.
NO_FOLD = -1
HELD_OUT_SCHEMA = "candidate int, fold int, label int, score double"


class NoLabelsError(ValueError):
    """Raised when there are no labelled rows to train on."""


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for each pass over the data, sized to amortize task overhead and capped by parallelism."""
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        1, min(math.ceil(2 * row_count / configured_chunk_rows(spark)), max_tasks)
    )


def held_out_batch(
    candidate: int, fold: int, labels: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Build an Arrow batch of held-out scores matching :data:`HELD_OUT_SCHEMA`."""
    constants = {"candidate": candidate, "fold": fold}
    columns = {
        name: np.full(len(labels), value, np.int32) for name, value in constants.items()
    }
    return pa.record_batch(
        {**columns, "label": labels.astype(np.int32), "score": scores}
    )


def id_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row: the raw sources' row IDs, falling back to ``stay_id``."""
    row_id_cols = [name for name in df.columns if name.startswith("row_id")]
    return row_id_cols or [name for name in df.columns if name == "stay_id"]


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a long ``row_key``: a single integer ID as is, a hash of any other IDs, or a generated ID if none exist."""
    id_cols = id_columns(df)
    if not id_cols:
        return materialize(df.withColumn("row_key", F.monotonically_increasing_id()))
    if len(id_cols) == 1 and isinstance(df.schema[id_cols[0]].dataType, IntegralType):
        return df.withColumn("row_key", F.col(id_cols[0]).cast("long"))
    return df.withColumn("row_key", F.xxhash64(F.to_json(F.struct(*id_cols))))


def with_label(df: DataFrame, outcome_col: str) -> DataFrame:
    """Add a binary ``label`` from a 0/1, boolean or boolean-like string outcome such as 'yes'; otherwise null."""
    is_string = isinstance(df.schema[outcome_col].dataType, StringType)
    outcome_sql = (
        f"try_cast(`{outcome_col}` AS boolean)" if is_string else f"`{outcome_col}`"
    )
    return df.withColumn(
        "label", F.expr(f"CASE double({outcome_sql}) WHEN 0 THEN 0 WHEN 1 THEN 1 END")
    )


def labelled_rows(df: DataFrame, outcome_col: str) -> DataFrame:
    """Return the rows with a known outcome, adding ``label`` and ``row_key``."""
    return with_row_key(with_label(df, outcome_col).dropna(subset="label"))


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed ``rows`` with labels and folds, their fitted preparation, and row counts by (fold, label).

    The rows are materialized in ``tasks`` partitions, partitioned and sorted by key so that fits are reproducible.
    """

    rows: DataFrame
    preparation: Preparation
    counts: Mapping[tuple[int, int], int]
    tasks: int

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "TrainingSet":
        spark = df.sparkSession
        preparation, counts = run_in_parallel(
            spark,
            [
                lambda: Preparation.fit(df, numeric_cols, categorical_cols),
                df.groupBy("fold", "label").count().collect,
            ],
        )
        if not counts:
            raise NoLabelsError("training needs labelled rows")
        if not preparation.feature_count:
            raise ValueError("training needs at least one feature with a value")
        num_partitions = task_count(spark, preparation.profile.row_count)
        prepared_df = preparation.apply(df).select(
            "row_key", "label", "fold", "numbers", "codes"
        )
        sorted_df = materialize(
            prepared_df.repartition(num_partitions, "row_key").sortWithinPartitions(
                "row_key"
            )
        )
        return cls(
            sorted_df,
            preparation,
            {(fold, label): count for fold, label, count in counts},
            num_partitions,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def usable_folds(self) -> list[int]:
        """The non-empty folds that leave at least one training row when held out."""
        return [fold for fold in range(N_FOLDS) if 0 < self.size(fold) < self.size()]

    def no_scores(self) -> DataFrame:
        """Return an empty DataFrame of held-out scores."""
        return create_local_df(self.spark, [], HELD_OUT_SCHEMA)

    def size(self, held_out_fold: int = NO_FOLD, labels: Sequence[int] = (0, 1)) -> int:
        """Count the rows with the given labels, excluding the held-out fold."""
        return sum(
            count
            for (fold, label), count in self.counts.items()
            if fold != held_out_fold and label in labels
        )


@dataclass(frozen=True)
class Experiment:
    """All labelled ``rows``, split and preprocessed, with the preparation fitted on the ``training`` rows only.

    ``rows_without_admission`` counts the register visits in a merged table that were excluded for having no outcome.
    """

    rows: DataFrame
    training: TrainingSet
    rows_without_admission: int = 0

    @classmethod
    def set_up(
        cls,
        df: DataFrame,
        outcome_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        stratified: bool = True,
        seed: int = SEED,
    ) -> "Experiment":
        id_cols = id_columns(df)
        stratify_col = "label" if stratified else None
        labelled_df = labelled_rows(
            df.select(*id_cols, outcome_col, *numeric_cols, *categorical_cols),
            outcome_col,
        )
        if len(id_cols) > 1:
            # The merged table repeats an admission for each of the patient's visits. Split by admission so that
            # duplicates cannot leak between train and test. A visit without an admission has no outcome.
            admissions_df = materialize(
                labelled_df.select(id_cols[0], "label").dropna().distinct()
            )
            assignments_df = assign_splits(
                admissions_df, id_cols[0], stratify_col, seed
            )
            split_df = materialize(
                lookup_join(
                    labelled_df,
                    assignments_df,
                    admissions_df.columns,
                    "row_key",
                    "inner",
                )
            )
            excluded_count = labelled_df.filter(F.isnull(id_cols[0])).count()
        else:
            split_df = materialize(
                assign_splits(labelled_df, "row_key", stratify_col, seed)
            )
            excluded_count = 0
        training = TrainingSet.fit(
            split_df.filter("split = 'train'"), numeric_cols, categorical_cols
        )
        return cls(training.preparation.apply(split_df), training, excluded_count)

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


class Scorer(ABC):
    """A fitted classifier."""

    @abstractmethod
    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``probability``, the predicted probability of class 1."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write any large artifacts to ``folder`` and return the remaining state as a JSON-serializable dict."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, saved: Mapping) -> Self:
        """Load a scorer written by :meth:`save`."""

    def feature_weights(self) -> Sequence[float] | None:
        """Return the coefficient or importance of each prepared feature, or None if the model has neither."""
        return None


class Classifier(ABC):
    """A model type and its hyperparameters. Subclasses are frozen dataclasses, so grid search can vary any field."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Scorer:
        """Fit on all training rows."""

    @classmethod
    @abstractmethod
    def held_out_scores(
        cls, training: TrainingSet, candidates: Sequence[Self]
    ) -> DataFrame:
        """Return out-of-fold scores for each candidate and fold, identifying candidates by index.

        The result matches :data:`HELD_OUT_SCHEMA`. Scores only need to rank rows in the same order as probabilities.
        """

    def fit_and_validate(self, training: TrainingSet) -> tuple[Scorer, DataFrame]:
        """Run :meth:`fit` and :meth:`held_out_scores` in parallel and return both results."""
        scorer, scores_df = run_in_parallel(
            training.spark,
            [
                lambda: self.fit(training),
                lambda: self.held_out_scores(training, [self]),
            ],
        )
        return scorer, scores_df
