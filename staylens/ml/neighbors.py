"""K-nearest-neighbours (k-NN) classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from staylens.ml.neighbor_search import NeighborIndex
from staylens.ml.training import NO_FOLD, Classifier, Scorer, TrainingSet
from staylens.operators.skew import lookup_join
from staylens.runtime import run_in_parallel


@dataclass(frozen=True)
class Neighbors(Classifier):
    """Predict the fraction of class 1 among the nearest training rows, by 'euclidean' or 'manhattan' distance.

    With ``weighting`` 'distance', votes are weighted by inverse distance; if any rows are at distance 0, only they vote.
    ``reach`` trades off recall against search cost; see :mod:`staylens.ml.neighbor_search`.
    """

    neighbor_count: int = 5
    weighting: str = "uniform"
    metric: str = "euclidean"
    reach: float = 0.4

    def fit(self, training: TrainingSet) -> "NeighborScorer":
        category_sizes = training.preparation.category_sizes
        return NeighborScorer(
            self,
            NeighborIndex.build(training.rows, category_sizes, self.neighbor_count),
        )

    def fit_and_validate(
        self, training: TrainingSet
    ) -> tuple["NeighborScorer", DataFrame]:
        scorer = self.fit(training)
        return scorer, _held_out_votes(training, scorer.index, {0: self})

    @classmethod
    def held_out_scores(
        cls, training: TrainingSet, candidates: Sequence[Self]
    ) -> DataFrame:
        """Compute out-of-fold scores for each candidate.

        All folds share one index, and all neighbour counts and weightings share one search per metric and reach.
        """
        index = (
            max(candidates, key=lambda settings: settings.neighbor_count)
            .fit(training)
            .index
        )
        search_groups: dict[tuple, dict[int, Neighbors]] = {}
        for candidate_id, settings in enumerate(candidates):
            search_groups.setdefault((settings.metric, settings.reach), {})[
                candidate_id
            ] = settings
        jobs = [
            partial(_held_out_votes, training, index, group)
            for group in search_groups.values()
        ]
        return reduce(DataFrame.union, run_in_parallel(training.spark, jobs))

    def vote(self) -> str:
        """Return a SQL expression for the class 1 probability, given a row's sorted ``neighbors``."""
        weight = {
            "uniform": "1D",
            "distance": "if(neighbors[0].distance = 0, double(voter.distance = 0), 1 / voter.distance)",
        }[self.weighting]

        def sum_over_neighbors(expr: str) -> str:
            return f"aggregate(slice(neighbors, 1, {self.neighbor_count}), 0D, (so_far, voter) -> so_far + {expr})"

        return f"{sum_over_neighbors(f'{weight} * voter.label')} / {sum_over_neighbors(weight)}"


@dataclass(frozen=True)
class NeighborScorer(Scorer):
    settings: Neighbors
    index: NeighborIndex

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add ``probability`` and ``neighbor_ids``, the row keys of the nearest neighbours."""
        neighbors_df = _with_neighbors(
            prepared, self.index, self.settings, skipped_fold=str(NO_FOLD)
        )
        output_exprs = [
            "neighbors.row_key AS neighbor_ids",
            f"{self.settings.vote()} AS probability",
        ]
        return neighbors_df.selectExpr("*", *output_exprs).drop("neighbors")

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.index.save(folder)
        return {
            "settings": asdict(self.settings),
            "depth": len(self.index.centres),
            "sizes": self.index.category_sizes,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: Mapping) -> Self:
        return cls(
            Neighbors(**metadata["settings"]),
            NeighborIndex.load(spark, folder, metadata["depth"], metadata["sizes"]),
        )


def _query_key(skipped_fold: str) -> str:
    """Return SQL for a 128-bit query hash. Values are hashed directly, since casting them to strings is much slower."""
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}, numbers, codes, {skipped_fold})), 16, '0')"
        for seed in (0, 1)
    )
    return f"unhex(concat({', '.join(hash_exprs)}))"


def _with_neighbors(
    df: DataFrame, index: NeighborIndex, settings: Neighbors, skipped_fold: str
) -> DataFrame:
    """Add ``neighbors``. Rows with the same features and skipped fold are deduplicated into a single query."""
    keyed_df = df.selectExpr("*", f"{_query_key(skipped_fold)} AS query")
    queries = keyed_df.selectExpr(
        "query", "numbers", "codes", f"{skipped_fold} AS fold"
    ).distinct()
    neighbors_df = index.search(
        queries, settings.neighbor_count, settings.metric, settings.reach
    )
    return lookup_join(keyed_df, neighbors_df, ["query"], "row_key").drop("query")


def _held_out_votes(
    training: TrainingSet, index: NeighborIndex, candidates: Mapping[int, Neighbors]
) -> DataFrame:
    max_k_settings = max(
        candidates.values(), key=lambda settings: settings.neighbor_count
    )
    neighbors_df = _with_neighbors(
        training.rows, index, max_k_settings, skipped_fold="fold"
    )
    score_entries = ", ".join(
        f"{candidate_id}, {settings.vote()}"
        for candidate_id, settings in candidates.items()
    )
    scored_df = neighbors_df.selectExpr(
        "fold", "label", f"explode(map({score_entries})) AS (candidate, score)"
    )
    return scored_df.select("candidate", "fold", "label", "score")
