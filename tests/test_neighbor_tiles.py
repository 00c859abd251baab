"""The nearest-neighbor search replicates each query once per group of cells rather than once per cell."""

import numpy as np
import pytest

from staylens.ml import neighbor_search
from staylens.ml.neighbors import Neighbors
from staylens.ml.training import Experiment
from staylens.runtime import materialize
from tests import brute_force


@pytest.fixture(scope="module")
def scattered(spark):
    feature_exprs = {
        f"x{axis}": f"pmod(hash(id, {axis}), 1000) AS x{axis}" for axis in range(6)
    }
    df = spark.range(1500).selectExpr(
        "id AS row_id", "id % 2 AS readmitted", *feature_exprs.values()
    )
    return Experiment.set_up(df, "readmitted", list(feature_exprs), [])


def test_exact_search_over_many_cells_does_not_materialize_replicated_queries(
    scattered, monkeypatch
):
    monkeypatch.setattr(neighbor_search, "CELL_ROWS", 64)
    training = scattered.training
    materialized_dfs = []
    scorer = Neighbors(reach=1.0).fit(training)

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbor_search, "materialize", materialize_spy)
    test_pdf, test_features = brute_force.collect_rows_and_features(
        scorer.score(scattered.test_rows), training.preparation
    )
    assert max(df.count() for df in materialized_dfs) == len(test_pdf)
    train_pdf, train_features = brute_force.collect_rows_and_features(
        training.rows, training.preparation
    )
    nearest_indices = np.argsort(
        brute_force.pairwise_distances(test_features, train_features), kind="stable"
    )[:, :5]
    assert (
        np.stack(test_pdf.neighbor_ids) == train_pdf.row_key.to_numpy()[nearest_indices]
    ).all()
