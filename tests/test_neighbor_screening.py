"""Candidate pairs are prefiltered on the few dimensions that distinguish a cell's points, without losing true neighbors."""

import numpy as np
import pyarrow as pa

from staylens.ml.centres import to_list_array
from staylens.ml.neighbor_search import _Search
from tests import brute_force


def test_prefilter_preserves_exact_neighbors_for_common_rare_absent_and_unseen_categories(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    projection_shapes = []
    original_narrowing = _Search._narrowing

    def narrowing_spy(self, cell):
        projections = original_narrowing(self, cell)
        projection_shapes.append(projections[0].shape)
        return projections

    monkeypatch.setattr(_Search, "_narrowing", narrowing_spy)
    numeric_features = rng.normal(size=(1200, 2))
    category_codes = rng.choice(7, (1200, 3), p=[0.6, 0.3, *[0.02] * 5])
    category_codes[:100] = rng.integers(0, 10, (100, 3))
    keys = np.arange(1200)
    zeros = np.zeros(1200, np.int32)
    columns = {
        "query": [b"%d" % key for key in keys],
        "row_key": keys,
        "fold": keys // 200,
        "label": zeros,
    }
    columns |= {
        "numbers": to_list_array(numeric_features),
        "codes": to_list_array(category_codes),
        "child": zeros,
    }
    vectors = np.hstack([numeric_features, *np.eye(10, 9)[category_codes.T]])
    distances = brute_force.pairwise_distances(
        vectors[:200], vectors[200:], "euclidean"
    )
    table = pa.table(columns)
    radius = pa.array(np.sort(distances)[:, 4] + 1e-9)
    queries = (
        table[:200].append_column("radius", radius).append_column("straight", radius)
    )

    result = _Search(5, False, 1.0, np.array([9, 9, 9])).in_tile(queries, table[200:])
    neighbor_keys = [
        [neighbor["row_key"] for neighbor in neighbors]
        for neighbors in result["neighbors"].to_pylist()
    ]
    assert neighbor_keys == (200 + np.argsort(distances)[:, :5]).tolist()
    assert projection_shapes == [(34, 10)]
