"""Tests for collision-counting vector search against brute-force inner product search."""

import numpy as np
import pytest

from staylens.llm.collisions import CollisionIndex
from staylens.llm.vector_search import measure_recall, nearest_neighbors
from staylens.runtime import create_local_df, materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<float>").coalesce(2)
    )


def test_index_returns_small_candidate_sets_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((8000, 64))
    queries = rng.standard_normal((60, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = CollisionIndex(vectors, 192, seed=1).candidates(queries, 160)
    exact_neighbors = np.argsort(-queries @ vectors.T)[:, :20]
    assert np.mean(list(map(np.isin, exact_neighbors, candidates))) > 0.93
    assert (
        min(map(len, candidates)) >= 160 and np.mean(list(map(len, candidates))) < 400
    )


def test_high_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.standard_normal((4000, 24)) * rng.lognormal(0, 0.3, (4000, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 8 = 0")
    neighbors_df = materialize(
        nearest_neighbors(vectors_df, queries_df, count=5, shard_rows=400)
    )

    similarities = np.array(
        [(matrix.astype(float) * query).sum(axis=1) for query in matrix[::8]]
    )
    similarities[np.arange(500), np.arange(0, 4000, 8)] = -np.inf
    exact_neighbors = np.argsort(-similarities, kind="stable")[:, :5]
    query_ids, ranks, ids, scores = (
        np.reshape(column, (500, 5))
        for column in zip(*collect_sorted_tuples(neighbors_df))
    )
    assert (query_ids[:, 0] == np.arange(0, 4000, 8)).all() and (
        ranks == np.arange(1, 6)
    ).all()
    assert (scores == np.take_along_axis(similarities, ids, axis=1)).all()
    assert ((np.diff(scores) < 0) | ((np.diff(scores) == 0) & (np.diff(ids) > 0))).all()
    recall = np.mean(list(map(np.isin, exact_neighbors, ids)))
    assert recall > 0.95 and measure_recall(
        neighbors_df, vectors_df, queries_df, count=5
    ) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -5.0]),
        (4, [-3e38, 0.0]),
        (4, [-3e38, 0.0]),
        (5, [9.0] * 3000),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [np.nan, 1.0]),
        (11, [1.0, -np.inf]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (None, [1.0, 1.0])])
    actual = collect_sorted_tuples(
        nearest_neighbors(vectors_df, vectors_df), "query_id", "rank", "vec_id"
    )
    assert actual[:3] == [(1, 1, 2), (1, 2, 3), (1, 3, 4)]
    assert [query_id for query_id, _, _ in actual] == sorted([1, 2, 3, 4] * 3)
