"""Brute-force, in-memory reference implementations of the ML algorithms and metrics."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from staylens.ml.preparation import Preparation


def collect_rows_and_features(
    prepared_df: DataFrame, preparation: Preparation
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the prepared rows sorted by key, and their feature matrix with categories one-hot encoded."""
    rows = prepared_df.toPandas().sort_values("row_key", ignore_index=True)
    codes = np.stack(rows.codes)
    one_hot = [
        codes[:, [index]] == np.arange(size)
        for index, size in enumerate(preparation.category_sizes)
    ]
    return rows, np.hstack([np.stack(rows.numbers), *one_hot])


def area_under_curve(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return float(np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def fit_l2_logistic_regression(
    features: np.ndarray, labels: np.ndarray, inverse_strength: float = 1
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with Newton's method and return the weights and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1 / inverse_strength] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = sigmoid(design @ weights)
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights[:-1], weights[-1]


def fit_l1_logistic_regression(
    features: np.ndarray, labels: np.ndarray, inverse_strength: float
) -> tuple:
    """Fit L1-regularized logistic regression with proximal gradient descent and return the weights and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    step_size = 4 / np.linalg.norm(design, 2) ** 2
    soft_thresholds = np.array([step_size / inverse_strength] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(3000):
        weights -= step_size * np.einsum(
            "ij,i->j", design, sigmoid(np.einsum("ij,j->i", design, weights)) - labels
        )
        weights = np.sign(weights) * np.maximum(np.abs(weights) - soft_thresholds, 0)
    return weights[:-1], weights[-1]


def best_split_gain(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, min_weight: float
) -> float:
    """Return the maximum gain in ``sum(targets) ** 2 / sum(weights)`` over all features and thresholds."""
    best_score = -np.inf
    for values in features.T:
        for threshold in np.unique(values)[:-1]:
            child_sums = [
                (targets[mask].sum(), weights[mask].sum())
                for mask in (values <= threshold, values > threshold)
            ]
            if all(weight_sum >= min_weight for _, weight_sum in child_sums):
                best_score = max(
                    best_score,
                    sum(
                        target_sum**2 / weight_sum
                        for target_sum, weight_sum in child_sums
                    ),
                )
    return best_score - targets.sum() ** 2 / weights.sum()


def pairwise_distances(
    queries: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    norm_order = {"euclidean": 2, "manhattan": 1}[metric]
    return np.array(
        [np.linalg.norm(points - query, norm_order, axis=1) for query in queries]
    ).round(10)


def silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    scores = []
    for cluster, distances in zip(clusters, pairwise_distances(points, points)):
        other_member_count = (clusters == cluster).sum() - 1
        intra_distance = distances[clusters == cluster].sum() / max(
            other_member_count, 1
        )
        inter_distance = min(
            distances[clusters == other].mean() for other in set(clusters) - {cluster}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if other_member_count
            else 0
        )
    return float(np.mean(scores))


def min_kmeans_inertia(
    points: np.ndarray, cluster_count: int, n_init: int = 40
) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, cluster_count, replace=False)
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == c].mean(axis=0)
                    for c in set(sq_distances.argmin(axis=1))
                ]
            )
        inertias.append(sq_distances.min(axis=1).sum())
    return min(inertias)
