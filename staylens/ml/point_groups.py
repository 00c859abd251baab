"""Candidate selection for nearest-neighbour queries within one cell.

With one-hot features, nearly every boundary is close to every query, so geometric bounds prune little. The mean and
standard deviation of the squared distances to a small group of similar points are far more selective, and depend only
on the group's moments. Each categorical feature on which the whole group differs from the query adds 2 to the mean
and nothing to the standard deviation.
"""

import math

import numpy as np

from staylens.ml.centres import run_lloyd_iterations, squared_distances

ROWS_PER_GROUP = 16
# A query without a radius probes its nearest groups until they cover this many points per requested neighbour.
INITIAL_ROWS_PER_NEIGHBOR = 64


class PointGroups:
    """Points at ``coords``, clustered by k-means into groups of about :data:`ROWS_PER_GROUP`."""

    def __init__(self, coords: np.ndarray):
        seeds = np.random.default_rng(0).choice(
            coords, math.ceil(len(coords) / ROWS_PER_GROUP), replace=False
        )
        group_ids = squared_distances(
            coords, run_lloyd_iterations(coords, seeds, steps=5)
        ).argmin(axis=1)
        self._members = np.argsort(group_ids, kind="stable")
        _, self._starts, self._sizes = np.unique(
            group_ids[self._members], return_index=True, return_counts=True
        )
        self._centres = self._means(coords[self._members])
        sq_residuals = (
            coords[self._members] - np.repeat(self._centres, self._sizes, axis=0)
        ) ** 2
        self._variances = self._means(sq_residuals)
        self._spread = self._variances.sum(axis=1)
        self._spread_variance = (
            self._means(sq_residuals.sum(axis=1, keepdims=True) ** 2)[:, 0]
            - self._spread**2
        )

    def pairs(
        self, queries: np.ndarray, radii: np.ndarray, deviations: float, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) index pairs.

        A group is probed if its mean squared distance, minus ``deviations`` standard deviations, is within the query's
        squared radius. A NaN radius selects enough of the nearest groups to find ``count`` approximate neighbours.
        """
        mean, stddev = self._moments(queries)
        probe_mask = (mean - radii[:, None] ** 2) / stddev <= deviations
        unbounded = np.flatnonzero(np.isnan(radii))
        nearest_groups = np.argsort(mean[unbounded], axis=1)
        sizes = self._sizes[nearest_groups]
        probe_mask[unbounded[:, None], nearest_groups] = (
            sizes.cumsum(axis=1) - sizes < INITIAL_ROWS_PER_NEIGHBOR * count
        )
        query_idx, group_idx = np.nonzero(probe_mask)
        sizes = self._sizes[group_idx]
        member_idx = np.arange(sizes.sum()) + np.repeat(
            self._starts[group_idx] - (sizes.cumsum() - sizes), sizes
        )
        return np.repeat(query_idx, sizes), self._members[member_idx]

    def _means(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts) / self._sizes[:, None]

    def _moments(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and standard deviation of the squared distances from each query to each group.

        The standard deviation assumes independent dimensions.
        """
        centroids = self._centres
        variances = self._variances
        projected_variance = (
            queries**2 @ variances.T
            - 2 * queries @ (centroids * variances).T
            + (centroids**2 * variances).sum(axis=1)
        )
        stddev = np.sqrt(
            np.maximum(4 * projected_variance + self._spread_variance, 1e-12)
        )
        return squared_distances(queries, centroids) + self._spread, stddev
