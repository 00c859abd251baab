"""Query-aware collision counting over one shard of vectors (Huang et al., 2015 and 2018).

Vectors are mapped onto a sphere, which reduces maximum inner product search to nearest neighbour search, and sorted
along random projections. A vector *collides* with a query in a projection if it lies in a window centred on the query.
Nearby vectors collide in most projections. Widening the windows (*virtual rehashing*) searches a larger radius without
rebuilding the index.
"""

from statistics import NormalDist

import numpy as np

# Windows cover whole pages of a sorted array, so a vector's position can be stored as a one-byte page number.
PAGES = 256
# The fraction of projections in which a vector must collide to become a candidate.
COLLISION_RATIO = 0.85
# The fraction of each sorted array covered by the initial windows, and the minimum radius growth factor.
INITIAL_FRACTION = 0.25
MIN_GROWTH_FACTOR = 1.05
QUERY_BATCH_SIZE = 16


def random_projections(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Return random unit vectors, one per row. Sampling in orthogonal blocks reduces collision count variance."""
    rng = np.random.default_rng(seed)
    block_size = min(dimensions, count)
    blocks = [
        np.linalg.qr(rng.standard_normal((dimensions, block_size)))[0].T
        for _ in range(-(-count // block_size))
    ]
    return np.concatenate(blocks)[:count]


class CollisionIndex:
    """LSH index with one sorted array per projection. ``vectors`` must be non-zero and finite, ideally of similar norm."""

    def __init__(self, vectors: np.ndarray, num_projections: int, seed: int):
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        ) / np.sqrt(squared_norms.max())
        self._directions = random_projections(augmented.shape[1], num_projections, seed)
        projected = (self._directions @ augmented.T).astype(np.float32)
        self._sorted = np.sort(projected, axis=1)
        self._page_starts = self._sorted[:, np.arange(1, PAGES) * len(vectors) // PAGES]
        self._pages = self._page_of(projected)
        self._threshold = max(int(COLLISION_RATIO * num_projections), 1)
        # The window radius, relative to a vector's distance, at which its expected collision count is 0, 1, 2, ...
        collision_probs = (np.arange(num_projections + 1) + 0.5) / (num_projections + 1)
        self._reach = np.array(
            [NormalDist().inv_cdf((1 + prob) / 2) for prob in collision_probs]
        )

    def candidates(self, queries: np.ndarray, min_candidates: int) -> list[np.ndarray]:
        """Return each query's vectors that meet the collision threshold, growing the radius until ``min_candidates`` do."""
        normalized = queries / np.abs(queries).max(axis=1, keepdims=True)
        normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
        centres = (self._directions[:, :-1] @ normalized.T).astype(np.float32)
        num_vectors = self._pages.shape[1]
        min_candidates, radii = min(min_candidates, num_vectors), self._first_radii(
            centres
        )
        results: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
        pending = np.arange(len(queries))
        while len(pending):
            first_pages, last_pages = (
                self._page_of(centres[:, pending] + sign * radii[pending])
                for sign in (-1, 1)
            )
            for start in range(0, len(pending), QUERY_BATCH_SIZE):
                batch = slice(start, start + QUERY_BATCH_SIZE)
                for query_idx, counts in zip(
                    pending[batch],
                    self._collisions(first_pages[:, batch], last_pages[:, batch]),
                ):
                    results[query_idx] = np.flatnonzero(counts >= self._threshold)
                    if len(results[query_idx]) < min_candidates:
                        radii[query_idx] *= self._growth(counts, min_candidates)
            pending = pending[
                [len(results[query_idx]) < min_candidates for query_idx in pending]
            ]
        return results

    def _page_of(self, values: np.ndarray) -> np.ndarray:
        pages = [
            np.searchsorted(starts, row, side="right")
            for starts, row in zip(self._page_starts, values)
        ]
        return np.array(pages, np.uint8)

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        num_vectors = self._sorted.shape[1]
        positions = np.array(
            [np.searchsorted(values, row) for values, row in zip(self._sorted, centres)]
        )
        low, high = (
            np.take_along_axis(
                self._sorted,
                np.clip(
                    positions + sign * int(num_vectors * INITIAL_FRACTION / 2),
                    0,
                    num_vectors - 1,
                ),
                axis=1,
            )
            for sign in (-1, 1)
        )
        return np.maximum(np.median(high - low, axis=0) / 2, 1e-4)

    def _collisions(
        self, first_pages: np.ndarray, last_pages: np.ndarray
    ) -> np.ndarray:
        """For each query and vector, count the projections where the vector is in the query's inclusive page range."""
        shape = first_pages.shape[1], self._pages.shape[1]
        counts = np.zeros(shape, np.min_scalar_type(len(self._pages)))
        page_offsets = np.empty(shape, np.uint8)
        for pages, start, width in zip(
            self._pages, first_pages[:, :, None], (last_pages - first_pages)[:, :, None]
        ):
            # Pages before the window wrap around to large uint8 values, so one comparison checks both bounds.
            np.subtract(pages, start, out=page_offsets)
            counts += (page_offsets <= width).view(np.uint8)
        return counts

    def _growth(self, counts: np.ndarray, min_candidates: int) -> float:
        """Estimate the radius growth factor needed for the top ``min_candidates`` vectors to meet the threshold."""
        tail_counts = np.cumsum(np.bincount(counts)[::-1])[::-1]
        cutoff_count = np.flatnonzero(tail_counts >= min_candidates)[-1]
        return max(
            self._reach[self._threshold] / self._reach[cutoff_count], MIN_GROWTH_FACTOR
        )
