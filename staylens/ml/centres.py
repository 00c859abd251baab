"""Arrow/NumPy conversions and k-means helpers that run within a single task."""

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy()
    return flat.reshape(len(values), len(flat) // max(len(values), 1))


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape (n_points, n_centroids)."""
    squared = points @ (-2 * centroids.T)
    squared += np.einsum("ij,ij->i", points, points)[:, None]
    squared += np.einsum("ij,ij->i", centroids, centroids)
    return np.maximum(squared, 0, out=squared)


def run_lloyd_iterations(
    points: np.ndarray, centroids: np.ndarray, steps: int
) -> np.ndarray:
    """Run ``steps`` iterations of Lloyd's algorithm and return the updated centroids."""
    centroids = centroids.copy()
    for _ in range(steps):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            np.divide(
                np.bincount(nearest, values, len(centroids)),
                sizes,
                out=centroids[:, axis],
                where=sizes > 0,
            )
    return centroids
