"""Nearest-neighbour search over preprocessed rows, without an all-pairs comparison.

Points are recursively partitioned into cells by hierarchical k-means until each cell holds about 2,000 points.
Centroids are stored in DataFrames, like the points, so nothing is broadcast. A query first searches the nearest groups
in its own cell (see :mod:`staylens.ml.point_groups`) to get an upper bound on its neighbour distances. It then probes
every cell whose boundary is within ``reach`` times that bound, with no limit on the cell count. Sibling cells are
searched in one task, so a query is shuffled once for all of them. With a reach of 1, the Euclidean search is exact.
"""

import math
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from staylens.ml.centres import to_matrix, run_lloyd_iterations, squared_distances
from staylens.ml.point_groups import PointGroups
from staylens.operators.ordered import top_rows_per_group
from staylens.operators.skew import (
    CHUNK_COLUMN,
    TILE_COLUMNS,
    HotKeys,
    Tiling,
    configured_chunk_rows,
    salt_hot_keys,
)
from staylens.runtime import materialize, ship_package
from staylens.sources.formats import write_files
from staylens.sources.schemas import DOUBLE, INT, LONG, build_schema

CELL_ROWS = 2048
BRANCHING_FACTOR = 256
SAMPLES_PER_CENTROID = 64
# Minimum sampled points per centroid, so that a query's own cell has enough neighbours to compute a search radius.
MIN_SAMPLES_PER_CENTROID = 20
_CHILD_BITS = 12
_MAX_CATEGORY_BUCKETS = 16
# Category values below this frequency within a cell share one indicator when candidate pairs are prefiltered.
_RARE_FRACTION = 0.05
_PAIRS_PER_BATCH = 2**18
# Well above the rounding error of a float32 squared distance, relative to the size of its terms.
_ROUNDING_TOLERANCE = 1e-4
_NEIGHBORS_SCHEMA = build_schema(
    query=BinaryType(),
    neighbors=ArrayType(build_schema(distance=DOUBLE, row_key=LONG, label=INT)),
)
_NEIGHBORS_ARROW_SCHEMA = to_arrow_schema(_NEIGHBORS_SCHEMA)

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NeighborIndex:
    """Hierarchical k-means index: ``points`` with their ``cell``, and one table of ``centres`` per tree level."""

    points: DataFrame
    centres: Sequence[DataFrame]
    category_sizes: Sequence[int]

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        category_sizes: Sequence[int],
        neighbor_count: int,
        branches: int = BRANCHING_FACTOR,
    ) -> "NeighborIndex":
        """Index training rows for searches of up to ``neighbor_count`` neighbours."""
        ship_package(rows.sparkSession)
        # Ties go to the smaller key, so only the first neighbor_count duplicates can ever be returned as neighbours.
        # Sort by hash first so that the sort rarely has to compare arrays.
        dedup_columns = ["numbers", "codes", "fold"]
        hashed = rows.withColumn("digest", F.xxhash64(*dedup_columns))
        eligible = top_rows_per_group(
            hashed, ["digest", *dedup_columns], neighbor_count, ["row_key"]
        )
        points = materialize(
            eligible.selectExpr(*rows.columns, "0L AS cell", "0D AS slack")
        )
        point_count = points.count()
        cell_count = max(point_count / CELL_ROWS, 1)
        depth = math.ceil(math.log(cell_count, branches))
        levels = []
        for level in range(1, depth + 1):
            sample_fraction = (
                cell_count ** (level / depth) * SAMPLES_PER_CENTROID / point_count
            )
            sample = points.where(
                f"pmod(xxhash64(row_key), {2**52}) < {sample_fraction * 2**52}D"
            )
            centroids = sample.groupBy("cell").applyInArrow(
                _fit_centroids, "cell long, child long, centre array<double>"
            )
            levels.append(materialize(centroids))
            points = _route_to_child_cells(points, levels[-1], "row_key")
        return cls(points.drop("slack"), levels, category_sizes)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, depth: int, category_sizes: Sequence[int]
    ) -> "NeighborIndex":
        ship_package(spark)
        points, *centroids = (
            spark.read.parquet(path) for path in _table_paths(folder, depth)
        )
        return cls(points, centroids, category_sizes)

    def save(self, folder: str) -> None:
        for table, path in zip(
            [self.points, *self.centres], _table_paths(folder, len(self.centres))
        ):
            write_files(table, path)

    def search(
        self, queries: DataFrame, count: int, metric: str, reach: float
    ) -> DataFrame:
        """Return each query's ``neighbors`` as (distance, row_key, label), sorted by distance and then by key.

        ``queries`` must have a unique binary ``query`` key, ``numbers``, ``codes`` and the ``fold`` to exclude.
        """
        search = _Search(
            count,
            {"euclidean": False, "manhattan": True}[metric],
            reach,
            np.array(self.category_sizes),
        )
        # Assign new attribute IDs: Spark prunes the wrong columns when both sides of a cogroup share a source table.
        points = self.points.toDF(*self.points.columns)
        queries = materialize(
            queries.selectExpr(
                "query", "numbers", "codes", "fold", "0L AS cell", "0D AS slack"
            )
        )
        for centroids in self.centres:
            queries = _route_to_child_cells(queries, centroids, "query")
        leaf_tiling = Tiling.find(queries, points, "cell")
        reset_to_root = {
            "cell": F.expr("0L"),
            "slack": F.col("straight") * reach + 1e-9,
        }
        queries = materialize(
            _with_search_radius(queries, points, leaf_tiling, search).withColumns(
                reset_to_root
            )
        )
        for centroids in self.centres[:-1]:
            queries = _route_to_child_cells(queries, centroids, "query")
        matches = self._search_siblings(
            queries, leaf_tiling.hot_right.scatter(points, "row_key"), search
        )
        nearest = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, count
        )
        return (
            matches.repartition("query")
            .groupBy("query")
            .agg(nearest.alias("neighbors"))
        )

    def _search_siblings(
        self, queries: DataFrame, points: DataFrame, search: "_Search"
    ) -> DataFrame:
        """Search the children of each query's ``cell``. Tiles hold whole child cells or whole chunks of skewed ones."""
        spark = queries.sparkSession
        chunk_rows = configured_chunk_rows(queries.sparkSession)
        key_exprs = (
            f"shiftright(cell, {_CHILD_BITS}) AS cell",
            "cell AS child",
            f"xxhash64(cell, {CHUNK_COLUMN}) AS part",
        )
        points = points.selectExpr(
            "row_key", "label", "fold", "numbers", "codes", *key_exprs
        )
        tiling = Tiling(
            HotKeys.find(queries, ["cell"], chunk_rows // 2),
            HotKeys.find(points, ["cell"], chunk_rows),
        )
        index_side = tiling.place_right(points, "part").drop("part")
        if self.centres:
            index_side = index_side.unionByName(
                tiling.place_everywhere(self.centres[-1]), allowMissingColumns=True
            )
        # An explicit partition count stops AQE from coalescing tiles because their input is small.
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism,
        )
        sides = tiling.place_left(queries, "query"), index_side
        query_side, index_side = (
            side.repartition(num_partitions, *tiling.columns).groupBy(*tiling.columns)
            for side in sides
        )
        return query_side.cogroup(index_side).applyInArrow(
            lambda left, right: search.in_tile(left, right), _NEIGHBORS_SCHEMA
        )


def _with_search_radius(
    queries: DataFrame, points: DataFrame, tiling: Tiling, search: "_Search"
) -> DataFrame:
    """Add the distance bounds from :meth:`_Search.at_home`.

    Any subset of points gives valid upper bounds, so one chunk of a skewed cell is enough.
    """
    sides = tiling.place_left(queries, "query"), tiling.place_right(points, "row_key")
    query_side, index_side = (
        side.where(f"{TILE_COLUMNS[1]} = 0" if tiling else "true").groupBy(
            *tiling.columns
        )
        for side in sides
    )
    output_schema = queries.selectExpr(
        "*", "0D AS radius", "0D AS straight"
    ).schema.toNullable()

    def add_bounds(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        return search.at_home(cell_queries, cell_points).select(output_schema.names)

    return query_side.cogroup(index_side).applyInArrow(add_bounds, output_schema)


def _table_paths(folder: str, depth: int) -> list[str]:
    return [
        posixpath.join(folder, f"{name}.parquet")
        for name in ["points", *(f"centres_{n}" for n in range(depth))]
    ]


def _routing_coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Build dense routing coordinates. High-cardinality columns are bucketed, which can only shorten a distance."""
    numbers = to_matrix(rows["numbers"])
    codes = to_matrix(rows["codes"])
    offsets = numbers.shape[1] + _MAX_CATEGORY_BUCKETS * np.arange(codes.shape[1] + 1)
    coords = np.zeros((len(rows), offsets[-1]))
    coords[:, : offsets[0]] = numbers
    np.put_along_axis(coords, offsets[:-1] + codes % _MAX_CATEGORY_BUCKETS, 1, axis=1)
    return coords


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Fit the child centroids of one cell with k-means, with k proportional to the cell's sample size."""
    coords = _routing_coordinates(sample.sort_by("row_key"))
    cell = sample["cell"][0].as_py()
    k = min(math.ceil(len(coords) / SAMPLES_PER_CENTROID), 2**_CHILD_BITS)
    seeds = np.unique(np.random.default_rng(0).choice(coords, k, replace=False), axis=0)
    centroids = run_lloyd_iterations(coords, seeds, steps=8)
    cluster_sizes = np.bincount(
        squared_distances(coords, centroids).argmin(axis=1), minlength=len(centroids)
    )
    centroids = centroids[
        cluster_sizes >= min(MIN_SAMPLES_PER_CENTROID, cluster_sizes.max())
    ]
    child_ids = (cell << _CHILD_BITS) + np.arange(len(centroids))
    return pa.table(
        {
            "cell": np.full(len(centroids), cell),
            "child": child_ids,
            "centre": list(centroids),
        }
    )


def _route_to_child_cells(
    rows: DataFrame, centroids: DataFrame, row_id: str
) -> DataFrame:
    """Route each row to its nearest child cell and to every child whose boundary is closer than its ``slack``."""
    columns = rows.columns
    cell_col_idx = columns.index("cell")

    def route_cell(cell_rows: pa.Table, children: pa.Table) -> pa.Table:
        cell_rows = cell_rows.select(columns)
        children = children.sort_by("child")
        child_centroids = to_matrix(children["centre"])
        child_ids = children["child"].to_numpy()
        routed = []
        for batch, probe_mask in _iter_cell_assignments(cell_rows, child_centroids):
            row_idx, child_idx = np.nonzero(probe_mask)
            routed.append(
                batch.take(row_idx).set_column(
                    cell_col_idx,
                    batch.field(cell_col_idx),
                    pa.array(child_ids[child_idx]),
                )
            )
        return pa.Table.from_batches(routed, cell_rows.schema)

    salted, replicated, keys = salt_hot_keys(rows, centroids, ["cell"], row_id)
    return materialize(
        salted.groupBy(*keys)
        .cogroup(replicated.groupBy(*keys))
        .applyInArrow(route_cell, rows.schema)
    )


def _iter_cell_assignments(
    rows: pa.Table, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of rows, each with a boolean (row, centroid) mask of the cells to probe."""
    centroid_distances = np.maximum(
        np.sqrt(squared_distances(centroids, centroids)), 1e-12
    )
    for batch in filter(len, rows.to_batches(4096)):
        sq_distances = squared_distances(_routing_coordinates(batch), centroids)
        nearest = sq_distances.argmin(axis=1)
        boundary_distances = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
        ) / (2 * centroid_distances[nearest])
        probe_mask = boundary_distances < batch["slack"].to_numpy()[:, None]
        probe_mask[np.arange(len(batch)), nearest] = True
        yield batch, probe_mask


@dataclass(frozen=True)
class _Search:
    """Executor-side search within one tile. ``unseen`` holds each categorical feature's code for unseen values."""

    count: int
    is_manhattan: bool
    reach: float
    unseen: np.ndarray

    def at_home(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Add a ``radius`` that contains ``count`` points, and ``straight``, their maximum Euclidean distance."""
        radius, euclidean_radius = np.full((2, len(queries)), np.inf)
        if len(queries) and len(points) >= self.count:
            points = points.sort_by("row_key")
            query_coords = _routing_coordinates(queries)
            point_coords = _routing_coordinates(points)
            active_dims = np.flatnonzero(
                query_coords.any(axis=0) | point_coords.any(axis=0)
            )
            groups = PointGroups(point_coords.take(active_dims, axis=1))
            batch_size = _PAIRS_PER_BATCH // len(points) + 1
            for batch_slice in (
                slice(start, start + batch_size)
                for start in range(0, len(queries), batch_size)
            ):
                batch = queries[batch_slice]
                pairs = groups.pairs(
                    query_coords[batch_slice].take(active_dims, axis=1),
                    np.full(len(batch), np.nan),
                    0,
                    self.count,
                )
                query, point, distance, euclidean = self._distances(
                    batch, points, pairs
                )
                distance_matrix = np.full((len(batch), len(points)), np.inf)
                max_euclidean = np.zeros(len(batch))
                distance_matrix[query, point] = distance
                radius[batch_slice] = kth_distance = np.partition(
                    distance_matrix, self.count - 1
                )[:, self.count - 1]
                np.maximum.at(
                    max_euclidean, query, euclidean * (distance <= kth_distance[query])
                )
                euclidean_radius[batch_slice] = np.where(
                    np.isinf(kth_distance), np.inf, max_euclidean
                )
        return queries.append_column("radius", pa.array(radius)).append_column(
            "straight", pa.array(euclidean_radius)
        )

    def in_tile(self, queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        """Return each query's nearest points within its ``radius``.

        ``index_rows`` contains the tile's points and the centroids of all sibling cells.
        """
        is_point = index_rows["row_key"].is_valid()
        queries, points = (
            queries.combine_chunks(),
            index_rows.filter(is_point).sort_by("child").combine_chunks(),
        )
        if not (len(queries) and len(points)):
            return _NEIGHBORS_ARROW_SCHEMA.empty_table()
        cells, cell_offsets = np.unique(points["child"].to_numpy(), return_index=True)
        probe_mask = np.ones((len(queries), len(cells)), bool)
        if len(
            centroids := index_rows.filter(index_rows["row_key"].is_null()).sort_by(
                "child"
            )
        ):
            centroid_idx = np.searchsorted(centroids["child"].to_numpy(), cells)
            probe_mask = np.vstack(
                [
                    mask[:, centroid_idx]
                    for _, mask in _iter_cell_assignments(
                        queries, to_matrix(centroids["centre"])
                    )
                ]
            )

        keys = points["row_key"].to_numpy()
        radius = queries["radius"].to_numpy()
        matches = []
        for pairs in self._candidates(queries, points, cell_offsets, probe_mask):
            query, point, distance, _ = self._distances(queries, points, pairs)
            in_radius = distance <= radius[query]
            matches.append(
                self._nearest(
                    query[in_radius], point[in_radius], distance[in_radius], keys
                )
            )
        query, point, distance = self._nearest(
            *map(np.concatenate, zip(*matches)), keys
        )
        matched_queries, offsets = np.unique(query, return_index=True)
        columns = [distance, keys[point], points["label"].to_numpy()[point]]
        neighbors = pa.StructArray.from_arrays(
            columns, ["distance", "row_key", "label"]
        )
        neighbors_by_query = pa.ListArray.from_arrays(
            np.append(offsets, len(query)), neighbors
        )
        return pa.table(
            [queries["query"].take(matched_queries), neighbors_by_query],
            schema=_NEIGHBORS_ARROW_SCHEMA,
        )

    def _candidates(
        self,
        queries: pa.Table,
        points: pa.Table,
        cell_offsets: np.ndarray,
        probe_mask: np.ndarray,
    ) -> Iterator[Pairs]:
        """Yield batches of candidate (query, point) pairs from the probed cells, prefiltered by a matrix product."""
        bound = queries["straight"].to_numpy() ** 2
        radius = queries["radius"].to_numpy()
        if self.is_manhattan:
            # Squared Euclidean distance exceeds Manhattan distance only if a coordinate differs by more than 1,
            # and never exceeds the squared Manhattan distance.
            bound = np.maximum(
                np.maximum(bound, radius), radius**2 if self.reach >= 1 else 0
            )
        # Widen the bound: coordinates include an indicator for unseen values, but the true distance does not.
        bound = np.minimum(
            bound
            + (to_matrix(queries["codes"]) == self.unseen).sum(axis=1)
            + _ROUNDING_TOLERANCE,
            1e30,
        )
        query_terms = self._terms(queries, bound * (1 + _ROUNDING_TOLERANCE))
        point_terms = self._terms(points, 0)
        point_terms[:, -2:] = point_terms[:, [-1, -2]]
        buffer = [(cell_offsets[:0], cell_offsets[:0])]
        pair_count = 0
        for offset, cell, cell_queries in zip(
            cell_offsets,
            np.split(point_terms, cell_offsets[1:]),
            map(np.flatnonzero, probe_mask.T),
        ):
            query_projection, point_projection = self._narrowing(cell)
            projected_points = point_projection.T @ cell.T
            for batch in np.array_split(
                cell_queries, len(cell_queries) * len(cell) // _PAIRS_PER_BATCH + 1
            ):
                if pair_count >= _PAIRS_PER_BATCH:
                    yield tuple(map(np.concatenate, zip(*buffer)))
                    buffer, pair_count = [], 0
                margin = query_terms[batch] @ query_projection @ projected_points
                matched_queries = np.flatnonzero(margin.max(axis=1) >= 0)
                query, point = np.divmod(
                    np.flatnonzero(margin[matched_queries] >= 0), len(cell)
                )
                buffer.append((batch[matched_queries[query]], offset + point))
                pair_count += len(query)
        yield tuple(map(np.concatenate, zip(*buffer)))

    @property
    def _widths(self) -> np.ndarray:
        return np.minimum(self.unseen + 1, _MAX_CATEGORY_BUCKETS).astype(int)

    def _narrowing(self, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build query and point projections for one cell that reduce dimensions but never lower a pair's dot product.

        A cell has few frequent category values. Rare values share one dimension and absent values are dropped. The
        most frequent value is also dropped, since a point has it exactly when it has no other.
        """
        basis = np.eye(cell.shape[1], dtype=np.float32)
        frequencies = cell.mean(axis=0)
        offset = -2 - self._widths.sum()
        query_axes = [basis[-1], *basis[:offset]]
        point_axes = [basis[-1], *basis[:offset]]
        constant = basis[-2]
        for width in self._widths:
            mode, *others = offset + np.argsort(-frequencies[offset : offset + width])
            rare = [
                value for value in others if 0 < frequencies[value] < _RARE_FRACTION
            ]
            for values in filter(
                None,
                [
                    rare,
                    *(
                        [value]
                        for value in others
                        if frequencies[value] >= _RARE_FRACTION
                    ),
                ],
            ):
                point_axes.append(basis[values].sum(axis=0))
                query_axes.append(point_axes[-1] - basis[mode])
            constant = constant + basis[mode]
            offset = offset + width
        return np.column_stack([*query_axes, constant]), np.column_stack(
            [*point_axes, basis[-2]]
        )

    def _terms(self, rows: pa.Table, bound: np.ndarray | float) -> np.ndarray:
        """Build augmented vectors: coordinates without unused indicators, (``bound`` - squared norm) / 2, and a 1."""
        widths = self._widths
        codes = to_matrix(rows["codes"]) % _MAX_CATEGORY_BUCKETS
        indicators = (
            column[:, None] == np.arange(width)
            for column, width in zip(codes.T, widths)
        )
        numbers = to_matrix(rows["numbers"])
        bias = (
            bound
            - (1 - _ROUNDING_TOLERANCE)
            * ((numbers * numbers).sum(axis=1) + len(widths))
        ) / 2
        return np.hstack(
            [numbers, *indicators, bias[:, None], np.ones((len(rows), 1))],
            dtype=np.float32,
        )

    def _distances(
        self, queries: pa.Table, points: pa.Table, pairs: Pairs
    ) -> tuple[np.ndarray, ...]:
        """Return query index, point index, distance and Euclidean distance for the ``pairs`` whose folds differ."""
        (query, point), codes = pairs, to_matrix(queries["codes"])
        is_cross_fold = (
            queries["fold"].to_numpy()[query] != points["fold"].to_numpy()[point]
        )
        query = query[is_cross_fold]
        point = point[is_cross_fold]
        mismatches = (
            codes.take(query, axis=0) != to_matrix(points["codes"]).take(point, axis=0)
        ).sum(axis=1)
        # A category mismatch flips two one-hot indicators, or one if the query's value is unseen.
        one_hot_distance = 2.0 * mismatches - (codes == self.unseen).sum(axis=1)[query]
        diffs = to_matrix(queries["numbers"]).take(query, axis=0) - to_matrix(
            points["numbers"]
        ).take(point, axis=0)
        euclidean = np.sqrt(one_hot_distance + np.einsum("ij,ij->i", diffs, diffs))
        # Round to 12 decimals so that distances differing only by floating-point noise are treated as ties.
        distance = (
            one_hot_distance + np.einsum("ij->i", np.abs(diffs))
            if self.is_manhattan
            else euclidean
        ).round(12)
        return query, point, distance, euclidean

    def _nearest(
        self,
        query: np.ndarray,
        point: np.ndarray,
        distance: np.ndarray,
        keys: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``count`` matches, ordered by distance and then by the point's key."""
        order = np.lexsort((keys[point], distance, query))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order])
            < self.count
        ]
        return query[top_k], point[top_k], distance[top_k]
