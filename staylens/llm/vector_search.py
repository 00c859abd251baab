"""Approximate maximum inner product search (MIPS) using collision counting.

Vectors are grouped by norm and hash-partitioned into shards of bounded size, and queries are partitioned into blocks.
Each (shard, block) tile is processed in one task, which indexes the shard, computes exact scores for candidates with
enough collisions, and emits its top-k. No vectors are broadcast, no training is needed, and duplicate vectors are
distributed like any others.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.collisions import CollisionIndex
from staylens.operators.skew import size_aware_lookup_join
from staylens.runtime import materialize, ship_package

# Maximum ratio between the largest and smallest vector norm in a shard.
LENGTH_RATIO = 1.25
_LENGTH_CLASS_KEY = ["dimensions", "length_class"]
_TILE_KEY = [*_LENGTH_CLASS_KEY, "shard", "block"]
_CandidateSelector = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    projections: int = 192,
    candidates_per_neighbor: int = 8,
    shard_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``count`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision.
    Ties go to the smaller ID, and a query never matches its own ID. In each shard the search radius grows until at
    least ``candidates_per_neighbor * count`` candidates are scored. More candidates or ``projections`` improve recall.

    Rows with a null ID are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate IDs keep the maximum embedding, other columns are
    ignored, and the result is empty if either input is empty.
    """

    def select_candidates(shard: np.ndarray, block: np.ndarray) -> list[np.ndarray]:
        return CollisionIndex(shard, projections, seed).candidates(
            block, candidates_per_neighbor * count + 1
        )

    return _search(vectors, queries, count, shard_rows, select_candidates)


def measure_recall(
    neighbors: DataFrame, vectors: DataFrame, queries: DataFrame, count: int = 20
) -> float:
    """Return the recall of ``neighbors`` against an exact brute-force search over the same shards."""
    exact = _search(
        vectors,
        queries,
        count,
        8192,
        lambda shard, block: [np.arange(len(shard))] * len(block),
    )
    joined = exact.join(
        neighbors.selectExpr("query_id", "vec_id", "1 AS is_found"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(avg(coalesce(is_found, 0)), 1)").first()[0]


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    df = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return df.withColumn("dimensions", F.size("embedding"))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    shard_rows: int,
    selector: _CandidateSelector,
) -> DataFrame:
    ship_package(vectors.sparkSession)
    norm_sql = "aggregate(embedding, 0D, (length, x) -> hypot(length, x))"
    length_class = F.expr(f"floor(log({LENGTH_RATIO}, {norm_sql}) + 0.5)")
    vectors = materialize(
        _filter_valid_embeddings(vectors).withColumn("length_class", length_class)
    )
    shard_counts = vectors.groupBy(*_LENGTH_CLASS_KEY).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    shard_counts = materialize(shard_counts)
    queries = materialize(_filter_valid_embeddings(queries))
    num_blocks = max(math.ceil(queries.count() / shard_rows), 1)
    num_tiles = num_blocks * (shard_counts.agg(F.sum("shards")).first()[0] or 1)

    shards = size_aware_lookup_join(
        vectors, shard_counts, _LENGTH_CLASS_KEY, "vec_id", "inner"
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), shards) AS shard",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS block",
    )
    query_blocks = size_aware_lookup_join(
        queries, shard_counts, ["dimensions"], "vec_id", "inner"
    ).selectExpr(
        "*",
        "explode(sequence(0L, shards - 1)) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}L) AS block",
    )
    # Tiles are small but compute-heavy, so set an explicit partition count to keep AQE from coalescing them.
    shards, query_blocks = (
        df.toDF(*df.columns).repartition(2 * num_tiles, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (shards, query_blocks)
    )
    tile_top_k = shards.cogroup(query_blocks).applyInArrow(
        lambda shard, block: _search_tile(shard, block, count, selector),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, count: int, selector: _CandidateSelector
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard)
        queries = _to_embedding_matrix(block)
        for query_id, query, candidate_idx in zip(
            block["vec_id"].to_numpy(), queries, selector(vectors, queries)
        ):
            candidate_idx = candidate_idx[ids[candidate_idx] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so that equal vectors tie exactly.
            scores = (vectors[candidate_idx] * query).sum(axis=1)
            top_k = np.lexsort((ids[candidate_idx], -scores))[:count]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidate_idx[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
