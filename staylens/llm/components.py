"""Connected components of a graph stored as an edge list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.runtime import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every non-root node; ``component`` is the root, its smallest reachable node.

    The first two columns of ``edges`` are the endpoints. Each iteration hooks a node's smaller neighbours onto their
    minimum, and shortcuts the node to that minimum's own smallest neighbour (pointer jumping). The edge count never
    grows and path lengths halve, so the graph converges to stars in a few iterations. Minima are pre-aggregated, and
    both sides of every join are materialized, which lets adaptive query execution split the skewed partitions of
    high-degree nodes.
    """
    endpoint_cols = edges.columns[:2]
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    ).filter("node > parent")
    edges = materialize(edges.distinct())
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_TASK),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        edges = edges.coalesce(num_partitions)
        min_parents = materialize(
            edges.groupBy("node")
            .agg(F.min("parent").alias("least"))
            .coalesce(num_partitions)
        )
        hooked = (
            edges.join(min_parents, "node")
            .filter("parent != least")
            .coalesce(num_partitions)
        )
        shortcuts = min_parents.join(
            min_parents.toDF("least", "beyond"), "least", "left"
        ).coalesce(num_partitions)
        edges = materialize(
            hooked.selectExpr(
                "parent AS node", "least AS parent", "true AS has_moved"
            ).union(
                shortcuts.selectExpr(
                    "node", "coalesce(beyond, least)", "beyond IS NOT NULL"
                )
            )
        )
        if not edges.filter("has_moved").count():
            return edges.selectExpr("node", "parent AS component")
