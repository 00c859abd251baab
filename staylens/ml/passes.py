"""Aggregate statistics for multiple model fits in a single pass over the data."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staylens.ml.centres import to_list_array, to_matrix
from staylens.runtime import ship_package


def sum_by_fit(
    df: DataFrame, compute_stats: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``compute_stats``, which returns one matrix row per fit, over all Arrow batches of ``df``.

    Each task sums its own batches. The partial sums are grouped by fit and merged in task order for determinism.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(compute_stats, filter(len, batches)))
        if np.ndim(sums):
            partition_ids = np.full(len(sums), TaskContext.get().partitionId())
            yield pa.record_batch(
                {
                    "fit": np.arange(len(sums)),
                    "task": partition_ids,
                    "sums": to_list_array(sums),
                }
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        sums = to_matrix(partial_sums.sort_by("task")["sums"]).sum(
            axis=0, keepdims=True
        )
        return pa.table({"fit": partial_sums["fit"][:1], "sums": to_list_array(sums)})

    ship_package(df.sparkSession)
    coalesced = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    partial_sums = coalesced.mapInArrow(
        sum_partition, "fit long, task long, sums array<double>"
    )
    totals = partial_sums.groupBy("fit").applyInArrow(
        merge_partial_sums, "fit long, sums array<double>"
    )
    return to_matrix(totals.toArrow().sort_by("fit")["sums"])
