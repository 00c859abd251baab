"""Helpers for processing documents in size-bounded Arrow batches and shuffling small records in bulk."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.llm.arrays import find_runs
from staylens.runtime import ship_package

SLICE_BYTES = 2**20
OUTPUT_ROWS = 4096
# Number of records a task buffers before map-side aggregation and shuffle. Also the approximate bucket size.
CHUNK_RECORDS = 2**19

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def select_text_bytes(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, dropping rows with a null id."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).where("doc_id IS NOT NULL")


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Apply :func:`select_text_bytes` and keep the maximum text per id. The result is partitioned by id."""
    return select_text_bytes(docs_df).groupBy("doc_id").agg(F.max("text").alias("text"))


def estimate_word_count(docs_df: DataFrame) -> int:
    """Estimate the total word count, assuming six bytes per word. Only used to size buckets."""
    return (docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6


def iter_slices(
    batch: pa.RecordBatch | pa.Array, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a batch into slices of about ``size`` bytes. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > 1.5 * size:
        yield from iter_slices(batch.slice(0, len(batch) // 2), size)
        yield from iter_slices(batch.slice(len(batch) // 2), size)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. It takes an iterator of Arrow slices and yields lists of columns."""
    ship_package(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each slice independently. A stateless variant of :func:`map_partitions`."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def iter_row_groups(
    slices: Iterable[pa.RecordBatch], key_count: int
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield (key, non-key values of each row) groups from a partition sorted by its first ``key_count`` columns."""
    rows = (
        row
        for batch in slices
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for key, group in groupby(rows, lambda row: row[:key_count]):
        yield key, (row[key_count:] for row in group)


def rows_to_column_batches(
    rows: Iterable[tuple], batch_size: int = OUTPUT_ROWS
) -> Iterator[Columns]:
    """Transpose rows into lists of columns, ``batch_size`` rows at a time."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield list(zip(*chunk))


def shuffle_records(
    df: DataFrame,
    dtype: np.dtype,
    expected: int,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    combine: Callable[[np.ndarray], np.ndarray],
    reduce: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle many small records by ``key``, packing them into binary blocks to avoid Spark's per-row overhead.

    ``extract`` builds records from a slice. ``combine`` pre-aggregates each chunk before the shuffle and must reduce
    hot keys. ``reduce`` processes one bucket. The bucket count grows with ``expected`` to keep bucket size bounded.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(4 * num_partitions, math.ceil(expected / CHUNK_RECORDS))
    arrow_schema = _resolve_arrow_schema(schema)

    def pack_buckets(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for records in map(combine, _iter_chunks(map(extract, slices))):
            bucket_ids = (records["key"] % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            starts, _ = find_runs(bucket_ids[order])
            # Transpose the bytes (byte 0 of every record, then byte 1, ...) so the shuffle data compresses well.
            parts = np.split(
                records.view(np.uint8).reshape(-1, dtype.itemsize).take(order, axis=0),
                starts[1:],
            )
            yield bucket_ids[order[starts]], [part.T.tobytes() for part in parts]

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        parts = [
            np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1)
            for part in bucket["records"].to_pylist()
        ]
        records = np.frombuffer(np.concatenate(parts, axis=1).T.tobytes(), dtype)
        return pa.Table.from_batches([_to_record_batch(reduce(records), arrow_schema)])

    return (
        map_partitions(df, pack_buckets, "bucket long, records binary")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _iter_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, record_count = [], 0
    for part in parts:
        buffer.append(part)
        record_count += len(part)
        if record_count >= CHUNK_RECORDS:
            yield np.concatenate(buffer)
            buffer, record_count = [], 0
    if record_count:
        yield np.concatenate(buffer)
