"""Cluster runtime utilities for all jobs: shared storage, checkpointing and concurrent Spark actions."""

import io
import posixpath
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.sources import files

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all machines share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="staylens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's output."""
    return posixpath.join(
        get_shared_dir(spark), "staylens", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so later actions reuse the result, even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store_columns(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so later reads can prune columns. Row order is not preserved."""
    path = new_run_dir(rows.sparkSession, "columns")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Use for large steps whose results are stored."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling the group cancels their jobs too.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, which needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package with ``addPyFile`` so executors can import it without installing it."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to:
            return
        buffer = io.BytesIO()
        package_root = resources.files(__package__)
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_source_files(package_root, __package__):
                zip_file.writestr(name, source)
        path = f"{new_run_dir(spark, 'package')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
