"""Resolves tables by name in a data folder, and writes timestamped snapshots and reports to it."""

import logging
import posixpath
import re
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import conform_to_schema
from staylens.sources import files
from staylens.sources.formats import (
    SUCCESS_MARKER,
    FORMATS,
    infer_format,
    read_files,
    write_files,
)
from staylens.sources.schemas import RAW_SOURCES, STORED_TABLES, TableSpec
from staylens.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_TIMESTAMP_PATTERN = r"[0-9]{8}_[0-9]{6}_[0-9]{6}"
_SNAPSHOT_NAME_RE = re.compile(rf"{_TIMESTAMP_PATTERN}\.({'|'.join(FORMATS)})")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_timestamp() -> str:
    """Return the current UTC time as a string that sorts chronologically."""
    return f"{utc_now():%Y%m%d_%H%M%S_%f}"


def extract_run_timestamp(path: str) -> str:
    """Return the run timestamp in a snapshot or report name, or an empty string, which sorts before any run."""
    match = re.search(_TIMESTAMP_PATTERN, posixpath.basename(path))
    return match.group() if match else ""


def delivery_filename_pattern(source: str) -> str:
    """Return the regex for delivery filenames: ``<source>_yyyyMMdd_HHmmss.csv``."""
    return rf"{re.escape(source)}_[0-9]{{8}}_[0-9]{{6}}\.csv"


class DataFolder:
    """A catalog of the tables under one path. A table ``name`` resolves to the first of these that exists:

    1. a versioned table, ``name/versions/``
    2. the latest complete snapshot, ``name/<run timestamp>.<format>/``
    3. the latest delivery, ``name_yyyyMMdd_HHmmss.csv``
    4. ``name.parquet``, ``name.csv`` or ``name.json``
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __contains__(self, name: str) -> bool:
        return self.table(name).current() is not None or self.locate(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table. Stored tables are conformed to their full declared schema; raw sources keep their own columns."""
        stored_spec = None if name in RAW_SOURCES else STORED_TABLES.get(name)
        table = self.table(name)
        if table.current() is not None:
            return (
                conform_to_schema(table.read(), stored_spec.schema)
                if stored_spec
                else table.read()
            )
        path = self.locate(name)
        if path is None:
            raise FileNotFoundError(f"no table {name} in {self.path}")
        if stored_spec is None:
            return read_files(self.spark, path, RAW_SOURCES.get(name))
        if infer_format(path) == "parquet":
            return self.spark.read.schema(stored_spec.schema).parquet(path)
        return conform_to_schema(
            read_files(self.spark, path, stored_spec), stored_spec.schema
        )

    def child(self, *parts: str) -> str:
        """Join ``parts`` onto the folder's path."""
        return posixpath.join(self.path, *parts)

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the versioned table ``name``, which may not exist yet."""
        return VersionedTable(self.spark, self.child(name))

    def locate(self, name: str) -> str | None:
        """Return the path of the latest snapshot, delivery or plain file for ``name``, skipping incomplete snapshots."""
        for entry in reversed(files.list_names(self.spark, self.child(name))):
            if _SNAPSHOT_NAME_RE.fullmatch(entry) and files.exists(
                self.spark, self.child(name, entry, SUCCESS_MARKER)
            ):
                return self.child(name, entry)
        entries = files.list_names(self.spark, self.path, prefix=name)
        deliveries = [
            entry
            for entry in entries
            if re.fullmatch(delivery_filename_pattern(name), entry)
        ]
        plain_files = [
            f"{name}.{extension}"
            for extension in FORMATS
            if f"{name}.{extension}" in entries
        ]
        return next(
            (self.child(entry) for entry in deliveries[-1:] + plain_files), None
        )

    def create_table(
        self, spec: TableSpec, seed_folder: "DataFolder | None" = None
    ) -> VersionedTable:
        """Create a versioned table if it does not exist, seeded with the table's rows in ``seed_folder``, if any.

        Existing Parquet files are referenced in place rather than copied, and are never modified.
        """
        table = self.table(spec.name)
        seed_folder = seed_folder or self
        if table.current() is not None:
            return table
        seed_table = seed_folder.table(spec.name)
        if version := seed_table.current():
            table.create_if_absent(
                version.schema,
                [seed_table.location_of(folder) for folder in version.folders],
            )
        elif (path := seed_folder.locate(spec.name)) and infer_format(
            path
        ) != "parquet":
            table.replace(seed_folder[spec.name])
        else:
            table.create_if_absent(spec.schema, [path] if path else [])
        return table

    def write_snapshot(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> str:
        """Write ``df`` as the latest snapshot of ``name`` and return its path. Older snapshots are retained."""
        path = self.child(name, f"{new_run_timestamp()}.{file_format}")
        write_files(df, path, compression)
        log.info("wrote %s", path)
        return path

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet snapshot and read it back to avoid recomputing ``df``."""
        return self.spark.read.schema(df.schema).parquet(self.write_snapshot(name, df))

    def write_report(self, name: str, content: dict[str, Any]) -> str:
        """Write a small timestamped JSON report with an added ``written_at`` field, and return its path."""
        path = self.child(f"{name}_{new_run_timestamp()}.json")
        files.write_json(
            self.spark, path, {"written_at": utc_now().isoformat(), **content}
        )
        log.info("wrote %s", path)
        return path

    def newest_report(self, name: str) -> str | None:
        """Return the path of the latest report written by :meth:`write_report` for ``name``, if any."""
        pattern = re.compile(rf"{re.escape(name)}_{_TIMESTAMP_PATTERN}\.json")
        reports = list(
            filter(
                pattern.fullmatch, files.list_names(self.spark, self.path, prefix=name)
            )
        )
        return self.child(reports[-1]) if reports else None

    def read_report(self, name: str) -> dict[str, Any] | None:
        """Read the latest report for ``name``, if any."""
        path = self.newest_report(name)
        return files.read_json(self.spark, path) if path else None


def get_latest_delivery(df: DataFrame, source: str) -> DataFrame:
    """Return the rows of the latest delivery: the greatest ``source_file`` that matches the filename pattern.

    The filename is collected first so that the second scan can skip other files using Parquet statistics.
    """
    matching_df = df.filter(
        F.col("source_file").rlike(rf"\A{delivery_filename_pattern(source)}\z")
    )
    latest_file = matching_df.agg(F.max("source_file")).first()[0]
    if latest_file is None:
        log.warning("no delivery of %s is properly named", source)
        return df.filter(F.lit(False))
    return df.filter(F.col("source_file") == latest_file)
