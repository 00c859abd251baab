"""Versioned Parquet tables with atomic commits."""

import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylens.functions.columns import conform_to_schema
from staylens.runtime import create_local_df
from staylens.sources import files
from staylens.sources.formats import write_files


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: its schema, data folders and the writer's commit metadata (``note``)."""

    number: int
    schema: StructType
    folders: tuple[str, ...]
    note: Mapping[str, Any]


class VersionedTable:
    """A table of Parquet folders, tracked by one JSON manifest per version. Assumes a single writer at a time.

    Data is staged in a new folder and only becomes visible once the manifest is written, so a failed write
    leaves the table unchanged. Appending rows and adding columns never rewrite existing data. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table does not exist."""
        # Version numbers are contiguous, so exponential search finds the latest without listing an ever-growing folder.
        count, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_file(count + step - 1)):
                count, step = count + step, step * 2
            else:
                step //= 2
        if not count:
            return None
        manifest = files.read_json(self.spark, self._version_file(count - 1))
        return TableVersion(
            manifest["number"],
            StructType.fromJson(manifest["schema"]),
            tuple(manifest["folders"]),
            manifest["note"],
        )

    def create_if_absent(
        self, schema: StructType, external_paths: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist, referencing the Parquet data at ``external_paths`` in place."""
        if self.current() is None:
            self.commit(
                schema,
                [files.qualify_path(self.spark, path) for path in external_paths],
            )

    def read(self) -> DataFrame:
        """Read the current version. Columns added after a folder was written are null for its rows."""
        version = self._existing()
        if not version.folders:
            return create_local_df(self.spark, [], version.schema)
        return self.spark.read.schema(version.schema).parquet(
            *map(self.location_of, version.folders)
        )

    def replace(
        self, rows: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        self.commit(rows.schema, [self.stage(rows)], metadata)

    def append(
        self, rows: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``rows``, conformed to the table's current schema."""
        version = self._existing()
        self.commit(
            version.schema,
            [*version.folders, self.stage(conform_to_schema(rows, version.schema))],
            metadata,
        )

    def widen(self, schema: StructType) -> None:
        """Add any missing columns from ``schema``, placing each after the column that precedes it in ``schema``."""
        version = self._existing()
        merged_schema = merge_schemas(version.schema, schema)
        if merged_schema.names != version.schema.names:
            self.commit(merged_schema, version.folders, version.note)

    def stage(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new, uncommitted data folder and return its relative path for :meth:`commit`."""
        folder = posixpath.join("data", uuid.uuid4().hex)
        write_files(rows, self.location_of(folder))
        return folder

    def commit(
        self,
        schema: StructType,
        folders: Sequence[str],
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the next version by writing its manifest."""
        previous = self.current()
        version_number = previous.number + 1 if previous else 0
        manifest = {
            "number": version_number,
            "schema": schema.jsonValue(),
            "folders": list(folders),
            "note": dict(metadata or {}),
        }
        files.write_json(self.spark, self._version_file(version_number), manifest)

    def location_of(self, folder: str) -> str:
        """Return a data folder's full path. Manifests list the table's own folders by relative path, external ones by URI."""
        return folder if ":" in folder else posixpath.join(self.path, folder)

    def _version_file(self, version_number: int) -> str:
        return posixpath.join(self.path, "versions", f"{version_number:010d}.json")

    def _existing(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return version


def merge_schemas(current: StructType, target: StructType) -> StructType:
    """Return ``current`` extended with the new columns in ``target``. Raise ValueError if a column's type differs."""
    fields = list(current)
    position = 0
    for field in target:
        if field.name not in current.names:
            fields.insert(position, field)
        elif current[field.name].dataType != field.dataType:
            raise ValueError(
                f"cannot change the type of {field.name} to {field.dataType.simpleString()}"
            )
        position = [merged_field.name for merged_field in fields].index(field.name) + 1
    return StructType(fields)
