"""The file stream source and the base class for streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from staylens.functions.columns import conform_to_schema
from staylens.sources import files
from staylens.sources.folder import DataFolder
from staylens.sources.formats import (
    resolve_field,
    is_csv_multiline_enabled,
    read_options,
)
from staylens.sources.schemas import TableSpec


@dataclass(frozen=True)
class FileStreamSource:
    """A folder of incoming files. Without a ``poll_interval`` such as '1 minute', a job processes available files and stops."""

    folder: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Return a streaming DataFrame conformed to the declared schema.

        CSV columns are resolved from the header of the first file in name order; if there is none yet, they must match
        the declared schema. A file with a different header fails the stream rather than being misread.
        """
        options, source_schema = (
            read_options(self.file_format, is_csv_multiline_enabled(spark)),
            spec.schema,
        )
        filenames = (
            files.list_names(spark, self.folder) if self.file_format == "csv" else []
        )
        if first_file := next(
            (name for name in filenames if not name.startswith((".", "_"))), None
        ):
            source_schema = (
                spark.read.options(**options)
                .csv(posixpath.join(self.folder, first_file))
                .schema
                or source_schema
            )
        resolved_fields = [resolve_field(column, spec) for column in source_schema]
        read_schema = StructType(
            [
                StructField(name, column.dataType)
                for name, column in zip(source_schema.names, resolved_fields)
            ]
        )
        reader = spark.readStream.options(
            **options, enforceSchema=False, maxFilesPerTrigger=self.files_per_batch
        )
        stream_df = (
            reader.format(self.file_format).schema(read_schema).load(self.folder)
        )
        return conform_to_schema(
            stream_df.toDF(*(column.name for column in resolved_fields)), spec.schema
        )


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint in ``state_dir`` and resume from it on restart."""

    source: TableSpec

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = DataFolder(spark, state_dir)

    def start(self, file_source: FileStreamSource) -> StreamingQuery:
        trigger = (
            {"processingTime": file_source.poll_interval}
            if file_source.poll_interval
            else {"availableNow": True}
        )
        writer = self._sink(file_source.read(self.spark, self.source))
        return (
            writer.option("checkpointLocation", self.state.child("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def run(self, file_source: FileStreamSource) -> DataFrame:
        """Run the streaming query until it terminates, and return the :meth:`result`."""
        query = self.start(file_source)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    @abstractmethod
    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes incoming rows."""
