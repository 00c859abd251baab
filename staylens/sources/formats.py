"""CSV, JSON and Parquet readers and writers configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from staylens.functions.columns import conform_to_schema, snake_case
from staylens.sources.schemas import TableSpec

FORMATS = ("parquet", "csv", "json")
SUCCESS_MARKER = "_SUCCESS"
# Set to false if no source CSV value contains a line break. Large source files can then be split across tasks.
CSV_MULTILINE_CONF_KEY = "spark.staylens.csvLineBreaks"

# Multiline CSV files are not splittable (one task reads each file), so cap the number of rows per file.
ROWS_PER_CSV_FILE = 1_000_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        **_CSV_DIALECT,
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": ROWS_PER_CSV_FILE,
    },
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": False},
}


def infer_format(path: str) -> str:
    """Infer the file format from the path's extension, defaulting to Parquet."""
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in FORMATS else "parquet"


def is_csv_multiline_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(CSV_MULTILINE_CONF_KEY, "true").lower() != "false"


def read_options(file_format: str, line_breaks: bool = True) -> dict:
    """Return reader options that match :func:`write_files`."""
    if file_format != "csv":
        return {}
    # An empty field is read as null regardless of nullValue. A sentinel that never occurs keeps "" as an empty string.
    return {**_CSV_DIALECT, "multiLine": line_breaks, "nullValue": uuid.uuid4().hex}


def write_files(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new folder in the format given by its extension, adding a success marker on completion."""
    file_format = infer_format(path)
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    if compression:
        writer = writer.option("compression", compression)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    spec: TableSpec | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a file or folder, applying the column names and types declared in ``spec``, if given.

    CSV and Parquet keep the columns actually present in the files, so that jobs can detect missing ones.
    Without a ``spec``, CSV and JSON schemas are inferred at the cost of an extra pass.
    """
    file_format = infer_format(path)
    reader = spark.read.format(file_format).options(
        **read_options(file_format, line_breaks)
    )
    if spec is None:
        df = reader.option("inferSchema", True).load(path)
        return df.toDF(*map(snake_case, df.columns))
    if file_format == "json":
        return reader.schema(spec.schema).load(path)
    source_df = reader.load(path)
    resolved_schema = StructType(
        [resolve_field(column, spec) for column in source_df.schema]
    )
    if file_format == "csv":
        return reader.schema(resolved_schema).load(path)
    if source_df.schema.simpleString() == resolved_schema.simpleString():
        return source_df
    return conform_to_schema(source_df.toDF(*resolved_schema.names), resolved_schema)


def resolve_field(source_field: StructField, spec: TableSpec) -> StructField:
    """Map a source column to its declared field. An undeclared column keeps its type and gets a normalized name."""
    name = snake_case(source_field.name)
    name = spec.header_aliases.get(name, name)
    return (
        spec.schema[name]
        if name in spec.schema.names
        else StructField(name, source_field.dataType)
    )
