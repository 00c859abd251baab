"""Shared test helpers."""

import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from staylens.operators.skew import CHUNK_ROWS_SETTING
from staylens.runtime import create_local_df
from staylens.sources.schemas import RAW_SOURCES, STORED_TABLES

SPECS = {**STORED_TABLES, **RAW_SOURCES}


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's declared schema, filling missing columns with null."""
    schema = SPECS[name].schema
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_table(
    path: Path, name: str, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    """Write one Parquet file with the table's declared schema, excluding the columns in ``without``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SPECS[name].schema)).drop_columns(
            list(without)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SPECS:
            if os.path.exists(path := os.path.join(data_dir, f"{name}.parquet")):
                conn.read_parquet(path).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a 1e-9 tolerance for floats."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in [n for n in actual.column_names if n not in float_columns]
        + float_columns
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def override_hot_key_threshold(spark: SparkSession, threshold: int):
    """Treat keys with more than ``threshold`` rows as hot, so small tables exercise the skew-handling code paths."""
    return setting(spark, CHUNK_ROWS_SETTING, str(threshold))
