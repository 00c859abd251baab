"""Extract job: land source data unchanged as timestamped snapshots in the raw folder."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from staylens.operators.facilities import filter_successful_responses
from staylens.runtime import run_in_parallel
from staylens.sources.folder import DataFolder
from staylens.sources.formats import is_csv_multiline_enabled, infer_format, read_files
from staylens.sources.schemas import (
    FACILITY_RESPONSES,
    RAW_SOURCES,
    STRING,
    build_schema,
)

log = logging.getLogger(__name__)


def run_extract(
    spark: SparkSession,
    source_dir: str,
    raw_dir: str,
    names: Iterable[str] = RAW_SOURCES,
    compression: str = "none",
) -> DataFrame:
    """Land tabular sources as CSV and successful API responses as JSON, and return a profile of the landed data."""
    sources = DataFolder(spark, source_dir)
    raw = DataFolder(spark, raw_dir)
    available_sources = find_available_sources(sources, names)
    run_in_parallel(
        spark,
        [
            partial(_land_source, sources, raw, name, compression)
            for name in available_sources
        ],
    )
    return reduce(
        DataFrame.union,
        [_profile_landed_source(name, raw[name]) for name in available_sources],
    )


def find_available_sources(folder: DataFolder, names: Iterable[str]) -> list[str]:
    """Return the source names found in ``folder``. Warn for each missing source, and raise if all are missing."""
    available_sources = []
    for name in names:
        if name in folder:
            available_sources.append(name)
        else:
            log.warning("going on without %s, which is not in %s", name, folder.path)
    if not available_sources:
        raise FileNotFoundError(f"none of the sources is in {folder.path}")
    return available_sources


def _land_source(
    sources: DataFolder, raw: DataFolder, name: str, compression: str
) -> None:
    df, spec = sources[name], RAW_SOURCES[name]
    if spec is FACILITY_RESPONSES:
        raw.write_snapshot(name, filter_successful_responses(df), "json", compression)
        return
    path = sources.locate(name)
    is_csv = bool(path) and infer_format(path) == "csv"
    is_multiline = is_csv_multiline_enabled(raw.spark)
    if is_csv:
        # Read as strings so values that do not match their declared type are still landed and can be repaired later.
        df = read_files(
            raw.spark, path, replace(spec, schema=build_schema()), is_multiline
        )
    if spec.key not in df.columns:
        surrogate_key = F.monotonically_increasing_id().cast(
            spec.schema[spec.key].dataType
        )
        df = df.select(surrogate_key.alias(spec.key), "*")
    if is_csv and is_multiline:
        # A multiline CSV file is not splittable and is read by a single task, so rebalance to parallelize the write.
        df = df.hint("rebalance", spec.key)
    raw.write_snapshot(name, df, "csv", compression)


def _profile_landed_source(name: str, landed_df: DataFrame) -> DataFrame:
    """Compute the row count, non-empty value count and total string length for each column in a single pass."""

    def build_stats_expr(field: StructField) -> str:
        column = f"`{field.name}`"
        is_string = field.dataType == STRING
        count_expr = f"count_if({column} <> '')" if is_string else f"count({column})"
        length_expr = (
            f"coalesce(sum(length({column})), 0)" if is_string else "bigint(NULL)"
        )
        return f"struct('{field.name}' column_name, count(*) row_count, {count_expr} filled_count, {length_expr} text_length)"

    stats_df = landed_df.selectExpr(
        f"array({', '.join(map(build_stats_expr, landed_df.schema))}) AS counts"
    )
    return stats_df.selectExpr(f"'{name}' AS source", "inline(counts)")
