"""Schema-based helpers for selecting, validating, renaming and adding DataFrame columns."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType, StructType

# Outcome columns in order of preference.
READMISSION_FLAGS = ("readmitted_30_days", "is_30day_readmission", "is_readmission")


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required_cols`` that are missing from ``df``."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing_cols)}"
        )


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of columns whose type is one of ``data_types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns, excluding ID and date columns."""
    return [
        name for name in columns_of_type(df, NumericType) if not is_id_or_date(name)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns, excluding IDs and unparsed dates."""
    return [name for name in columns_of_type(df, StringType) if not is_id_or_date(name)]


def is_id_or_date(name: str) -> bool:
    """Return whether a snake_case name contains 'id' or 'date' as a whole word."""
    return not {"id", "date"}.isdisjoint(name.lower().split("_"))


def find_first_containing(names: Iterable[str], substring: str) -> str | None:
    """Return the first name whose lowercase form contains ``substring``, or None."""
    return next((name for name in names if substring in name.lower()), None)


def find_outcome_column(df: DataFrame) -> str:
    """Return the target column: the preferred readmission flag, falling back to the first name containing 'readmi'."""
    preferred_col = next(
        (flag for flag in READMISSION_FLAGS if flag in df.columns), None
    )
    outcome_col = preferred_col or find_first_containing(df.columns, "readmi")
    if outcome_col is None:
        raise MissingColumnsError(
            f"no readmission outcome among the columns {df.columns}"
        )
    return outcome_col


def snake_case(name: str) -> str:
    """'Date of Admission' becomes 'date_of_admission', and 'EaseOfUse' becomes 'ease_of_use'."""
    spaced_name = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name)
    return "_".join(re.findall(r"[^\W_]+", spaced_name)).lower()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``. Missing columns are filled with null."""
    existing_cols = set(df.columns)
    exprs = [f"`{name}`" if name in existing_cols else "NULL" for name in schema.names]
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(exprs, schema)
        )
    )
