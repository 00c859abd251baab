"""Exploratory analysis of raw tables: exact profiles, rankings and cross-tabulations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from staylens.functions.columns import numeric_columns
from staylens.operators.ordered import OrderedGroups, top_rows
from staylens.operators.statistics import (
    QUARTILES,
    count_values,
    summarize_numeric,
    summarize_text,
)
from staylens.runtime import create_local_df, materialize

VALUES_PER_PAGE = 1000


def describe_columns(rows: DataFrame) -> DataFrame:
    """Profile each column's type, null and distinct counts, plus mean, stddev, range and quartiles for measures."""
    measure_columns = numeric_columns(rows)
    numeric_stats = summarize_numeric(rows, measure_columns).selectExpr(
        "*", "sqrt(try_divide(squared_spread, value_count - 1)) AS std"
    )
    other_stats = summarize_text(
        count_values(
            rows, [name for name in rows.columns if name not in measure_columns]
        )
    )
    column_types = [
        (field.name, _type_category(field.dataType)) for field in rows.schema
    ]
    return (
        numeric_stats.unionByName(other_stats, allowMissingColumns=True)
        .join(
            F.broadcast(
                create_local_df(
                    rows.sparkSession, column_types, "column_name string, kind string"
                )
            ),
            "column_name",
        )
        .select(
            *("column_name", "kind", "row_count", "null_count", "distinct_count"),
            *("mean", "std", "min_value", *QUARTILES, "max_value"),
        )
    )


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "timestamp"
    return "boolean" if isinstance(data_type, BooleanType) else "text"


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each non-null value of ``column``."""
    return (
        rows.groupBy(column)
        .agg(F.count(column).alias("row_count"))
        .filter("row_count > 0")
    )


def most_frequent_values(rows: DataFrame, column: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most frequent non-null values, breaking ties by ascending value."""
    ranked = top_rows(value_counts(rows, column), count, F.desc("row_count"), column)
    return ranked.select(column, "sort_order", "row_count")


def rank_hospitals_by_stay(admissions: DataFrame) -> DataFrame:
    """Rank all hospitals by descending mean ``length_of_stay`` and flag the top ten."""
    hospital_stats = (
        admissions.dropna(subset="hospital")
        .groupBy("hospital")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(length_of_stay) AS measured_count"),
            F.expr("avg(length_of_stay) AS mean_length_of_stay"),
        )
    )
    with_sort_key = hospital_stats.selectExpr(
        "*", "coalesce(-mean_length_of_stay, double('inf')) AS longest_first"
    )
    ranked = (
        OrderedGroups.whole(with_sort_key, ["longest_first", "hospital"])
        .with_row_number("sort_order")
        .rows
    )
    return ranked.selectExpr(
        *hospital_stats.columns, "sort_order", "sort_order <= 10 AS is_top_ten"
    )


def cross_tabulate(
    rows: DataFrame, row_dim: str, col_dim: str, *measures: Column
) -> DataFrame:
    """Compute ``row_count`` and ``measures`` for every combination of two columns' values, including unobserved ones.

    The output is in long format, so the values need not be known in advance. The values of ``col_dim`` are hashed into
    pages of bounded size, and each value of ``row_dim`` is joined to every page.
    """
    cells = (
        rows.dropna(subset=[row_dim, col_dim])
        .groupBy(row_dim, col_dim)
        .agg(F.count("*").alias("row_count"), *measures)
    )
    cells = materialize(cells)
    page_count = cells.count() // VALUES_PER_PAGE + 1
    pages = cells.groupBy(F.pmod(F.hash(col_dim), F.lit(page_count)).alias("page")).agg(
        F.collect_set(col_dim).alias("values")
    )
    row_values = (
        cells.select(row_dim)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {page_count - 1})) AS page")
    )
    combinations = row_values.join(pages, "page").select(
        row_dim, F.explode("values").alias(col_dim)
    )
    return combinations.join(cells, [row_dim, col_dim], "left").fillna({"row_count": 0})
