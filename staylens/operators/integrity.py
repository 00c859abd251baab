"""Integrity constraint checks: unique keys, foreign keys, required values and data types."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import require_columns
from staylens.operators.skew import size_aware_lookup_join
from staylens.runtime import run_in_parallel, create_local_df
from staylens.sources.schemas import TableSpec


def find_duplicate_keys(
    df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Find ``key`` values that occur in multiple rows. ``version_count`` is 1 for exact duplicates, higher for conflicts."""
    versions = (
        df.dropna(subset=key)
        .groupBy(key, *value_columns)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(row_id) AS first"),
            F.expr("max(row_id) AS last"),
        )
    )
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(
            F.expr("sum(lines) AS row_count"),
            F.expr("count(*) AS version_count"),
            F.expr("min(first) AS first_row_id"),
            F.expr("max(last) AS last_row_id"),
        )
        .filter("row_count > 1")
        .select(F.lit(key).alias("key_name"), "*")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Find distinct ``key`` values with no parent row. Only keys are shuffled, and a hot key only once per task."""
    return child_df.select(key).dropna().distinct().join(parent_df, key, "left_anti")


def find_orphan_rows(
    tables: Mapping[str, DataFrame], child_specs: Iterable[TableSpec]
) -> DataFrame:
    """Return one row for each foreign key reference in the child tables whose parent row is missing.

    All references to a parent table are checked in a single join, so each parent is read and shuffled once.
    """
    refs_by_parent: dict[str, list[DataFrame]] = {}
    for child in child_specs:
        for column, parent in child.parents.items():
            child_refs = tables[child.name].selectExpr(
                f"'{child.name}' AS table_name",
                f"{child.key} AS row_key",
                f"'{column}' AS column_name",
                f"{column} AS missing_value",
                f"'{parent}' AS parent_table",
            )
            refs_by_parent.setdefault(parent, []).append(
                child_refs.dropna(subset="missing_value")
            )

    def find_orphans(parent: str) -> DataFrame:
        refs = reduce(DataFrame.union, refs_by_parent[parent])
        parent_df = tables[parent]
        orphan_keys = find_orphan_keys(
            refs,
            parent_df.selectExpr(f"{parent_df.columns[0]} AS missing_value"),
            "missing_value",
        )
        return size_aware_lookup_join(
            refs, orphan_keys, ["missing_value"], "row_key", "left_semi"
        ).select(*refs.columns)

    spark = tables[next(iter(refs_by_parent))].sparkSession
    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(find_orphans, parent) for parent in refs_by_parent]
        ),
    )


def required_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count null, blank and over-length values in each required column. Blanks alone do not fail the check."""
    require_columns(df, spec.required, spec.name)

    def build_counts_expr(name: str) -> str:
        too_long = (
            f"length({name}) > {spec.max_lengths[name]}"
            if name in spec.max_lengths
            else "false"
        )
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            count_if(trim(string({name})) = '') AS blank_count,
            count_if({too_long}) AS too_long_count
        )"""

    return (
        df.selectExpr(
            f"array({', '.join(map(build_counts_expr, spec.required))}) AS counts"
        )
        .selectExpr(f"'{spec.name}' AS source", "inline(counts)")
        .selectExpr("*", "null_count + too_long_count = 0 AS passed")
    )


def audit_parsing(
    df: DataFrame, columns: Sequence[str], parser: Callable[[Column], Column]
) -> DataFrame:
    """Count null, parseable and unparseable values per string column, and report the most frequent unparseable value.

    Parseable values are counted as a single group, so only unparseable strings are shuffled.
    """
    text = F.col("text")
    by_outcome = df.unpivot([], list(columns), "column_name", "text").groupBy(
        "column_name", text.isNull(), F.when(parser(text).isNull(), text)
    )
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, True, None, 0) for name in columns],
        "column_name string, is_null boolean, unreadable string, lines long",
    )
    return (
        zero_counts.union(by_outcome.count())
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(is_null, lines, 0)) AS null_count"),
            F.expr(
                "sum(if(NOT is_null AND unreadable IS NULL, lines, 0)) AS readable_count"
            ),
            F.expr("sum(nvl2(unreadable, lines, 0)) AS unreadable_count"),
            F.expr(
                "min_by(unreadable, nvl2(unreadable, struct(-lines, unreadable), NULL)) AS commonest_unreadable"
            ),
        )
        .selectExpr("*", "unreadable_count = 0 AS convertible")
    )
