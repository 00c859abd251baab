"""Exact column statistics, computed from value counts so that duplicate values are aggregated before any shuffle."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from staylens.functions.columns import columns_of_type, is_id_or_date
from staylens.functions.parsing import finite_or_null
from staylens.operators.ordered import OrderedGroups
from staylens.runtime import run_in_parallel, create_local_df, materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def count_values(
    df: DataFrame, columns: Sequence[str], value_type: str = "string"
) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``value`` in a single scan.

    Every column also gets a null value with a count of 0, so that it is listed even if the input is empty. With
    ``value_type`` 'double', NaN and infinite values are treated as null.
    """
    schema = f"column_name string, value {value_type}, row_count long"
    zero_counts = create_local_df(
        df.sparkSession, [(name, None, 0) for name in columns], schema
    ).coalesce(1)
    if not columns:
        return zero_counts
    typed = df.selectExpr(
        *(f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns)
    )
    value = (
        finite_or_null("value").alias("value") if value_type == "double" else "value"
    )
    return zero_counts.union(
        typed.unpivot([], None, "column_name", "value")
        .groupBy("column_name", value)
        .count()
    )


def summarize_text(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_values` output into row, null and distinct counts and the ``mode`` (smallest on ties)."""
    return counts.groupBy("column_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(row_count) FILTER (WHERE value IS NULL) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr(
            "min_by(value, struct(-row_count, value)) FILTER (WHERE value IS NOT NULL) AS mode"
        ),
    )


def summarize_numeric(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute each column's counts, mean, range, sum of squared deviations and exact interpolated quantiles.

    Uses distributed ranking because Spark's exact ``percentile`` collects all distinct values in a single task.
    """
    counts = materialize(
        count_values(df, columns, "double").selectExpr(
            "*", "nvl2(value, row_count, 0) AS weight"
        )
    )
    totals = counts.groupBy("column_name").agg(
        F.expr("sum(weight) AS value_count"),
        F.expr("try_divide(sum(value * weight), sum(weight)) AS mean"),
    )
    ranked = (
        OrderedGroups.of(counts, ["column_name"], ["value"])
        .with_running_sum(through=F.col("weight"))
        .rows
    )

    def build_quantile_expr(probability: float):
        position = f"({probability}D * (value_count - 1))"
        lower, upper = (
            f"min(value) FILTER (WHERE through > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )

    return (
        ranked.join(F.broadcast(totals), "column_name")
        .groupBy("column_name", "value_count", "mean")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(row_count - weight) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(
                "if(count(value) = 1, 0, sum(weight * (value - mean) * (value - mean))) AS squared_spread"
            ),
            *(
                build_quantile_expr(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


@dataclass(frozen=True)
class NumericProfile:
    """A numeric column's median, plus its mean and population standard deviation after median imputation."""

    missing: int
    median: float | None
    mean: float | None
    deviation: float | None


@dataclass(frozen=True)
class TextProfile:
    missing: int
    distinct: int
    mode: str | None


@dataclass(frozen=True)
class Profile:
    """Table statistics used for imputation and scaling. The profile's size depends only on the number of columns."""

    row_count: int
    numbers: Mapping[str, NumericProfile]
    texts: Mapping[str, TextProfile]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str],
        text_columns: Sequence[str] = (),
        text_counts: DataFrame | None = None,
    ) -> "Profile":
        """Profile the columns. Pass ``text_counts`` to reuse precomputed value counts for the text columns."""

        def collect_numeric_stats():
            return (
                summarize_numeric(df, numeric_columns, {"median": 0.5}).collect()
                if numeric_columns
                else []
            )

        def collect_text_stats():
            if not text_columns:
                return []
            return summarize_text(
                count_values(df, text_columns) if text_counts is None else text_counts
            ).collect()

        summaries = run_in_parallel(
            df.sparkSession, [collect_numeric_stats, collect_text_stats]
        )
        stats_by_column = {
            row.column_name: row for summary in summaries for row in summary
        }
        return cls(
            (
                next(iter(stats_by_column.values())).row_count
                if stats_by_column
                else df.count()
            ),
            {name: _imputed_profile(stats_by_column[name]) for name in numeric_columns},
            {name: _text_profile(stats_by_column[name]) for name in text_columns},
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> "Profile":
        """Deserialize a profile from the output of :meth:`as_dict`."""
        return cls(
            data["row_count"],
            {
                name: NumericProfile(**fields)
                for name, fields in data["numbers"].items()
            },
            {name: TextProfile(**fields) for name, fields in data["texts"].items()},
        )

    def as_dict(self) -> dict:
        return asdict(self)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute numeric columns (cast to double) with the median and text columns with the mode."""
        fill_values = {name: stats.median for name, stats in self.numbers.items()}
        fill_values |= {name: stats.mode for name, stats in self.texts.items()}
        fill_values = {
            name: value for name, value in fill_values.items() if value is not None
        }
        df = df.withColumns({name: finite_or_null(name) for name in self.numbers})
        return df.fillna(fill_values) if fill_values else df

    def standardize(self, imputed: DataFrame, suffix: str = "") -> DataFrame:
        """Convert the imputed numeric columns to z-scores, treating a standard deviation of 0 as 1."""
        return imputed.withColumns(
            {
                f"{name}{suffix}": (F.col(name) - F.lit(stats.mean))
                / (stats.deviation or 1.0)
                for name, stats in self.numbers.items()
            }
        )


def _text_profile(summary) -> TextProfile:
    return TextProfile(summary.null_count, summary.distinct_count, summary.mode)


def _imputed_profile(summary) -> NumericProfile:
    """Combine the moments of the observed and imputed values, avoiding a second pass over the data."""
    if summary.distinct_count <= 1:
        return NumericProfile(
            summary.null_count,
            summary.median,
            summary.median,
            0.0 if summary.value_count else None,
        )
    delta = summary.median - summary.mean
    null_fraction = summary.null_count / summary.row_count
    variance = (
        summary.squared_spread + delta * delta * summary.value_count * null_fraction
    ) / summary.row_count
    return NumericProfile(
        summary.null_count,
        summary.median,
        summary.mean + delta * null_fraction,
        math.sqrt(variance),
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric and boolean columns, using rows where both are non-null."""
    columns = [
        name
        for name in columns_of_type(df, NumericType, BooleanType)
        if not is_id_or_date(name)
    ]
    pair_structs = ", ".join(
        f"named_struct('pair', {pair_id}, 'a', double(`{column_a}`), 'b', double(`{column_b}`))"
        for pair_id, (column_b, column_a) in enumerate(combinations(columns, 2))
    )
    pair_stats = (
        df.selectExpr(f"inline(array({pair_structs}))")
        .dropna()
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS correlation"
            ),
        )
    )
    pair_names = create_local_df(
        df.sparkSession,
        [
            (pair_id, column_a, column_b)
            for pair_id, (column_b, column_a) in enumerate(combinations(columns, 2))
        ],
        "pair int, column_a string, column_b string",
    )
    return (
        pair_names.join(F.broadcast(pair_stats), "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )
