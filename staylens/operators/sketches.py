"""Approximate profiles for very large files. Only fixed-size sketches are shuffled, never the values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.functions.columns import columns_of_type
from staylens.functions.parsing import finite_or_null, strict_timestamp
from staylens.operators.encoding import CATEGORY_LIMIT
from staylens.operators.statistics import QUARTILES, count_values, summarize_text
from staylens.runtime import create_local_df

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
MERGE_GROUPS = 1024
# A quantile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 10_000
# Columns with an estimated cardinality up to this are counted exactly; the rest are far above the category limit.
EXACT_COUNT_THRESHOLD = 10 * CATEGORY_LIMIT


def _hll_sketch(column: str) -> Column:
    # Hash the values first because Spark's HLL sketch ignores empty strings.
    return F.expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {HLL_LG_CONFIG_K})"
    )


def distinct_patients(admissions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct patients per hospital and year, merging the sketches for rollup totals."""
    admissions_with_year = admissions.select(
        "hospital",
        "patient_id",
        F.year(strict_timestamp("admission_date")).alias("admission_year"),
    )
    return (
        admissions_with_year.dropna()
        .groupBy("hospital", "admission_year")
        .agg(F.count("*").alias("lines"), _hll_sketch("patient_id").alias("patients"))
        .rollup("hospital", "admission_year")
        .agg(
            F.sum("lines").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def text_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each string column's cardinality and assign the exact ``size_class`` that determines its encoding."""
    columns = columns_of_type(df, StringType)
    # Merge in two stages so that no single task receives every other task's sketches.
    sketches = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        *(_hll_sketch(name).alias(name) for name in columns)
    )
    estimates = dict(
        zip(
            columns,
            sketches.agg(
                *(F.hll_sketch_estimate(F.hll_union_agg(c)) for c in columns)
            ).first(),
        )
    )
    low_cardinality = [
        name
        for name, estimate in estimates.items()
        if estimate <= EXACT_COUNT_THRESHOLD
    ]
    approx_counts = [
        (name, estimate)
        for name, estimate in estimates.items()
        if name not in low_cardinality
    ]
    exact_counts = summarize_text(count_values(df, low_cardinality)).select(
        "column_name", "distinct_count"
    )
    counts = create_local_df(
        df.sparkSession, approx_counts, "column_name string, approx_distinct long"
    ).union(exact_counts)
    cardinality = F.col("approx_distinct")
    size_class = F.when(cardinality < CATEGORY_LIMIT, "label_codes").when(
        cardinality > CATEGORY_LIMIT, "one_hot"
    )
    return counts.withColumn("size_class", size_class.otherwise("neither"))


def quartiles_by(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Compute the exact count and range and the approximate quartiles of finite ``value_column`` values per group."""
    return (
        df.select(group_column, finite_or_null(value_column).alias("value"))
        .dropna(subset="value")
        .groupBy(group_column)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), PERCENTILE_ACCURACY
            ).alias("quartiles"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            group_column,
            "value_count",
            "min_value",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
            "max_value",
        )
    )
