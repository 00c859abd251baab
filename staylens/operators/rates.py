"""Readmission rates by group. Inputs have one row per linked stay; rates are percentages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.bands import Bands, band_number, equal_width_edges
from staylens.functions.ratios import percent
from staylens.operators.ordered import with_sort_order, top_rows_per_group
from staylens.operators.skew import size_aware_lookup_join
from staylens.runtime import create_local_df, materialize

READMISSION_FLAG = "is_30day_readmission"
RATE_COLUMNS = ("stays", "readmissions", "readmission_rate")
# Tolerance for floating-point differences between means caused by summation order.
EDGE_TOLERANCE = 1e-9


def count_stays(flag: str = READMISSION_FLAG) -> list[Column]:
    """Return the aggregate expressions for ``stays`` and ``readmissions``."""
    return [
        F.expr("count(*) AS stays"),
        F.expr(f"count_if(int(`{flag}`) = 1) AS readmissions"),
    ]


def sum_counts() -> list[Column]:
    """Return the aggregate expressions that sum the partial counts from :func:`count_stays`."""
    return [F.expr("sum(stays) AS stays"), F.expr("sum(readmissions) AS readmissions")]


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``readmission_rate``, null for a group without stays."""
    return counts.withColumn("readmission_rate", percent("readmissions", "stays"))


def rate_by(
    stays: DataFrame, *group_columns: Column | str, flag: str = READMISSION_FLAG
) -> DataFrame:
    """Compute the stay count, readmission count and readmission rate for each observed group."""
    return with_rate(stays.groupBy(*group_columns).agg(*count_stays(flag)))


def overview(stays: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute patient and stay totals and the overall rate, with one row per flag, identified by ``definition``."""
    per_patient = stays.groupBy("patient_id").agg(
        F.expr("count(*) AS stays"),
        *(F.expr(f"count_if(int(`{flag}`) = 1) AS `{flag}`") for flag in flags),
    )
    totals = per_patient.selectExpr(
        "count(patient_id) AS total_patients",
        "coalesce(sum(stays), 0) AS total_stays",
        *(f"coalesce(sum(`{flag}`), 0) AS `{flag}`" for flag in flags),
    )
    rate = percent("readmissions_count", "total_stays")
    return totals.unpivot(
        ["total_patients", "total_stays"],
        list(flags),
        "definition",
        "readmissions_count",
    ).select(
        "definition",
        "total_patients",
        "total_stays",
        "readmissions_count",
        rate.alias("readmission_rate"),
        (100 - rate).alias("not_readmitted_rate"),
    )


def rate_by_bins(
    stays: DataFrame,
    column: str,
    bands: Bands,
    label_column: str,
    flag: str = READMISSION_FLAG,
) -> DataFrame:
    """Compute the rate for each fixed bin of ``column``, including empty bins. Out-of-range values are excluded."""
    bin_rows = [
        (label, bin_number) for bin_number, label in enumerate(bands.labels, start=1)
    ]
    all_bins = create_local_df(
        stays.sparkSession, bin_rows, f"{label_column} string, sort_order int"
    )
    counts = stays.groupBy(bands.number_of(F.col(column)).alias("sort_order")).agg(
        *count_stays(flag)
    )
    return _fill_empty_bins(all_bins, counts, "sort_order")


def rate_by_equal_width_bins(
    stays: DataFrame, column: str, num_bins: int = 5
) -> DataFrame:
    """Compute the rate for equal-width bins over the range of ``column``. Returns no bins if it has no values."""
    per_value = materialize(
        stays.dropna(subset=column).groupBy(column).agg(*count_stays())
    )
    min_value, max_value = per_value.agg(F.min(column), F.max(column)).first()
    edges = (
        () if min_value is None else equal_width_edges(min_value, max_value, num_bins)
    )
    bin_rows = [(i, edges[i - 1], edges[i]) for i in range(1, len(edges))]
    all_bins = create_local_df(
        stays.sparkSession,
        bin_rows,
        "band_no int, lower_edge double, upper_edge double",
    )
    bin_number = band_number(F.col(column), edges[1:-1], EDGE_TOLERANCE)
    counts = (
        per_value.withColumn("band_no", bin_number)
        .groupBy("band_no")
        .agg(*sum_counts())
    )
    return _fill_empty_bins(all_bins, counts, "band_no")


def _fill_empty_bins(
    all_bins: DataFrame, counts: DataFrame, join_key: str
) -> DataFrame:
    filled = all_bins.join(F.broadcast(counts), join_key, "left").fillna(
        0, ["stays", "readmissions"]
    )
    return with_rate(filled).select(*all_bins.columns, *RATE_COLUMNS)


def rate_by_each_column(
    stays: DataFrame,
    columns: Sequence[str],
    variable_column: str,
    value_column: str,
    flag: str = READMISSION_FLAG,
) -> DataFrame:
    """Compute the rate for each non-null value of each of the ``columns``, in a single pass."""
    unpivoted = stays.unpivot(
        flag, list(columns), variable_column, value_column
    ).dropna(subset=value_column)
    return rate_by(unpivoted, variable_column, value_column, flag=flag)


def rate_by_top_values(
    stays: DataFrame, column: str, top_n: int = 10, flag: str = READMISSION_FLAG
) -> DataFrame:
    """Compute the rate for the ``top_n`` values of ``column`` with the most stays, ranked by descending rate."""
    top_values = (
        rate_by(stays.dropna(subset=column), column, flag=flag)
        .orderBy(F.desc("stays"), column)
        .limit(top_n)
    )
    return with_sort_order(top_values, F.desc("readmission_rate"), column).select(
        column, "sort_order", *RATE_COLUMNS
    )


def rate_by_condition(stays: DataFrame, comorbidities: DataFrame) -> DataFrame:
    """Compute the rate for patients with each comorbidity, and ``rate_without`` for all other stays."""
    per_patient = materialize(stays.groupBy("patient_id").agg(*count_stays()))
    totals = per_patient.agg(*sum_counts()).first()
    conditions = comorbidities.select("patient_id", "condition_name").distinct()
    counts = (
        conditions.join(per_patient, "patient_id")
        .groupBy("condition_name")
        .agg(F.expr("count(*) AS patient_count"), *sum_counts())
    )
    rate_without = percent(
        (totals.readmissions or 0) - F.col("readmissions"),
        (totals.stays or 0) - F.col("stays"),
    )
    return with_rate(counts).withColumn("rate_without", rate_without)


def rate_by_drug(stays: DataFrame, medications: DataFrame) -> DataFrame:
    """Compute the rate per lowercased medication name. A stay counts once per name, regardless of its order count."""
    order_counts = medications.groupBy(
        "stay_id", F.lower("medication_name").alias("generic_name")
    ).count()
    per_drug = order_counts.join(
        stays.select("stay_id", READMISSION_FLAG), "stay_id"
    ).groupBy("generic_name")
    return with_rate(per_drug.agg(F.sum("count").alias("order_count"), *count_stays()))


def adjust_for_case_mix(
    stays: DataFrame, group_column: str, strata: Sequence[str]
) -> DataFrame:
    """Compare each group's observed readmissions with those expected from the overall rate of each stay's stratum.

    ``z_score`` is observed minus expected readmissions, divided by the binomial standard deviation.
    """
    stratum_counts = materialize(
        stays.groupBy(group_column, F.struct(*strata).alias("stratum")).agg(
            *count_stays()
        )
    )
    stratum_risks = stratum_counts.groupBy("stratum").agg(
        F.expr("sum(readmissions) / sum(stays) AS risk")
    )
    totals = (
        size_aware_lookup_join(stratum_counts, stratum_risks, ["stratum"], group_column)
        .groupBy(group_column)
        .agg(
            *sum_counts(),
            F.expr("sum(stays * risk) AS expected_readmissions"),
            F.expr("sqrt(sum(stays * risk * (1 - risk))) AS deviation"),
        )
    )
    return totals.selectExpr(
        *totals.columns[:-1],
        "try_divide(readmissions, expected_readmissions) AS observed_to_expected",
        "try_divide(readmissions - expected_readmissions, deviation) AS z_score",
    )


def frequent_readmitters(stays: DataFrame, top_n: int) -> DataFrame:
    """Return each insurer's ``top_n`` patients by readmission count, with the total billed for those readmissions."""
    per_patient = stays.groupBy("patient_id", "insurance_type").agg(
        *count_stays(),
        F.expr(
            f"sum(billing_amount) FILTER (WHERE {READMISSION_FLAG} = 1) AS readmission_billing"
        ),
        F.expr("max(admission_date) AS last_admission_date"),
    )
    readmitted = per_patient.filter("readmissions > 0").selectExpr(
        "*", "-readmissions AS most_first"
    )
    return top_rows_per_group(
        readmitted, ["insurance_type"], top_n, ["most_first", "patient_id"]
    ).select("patient_id", "insurance_type", "sort_order", *per_patient.columns[2:])


def rate_cube(stays: DataFrame) -> DataFrame:
    """Aggregate patients, stays, rate and billing by year, admission type, gender and insurer, with all subtotals.

    ``rolled_up`` is a bitmask (8, 4, 2, 1) of the dimensions a row aggregates over. A patient has one gender and one
    insurer, so distinct patient counts are additive across those two. Only year and admission type need per-patient
    subtotals, which yields four rows per stay where a distinct count over the full cube would shuffle sixteen.
    """
    stay_dims = ["admission_year", "admission_type"]
    patient_dims = ["gender", "insurance_type"]
    billing_total = F.expr("CAST(sum(billing_total) AS decimal(20,2)) AS billing_total")

    def group_with_subtotals(
        df: DataFrame, fixed_keys: list[str], first_dim: str, second_dim: str
    ):
        grouping_sets = [
            [*fixed_keys, first_dim, second_dim],
            [*fixed_keys, first_dim],
            [*fixed_keys, second_dim],
            fixed_keys,
        ]
        return df.groupingSets(grouping_sets, *fixed_keys, first_dim, second_dim)

    stays_with_year = stays.selectExpr(
        "*", "year(admission_date) AS admission_year", "billing_amount AS billing_total"
    )
    per_patient = group_with_subtotals(
        stays_with_year, ["patient_id", *patient_dims], *stay_dims
    ).agg(F.grouping_id().alias("stay_subset"), *count_stays(), billing_total)
    per_group = per_patient.groupBy("stay_subset", *stay_dims, *patient_dims).agg(
        F.expr("count(*) AS patient_count"), *sum_counts(), billing_total
    )
    cube = group_with_subtotals(
        per_group, ["stay_subset", *stay_dims], *patient_dims
    ).agg(
        F.grouping_id().alias("patient_subset"),
        F.sum("patient_count").alias("patient_count"),
        *sum_counts(),
        billing_total,
    )
    return with_rate(cube).selectExpr(
        "int(stay_subset * 4 + patient_subset) AS rolled_up",
        *stay_dims,
        *patient_dims,
        "patient_count",
        *RATE_COLUMNS,
        "billing_total",
    )
