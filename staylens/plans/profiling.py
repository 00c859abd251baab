"""Queries that profile the raw admissions file and the diabetes registry."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.parsing import elapsed_days, strict_timestamp
from staylens.operators import diabetes, exploration, sketches
from staylens.operators.cleaning import STAY_DATES
from staylens.plans.folders import output_folder
from staylens.runtime import run_in_parallel, create_local_df
from staylens.sources.folder import DataFolder

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def _with_stay_length(admissions: DataFrame) -> DataFrame:
    return admissions.withColumn(
        "length_of_stay", elapsed_days(*map(strict_timestamp, STAY_DATES))
    )


def explore_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the type, null count and exact summary statistics of each admissions column and of length of stay.

    Also writes a row preview, the length-of-stay histogram, the most frequent conditions and the hospital ranking as
    tables. The preview is logged with patient names removed.
    """
    admissions = DataFolder(spark, data_dir)["raw_admissions"]
    admissions_with_los = _with_stay_length(admissions)
    output = output_folder(spark, output_dir, "explore")
    tables = {
        "first_rows": admissions.orderBy("row_id").limit(PREVIEW_ROWS),
        "stay_lengths": exploration.value_counts(admissions_with_los, "length_of_stay"),
        "commonest_conditions": exploration.most_frequent_values(
            admissions, "medical_condition"
        ),
        "hospital_mean_stay": exploration.rank_hospitals_by_stay(admissions_with_los),
    }
    writes = [partial(output.publish, name, df) for name, df in tables.items()]
    summary, preview, *_ = run_in_parallel(
        spark, [lambda: exploration.describe_columns(admissions_with_los), *writes]
    )
    log.info(
        "first rows:\n%s", "\n".join(map(str, preview.drop("patient_name").collect()))
    )
    return summary


def stay_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions rows by length of stay in whole days."""
    return exploration.value_counts(
        _with_stay_length(DataFolder(spark, data_dir)["raw_admissions"]),
        "length_of_stay",
    )


def top_medical_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent medical conditions in the admissions file."""
    return exploration.most_frequent_values(
        DataFolder(spark, data_dir)["raw_admissions"], "medical_condition"
    )


def hospital_mean_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hospitals by descending mean length of stay and flag the top ten."""
    return exploration.rank_hospitals_by_stay(
        _with_stay_length(DataFolder(spark, data_dir)["raw_admissions"])
    )


def diabetes_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return visit counts and readmission rates by glucose result, A1C result, and glucose plus medication status.

    Also writes the medication change crosstab. Returns an empty DataFrame if the registry lacks either test column.
    """
    visits = DataFolder(spark, data_dir)["raw_readmissions"]
    columns = diabetes.RegisterColumns.find(visits)
    if not (columns.glucose and columns.a1c):
        log.warning(
            "skipping the diabetes report: the register lacks a glucose or an A1C column"
        )
        return create_local_df(spark, [], diabetes.REPORT_SCHEMA)
    if columns.medication and columns.change:
        crosstab = diabetes.medication_by_change(visits, columns)
        output_folder(spark, output_dir, "diabetes").write_snapshot(
            "medication_by_change", crosstab
        )
    return diabetes.rates_by_test_result(visits, columns)


def medication_change_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts and readmission rates for every combination of diabetes medication and medication change."""
    visits = DataFolder(spark, data_dir)["raw_readmissions"]
    return diabetes.medication_by_change(visits, diabetes.RegisterColumns.find(visits))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per hospital and year, per hospital, and overall."""
    return sketches.distinct_patients(DataFolder(spark, data_dir)["raw_admissions"])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw text column's cardinality and report the encoding its exact cardinality requires."""
    data = DataFolder(spark, data_dir)

    def estimate_cardinality(name: str) -> DataFrame:
        return sketches.text_cardinality(data[name]).selectExpr(
            f"'{name}' AS source", "*"
        )

    tasks = [
        partial(estimate_cardinality, name)
        for name in ("raw_admissions", "raw_readmissions")
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, tasks))


def approx_billing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate quartiles of the billing amount for each medical condition."""
    return sketches.quartiles_by(
        DataFolder(spark, data_dir)["raw_admissions"],
        "medical_condition",
        "billing_amount",
    )
