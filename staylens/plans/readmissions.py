"""Readmission rate queries by group and over time. Rates are 30-day readmission percentages unless noted."""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.bands import AGE_BANDS, STAY_LENGTH_BANDS
from staylens.functions.columns import READMISSION_FLAGS
from staylens.operators import drugs, rates, trends, views
from staylens.operators.episodes import link_stays
from staylens.operators.statistics import correlations
from staylens.plans.folders import output_folder
from staylens.sources.folder import DataFolder


def _all_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stays(DataFolder(spark, data_dir)["hospital_stays"])


def _stays_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = DataFolder(spark, data_dir)
    return link_stays(tables["hospital_stays"], tables["patients"])


def readmission_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient count, stay count and overall rate for each of the three readmission definitions."""
    return rates.overview(_stays_with_patient(spark, data_dir), READMISSION_FLAGS)


def rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate for six fixed age groups."""
    return rates.rate_by_bins(
        _stays_with_patient(spark, data_dir), "age", AGE_BANDS, "age_group"
    )


def rate_by_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate for six fixed length-of-stay bins."""
    stays_df = _stays_with_patient(spark, data_dir)
    return rates.rate_by_bins(
        stays_df, "length_of_stay", STAY_LENGTH_BANDS, "length_group"
    )


def rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate by gender and by race."""
    return rates.rate_by_each_column(
        _stays_with_patient(spark, data_dir),
        ["gender", "race"],
        "dimension",
        "group_value",
    )


def rate_by_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent primary diagnoses, ranked by descending readmission rate."""
    diagnoses_df = views.first_primary_diagnosis(
        DataFolder(spark, data_dir)["diagnoses"]
    )
    return rates.rate_by_top_values(
        _stays_with_patient(spark, data_dir).join(diagnoses_df, "stay_id"),
        "primary_diagnosis",
    )


def rate_by_lab_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate by glucose result and by A1C result."""
    labs_df = views.lab_results_per_stay(
        DataFolder(spark, data_dir)["lab_test_results"]
    )
    renamed_labs_df = labs_df.withColumnsRenamed(
        {column: test for test, column in views.REPORTED_TESTS.items()}
    )
    stay_labs_df = _stays_with_patient(spark, data_dir).join(renamed_labs_df, "stay_id")
    return rates.rate_by_each_column(
        stay_labs_df, list(views.REPORTED_TESTS), "test_name", "test_result"
    )


def rate_by_drug_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate for five equal-width bins of mean drug effectiveness rating per stay."""
    drug_scores_df = views.drug_scores_per_stay(DataFolder(spark, data_dir))
    scored_stays_df = _stays_with_patient(spark, data_dir).join(
        drug_scores_df, "stay_id"
    )
    return rates.rate_by_equal_width_bins(
        scored_stays_df, "avg_medication_effectiveness"
    )


def rate_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates for patients with and without each comorbidity."""
    return rates.rate_by_condition(
        _stays_with_patient(spark, data_dir),
        DataFolder(spark, data_dir)["comorbidities"],
    )


def rate_by_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate per medication, with effectiveness ratings joined on generic name."""
    tables = DataFolder(spark, data_dir)
    effectiveness_df = drugs.effectiveness_by_generic_name(
        drugs.clean_ratings(tables["drug_performance"])
    )
    drug_rates_df = rates.rate_by_drug(
        _stays_with_patient(spark, data_dir), tables["medications"]
    )
    return drug_rates_df.join(effectiveness_df, "generic_name", "left")


def stay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for all numeric columns and flags in the stay summary."""
    return correlations(views.stay_summary(DataFolder(spark, data_dir)))


def days_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between a discharge and the patient's next admission."""
    return trends.gap_distribution(_all_stays(spark, data_dir))


def monthly_readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate per calendar month, with a trailing 12-month rate."""
    return trends.monthly_trend(_all_stays(spark, data_dir))


def seasonal_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate by quarter, month of year and weekday, with its ratio to the overall rate."""
    return trends.seasonal_rates(_all_stays(spark, data_dir))


def frequent_readmitters(
    spark: SparkSession, data_dir: str, per_insurer: int = 20
) -> DataFrame:
    """Return each insurer's top patients by readmission count, as candidates for follow-up care."""
    return rates.frequent_readmitters(_stays_with_patient(spark, data_dir), per_insurer)


def dashboard_rate_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the dashboard extract: a cube over its four filter dimensions, including all subtotals."""
    cube_df = rates.rate_cube(_stays_with_patient(spark, data_dir))
    return output_folder(spark, output_dir, "dashboard").publish("rate_cube", cube_df)
