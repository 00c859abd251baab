"""Queries with one row per stay or readmission chain, and parameterized SQL against the stay views."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import episodes, views
from staylens.sources.folder import DataFolder

SUMMARY_VIEW = "stay_summary"
DETAIL_VIEW = "stay_detail"

COHORT_QUERY = f"""
SELECT primary_diagnosis,
       count(DISTINCT patient_id) AS patient_count,
       count(*) AS stays,
       sum(is_30day_readmission) AS readmissions,
       100D * sum(is_30day_readmission) / count(*) AS readmission_rate,
       avg(length_of_stay) AS mean_length_of_stay,
       avg(medication_count) AS mean_medication_count
FROM {SUMMARY_VIEW}
WHERE age BETWEEN :min_age AND :max_age
  AND insurance_type = :insurer
  AND admission_date BETWEEN :first_day AND :last_day
GROUP BY primary_diagnosis
"""


def stay_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``stay_summary`` view: stays with patient, 30-day flag, primary diagnosis and counts."""
    summary_df = views.stay_summary(DataFolder(spark, data_dir))
    summary_df.createOrReplaceTempView(SUMMARY_VIEW)
    return summary_df


def stay_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``stay_detail`` view: the summary plus billing, prior visits, labs and drug ratings."""
    detail_df = views.stay_detail(DataFolder(spark, data_dir))
    detail_df.createOrReplaceTempView(DETAIL_VIEW)
    return detail_df


def query_stay_views(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the stay views. ``parameters`` are bound to ``:name`` markers, never interpolated as SQL."""
    for view_name, register_view in (
        (SUMMARY_VIEW, stay_summary_view),
        (DETAIL_VIEW, stay_detail_view),
    ):
        if view_name in sql.lower():
            register_view(spark, data_dir)
    return spark.sql(sql, args=dict(parameters or {}))


def cohort_drill_down(
    spark: SparkSession,
    data_dir: str,
    min_age: int = 66,
    max_age: int = 120,
    insurer: str = "Public Elder Plan",
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Aggregate readmissions by primary diagnosis for an age range, insurer and period. Flags use the full history."""
    params = {
        "min_age": min_age,
        "max_age": max_age,
        "insurer": insurer,
        "first_day": first_day,
        "last_day": last_day,
    }
    return query_stay_views(spark, data_dir, COHORT_QUERY, params)


def link_patient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each stored stay to the patient's previous stay, adding the gap in days and both 30-day flags."""
    return episodes.link_stays(DataFolder(spark, data_dir)["hospital_stays"]).select(
        *episodes.TIMELINE_COLUMNS,
        *(
            "length_of_stay",
            "is_readmission",
            "previous_stay_id",
            "previous_admission_date",
            "previous_discharge_date",
        ),
        *("days_since_last_discharge", "readmitted_30_days", "is_30day_readmission"),
    )


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each index stay and its consecutive 30-day readmissions: dates, stay count, bed days and billing."""
    return episodes.readmission_chains(DataFolder(spark, data_dir)["hospital_stays"])


def prior_stay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time risk features as of each admission: prior stays, bed days and known conditions."""
    tables = DataFolder(spark, data_dir)
    return episodes.prior_history(tables["hospital_stays"], tables["comorbidities"])
