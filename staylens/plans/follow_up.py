"""Queries on post-discharge outcomes and hospital performance, used to target follow-up care.

Each accepts ``exclude_patients``. Use it to exclude the placeholder id for unidentified patients: its stays belong
to different people and would otherwise be miscounted as readmissions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.bands import AGE_BANDS
from staylens.operators import discharges, rates, views
from staylens.operators.episodes import TIMELINE_COLUMNS, link_reported_stays
from staylens.runtime import materialize
from staylens.sources.folder import DataFolder


def _drop_patients(stays: DataFrame, patients: Sequence[str]) -> DataFrame:
    return stays.filter(
        ~F.col("patient_id").isin(
            [patients] if isinstance(patients, str) else list(patients)
        )
    )


def _read_stays(
    spark: SparkSession, data_dir: str, exclude_patients: Sequence[str]
) -> DataFrame:
    return _drop_patients(
        DataFolder(spark, data_dir)["hospital_stays"], exclude_patients
    )


def return_rate_by_disposition(
    spark: SparkSession, data_dir: str, exclude_patients: Sequence[str] = ()
) -> DataFrame:
    """Compute the 30-day return rate by discharge disposition."""
    follow_up = discharges.build_discharge_follow_up(
        _read_stays(spark, data_dir, exclude_patients)
    )
    return discharges.return_rate_by(follow_up, "discharge_disposition")


def time_to_return_curve(
    spark: SparkSession, data_dir: str, exclude_patients: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative return percentage by days since discharge, accounting for censoring (Kaplan-Meier)."""
    return discharges.return_curve(
        discharges.build_discharge_follow_up(
            _read_stays(spark, data_dir, exclude_patients)
        )
    )


def return_diagnoses(
    spark: SparkSession, data_dir: str, exclude_patients: Sequence[str] = ()
) -> DataFrame:
    """Summarize, for each primary diagnosis, whether 30-day returns have the same diagnosis or a different one."""
    primary_diagnoses = views.first_primary_diagnosis(
        DataFolder(spark, data_dir)["diagnoses"]
    )
    with_diagnosis = _read_stays(spark, data_dir, exclude_patients).join(
        primary_diagnoses, "stay_id", "left"
    )
    stays = materialize(with_diagnosis.select(*TIMELINE_COLUMNS, "primary_diagnosis"))
    return discharges.reasons_for_return(
        discharges.build_discharge_follow_up(stays, "primary_diagnosis"),
        "primary_diagnosis",
    )


def case_mix_adjusted_hospitals(
    spark: SparkSession, data_dir: str, exclude_patients: Sequence[str] = ()
) -> DataFrame:
    """Compare observed to expected readmissions per hospital, adjusting for age group, condition and admission type."""
    case_mix_columns = ["medical_condition", "admission_type"]
    stays = link_reported_stays(
        DataFolder(spark, data_dir)["raw_admissions"],
        "hospital",
        "age",
        *case_mix_columns
    )
    stays = _drop_patients(stays, exclude_patients)
    with_age_group = stays.dropna(subset="hospital").withColumn(
        "age_group", AGE_BANDS.number_of(F.col("age"))
    )
    return rates.adjust_for_case_mix(
        with_age_group, "hospital", ["age_group", *case_mix_columns]
    )
