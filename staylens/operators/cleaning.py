"""Cleaning for the three tabular sources. Rows are never dropped; IDs and dates are never imputed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.functions.columns import columns_of_type, numeric_columns, text_columns
from staylens.functions.parsing import elapsed_days, plain_number, strict_timestamp
from staylens.operators.encoding import Encoder
from staylens.operators.ordered import OrderedGroups
from staylens.operators.statistics import Profile
from staylens.runtime import create_local_df
from staylens.sources.schemas import DRUG_NUMBERS

STAY_DATES = ("admission_date", "discharge_date")
_LINEAGE_SCHEMA = (
    "source string, column_name string, rows_before long, rows_after long, "
    "values_filled long, fill_number double, fill_text string"
)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows, the profile used for imputation, and a description of each step applied."""

    rows: DataFrame
    profile: Profile
    steps: tuple[str, ...]


def imputable_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and text columns to impute, excluding identifiers and ingestion metadata."""
    return numeric_columns(df), [
        name for name in text_columns(df) if name != "source_file"
    ]


def date_text_columns(df: DataFrame) -> list[str]:
    """Return the string columns with the word 'date' in their name."""
    return [
        name
        for name in columns_of_type(df, StringType)
        if "date" in name.lower().split("_")
    ]


def with_parsed_dates(admissions_df: DataFrame) -> DataFrame:
    """Parse date columns as timestamps and, if both stay date columns exist, add ``length_of_stay`` in whole days."""
    parsed_df = admissions_df.withColumns(
        {name: strict_timestamp(name) for name in date_text_columns(admissions_df)}
    )
    if not set(STAY_DATES) <= set(parsed_df.columns):
        return parsed_df
    return parsed_df.withColumn("length_of_stay", elapsed_days(*STAY_DATES))


def parse_rating_numerics(ratings_df: DataFrame) -> DataFrame:
    """Parse the drug rating counts and scores from strings to numbers."""
    return ratings_df.withColumns(
        {
            name: plain_number(name)
            for name in DRUG_NUMBERS
            if name in ratings_df.columns
        }
    )


def clean_admissions(
    admissions_df: DataFrame, profile: Profile | None = None
) -> CleaningResult:
    """Impute missing values, parse dates, and link each row to the patient's previous admission."""
    profile = profile or Profile.fit(admissions_df, *imputable_columns(admissions_df))
    steps = [
        _describe_imputation_step(profile),
        *(f"read {name} as a timestamp" for name in date_text_columns(admissions_df)),
    ]
    df = with_parsed_dates(profile.fill(admissions_df))
    if {"patient_id", *STAY_DATES} <= set(df.columns):
        df = _with_previous_admission(df)
        steps.append("related each line to the patient's previous one")
    return CleaningResult(df, profile, tuple(steps))


def _with_previous_admission(df: DataFrame) -> DataFrame:
    patient_groups = OrderedGroups.of(df, ["patient_id"], ["admission_date", "row_id"])
    lagged_df = patient_groups.with_previous(
        _admitted="admission_date", _discharged="discharge_date"
    ).rows
    # Null dates sort first, so if the previous row has an admission date, this row has one too.
    is_readmission = F.expr("patient_id IS NOT NULL AND _admitted IS NOT NULL")
    return lagged_df.withColumns(
        {
            "is_readmission": is_readmission,
            "previous_admission_date": F.when(is_readmission, F.col("_admitted")),
            "previous_discharge_date": F.when(is_readmission, F.col("_discharged")),
            "days_since_last_discharge": F.when(
                is_readmission, elapsed_days("_discharged", "admission_date")
            ),
        }
    ).drop("_admitted", "_discharged")


def clean_visits(visits_df: DataFrame, encoder: Encoder) -> CleaningResult:
    """Impute missing values in the diabetes register and add ``<column>_encoded`` for each text column.

    The added column holds label codes for low-cardinality columns and is null otherwise, so the schema does not
    depend on the data.
    """
    profile = encoder.profile
    low_cardinality_cols = encoder.narrow_columns
    encoded_df = encoder.with_codes(
        profile.fill(visits_df), low_cardinality_cols, "row_id"
    )
    null_cols = {
        f"{name}_encoded": F.lit(None).cast("int")
        for name in profile.texts
        if name not in low_cardinality_cols
    }
    df = encoded_df.withColumns(null_cols).select(
        *visits_df.columns, *(f"{name}_encoded" for name in profile.texts)
    )
    return CleaningResult(
        df,
        profile,
        (
            _describe_imputation_step(profile),
            *(f"gave label codes to {name}" for name in low_cardinality_cols),
        ),
    )


def standardize_ratings(ratings_df: DataFrame) -> CleaningResult:
    """Impute missing values in the drug ratings and scale numeric columns to mean 0 and population variance 1."""
    parsed_df = parse_rating_numerics(ratings_df)
    profile = Profile.fit(parsed_df, *imputable_columns(parsed_df))
    steps = (
        _describe_imputation_step(profile),
        *(f"standardized {name}" for name in profile.numbers),
    )
    return CleaningResult(profile.standardize(profile.fill(parsed_df)), profile, steps)


def summarize_imputation(
    spark: SparkSession, profiles: Mapping[str, Profile]
) -> DataFrame:
    """Return one row per source and column with its fill value and the number of values imputed."""
    records = [
        (
            source,
            name,
            profile.row_count,
            profile.row_count,
            imputed_count,
            numeric_fill,
            text_fill,
        )
        for source, profile in profiles.items()
        for name, imputed_count, numeric_fill, text_fill in _imputation_stats(profile)
    ]
    return create_local_df(spark, records, _LINEAGE_SCHEMA)


def _imputation_stats(
    profile: Profile,
) -> list[tuple[str, int, float | None, str | None]]:
    """Return (column, imputed count, numeric fill, text fill) tuples. All-null columns have no fill value."""
    numeric_stats = [
        (name, 0 if c.median is None else c.missing, c.median, None)
        for name, c in profile.numbers.items()
    ]
    text_stats = [
        (name, 0 if c.mode is None else c.missing, None, c.mode)
        for name, c in profile.texts.items()
    ]
    return numeric_stats + text_stats


def _describe_imputation_step(profile: Profile) -> str:
    return f"filled {sum(imputed_count for _, imputed_count, _, _ in _imputation_stats(profile))} missing values"
