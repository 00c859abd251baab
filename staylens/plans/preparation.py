"""Queries that clean and encode the raw sources."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import conform_to_schema
from staylens.jobs.transform import CLEANED_TABLES, run_transform
from staylens.operators import cleaning
from staylens.operators.encoding import NEVER_ENCODED_COLUMNS, Encoder
from staylens.operators.statistics import Profile
from staylens.plans.folders import output_folder
from staylens.runtime import run_in_parallel
from staylens.sources.folder import DataFolder, new_run_timestamp
from staylens.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

MAIN_FEATURES_SCHEMA = build_schema(
    row_id=LONG,
    row_id_readmission=LONG,
    patient_id=STRING,
    stay_id=STRING,
    age=DOUBLE,
    gender=STRING,
    admission_date=TIMESTAMP_NTZ,
    discharge_date=TIMESTAMP_NTZ,
    length_of_stay=INT,
    is_readmission=BOOLEAN,
    days_since_last_discharge=INT,
    age_readmission=DOUBLE,
    n_inpatient=DOUBLE,
    glucose_test=STRING,
    glucose_test_encoded=INT,
    readmitted_30_days=BOOLEAN,
    age_los_interaction=DOUBLE,
)


def transform_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the transform job and return the main feature columns, with nulls where a source was missing."""
    processed_dir = output_folder(spark, output_dir, "transform").child("processed")
    return conform_to_schema(
        run_transform(spark, data_dir, processed_dir), MAIN_FEATURES_SCHEMA
    )


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, parse dates and add the gap since the patient's previous stay to each admissions row."""
    admissions = DataFolder(spark, data_dir)["raw_admissions"]
    return cleaning.clean_admissions(admissions.drop("source_file", "received_at")).rows


def clean_readmissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and label-encode the diabetes registry visits, and save the fitted encoder."""
    visits = DataFolder(spark, data_dir)["raw_readmissions"]
    encoder = Encoder.fit(visits, *cleaning.imputable_columns(visits))
    encoder.save(
        output_folder(spark, output_dir, "clean").child(
            "visit_codes", new_run_timestamp()
        )
    )
    return cleaning.clean_visits(visits, encoder).rows


def standardize_drug_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the drug ratings and standardize their numeric columns, saving the means and standard deviations."""
    cleaned = cleaning.standardize_ratings(
        DataFolder(spark, data_dir)["drug_performance"]
    )
    output_folder(spark, output_dir, "clean").write_report(
        "drug_scales", cleaned.profile.as_dict()
    )
    return cleaned.rows


def one_hot_wide_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each admissions row's active one-hot features for high-cardinality columns, and save the encoder."""
    admissions = DataFolder(spark, data_dir)["raw_admissions"].drop(
        *NEVER_ENCODED_COLUMNS
    )
    _, text_columns = cleaning.imputable_columns(admissions)
    encoder = Encoder.fit(admissions, [], text_columns)
    encoder.save(
        output_folder(spark, output_dir, "encode").child(
            "admission_codes", new_run_timestamp()
        )
    )
    return encoder.list_indicators(
        encoder.profile.fill(admissions), encoder.wide_columns, "row_id"
    )


def encode_with_saved_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Fit and save an encoder on rows received before ``fit_before``, then reload it to encode and scale later rows."""
    admissions = DataFolder(spark, data_dir)["raw_admissions"]
    numeric_columns = ["age", "billing_amount"]
    text_columns = ["gender", "insurance", "admission_type"]
    is_before_cutoff = F.col("received_at") < F.lit(fit_before.isoformat()).cast(
        TIMESTAMP_NTZ
    )
    path = output_folder(spark, output_dir, "encode").child(
        "admission_codes", new_run_timestamp()
    )
    Encoder.fit(
        admissions.filter(is_before_cutoff), numeric_columns, text_columns
    ).save(path)

    encoder = Encoder.load(spark, path)
    scaled = encoder.profile.standardize(
        encoder.profile.fill(admissions.filter(~is_before_cutoff)), "_scaled"
    )
    return encoder.with_codes(scaled, text_columns, "row_id").select(
        "row_id",
        *(f"{name}_encoded" for name in text_columns),
        *(f"{name}_scaled" for name in numeric_columns),
    )


def transform_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the fill value and the number of imputed values for each source column."""
    data = DataFolder(spark, data_dir)

    def fit_profile(name: str) -> Profile:
        df = cleaning.parse_rating_numerics(data[name])
        return Profile.fit(df, *cleaning.imputable_columns(df))

    profiles = run_in_parallel(
        spark, [partial(fit_profile, name) for name in CLEANED_TABLES]
    )
    lineage = cleaning.summarize_imputation(spark, dict(zip(CLEANED_TABLES, profiles)))
    columns = [row.asDict() for row in lineage.collect()]
    output_folder(spark, output_dir, "lineage").write_report(
        "transform_lineage", {"columns": columns}
    )
    return lineage
