"""Build the feature table from cleaned sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.episodes import returned_in_window
from staylens.operators.skew import full_outer_join

VISIT_SUFFIX = "_readmission"


def join_by_patient(admissions: DataFrame, visits: DataFrame) -> DataFrame:
    """Full outer join admissions and register visits on ``patient_id``, keeping each unmatched row once.

    Visit columns whose names collide with admissions columns get the suffix ``_readmission``.
    """
    shared_columns = [
        name
        for name in visits.columns
        if name in admissions.columns and name != "patient_id"
    ]
    visits = visits.withColumnsRenamed(
        {name: f"{name}{VISIT_SUFFIX}" for name in shared_columns}
    )
    return full_outer_join(
        admissions, visits, "patient_id", "row_id", f"row_id{VISIT_SUFFIX}"
    )


def with_model_features(df: DataFrame) -> DataFrame:
    """Add the 30-day label and the interaction of age and length of stay, each only if its input columns exist."""
    if "days_since_last_discharge" in df.columns:
        df = df.withColumn(
            "readmitted_30_days", returned_in_window(F.col("days_since_last_discharge"))
        )
    if {"age", "length_of_stay"} <= set(df.columns):
        df = df.withColumn(
            "age_los_interaction", F.col("age") * F.col("length_of_stay")
        )
    return df
