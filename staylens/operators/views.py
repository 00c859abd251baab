"""The stay summary and stay detail views used by reports and models.

Each child table is aggregated to one row per stay or patient before it is joined, which prevents join fan-out.
It also lets Spark eliminate the join and its underlying scan when a query does not use the child's columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.cleaning import parse_rating_numerics
from staylens.operators.drugs import STORED_NUMERIC_COLUMNS
from staylens.operators.episodes import link_stays
from staylens.operators.skew import lookup_join, size_aware_lookup_join
from staylens.sources.folder import DataFolder
from staylens.sources.schemas import DRUG_RATINGS, MEDICATION_SUBSTANCES

Tables = Mapping[str, DataFrame]

# Maps each lab test included in the views to its result column.
REPORTED_TESTS = {"Glucose": "glucose_result", "A1C": "a1c_result"}
# Maps each drug score averaged in the views to its output column.
REPORTED_SCORES = {
    "effective": "avg_medication_effectiveness",
    "satisfaction": "avg_medication_satisfaction",
}

COUNT_COLUMNS = ("comorbidity_count", "medication_count", "procedure_count")
_OUTCOME_COLUMNS = (
    "is_readmission",
    "days_since_last_discharge",
    "is_30day_readmission",
    "primary_diagnosis",
    "primary_diagnosis_description",
    *COUNT_COLUMNS,
)
_BACKGROUND_COLUMNS = ("race", "socioeconomic_status", "insurance_type")
_STAY_COLUMNS = ("stay_id", "admission_date", "discharge_date", "length_of_stay")
SUMMARY_COLUMNS = (
    "patient_id",
    "age",
    "gender",
    *_BACKGROUND_COLUMNS,
    *_STAY_COLUMNS,
    *_OUTCOME_COLUMNS,
)
DETAIL_COLUMNS = (
    *("patient_id", "patient_name", "age", "gender", "blood_type"),
    *_BACKGROUND_COLUMNS,
    *_STAY_COLUMNS,
    *(
        "n_outpatient",
        "n_inpatient",
        "n_emergency",
        "admission_type",
        "room_number",
        "billing_amount",
    ),
    *_OUTCOME_COLUMNS,
    *REPORTED_TESTS.values(),
    *REPORTED_SCORES.values(),
)


def stay_summary(tables: Tables) -> DataFrame:
    """Return one row per stay of a known patient: flags, primary diagnosis, and comorbidity, drug and procedure counts."""
    with_diagnosis = _stays_with_counts(tables).join(
        first_primary_diagnosis(tables["diagnoses"]), "stay_id", "left"
    )
    return with_diagnosis.select(*SUMMARY_COLUMNS)


def stay_detail(tables: Tables) -> DataFrame:
    """Return the summary plus billing, lab results and drug ratings, one row per stay and distinct primary diagnosis.

    The diagnosis join needs no salting: the code set bounds a stay's distinct diagnoses, however many rows it has.
    """
    primary_diagnoses = tables["diagnoses"].filter("is_primary")
    primary_diagnoses = primary_diagnoses.selectExpr(
        "stay_id",
        "icd_code AS primary_diagnosis",
        "description AS primary_diagnosis_description",
    )
    return (
        _stays_with_counts(tables)
        .join(lab_results_per_stay(tables["lab_test_results"]), "stay_id", "left")
        .join(drug_scores_per_stay(tables), "stay_id", "left")
        .join(primary_diagnoses.distinct(), "stay_id", "left")
        .select(*DETAIL_COLUMNS)
    )


def stored_stays(warehouse: DataFolder) -> DataFrame:
    """Return one row per warehouse stay, with its persisted readmission links and the views' derived columns."""
    link_columns = ["is_readmission", "previous_stay_id", "days_since_last_discharge"]
    return (
        stay_summary(warehouse)
        .drop(*link_columns)
        .join(
            warehouse.table("hospital_stays").read().select("stay_id", *link_columns),
            "stay_id",
        )
        .join(lab_results_per_stay(warehouse["lab_test_results"]), "stay_id", "left")
        .join(drug_scores_per_stay(warehouse), "stay_id", "left")
        .select(
            *(
                "stay_id",
                "patient_id",
                "age",
                "admission_date",
                "discharge_date",
                *link_columns,
                "primary_diagnosis",
            ),
            *(*COUNT_COLUMNS, *REPORTED_TESTS.values(), *REPORTED_SCORES.values()),
        )
    )


def first_primary_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Return each stay's primary diagnosis code and description, breaking ties by the lowest ``diagnosis_id``."""
    return (
        diagnoses.filter("is_primary")
        .groupBy("stay_id")
        .agg(
            F.min_by("icd_code", "diagnosis_id").alias("primary_diagnosis"),
            F.min_by("description", "diagnosis_id").alias(
                "primary_diagnosis_description"
            ),
        )
    )


def lab_results_per_stay(lab_tests: DataFrame) -> DataFrame:
    """Return each stay's maximum result for each reported test, compared lexicographically."""
    name = F.col("test_name")
    result = F.col("test_result")
    max_exprs = [
        F.max(F.when(name == test, result)).alias(column)
        for test, column in REPORTED_TESTS.items()
    ]
    return (
        lab_tests.filter(name.isin(*REPORTED_TESTS)).groupBy("stay_id").agg(*max_exprs)
    )


def drug_scores_per_stay(tables: Tables) -> DataFrame:
    """Average each stay's drug scores over all of its medication-to-rating links, ignoring unparseable scores.

    Uses the scored ratings, joined on generic name, if they have been loaded. Otherwise falls back to the raw
    ratings, joined through the source link table.
    """
    agg_exprs = [
        F.expr(f"{agg_fn}(double({name})) AS {name}_{agg_fn}")
        for name in REPORTED_SCORES
        for agg_fn in ("sum", "count")
    ]
    if all(
        spec.name in tables and not tables[spec.name].isEmpty()
        for spec in (DRUG_RATINGS, MEDICATION_SUBSTANCES)
    ):
        ratings = tables[DRUG_RATINGS.name].withColumnsRenamed(
            {stored: name for name, stored in STORED_NUMERIC_COLUMNS.items()}
        )
        drug_totals = ratings.groupBy("generic_name").agg(*agg_exprs)
        rated = size_aware_lookup_join(
            tables[MEDICATION_SUBSTANCES.name],
            drug_totals,
            ["generic_name"],
            "medication_id",
            "inner",
        )
    else:
        ratings = parse_rating_numerics(
            tables["drug_performance"].select("drug_id", *REPORTED_SCORES)
        )
        rated_links = lookup_join(
            tables["medication_drug_performance"],
            ratings,
            ["drug_id"],
            "link_id",
            "inner",
        )
        rated = tables["medications"].join(
            rated_links.groupBy("medication_id").agg(*agg_exprs), "medication_id"
        )
    mean_exprs = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(column)
        for name, column in REPORTED_SCORES.items()
    ]
    return rated.groupBy("stay_id").agg(*mean_exprs)


def _stays_with_counts(tables: Tables) -> DataFrame:
    def count_by_key(key: str, table: str, alias: str) -> DataFrame:
        return tables[table].groupBy(key).agg(F.expr(f"count(*) AS {alias}"))

    comorbidity_counts = count_by_key(
        "patient_id", "comorbidities", "comorbidity_count"
    )
    return (
        link_stays(
            tables["hospital_stays"],
            tables["patients"].join(comorbidity_counts, "patient_id", "left"),
        )
        .join(
            count_by_key("stay_id", "medications", "medication_count"),
            "stay_id",
            "left",
        )
        .join(
            count_by_key("stay_id", "stay_procedures", "procedure_count"),
            "stay_id",
            "left",
        )
        .fillna(0, list(COUNT_COLUMNS))
    )
