"""Queries that load the warehouse. They work on copies of the stored tables and never modify ``data_dir``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs import links
from staylens.jobs.etl import run_etl
from staylens.jobs.load import (
    LOAD_ORDER,
    AdmissionsLoader,
    rejected_lines,
    dry_run_validation,
    get_latest_valid_rows,
)
from staylens.jobs.records import RecordLoader
from staylens.jobs.table_load import report_loads
from staylens.operators.drugs import with_link_counts
from staylens.operators.episodes import TIMELINE_COLUMNS
from staylens.operators.skew import lookup_join
from staylens.plans.folders import output_folder
from staylens.sources.folder import DataFolder
from staylens.sources.schemas import (
    DIAGNOSES,
    DRUG_RATINGS,
    HOSPITAL_STAYS,
    LAB_RESULTS,
    MEDICATION_SUBSTANCES,
    PATIENTS,
    TableSpec,
)


def _load_into_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AdmissionsLoader:
    warehouse_dir = output_folder(spark, output_dir, "load").child("warehouse")
    return AdmissionsLoader(
        spark,
        data_dir,
        warehouse_dir,
        source_name="raw_admissions",
        existing_dir=data_dir,
        relink=False,
    )


def _upsert_alone(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: TableSpec
) -> DataFrame:
    """Upsert a single table as the full job would, without writing its parent tables."""
    loader = _load_into_copy(spark, data_dir, output_dir)
    validated = dry_run_validation(loader.lines, loader.warehouse, up_to=spec)[-1]
    return loader.upsert(spec, validated).drop("created_at", "updated_at")


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the admissions file into patients, stays and diagnoses, and return the load counts per table."""
    return _load_into_copy(spark, data_dir, output_dir).run()


def upsert_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid row for each patient and return the resulting patients table."""
    return _upsert_alone(spark, data_dir, output_dir, PATIENTS)


def upsert_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the stays table, skipping rows without a key, a valid admission date or a known patient."""
    return _upsert_alone(spark, data_dir, output_dir, HOSPITAL_STAYS)


def upsert_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the diagnoses table, skipping rows without a key, an ICD code or a known stay."""
    return _upsert_alone(spark, data_dir, output_dir, DIAGNOSES)


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rows the load would reject, by table and reason. The full rows are written to ``quarantine``."""
    data = DataFolder(spark, data_dir)
    rejected = map(
        rejected_lines, dry_run_validation(data["raw_admissions"], data), LOAD_ORDER
    )
    quarantine = output_folder(spark, output_dir, "load").publish(
        "quarantine", reduce(DataFrame.union, rejected)
    )
    return quarantine.select("row_id", "table_name", "reason", "source_file")


def load_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load lab results for known stays, flag them as low, normal or high, and return the resulting table."""
    loader = RecordLoader(
        spark,
        output_folder(spark, output_dir, "load").child("warehouse"),
        parents_dir=data_dir,
    )
    report_loads(
        loader.warehouse,
        data_dir,
        [loader.load_lab_results(DataFolder(spark, data_dir)["lab_test_results"])],
    )
    return loader.warehouse[LAB_RESULTS.name].drop("created_at", "updated_at")


def load_drug_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load scored drug ratings into a typed table and return it with counts of linked medications and stays."""
    data = DataFolder(spark, data_dir)
    loader = RecordLoader(
        spark, output_folder(spark, output_dir, "load").child("warehouse")
    )
    counts = loader.load_drug_ratings(data["drug_performance"])
    warehouse = loader.warehouse
    loader.link_medications(data["medications"])
    report_loads(warehouse, data_dir, [counts])
    ratings = warehouse[DRUG_RATINGS.name].drop("created_at", "updated_at")
    return with_link_counts(ratings, warehouse[MEDICATION_SUBSTANCES.name])


def relink_after_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the link table and return the stays that are new or whose previous stay or gap changed."""
    data = DataFolder(spark, data_dir)
    warehouse = DataFolder(
        spark, output_folder(spark, output_dir, "relink").child("warehouse")
    )
    warehouse.create_table(HOSPITAL_STAYS, data)
    links.build_links(warehouse)

    admissions = data["raw_admissions"].select(
        "row_id", "age", "gender", *TIMELINE_COLUMNS
    )
    validated = dry_run_validation(admissions, data, up_to=HOSPITAL_STAYS)[-1]
    changes = links.update_links(
        warehouse, get_latest_valid_rows(validated, HOSPITAL_STAYS)
    )
    return changes.filter(
        "is_new OR NOT (previous_stay_id <=> old_previous_stay_id AND gap_days <=> old_gap_days)"
    ).selectExpr(
        "stay_id",
        "patient_id",
        "if(is_new, 'new', 'relinked') AS change_kind",
        "old_previous_stay_id",
        "previous_stay_id",
        "old_gap_days",
        "gap_days",
    )


def etl_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: str = "patients",
) -> DataFrame:
    """Run the admissions ETL into a new warehouse, stop after ``pause_after``, resume, and return the loaded stays."""
    output = output_folder(spark, output_dir, "etl")
    run_etl(
        spark,
        data_dir,
        output.path,
        ["raw_admissions"],
        stop_after=pause_after,
        relink=False,
    )
    run_etl(spark, data_dir, output.path, ["raw_admissions"], relink=False)

    warehouse = DataFolder(spark, output.child("warehouse"))
    stays = warehouse.table("hospital_stays").read()
    patients = warehouse["patients"].select("patient_id", "age", "gender")
    diagnosis_counts = (
        warehouse["diagnoses"]
        .groupBy("stay_id")
        .agg(F.count("*").alias("diagnosis_count"))
    )
    return (
        lookup_join(stays, patients, ["patient_id"], "stay_id")
        .join(diagnosis_counts, "stay_id", "left")
        .fillna({"diagnosis_count": 0})
        .select(
            *(
                "stay_id",
                "patient_id",
                "age",
                "gender",
                "admission_date",
                "discharge_date",
            ),
            *(
                "length_of_stay",
                "is_readmission",
                "days_since_last_discharge",
                "diagnosis_count",
            ),
        )
    )
