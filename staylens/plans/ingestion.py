"""Ingestion queries: land raw sources, select the latest delivery and parse the published hospital measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.extract import run_extract
from staylens.operators import facilities
from staylens.operators.episodes import link_reported_stays
from staylens.plans.folders import output_folder
from staylens.runtime import run_in_parallel, materialize
from staylens.sources.folder import DataFolder, get_latest_delivery
from staylens.sources.schemas import FACILITY_MEASURES


def extract_raw_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all raw sources, read them back, and report each column's row count, non-null count and text size."""
    return run_extract(
        spark, data_dir, output_folder(spark, output_dir, "extract").child("raw")
    )


def newest_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the newest properly named admissions file."""
    return get_latest_delivery(
        DataFolder(spark, data_dir)["raw_admissions"], "admissions"
    )


def parse_facility_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse published measures into typed rows. Failed and malformed responses are written to ``rejected_answers``."""
    responses = materialize(
        facilities.parse_responses(DataFolder(spark, data_dir)["facility_responses"])
    )
    rejected = responses.dropna(subset="reason").drop("results")
    output_folder(spark, output_dir, "facilities").write_snapshot(
        "rejected_answers", rejected
    )
    return facilities.parse_measures(responses)


def current_facility_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the latest record per hospital and measure. Incomplete records go to ``rejected_measures``."""
    output = output_folder(spark, output_dir, "facilities")
    measures = parse_facility_measures(spark, data_dir, output.path)
    rejection_reason = F.coalesce(
        *(
            F.when(F.isnull(name), f"missing_{name}")
            for name in FACILITY_MEASURES.required
        )
    )
    rejected = measures.withColumn("reason", rejection_reason).dropna(subset="reason")
    current, _ = run_in_parallel(
        spark,
        [
            lambda: output.publish(
                FACILITY_MEASURES.name, facilities.latest_measures(measures)
            ),
            lambda: output.write_snapshot("rejected_measures", rejected),
        ],
    )
    return current


def hospital_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed 30-day readmission rate with its published expected rate."""
    data = DataFolder(spark, data_dir)
    measures = facilities.parse_measures(
        facilities.parse_responses(data["facility_responses"])
    )
    stays = link_reported_stays(data["raw_admissions"], "hospital")
    return facilities.benchmark_hospitals(stays, facilities.latest_measures(measures))
