"""Data quality checks for the raw and stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.parsing import plain_number, strict_timestamp
from staylens.jobs.load import LOAD_ORDER, LOADED_COLUMNS
from staylens.operators import integrity
from staylens.operators.cleaning import date_text_columns
from staylens.sources.folder import DataFolder
from staylens.sources.schemas import (
    DRUG_NUMBERS,
    DRUG_PERFORMANCE,
    RAW_ADMISSIONS,
    STORED_TABLES,
)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient, stay and diagnosis keys in the admissions file and count their distinct versions."""
    admissions = DataFolder(spark, data_dir)["raw_admissions"]
    duplicates = [
        integrity.find_duplicate_keys(admissions, spec.key, LOADED_COLUMNS[spec.name])
        for spec in LOAD_ORDER
    ]
    return reduce(DataFrame.union, duplicates)


def check_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the stored tables whose foreign key has no matching parent row."""
    data = DataFolder(spark, data_dir)
    return integrity.find_orphan_rows(
        data,
        [spec for spec in STORED_TABLES.values() if spec.parents and spec.name in data],
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values per column that would violate the stored tables' not-null and length constraints."""
    data = DataFolder(spark, data_dir)
    checks = [
        integrity.required_values(data[spec.name], spec)
        for spec in (RAW_ADMISSIONS, DRUG_PERFORMANCE)
    ]
    return reduce(DataFrame.union, checks)


def text_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw text columns parse fully as dates or numbers, and how many values fail to parse."""
    data = DataFolder(spark, data_dir)
    admissions = data["raw_admissions"]
    ratings = data["drug_performance"]

    def add_labels(audit: DataFrame, source: str, target_type: str) -> DataFrame:
        labels = [
            f"'{source}' AS source",
            "column_name",
            f"'{target_type}' AS target_type",
        ]
        return audit.selectExpr(*labels, *audit.columns[1:])

    date_audit = integrity.audit_parsing(
        admissions, date_text_columns(admissions), strict_timestamp
    )
    number_audit = integrity.audit_parsing(ratings, DRUG_NUMBERS, plain_number)
    return add_labels(date_audit, "raw_admissions", "date").union(
        add_labels(number_audit, "drug_performance", "number")
    )
