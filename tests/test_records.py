"""Tests for loading clinical records, lab results, ratings and facilities, using hand-computed synthetic cases."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from staylens.jobs.records import RecordLoader
from staylens.operators.labs import abnormal_flag
from staylens.runtime import create_local_df
from staylens.sources.folder import DataFolder
from tests.support import make_table_df, collect_sorted_tuples


def make_admission(row_id: int, admitted: str, discharged: str) -> dict:
    keys = {
        "row_id": row_id,
        "stay_id": f"S{row_id}",
        "diagnosis_id": f"D{row_id}",
        "patient_id": "P",
    }
    return {
        **keys,
        "age": 50,
        "gender": "F",
        "icd_code": "A",
        "admission_date": admitted,
        "discharge_date": discharged,
    }


def test_facility_upsert_updates_timestamp_only_when_values_change(spark, tmp_path):
    def load_response(year: int, **rates: str | None):
        results = [
            {
                "facility_id": key,
                "facility_name": key,
                "state": "ZZ",
                "expected_readmission_rate": rate,
            }
            for key, rate in rates.items()
        ]
        response = {
            "response_id": year,
            "status_code": 200,
            "payload": json.dumps({"results": results}),
        }
        loader = RecordLoader(spark, str(tmp_path), loaded_at=datetime(year, 1, 1))
        loader.load_facilities(make_table_df(spark, "facility_responses", [response]))

    load_response(2023, absent="0.1", emptied="0.2", same="0.3")
    load_response(2024, emptied=None, new="0.4", same="0.30")
    df = DataFolder(spark, tmp_path)["facilities"]
    df = df.selectExpr(
        "facility_id",
        "expected_readmission_rate",
        "year(created_at)",
        "year(updated_at)",
    )
    assert collect_sorted_tuples(df) == [
        ("absent", Decimal("0.1"), 2023, 2023),
        ("emptied", None, 2023, 2024),
        ("new", Decimal("0.4"), 2024, 2024),
        ("same", Decimal("0.3"), 2023, 2023),
    ]


def test_missing_required_column_rejects_entire_delivery(spark, tmp_path):
    delivery_df = make_table_df(spark, "medications", [{"medication_id": "M"}]).drop(
        "stay_id"
    )
    counts = RecordLoader(spark, str(tmp_path)).load_clinical(
        "medications", delivery_df
    )
    assert (counts.rows_rejected, counts.rows_after) == (1, 0)


def test_lab_results_are_flagged_by_grade_or_parseable_range(spark):
    cases = [
        ("3.5", "3.5-5", "N"),
        (" 5.0", "3.5 - 5", "N"),
        ("-1", "0-5", "L"),
        ("10", "3.5-5", "H"),
    ]
    cases += [("4", "5-3", None)]
    cases += [
        ("199.9", "<200", "N"),
        ("200", "< 200", "H"),
        ("0", "-1-5", None),
        ("4", ">3", None),
        ("4", None, None),
    ]
    cases += [
        ("very high", None, "H"),
        ("low", "1-2", "L"),
        ("Normal", "1-2", None),
        ("1e0", "1-2", None),
    ]
    labs_df = create_local_df(
        spark, cases, "result string, normal_range string, expected string"
    )
    flagged_df = labs_df.select(
        "result", "normal_range", abnormal_flag(F.col("result"), F.col("normal_range"))
    )
    assert collect_sorted_tuples(flagged_df) == collect_sorted_tuples(labs_df)
