"""Tests for the transform and load jobs: outputs, missing input, idempotency and error handling."""

from datetime import datetime

import pytest

from staylens.functions.columns import MissingColumnsError
from staylens.jobs.load import (
    LOAD_ORDER,
    AdmissionsLoader,
    next_key_series,
    add_missing_keys,
)
from staylens.jobs.transform import run_transform
from staylens.operators.encoding import Encoder
from staylens.plans import ingestion
from staylens.sources.folder import DataFolder
from staylens.sources.schemas import PATIENTS
from tests.support import (
    assert_same_table,
    make_table_df,
    collect_sorted_tuples,
    write_table,
    write_tables,
)

OLD_TIMESTAMP = datetime(2020, 1, 1)


def make_raw_admission(row_id: int, **overrides) -> dict:
    keys = {
        "patient_id": f"P{row_id}",
        "stay_id": f"S{row_id}",
        "diagnosis_id": f"D{row_id}",
    }
    required_fields = {
        "age": 50,
        "gender": "F",
        "admission_date": "2024-01-01",
        "icd_code": "A",
    }
    return {"row_id": row_id, **keys, **required_fields, **overrides}


def make_load(spark, data_dir) -> AdmissionsLoader:
    return AdmissionsLoader(
        spark,
        str(data_dir),
        str(data_dir / "warehouse"),
        "raw_admissions",
        existing_dir=str(data_dir),
    )


def test_upsert_updates_audit_timestamps_only_when_values_change(spark, tmp_path):
    existing_patient = {
        "age": 50,
        "gender": "F",
        "blood_type": "A",
        "created_at": OLD_TIMESTAMP,
        "updated_at": OLD_TIMESTAMP,
    }
    write_tables(
        tmp_path,
        patients=[
            {**existing_patient, "patient_id": "P1"},
            {**existing_patient, "patient_id": "P2", "race": "x"},
        ],
        raw_admissions=[
            make_raw_admission(1),
            make_raw_admission(2),
            make_raw_admission(3),
        ],
    )
    make_load(spark, tmp_path).upsert(PATIENTS)
    unchanged, updated, inserted = sorted(
        DataFolder(spark, tmp_path / "warehouse")["patients"].collect()
    )
    assert (unchanged.created_at, unchanged.updated_at) == (
        OLD_TIMESTAMP,
        OLD_TIMESTAMP,
    )
    assert (updated.created_at, updated.race, updated.blood_type) == (
        OLD_TIMESTAMP,
        None,
        "A",
    )
    assert (
        OLD_TIMESTAMP < updated.updated_at == inserted.updated_at == inserted.created_at
    )


def test_load_is_idempotent_and_quarantines_full_rejected_rows(spark, tmp_path):
    write_tables(
        tmp_path,
        raw_admissions=[
            make_raw_admission(1),
            make_raw_admission(2, patient_id="P1", age=51),
            make_raw_admission(3, age=None, hospital="H"),
        ],
    )
    loader = make_load(spark, tmp_path)
    assert ("total", 9, 3, 5, 0, 5) in collect_sorted_tuples(loader.run())
    initial_tables = {
        spec.name: loader.warehouse[spec.name].toArrow() for spec in LOAD_ORDER
    }
    report = loader.warehouse.read_report("load_report")
    assert (report["table_count"], report["rows_inserted"]) == (3, 5)
    rejected_df = DataFolder(spark, loader.warehouse.child("quarantine"))[
        "rejected_hospital_stays"
    ]
    assert collect_sorted_tuples(rejected_df, "row_id", "hospital", "reason") == [
        (3, "H", "unknown_patient")
    ]

    assert ("total", 9, 3, 0, 5, 5) in collect_sorted_tuples(
        make_load(spark, tmp_path).run()
    )
    for name, expected in initial_tables.items():
        assert_same_table(loader.warehouse[name].toArrow(), expected)


def test_load_skips_table_when_required_columns_are_missing(spark, tmp_path):
    write_tables(tmp_path, patients=[{"patient_id": "P1", "age": 9, "gender": "M"}])
    write_table(
        tmp_path / "raw_admissions.parquet",
        "raw_admissions",
        [make_raw_admission(1), make_raw_admission(2)],
        without=("gender",),
    )
    loader = make_load(spark, tmp_path)
    with pytest.raises(MissingColumnsError, match="gender"):
        loader.upsert(PATIENTS)
    counts = collect_sorted_tuples(loader.run())
    assert ("patients", 2, 2, 0, 0, 1) in counts
    assert ("hospital_stays", 2, 1, 1, 0, 1) in counts
    assert collect_sorted_tuples(loader.warehouse["patients"], "age") == [(9,)]


def test_reloading_same_file_reuses_surrogate_keys(spark, tmp_path):
    omitted_columns = ("stay_id", "diagnosis_id", "is_primary")
    write_table(
        tmp_path / "raw_admissions.parquet",
        "raw_admissions",
        [make_raw_admission(1), make_raw_admission(2)],
        without=omitted_columns,
    )
    assert ("total", 6, 0, 6, 0, 6) in collect_sorted_tuples(
        make_load(spark, tmp_path).run()
    )
    assert ("total", 6, 0, 0, 6, 6) in collect_sorted_tuples(
        make_load(spark, tmp_path).run()
    )


def test_surrogate_keys_are_short_deterministic_and_unique_across_loads(spark):
    row_ids_df = make_table_df(
        spark,
        "raw_admissions",
        [{"row_id": n} for n in (-(2**63), -1, 0, 1, 2**63 - 1)],
    ).select("row_id")
    first_df = add_missing_keys(row_ids_df, 0)
    assert collect_sorted_tuples(
        add_missing_keys(row_ids_df.repartition(3), 0)
    ) == collect_sorted_tuples(first_df)
    second_df = add_missing_keys(
        row_ids_df, next_key_series({"hospital_stays": first_df, "diagnoses": first_df})
    )
    keys = [
        key
        for df in (first_df, second_df)
        for row in collect_sorted_tuples(df, "stay_id", "diagnosis_id")
        for key in row
    ]
    assert len(set(keys)) == 20
    assert max(map(len, keys)) <= 20


def test_transform_writes_tables_encoders_and_metadata(spark, awkward_dir, tmp_path):
    features_df = run_transform(spark, awkward_dir, str(tmp_path))
    processed = DataFolder(spark, tmp_path)
    assert all(
        name in processed
        for name in ("admissions", "visits", "drug_ratings", "merged", "features")
    )
    encoded_columns = {
        name.removesuffix("_indicator")
        for name in features_df.columns
        if name.endswith("_indicator")
    }
    assert encoded_columns == {
        "hospital",
        "medical_condition",
        "discharge_disposition",
        "description",
    }

    metadata = processed.read_report("transform_metadata")
    admissions_metadata = metadata["tables"]["raw_admissions"]
    assert (
        admissions_metadata["rows_before"] == admissions_metadata["rows_after"] == 240
    )
    assert "read admission_date as a timestamp" in admissions_metadata["steps"]
    assert (
        set(Encoder.load(spark, f"{metadata['fitted']}/raw_admissions").wide_columns)
        == encoded_columns
    )


def test_transform_uses_only_admissions_when_join_key_is_missing(spark, tmp_path):
    write_tables(
        tmp_path, raw_admissions=[make_raw_admission(1), make_raw_admission(2)]
    )
    write_table(
        tmp_path / "raw_readmissions.parquet",
        "raw_readmissions",
        [{"row_id": 7}],
        without=("patient_id",),
    )
    features_df = run_transform(spark, str(tmp_path), str(tmp_path / "processed"))
    assert collect_sorted_tuples(features_df, "row_id", "readmitted_30_days") == [
        (1, False),
        (2, False),
    ]
    assert "row_id_readmission" not in features_df.columns


def test_transform_fails_if_every_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_transform(spark, str(tmp_path), str(tmp_path / "processed"))


def test_invalid_responses_and_incomplete_measures_are_quarantined(spark, tmp_path):
    # Synthetic API responses: a valid payload with an incomplete measure, a truncated payload, and a failed request.
    payload = '{"results": [{"facility_id": "F", "facility_name": "H", "measure_name": "heart"}]}'
    responses = [
        (1, 200, payload),
        (1, 200, payload),
        (2, 200, payload[:-2]),
        (3, 503, payload),
    ]
    rows = [
        dict(zip(("response_id", "status_code", "payload"), response))
        for response in responses
    ]
    data_dir = write_tables(tmp_path, facility_responses=rows)
    output = DataFolder(spark, tmp_path / "output")
    assert ingestion.current_facility_measures(spark, data_dir, output.path).isEmpty()
    assert collect_sorted_tuples(
        output["rejected_answers"], "response_id", "reason"
    ) == [(2, "malformed_payload"), (3, "failed_call")]
    assert collect_sorted_tuples(
        output["rejected_measures"], "response_id", "reason"
    ) == [(1, "missing_state")]
