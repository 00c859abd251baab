"""Check that streaming results match batch results regardless of arrival order, restarts and replays."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from staylens.jobs.evaluation import save_model
from staylens.operators.episodes import stay_links
from staylens.plans.loading_sql import PATIENTS_AFTER_LOAD
from staylens.plans.risk_models import fit_on_all_visits
from staylens.sources.folder import DataFolder
from staylens.streaming import batch_table
from staylens.streaming.alerts import ReadmissionAlerts
from staylens.streaming.daily_counts import DailyAdmissions
from staylens.streaming.feed import FileStreamSource
from staylens.streaming.patients import PatientUpserts
from staylens.streaming.risk_scores import RiskScores
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    override_hot_key_threshold,
    make_table_df,
    collect_sorted_tuples,
    write_table,
)


def run_with_restart(job_factory, table_name: str, base_dir):
    """Stream the table's rows in random order as three files, restarting the job before the last file."""
    rows = generate_edge_case_tables()[table_name]
    random.Random(0).shuffle(rows)
    source = FileStreamSource(str(base_dir / "incoming"), files_per_batch=1)
    for run_parts in ([0, 1], [2]):
        for part in run_parts:
            write_table(
                base_dir / "incoming" / f"{part}.parquet", table_name, rows[part::3]
            )
        result_df = job_factory(str(base_dir / "state")).run(source)
    return result_df


def test_streaming_patient_upserts_match_batch_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_FOLDERS", 2)
    patients_df = run_with_restart(
        lambda state_dir: PatientUpserts(spark, state_dir, awkward_dir),
        "raw_admissions",
        tmp_path,
    )
    actual_df = patients_df.drop(
        "created_at", "updated_at", "last_row_id", "accepted_rows"
    )
    assert_matches_sql(
        actual_df,
        awkward_dir,
        f"SELECT * EXCLUDE (load_action) FROM ({PATIENTS_AFTER_LOAD})",
    )
    assert (
        len(DataFolder(spark, tmp_path / "state").table("patients").current().folders)
        == 2
    )


def test_upsert_keeps_latest_record_and_is_idempotent_on_replay(spark, tmp_path):
    def make_batch(row_id: int, age: int):
        return make_table_df(
            spark,
            "raw_admissions",
            [{"row_id": row_id, "patient_id": "P", "age": age, "gender": "F"}],
        )

    job = PatientUpserts(spark, str(tmp_path))
    job.apply(make_batch(9, 51), 0)
    job.apply(make_batch(2, 50), 1)
    job.apply(make_batch(2, 50), 1)
    assert collect_sorted_tuples(
        job.result(), "age", "last_row_id", "accepted_rows"
    ) == [(51, 9, 2)]


def test_streaming_alerts_match_batch_links(spark, awkward_dir, tmp_path):
    with override_hot_key_threshold(spark, 12):
        alerts_df = run_with_restart(
            lambda state_dir: ReadmissionAlerts(spark, state_dir),
            "hospital_stays",
            tmp_path,
        )
    links_df = stay_links(DataFolder(spark, awkward_dir)["hospital_stays"])
    assert_same_table(
        alerts_df.toArrow(),
        links_df.filter("gap_days BETWEEN 0 AND 30")
        .select(*alerts_df.columns)
        .toArrow(),
    )


def test_late_arriving_stays_correct_and_withdraw_alerts(spark, tmp_path):
    def make_batch(*stays):
        rows = [
            {
                "stay_id": stay_id,
                "patient_id": "P",
                "admission_date": date(2024, 1, start),
                "discharge_date": end,
            }
            for stay_id, start, end in stays
        ]
        return make_table_df(spark, "hospital_stays", rows)

    job = ReadmissionAlerts(spark, str(tmp_path))
    job.apply(make_batch(("first", 1, date(2024, 1, 2)), ("last", 20, None)), 0)
    job.apply(make_batch(("between", 10, date(2024, 1, 12))), 1)
    job.apply(make_batch(("still open", 15, None)), 2)
    events = collect_sorted_tuples(
        job.alerts.table.read().filter("stay_id = 'last'"),
        "batch_id",
        "event",
        "gap_days",
    )
    assert events == [(0, "raised", 18), (1, "corrected", 8), (2, "withdrawn", None)]
    assert collect_sorted_tuples(job.result(), "stay_id", "gap_days") == [
        ("between", 8),
        ("still open", 3),
    ]

    job.apply(make_batch(("still open", 16, date(2024, 1, 19))), 3)
    assert collect_sorted_tuples(job.result(), "stay_id", "gap_days") == [
        ("between", 8),
        ("last", 1),
        ("still open", 3),
    ]


def test_stays_are_counted_exactly_once_after_partial_batch_failure(
    spark, tmp_path, monkeypatch
):
    def make_batch(*records):
        metadata = {"received_at": datetime(2024, 3, 2, 23, 59)}
        rows = [
            dict(zip(("row_id", "stay_id", "admission_date"), record), **metadata)
            for record in records
        ]
        return make_table_df(spark, "raw_admissions", rows)

    def raise_connection_error(*_):
        raise OSError("lost the connection")

    job = DailyAdmissions(spark, str(tmp_path))
    job.apply(
        make_batch(
            (5, "a", "2024-02-01"),
            (6, "b", "2024-01-02"),
            (1, "b", "pending"),
            (7, None, "2024-01-02"),
        ),
        0,
    )
    second_batch_df = make_batch(
        (3, "a", "2024-01-01 10:00:00"), (8, "b", "2024-01-09")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(job.first_reports, "add", raise_connection_error)
        job.apply(second_batch_df, 1)
    job.apply(second_batch_df, 1)
    assert collect_sorted_tuples(job.result()) == [
        (date(2024, 1, 1), None, 1, 1),
        (date(2024, 1, 2), None, 1, 0),
    ]


def test_small_batch_avoids_full_state_scan_and_rewrite(spark, tmp_path, monkeypatch):
    def make_batch(start: int, stop: int):
        return spark.range(start, stop, numPartitions=1).selectExpr(
            "lpad(id, 6, '0') AS stay_id", "id AS row_id"
        )

    monkeypatch.setattr(batch_table, "MAX_FOLDERS", 2)
    state = DailyAdmissions(spark, str(tmp_path)).first_reports
    state.add(0, make_batch(0, 50_000))
    (base_folder,) = state.table.current().folders
    for batch_id in (1, 2, 3):
        state.add(batch_id, make_batch(50_000, 50_000 + batch_id))
    assert (
        state.table.current().folders[:-1] == (base_folder,)
        and state.table.read().count() == 50_003
        and state.has(3)
    )
    matched_df = state.look_up(make_batch(50_001, 50_009))
    assert collect_sorted_tuples(matched_df, "row_id") == [(50_001,), (50_002,)]
    assert "GreaterThanOrEqual(stay_id,050001)" in get_physical_plan(matched_df)


def test_alerts_scan_only_links_for_patients_in_batch(spark, tmp_path):
    history_df = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id) AS stay_id",
        "lpad(id, 5, '0') AS patient_id",
        "DATE '2024-01-01' AS admission_date",
        "DATE '2024-01-02' AS discharge_date",
        "0L AS batch_id",
    )
    job = ReadmissionAlerts(spark, str(tmp_path))
    job.links.add(0, history_df)
    # Stay 7 is resent with a later discharge date. Its new admission date must not overwrite the original.
    incoming_stays = [
        ("early", "00007", None),
        ("late", "19990", None),
        ("7", "00007", date(2024, 1, 3)),
    ]
    rows = [
        dict(zip(("stay_id", "patient_id", "discharge_date"), stay))
        for stay in incoming_stays
    ]
    batch_df = make_table_df(
        spark,
        "hospital_stays",
        [row | {"admission_date": date(2024, 1, 9)} for row in rows],
    )
    scanned_df = job.links.changes_near(batch_df)
    assert collect_sorted_tuples(scanned_df, "patient_id") == [("00007",), ("19990",)]
    assert "LessThanOrEqual(patient_id,00007)" in get_physical_plan(scanned_df)
    assert job.links.changes_near(batch_df.limit(0)).isEmpty()

    job.apply(batch_df, 1)
    assert collect_sorted_tuples(
        job.result(), "stay_id", "previous_stay_id", "gap_days"
    ) == [("early", "7", 6), ("late", "19990", 7)]


def test_stream_source_supports_csv(spark, tmp_path):
    raw_df = make_table_df(
        spark,
        "raw_admissions",
        [{"row_id": 1, "stay_id": "a\nb", "admission_date": "2024-01-01"}],
    )
    input_path = DataFolder(spark, tmp_path).write_snapshot("incoming", raw_df, "csv")
    counts_df = DailyAdmissions(spark, str(tmp_path / "state")).run(
        FileStreamSource(input_path, "csv")
    )
    assert collect_sorted_tuples(counts_df) == [(date(2024, 1, 1), None, 1, 0)]


def test_csv_stream_maps_columns_by_header_and_fails_on_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "1.csv").write_text(
        "Date of Admission,Ward,Stay ID,row_id\n2024-01-01,4,a,1\n"
    )
    job = DailyAdmissions(spark, str(tmp_path / "state"))
    source = FileStreamSource(str(tmp_path / "incoming"), "csv")
    assert collect_sorted_tuples(job.run(source)) == [(date(2024, 1, 1), None, 1, 0)]
    (tmp_path / "incoming" / "2.csv").write_text(
        "row_id,stay_id,admission_date\n2,b,2024-01-02\n"
    )
    with pytest.raises(StreamingQueryException, match="2.csv"):
        job.run(source)


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    visits_df = DataFolder(spark, awkward_dir)["raw_readmissions"]
    model = fit_on_all_visits(visits_df)
    path = save_model(DataFolder(spark, tmp_path), "risk", model)
    streamed_df = run_with_restart(
        lambda state_dir: RiskScores(spark, state_dir, path),
        "raw_readmissions",
        tmp_path,
    )
    batch_df = model.score(visits_df).selectExpr(
        "row_id", "patient_id", "probability", "probability > 0.5 AS high_risk"
    )
    assert_same_table(streamed_df.toArrow(), batch_df.toArrow())
