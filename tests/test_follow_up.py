"""Tests for post-discharge follow-up (hand-computed cases on synthetic stays) and the discharge risk model."""

from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel

from staylens.jobs.discharge_risk import DischargeModel, build_discharge_features
from staylens.plans import follow_up
from staylens.plans.risk_models import predict_return_at_discharge
from staylens.sources.folder import DataFolder
from tests.brute_force import area_under_curve
from tests.support import assert_same_table, collect_sorted_tuples, write_tables

# Stay ID, patient ID, admission day, discharge day, discharge disposition, primary diagnosis, hospital.
STAYS = [
    ("a1", "A", 0, 2, "home", "heart", "North"),
    ("a2", "A", 12, 14, "home", "heart", "North"),
    ("b1", "B", 0, 5, "care", "heart", "South"),
    ("b2", "B", 35, 40, "home", "lung", "North"),
    ("c1", "C", 90, 100, "home", "lung", "South"),
    ("u1", "unknown", 1, 2, "care", "lung", "South"),
    ("u2", "unknown", 3, 4, "care", "lung", "South"),
]


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def ward_dir(tmp_path_factory) -> str:
    rows = [
        {
            "row_id": row_id,
            "stay_id": stay_id,
            "diagnosis_id": stay_id,
            "patient_id": patient_id,
            "age": 70,
            "gender": "F",
        }
        | {
            "admission_date": day(admission_day),
            "discharge_date": day(discharge_day),
            "discharge_disposition": disposition,
        }
        | {"icd_code": icd_code, "is_primary": True, "hospital": hospital}
        for row_id, (
            stay_id,
            patient_id,
            admission_day,
            discharge_day,
            disposition,
            icd_code,
            hospital,
        ) in enumerate(STAYS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        hospital_stays=rows,
        diagnoses=rows,
        patients=rows[0:5:2],
        raw_admissions=[
            row
            | {name: str(row[name]) for name in ("admission_date", "discharge_date")}
            for row in rows
        ],
        medications=[
            {"medication_id": name, "stay_id": "a2", "medication_name": name}
            for name in ("Calmex", "CALMEX")
        ],
        comorbidities=[],
    )


def test_readmissions_are_attributed_to_preceding_discharge_with_complete_follow_up(
    spark, ward_dir
):
    assert collect_sorted_tuples(follow_up.return_rate_by_disposition(spark, ward_dir))[
        0
    ][:3] == ("care", 3, 2)
    rates = collect_sorted_tuples(
        follow_up.return_rate_by_disposition(spark, ward_dir, ["unknown"])
    )
    assert rates == [("care", 1, 1, 100), ("home", 3, 1, pytest.approx(100 / 3))]


def test_readmission_curve_censors_discharges_at_end_of_follow_up(spark, ward_dir):
    curve_df = follow_up.time_to_return_curve(spark, ward_dir, ["unknown"])
    curve_df = curve_df.selectExpr("day", "at_risk", "round(returned_percent, 6)")
    assert collect_sorted_tuples(curve_df) == [
        (0, 5, 0),
        (10, 4, 25),
        (30, 3, 50),
        (60, 2, 50),
        (86, 1, 50),
    ]


def test_readmission_diagnoses_are_compared_with_discharge_diagnoses(spark, ward_dir):
    assert collect_sorted_tuples(
        follow_up.return_diagnoses(spark, ward_dir, ["unknown"])
    ) == [("heart", 2, 1, "heart", 1)]


def test_hospital_comparison_can_exclude_placeholder_patient(spark, ward_dir):
    hospitals = collect_sorted_tuples(
        follow_up.case_mix_adjusted_hospitals(spark, ward_dir, ["unknown"])
    )
    assert [row[:4] for row in hospitals] == [
        ("North", 3, 2, pytest.approx(1.2)),
        ("South", 2, 0, pytest.approx(0.8)),
    ]


def test_discharge_features_are_point_in_time_correct(spark, ward_dir):
    features_df = build_discharge_features(
        DataFolder(spark, ward_dir), first_test_day=day(14)
    )
    assert collect_sorted_tuples(
        features_df, "stay_id", "split", "returned", "earlier_stays", "medication_count"
    ) == [
        ("a1", "train", 1, 0, 0),
        ("a2", "test", 0, 1, 2),
        ("b1", "train", 1, 0, 0),
        ("b2", "test", 0, 1, 0),
        ("c1", "recent", None, 0, 0),
    ]
    assert sorted(features_df.where("stay_id = 'a2'").first().terms) == [
        "icd_code_heart",
        "medication_calmex",
    ]
    assert (
        collect_sorted_tuples(
            predict_return_at_discharge(spark, ward_dir, first_test_day=day(14)),
            "probability",
        )
        == [(None,)] * 5
    )


def test_discharge_model_generalizes_to_later_stays_and_scores_match_after_reload(
    spark, medium_dir, tmp_path
):
    scores_df = predict_return_at_discharge(spark, medium_dir, str(tmp_path))
    output = DataFolder(spark, tmp_path)
    test_pdf = scores_df.where("split = 'test'").toPandas()
    auc = area_under_curve(test_pdf.returned, test_pdf.probability)
    assert 0.6 < auc < 0.8 and test_pdf.probability.mean() == pytest.approx(
        test_pdf.returned.mean(), abs=0.03
    )
    assert output.read_report("model_metrics")["discharge"]["roc_auc"] == pytest.approx(
        auc
    )
    assert (
        output["feature_rankings"].where("feature_name LIKE 'icd_code_%'").count() > 0
    )

    (model_path,) = tmp_path.glob("models/discharge/*")
    features_df = build_discharge_features(DataFolder(spark, medium_dir), day(0))
    rescored_df = DischargeModel(PipelineModel.load(str(model_path))).score(features_df)
    assert_same_table(
        rescored_df.select(*scores_df.columns).toArrow(), scores_df.toArrow()
    )
