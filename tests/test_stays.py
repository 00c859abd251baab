"""Hand-computed test cases for stay links, readmission chains, prior history, views and drug scores."""

import logging
from datetime import date, timedelta

import pytest

from staylens.operators import drugs, episodes, rates
from staylens.plans import profiling, quality, stays
from staylens.runtime import create_local_df
from tests.support import (
    assert_same_table,
    make_table_df,
    collect_sorted_tuples,
    write_table,
)


def make_stay(
    stay_id: str, admission_day: int, discharge_day: int | None, patient_id: str = "P"
) -> dict:
    def to_date(offset_days):
        return (
            None if offset_days is None else date(2023, 1, 1) + timedelta(offset_days)
        )

    dates = {
        "admission_date": to_date(admission_day),
        "discharge_date": to_date(discharge_day),
    }
    return {"stay_id": stay_id, "patient_id": patient_id, **dates}


@pytest.fixture
def timeline(spark):
    rows = [
        make_stay("a", 0, 2),
        make_stay("b", 32, 33),
        make_stay("c", 64, 70),
        make_stay("e", 68, 69),
        make_stay("d", 68, None),
    ]
    return make_table_df(
        spark, "hospital_stays", [*rows, make_stay("z", 1, 1, "other")]
    )


def test_link_stays_computes_gaps_and_both_30_day_readmission_flags(timeline):
    columns = (
        "stay_id",
        "previous_stay_id",
        "days_since_last_discharge",
        "readmitted_30_days",
        "is_30day_readmission",
    )
    assert collect_sorted_tuples(episodes.link_stays(timeline), *columns) == [
        ("a", None, None, False, 0),
        ("b", "a", 30, True, 1),
        ("c", "b", 31, False, 0),
        ("d", "c", -2, False, 1),
        ("e", "d", None, False, 0),
        ("z", None, None, False, 0),
    ]


def test_readmission_chains_break_after_long_gap_or_open_stay(timeline):
    chains = collect_sorted_tuples(
        episodes.readmission_chains(timeline),
        "index_stay_id",
        "last_stay_id",
        "stays",
        "bed_days",
    )
    assert chains == [
        ("a", "b", 2, 3),
        ("c", "d", 2, 6),
        ("e", "e", 1, 1),
        ("z", "z", 1, 0),
    ]


def test_prior_history_is_computed_as_of_admission_date(spark):
    rows = [
        make_stay("a", 0, 10),
        make_stay("b", 5, 6),
        make_stay("c", 10, 11),
        make_stay("d", 10, 12),
    ]
    rows += [make_stay("e", 365, 366), make_stay("f", 366, 367)]
    condition = {
        "patient_id": "P",
        "condition_name": "x",
        "diagnosed_date": date(2023, 1, 6),
    }
    conditions_df = make_table_df(spark, "comorbidities", [condition, condition])
    history_df = episodes.prior_history(
        make_table_df(spark, "hospital_stays", rows), conditions_df
    )
    assert collect_sorted_tuples(history_df.drop("patient_id", "admission_date")) == [
        ("a", 0, 0, 0, 0),
        ("b", 1, 1, 0, 0),
        ("c", 2, 2, 11, 1),
        ("d", 2, 2, 11, 1),
        ("e", 4, 4, 14, 1),
        ("f", 5, 4, 5, 1),
    ]


def test_incremental_relink_matches_full_recompute(spark, timeline):
    batch_df = make_table_df(
        spark,
        "hospital_stays",
        [
            make_stay("b", 32, 33, "other"),
            make_stay("late", -9, -1),
            make_stay("e", 68, 69),
        ],
    )
    existing_df = episodes.stay_links(timeline)
    changes_df = episodes.relink(existing_df, batch_df)
    assert collect_sorted_tuples(changes_df, "stay_id", "is_new") == [
        ("a", False),
        ("b", False),
        ("c", False),
        ("late", True),
    ]

    merged_df = existing_df.join(changes_df, "stay_id", "left_anti").union(
        changes_df.select(*episodes.LINK_COLUMNS)
    )
    expected_df = episodes.stay_links(
        timeline.join(batch_df, "stay_id", "left_anti").union(batch_df)
    )
    assert_same_table(merged_df.toArrow(), expected_df.toArrow())


def test_equal_scores_fall_into_first_bin(spark):
    scored_df = create_local_df(
        spark, [(0.3, 1), (0.1 + 0.2, 0)], "score double, is_30day_readmission int"
    )
    assert collect_sorted_tuples(
        rates.rate_by_equal_width_bins(scored_df, "score"), "band_no", "stays"
    )[:2] == [(1, 2), (2, 0)]


def test_registering_view_replaces_existing_view(spark, awkward_dir, empty_dir):
    stays.stay_summary_view(spark, empty_dir)
    expected = stays.stay_summary_view(spark, awkward_dir).count()
    assert spark.table("stay_summary").count() == expected > 0


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    assert stays.cohort_drill_down(
        spark, awkward_dir, insurer="x' OR '1' = '1"
    ).isEmpty()
    result_df = stays.query_stay_views(
        spark, awkward_dir, "SELECT DISTINCT :text FROM stay_detail", {"text": "'; --"}
    )
    assert collect_sorted_tuples(result_df) == [("'; --",)]


def test_missing_rating_columns_default_to_null_with_warning(spark, caplog):
    ratings_df = create_local_df(
        spark,
        [("1", "4"), ("2", "n/a"), ("3", "2")],
        "drug_id string, effective string",
    )
    with caplog.at_level(logging.WARNING):
        scored_df = drugs.score_ratings(ratings_df)
    assert "satisfaction" in caplog.text
    columns = ("effective", "generic_name", "composite_score", "avg_drug_effectiveness")
    assert collect_sorted_tuples(scored_df, *columns) == [
        (score, "unknown", None, 30.0) for score in (20.0, 30.0, 40.0)
    ]


def test_diabetes_report_is_empty_when_lab_column_is_missing(spark, tmp_path):
    write_table(
        tmp_path / "raw_readmissions.parquet",
        "raw_readmissions",
        [{"glucose_test": "high"}],
        ("a1c_test",),
    )
    assert profiling.diabetes_report(spark, str(tmp_path)).isEmpty()


def test_required_values_check_raises_with_missing_column_name(spark, tmp_path):
    write_table(
        tmp_path / "raw_admissions.parquet", "raw_admissions", [], without=("gender",)
    )
    with pytest.raises(ValueError, match="gender"):
        quality.check_required_values(spark, str(tmp_path))
