"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from staylens.plans import ingestion, readmissions, stays
from tests.support import get_physical_plan, setting


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_rate_query_prunes_unused_columns(spark, small_dir):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(readmissions.rate_by_age_group(spark, small_dir)),
    )
    assert schemas == [
        "struct<stay_id:string,patient_id:string,admission_date:date,discharge_date:date>",
        "struct<patient_id:string,age:int>",
    ]


def test_stay_linking_and_patient_join_share_one_shuffle_of_stays(spark, small_dir):
    plan = get_physical_plan(readmissions.readmission_overview(spark, small_dir))
    assert plan.count("hashpartitioning(patient_id") == 2


def test_view_query_prunes_unused_child_tables(spark, small_dir):
    assert (
        steps(
            get_physical_plan(stays.stay_summary_view(spark, small_dir)), "Scan parquet"
        )
        == 6
    )
    plan = get_physical_plan(stays.cohort_drill_down(spark, small_dir))
    assert steps(plan, "Scan parquet") == 4
    assert "EqualTo(insurance_type,Public Elder Plan)" in plan
    assert "EqualTo(is_primary,true)" in plan


def test_latest_delivery_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(source_file,admissions_" in get_physical_plan(
        ingestion.newest_raw_delivery(spark, small_dir)
    )


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "20, Partial" in get_physical_plan(
        readmissions.frequent_readmitters(spark, small_dir)
    )
