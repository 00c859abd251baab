import os
from unittest.mock import Mock

import pytest

from staylens import cli
from staylens.plans.catalog import discover_queries
from staylens.runtime import run_in_parallel, new_run_dir, get_shared_dir
from tests.query_cases import SQL_BY_QUERY
from tests.support import collect_sorted_tuples, write_tables


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a minimal SparkSession mock for resolving the shared directory."""
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert new_run_dir(session, "load").startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert os.path.isdir(get_shared_dir(make_mock_session("local[2]", None)))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_parallel_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "ward")
    assert run_in_parallel(
        spark, [lambda: context.getLocalProperty("team"), spark.range(3).count]
    ) == ["ward", 3]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])


def test_catalog_lists_all_queries(capsys):
    assert set(SQL_BY_QUERY) < set(discover_queries().values())
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_cli_passes_typed_parameters(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result.parquet")
    cli.main(
        [
            "query",
            awkward_dir,
            "frequent_readmitters",
            "--set",
            "per_insurer",
            "1",
            "--save",
            output_path,
        ]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(output_path), "sort_order")
    ) == {(1,)}


def test_cli_runs_etl_and_sql_end_to_end(spark, tmp_path, capsys):
    rows = [
        {
            "row_id": day,
            "stay_id": f"S{day}",
            "patient_id": "P",
            "age": 70,
            "gender": "F",
            "icd_code": "A",
        }
        | {"admission_date": f"2024-01-0{day}", "discharge_date": f"2024-01-0{day + 1}"}
        for day in (1, 5)
    ]
    project_dir = str(tmp_path / "project")
    cli.main(["etl", project_dir, write_tables(tmp_path, raw_admissions=rows)])
    query = "SELECT concat(stay_id, ' returned') FROM stay_summary WHERE days_since_last_discharge = :gap"
    cli.main(["sql", f"{project_dir}/warehouse", query, "--set", "gap", "3"])
    assert "S5 returned" in capsys.readouterr().out
