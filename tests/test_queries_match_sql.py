"""Check that every query with a SQL equivalent returns the same rows and schema as its reference SQL.

Each query runs on the supplied tables, empty tables, and edge-case tables whose hot keys are split into many chunks.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staylens.operators.skew import DEFAULT_CHUNK_ROWS, CHUNK_ROWS_SETTING
from tests.query_cases import SQL_BY_QUERY
from tests.support import assert_same_table, get_physical_plan, run_sql

HOT_KEY_THRESHOLD_BY_DATASET = {
    "small_dir": DEFAULT_CHUNK_ROWS,
    "empty_dir": DEFAULT_CHUNK_ROWS,
    "awkward_dir": 12,
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently in separate sessions, since each mostly waits on small Spark jobs."""

    def run_query(query, data_dir: str, chunk_rows: int):
        session = spark.newSession()
        session.conf.set(CHUNK_ROWS_SETTING, chunk_rows)
        result_df = query(session, data_dir)
        return result_df, result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (query, folder): pool.submit(
            run_query,
            query,
            request.getfixturevalue(folder),
            HOT_KEY_THRESHOLD_BY_DATASET[folder],
        )
        for query, folder in (
            (case["query"], case["folder"]) for case in selected_cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", HOT_KEY_THRESHOLD_BY_DATASET)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, outcomes, query, folder):
    result_df, result_table = outcomes[query, folder].result()
    assert_same_table(
        result_table, run_sql(request.getfixturevalue(folder), SQL_BY_QUERY[query])
    )
    plan = get_physical_plan(result_df)
    assert "Physical Plan" in plan
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )
