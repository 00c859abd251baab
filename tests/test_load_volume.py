"""The load job avoids unnecessary shuffles and writes."""

import pytest
from staylens.operators import upsert
from tests.support import assert_same_table, get_physical_plan


@pytest.mark.parametrize("broadcast_limit", [2**20, 1])
def test_deduplicate_keeps_latest_row_for_duplicate_and_null_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_BYTES", broadcast_limit)
    df = spark.range(100).selectExpr("id", "nullif(id % 90, 3) AS key")
    expected_df = upsert.latest_per_key(df, ["key"], ["id"])
    assert_same_table(
        upsert.deduplicate_by_key(df, "key", ["id"]).toArrow(), expected_df.toArrow()
    )


def test_deduplicate_skips_shuffle_when_keys_are_unique(spark):
    df = spark.range(100).selectExpr("id", "string(id) AS key")
    assert "Exchange" not in get_physical_plan(
        upsert.deduplicate_by_key(df, "key", ["id"])
    )
