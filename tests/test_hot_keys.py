"""Skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.jobs.transform import add_indicator_columns
from staylens.operators import ordered, skew
from staylens.operators.encoding import Encoder
from staylens.operators.ordered import OrderedGroups, top_rows_per_group
from staylens.operators.skew import HotKeys, full_outer_join, lookup_join
from tests.support import (
    assert_same_table,
    get_physical_plan,
    override_hot_key_threshold,
    setting,
)

ROWS = 6000


@pytest.fixture(autouse=True)
def small_pieces_and_plain_shuffles(spark):
    with (
        override_hot_key_threshold(spark, 50),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def events(spark):
    """Return skewed events: a third have the key 'hot', a sixth have a null key, and most share the same day."""
    return spark.range(ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE concat('key', id % 500) END AS key",
        "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 5 = 0 THEN int(id % 7) ELSE 3 END AS day",
        "nullif(id % 13, 0) AS amount",
    )


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr(
        "if(id = 0, 'hot', concat('key', id)) AS key", "id AS name"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.to_json(F.struct("*"))))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_aware_windows_match_native_windows(events):
    window = Window.partitionBy("key").orderBy("day", "id")
    expected_df = events.withColumns(
        {
            "before": F.lag("amount").over(window),
            "after": F.lead("amount").over(window),
            "total": F.coalesce(F.sum("amount").over(window), F.lit(0)),
            "highest": F.max(F.when(F.col("id") % 997 == 0, F.col("id"))).over(window),
            "position": F.row_number().over(window).cast("long"),
        }
    )
    groups = OrderedGroups.of(events, ["key"], ["day", "id"])
    assert sorted(map(len, groups.hot.pieces.values()))[-2] > 10
    actual = (
        groups.with_previous(before="amount")
        .with_next(after="amount")
        .with_running_sum(total=F.col("amount"))
        .with_running_max(highest=F.when(F.col("id") % 997 == 0, F.col("id")))
        .with_row_number("position")
    )
    assert_same_table(actual.rows.toArrow(), expected_df.toArrow())


def test_chained_windows_share_one_scan_and_one_shuffle(events):
    groups = OrderedGroups.of(events, ["key"], ["day", "id"]).with_previous(
        before="amount"
    )
    plan = get_physical_plan(
        groups.with_running_sum(total=F.col("before"))
        .with_running_max(peak=F.col("total"))
        .rows
    )
    assert (plan.count(") Range"), plan.count(") Exchange")) == (1, 1)


def test_hot_key_is_rebalanced_when_input_is_partitioned_by_key(events, names):
    baseline_df = events.withColumn(
        "before", F.lag("id").over(Window.partitionBy("key").orderBy("day", "id"))
    )
    assert max_partition_fraction(baseline_df) > 1 / 3
    groups = OrderedGroups.of(
        events.repartition("key"), ["key"], ["day", "id"]
    ).with_previous(before="id")
    assert max_partition_fraction(groups.rows) < 0.2
    assert max_partition_fraction(groups.join(names, "left").rows) < 0.2
    assert_same_table(
        groups.join(names, "left").rows.toArrow(),
        baseline_df.join(names, "key", "left").toArrow(),
    )


def test_global_ranking_is_balanced_across_partitions(spark):
    ranked_df = (
        OrderedGroups.whole(spark.range(ROWS), ["id"]).with_row_number("position").rows
    )
    assert ranked_df.filter("position <> id + 1").isEmpty()
    assert max_partition_fraction(ranked_df) < 0.25


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(events, names, how):
    salted_df = lookup_join(events, names, ["key"], "id", how)
    assert_same_table(salted_df.toArrow(), events.join(names, "key", how).toArrow())


def test_salted_join_matches_hot_keys_of_different_types(spark):
    facts_df = spark.range(600).selectExpr("id", "int(id % 2) AS key")
    assert (
        lookup_join(
            facts_df, spark.range(2).toDF("key"), ["key"], "id", "inner"
        ).count()
        == 600
    )


def test_salted_joins_are_balanced(events, names):
    assert max_partition_fraction(lookup_join(events, names, ["key"], "id")) < 0.2


def test_encoding_lookup_balances_unmatched_outer_join_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    merged_df = spark.range(ROWS).selectExpr(
        "if(id % 3 > 0, id, NULL) AS row_id", "id AS row_id_readmission"
    )
    merged_df = merged_df.selectExpr("*", "string(row_id % 500) AS hospital")
    assert (
        max_partition_fraction(
            add_indicator_columns(merged_df, [Encoder.fit(merged_df, [], ["hospital"])])
        )
        < 0.25
    )


def test_full_outer_join_is_balanced_when_both_sides_are_skewed(spark):
    def make_skewed_df(id_column: str, unmatched_key: str):
        key_expr = f"array('both', 'both', '{unmatched_key}', NULL, concat('key', id % {len(id_column) * 10}))[int(id % 5)]"
        return spark.range(200).selectExpr(f"{key_expr} AS key", f"id AS {id_column}")

    left_df = make_skewed_df("left_id", "left")
    right_df = make_skewed_df("right_id", "right")
    joined_df = full_outer_join(left_df, right_df, "key", "left_id", "right_id")
    assert_same_table(
        joined_df.toArrow(), left_df.join(right_df, "key", "full").toArrow()
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_hot_key_bucket_count_is_bounded_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PIECES", 20)
    hot_keys = HotKeys.find(spark.range(1_000_000).selectExpr("id % 3 AS key"), ["key"])
    assert 15 <= sum(map(len, hot_keys.pieces.values())) <= 30


def test_top_rows_per_group_match_with_and_without_rank_pruning(events, monkeypatch):
    pruned = top_rows_per_group(events, ["key"], 60, ["day", "id"]).toArrow()
    monkeypatch.setattr(ordered, "MAX_PRUNED_RANK", 10)
    assert_same_table(
        top_rows_per_group(events, ["key"], 60, ["day", "id"]).toArrow(), pruned
    )
