import numpy as np
import pyarrow.parquet as pq
import pytest

from staylens.operators import exploration, sketches, skew
from staylens.operators.encoding import Encoder
from staylens.operators.statistics import Profile, summarize_numeric
from staylens.plans import profiling
from staylens.plans.shared_sql import timestamp_of
from staylens.runtime import create_local_df
from tests.support import (
    assert_same_table,
    get_physical_plan,
    override_hot_key_threshold,
    run_sql,
    setting,
    collect_sorted_tuples,
)


def test_quantiles_are_exact_across_partitions(spark):
    values = np.concatenate(
        [np.random.default_rng(0).normal(size=2000), np.zeros(1000)]
    )
    probs = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "upper": 0.873, "highest": 1.0}
    df = create_local_df(
        spark, [(value,) for value in [*values, None, np.nan, np.inf]], "x double"
    )
    with override_hot_key_threshold(spark, 40):
        summary = summarize_numeric(df, ["x"], probs).first()
    assert [summary[name] for name in probs] == pytest.approx(
        np.quantile(values, list(probs.values())), abs=1e-12
    )
    assert (summary.value_count, summary.null_count, summary.distinct_count) == (
        3000,
        3,
        2001,
    )


def test_imputed_columns_are_standardized_to_zero_mean_and_unit_variance(spark):
    values = [(1.0, 0.1, None), (2.0, 0.1, None), (9.0, 0.1, None), (None, None, None)]
    df = create_local_df(spark, values, "x double, flat double, blank double")
    profile = Profile.fit(df, df.columns)
    scaled = profile.standardize(profile.fill(df)).toPandas()
    assert (scaled.x.mean(), scaled.x.var(ddof=0)) == pytest.approx((0, 1))
    assert (scaled.flat == 0).all()
    assert scaled.blank.isna().all()


def test_mode_breaks_ties_by_lowest_code_point(spark):
    df = create_local_df(spark, [("😀",), ("\uffee",), (None,), (None,)], "x string")
    assert Profile.fit(df, [], ["x"]).texts["x"].mode == "\uffee"


def test_cardinality_of_ten_is_neither_label_nor_one_hot_encoded(spark):
    df = spark.range(40).selectExpr(
        *(
            f"string(id % {cardinality}) AS of_{cardinality}"
            for cardinality in (9, 10, 11)
        )
    )
    encoder = Encoder.fit(df, [], df.columns)
    assert (encoder.narrow_columns, encoder.wide_columns) == (["of_9"], ["of_11"])
    classes = collect_sorted_tuples(
        sketches.text_cardinality(df), "approx_distinct", "size_class"
    )
    assert classes == [(9, "label_codes"), (10, "neither"), (11, "one_hot")]


def test_encoding_with_shuffle_join_matches_broadcast_join(
    spark, monkeypatch, tmp_path
):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS hospital"
    )
    Encoder.fit(df, [], ["hospital"]).save(str(tmp_path))
    encoder = Encoder.load(spark, str(tmp_path))
    broadcast_result = encoder.with_indicators(df, ["hospital"], "id").toArrow()
    assert set(broadcast_result["hospital_indicator"].to_pylist()) == {
        None,
        *range(600),
    }

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    with override_hot_key_threshold(spark, 40), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        shuffled_df = encoder.with_indicators(df, ["hospital"], "id")
        assert "SortMergeJoin" in get_physical_plan(shuffled_df)
        assert_same_table(shuffled_df.toArrow(), broadcast_result)


def test_crosstab_is_complete_across_pages(spark, monkeypatch):
    monkeypatch.setattr(exploration, "VALUES_PER_PAGE", 4)
    df = exploration.cross_tabulate(
        spark.range(30).selectExpr("id % 3 AS down", "id AS across"), "down", "across"
    )
    assert collect_sorted_tuples(df) == [
        (row, col, int(col % 3 == row)) for row in range(3) for col in range(30)
    ]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_patients_is_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT hospital, year, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, year({timestamp_of("admission_date")}) AS year FROM raw_admissions)
        WHERE hospital IS NOT NULL AND patient_id IS NOT NULL AND year IS NOT NULL GROUP BY ROLLUP (hospital, year)""",
    )
    exact = {row[:2]: row[2:] for row in zip(*exact.to_pydict().values())}
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            profiling.approx_distinct_patients(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for group, (row_count, patient_count) in exact.items():
        assert estimated[group] == (row_count, pytest.approx(patient_count, rel=0.03))


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    result = profiling.approx_column_cardinality(spark, data_dir).collect()
    assert len(result) == 30
    for source, column, estimate, size_class in result:
        exact = len(
            pq.read_table(f"{data_dir}/{source}.parquet", columns=[column])[column]
            .drop_null()
            .unique()
        )
        assert estimate == pytest.approx(exact, rel=0.03)
        assert size_class == (
            "label_codes" if exact < 10 else "neither" if exact == 10 else "one_hot"
        )


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT medical_condition, list(billing_amount ORDER BY billing_amount)
        FROM raw_admissions WHERE isfinite(billing_amount) GROUP BY 1""",
    )
    amounts_by_condition = dict(zip(*exact.to_pydict().values()))
    result = profiling.approx_billing_quartiles(spark, data_dir).collect()
    assert len(result) == len(amounts_by_condition)
    for row in result:
        values = amounts_by_condition[row.medical_condition]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for prob, estimate in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            allowed_values = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - prob * len(values)) <= 1
            ]
            assert estimate in allowed_values
