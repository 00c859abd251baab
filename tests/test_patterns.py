"""Tests for clustering, PCA and readmission rate forecasting."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from staylens.ml.forecast import forecast_rates
from staylens.operators.views import COUNT_COLUMNS
from staylens.plans import patterns
from staylens.plans.stays_sql import STAY_SUMMARY
from staylens.runtime import create_local_df
from staylens.sources.folder import DataFolder
from tests import brute_force
from tests.support import run_sql

FEATURES = ["age", "length_of_stay", "days_since_last_discharge", *COUNT_COLUMNS]


def load_summary_and_scaled_features(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    summary = (
        run_sql(data_dir, STAY_SUMMARY).to_pandas().set_index("stay_id").sort_index()
    )
    imputed = summary[FEATURES].fillna(summary[FEATURES].median())
    return summary, ((imputed - imputed.mean()) / imputed.std(ddof=0)).to_numpy()


def test_cluster_count_with_best_silhouette_is_flagged_and_saved(
    spark, awkward_dir, tmp_path
):
    sweep = patterns.choose_cluster_count(spark, awkward_dir, str(tmp_path)).toPandas()
    assert sweep.k.tolist() == list(range(2, 11))
    report = DataFolder(spark, tmp_path).read_report("segmentation")
    assert (
        sweep.k[sweep.is_best].tolist()
        == [sweep.k[sweep.silhouette.idxmax()]]
        == [report["cluster_count"]]
    )
    assert report["feature_names"] == FEATURES


@pytest.mark.parametrize(
    "query",
    [
        "choose_cluster_count",
        "cluster_profiles",
        "project_stays_2d",
        "forecast_readmission_trend",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert getattr(patterns, query)(spark, empty_dir).isEmpty()


def test_pca_projection_matches_numpy_svd(spark, awkward_dir):
    _, features = load_summary_and_scaled_features(awkward_dir)
    _, singular_values, components = np.linalg.svd(features, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    projected = (
        patterns.project_stays_2d(spark, awkward_dir).toPandas().sort_values("stay_id")
    )
    for i, component in enumerate(components[:2], start=1):
        sign_normalized = component * np.sign(component[np.abs(component).argmax()])
        assert projected[f"component_{i}"].to_numpy() == pytest.approx(
            features @ sign_normalized
        )
        assert projected[f"variance_share_{i}"].to_numpy() == pytest.approx(
            variance_ratios[i - 1]
        )


def make_monthly_counts_df(spark, rates: np.ndarray, stays: int):
    readmissions = np.random.default_rng(0).binomial(stays, rates / 100).tolist()
    rows = [
        (date(2020 + i // 12, i % 12 + 1, 1), stays, n, 100 * n / stays)
        for i, n in enumerate(readmissions)
    ]
    return create_local_df(
        spark,
        rows,
        "month_start date, stays long, readmissions long, readmission_rate double",
    )


def test_forecast_extrapolates_trend_and_seasonality_to_holdout_year(spark):
    month = np.arange(60)
    true_rates = 100 * brute_force.sigmoid(
        -1.5 + 0.005 * month + 0.2 * np.cos(2 * np.pi * (month - 1) / 12)
    )
    forecast = (
        forecast_rates(make_monthly_counts_df(spark, true_rates[:48], 5000), 12)
        .where("is_forecast")
        .toPandas()
    )
    assert forecast.month_start.tolist() == [
        date(2024, month_number, 1) for month_number in range(1, 13)
    ]
    assert forecast.expected_rate.to_numpy() == pytest.approx(true_rates[48:], abs=0.7)
    assert (
        (forecast.lower_rate < true_rates[48:])
        & (true_rates[48:] < forecast.upper_rate)
    ).all()
    assert (forecast.upper_rate - forecast.lower_rate).max() < 4


def test_single_month_of_history_produces_flat_forecast(spark):
    forecast = forecast_rates(
        make_monthly_counts_df(spark, np.array([0.0]), 9), 3
    ).toPandas()
    assert forecast.expected_rate.tolist() == pytest.approx([5.0] * 4)
