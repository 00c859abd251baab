"""Forecast the monthly readmission rate by fitting a linear trend and annual seasonality to the log odds."""

import numpy as np
from pyspark.sql import DataFrame

from staylens.runtime import create_local_df

FORECAST_SCHEMA = (
    "month_start date, is_forecast boolean, stays long, readmissions long, readmission_rate double, "
    "expected_rate double, lower_rate double, upper_rate double"
)
# Minimum months of history required to fit the trend and seasonal terms.
MIN_MONTHS_FOR_TREND = 6
MIN_MONTHS_FOR_SEASONALITY = 24
# Half-life of the exponential recency weights, which let the forecast adapt to changes in trend.
HALF_LIFE_MONTHS = 18
Z_95 = 1.96


def forecast_rates(monthly_df: DataFrame, horizon: int) -> DataFrame:
    """Return expected rates and 95% prediction intervals for all historical months and ``horizon`` future months.

    ``monthly_df`` has one row per calendar month, so it is safe to collect regardless of the number of stays. The first
    month is excluded from the fit because the index stays for its readmissions predate the data.
    """
    history = sorted(
        monthly_df.select(
            "month_start", "stays", "readmissions", "readmission_rate"
        ).collect()
    )
    if not history:
        return create_local_df(monthly_df.sparkSession, [], FORECAST_SCHEMA)
    months = np.datetime64(history[0].month_start, "M") + np.arange(
        len(history) + horizon
    )
    stays, readmissions = (
        np.array([row[name] for row in history], float)
        for name in ("stays", "readmissions")
    )
    fit_idx = np.flatnonzero(stays)
    fit_idx = fit_idx[1:] if len(fit_idx) > 1 else fit_idx

    months_ahead = np.arange(len(months)) - (len(history) - 1)
    angle = 2 * np.pi * months.astype(int) / 12
    term_count = (
        1
        if len(fit_idx) < MIN_MONTHS_FOR_TREND
        else 2 if len(fit_idx) < MIN_MONTHS_FOR_SEASONALITY else 4
    )
    terms = np.column_stack(
        [np.ones(len(months)), months_ahead / 12, np.sin(angle), np.cos(angle)]
    )[:, :term_count]

    positives = readmissions[fit_idx] + 0.5
    negatives = (stays - readmissions)[fit_idx] + 0.5
    log_odds = np.log(positives / negatives)
    variance = 1 / positives + 1 / negatives
    recency = 2 ** (months_ahead[fit_idx] / HALF_LIFE_MONTHS)
    sqrt_weights = np.sqrt(recency * stays[fit_idx])
    influence = terms @ (
        np.linalg.pinv(terms[fit_idx] * sqrt_weights[:, None]) * sqrt_weights
    )
    expected = influence @ log_odds

    # Account for overdispersion: monthly rates usually vary more than sampling error alone explains.
    dispersion = max(
        1.0, np.average((log_odds - expected[fit_idx]) ** 2 / variance, weights=recency)
    )
    observation_variance = np.full(len(months), np.average(variance, weights=recency))
    observation_variance[fit_idx] = variance
    margin = Z_95 * np.sqrt(
        dispersion * (influence**2 @ variance + observation_variance)
    )
    rates = 100 / (
        1 + np.exp(-np.column_stack([expected, expected - margin, expected + margin]))
    )

    observed = [(False, *row[1:]) for row in history] + [
        (True, None, None, None)
    ] * horizon
    rows = [
        (month, *actual, *predicted)
        for month, actual, predicted in zip(months.tolist(), observed, rates.tolist())
    ]
    return create_local_df(monthly_df.sparkSession, rows, FORECAST_SCHEMA)
