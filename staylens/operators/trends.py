"""Readmission trends over time.

Stays are first aggregated to one row per gap, month or season. The date range bounds the number of those rows,
so the subsequent window functions need no partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.ratios import percent
from staylens.operators.rates import sum_counts, count_stays, with_rate

TRAILING_MONTHS = 12


def gap_distribution(stays: DataFrame) -> DataFrame:
    """Count linked stays by days since the previous discharge, with percent of total and cumulative percent."""
    gaps = stays.selectExpr("days_since_last_discharge AS gap_days").dropna()
    gap_window = Window.orderBy("gap_days")
    total = F.sum("stays").over(
        gap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        gaps.groupBy("gap_days")
        .agg(F.count("*").alias("stays"))
        .withColumns(
            {
                "percent_of_returns": percent("stays", total),
                "cumulative_percent": percent(F.sum("stays").over(gap_window), total),
            }
        )
    )


def monthly_trend(stays: DataFrame) -> DataFrame:
    """Compute monthly and trailing 12-month readmission rates for every month from the first admission to the last."""
    month_window = Window.orderBy("month_start")
    monthly_counts = stays.groupBy(
        F.trunc("admission_date", "month").alias("month_start")
    ).agg(*count_stays())
    # Fill gaps in the series: each month generates zero-count rows up to the next month that has stays.
    last_covered = F.coalesce(
        F.add_months(F.lead("month_start").over(month_window), -1), "month_start"
    )
    all_months = (
        monthly_counts.withColumn("last_covered", last_covered)
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last_covered, month_start)))) AS later",
        )
        .selectExpr(
            "add_months(month_start, later) AS month_start",
            "if(later = 0, stays, 0) AS stays",
            "if(later = 0, readmissions, 0) AS readmissions",
        )
    )
    trailing_window = month_window.rowsBetween(1 - TRAILING_MONTHS, 0)
    trailing_rate = percent(
        F.sum("readmissions").over(trailing_window),
        F.sum("stays").over(trailing_window),
    )
    return with_rate(all_months).withColumn("trailing_rate", trailing_rate)


def seasonal_rates(stays: DataFrame) -> DataFrame:
    """Compute rates by quarter, month and weekday (Monday = 1) across years, and their ratio to the overall rate."""
    daily_counts = stays.groupBy("admission_date").agg(*count_stays())
    seasons = daily_counts.selectExpr(
        "stays",
        "readmissions",
        "quarter(admission_date) AS quarter",
        "month(admission_date) AS month",
        "weekday(admission_date) + 1 AS weekday",
    ).unpivot(["stays", "readmissions"], None, "season_kind", "season_no")
    season_kind_window = Window.partitionBy("season_kind")
    overall_rate = percent(
        F.sum("readmissions").over(season_kind_window),
        F.sum("stays").over(season_kind_window),
    )
    rates = with_rate(seasons.groupBy("season_kind", "season_no").agg(*sum_counts()))
    return rates.withColumn(
        "relative_rate", F.try_divide("readmission_rate", overall_rate)
    )
