"""Post-discharge follow-up analysis.

The readmission flags mark the return stay. To analyze what leads to a readmission, it must be attributed to the
preceding (index) stay, and recent discharges must be treated as censored rather than as successes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.ratios import percent
from staylens.operators.episodes import STAY_ORDER, WINDOW_DAYS
from staylens.operators.ordered import OrderedGroups


def build_discharge_follow_up(stays_df: DataFrame, *columns: str) -> DataFrame:
    """Return discharges with ``days_to_return`` (null if not yet readmitted), ``days_observed`` and ``next_<column>``.

    Follow-up ends on the latest date in the data. A stay that overlaps the next one is a transfer and is excluded.
    """
    last_day = (
        stays_df.agg(
            F.max(F.unix_date(F.greatest("admission_date", "discharge_date")))
        ).first()[0]
        or 0
    )
    lead_cols = {f"next_{name}": name for name in ("admission_date", *columns)}
    return (
        OrderedGroups.of(stays_df, ["patient_id"], STAY_ORDER)
        .with_next(**lead_cols)
        .rows.withColumns(
            {
                "days_to_return": F.datediff("next_admission_date", "discharge_date"),
                "days_observed": last_day - F.unix_date("discharge_date"),
            }
        )
        .filter("discharge_date IS NOT NULL AND coalesce(days_to_return, 0) >= 0")
    )


def return_rate_by(discharges_df: DataFrame, column: str) -> DataFrame:
    """Compute the 30-day readmission rate by ``column`` for discharges with at least 30 days of follow-up."""
    return (
        discharges_df.filter(F.col("days_observed") >= WINDOW_DAYS)
        .groupBy(column)
        .agg(
            F.expr("count(*) AS discharges"),
            F.expr(f"count_if(days_to_return <= {WINDOW_DAYS}) AS returns"),
        )
        .withColumn("return_rate", percent("returns", "discharges"))
    )


def return_curve(discharges_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative readmission percentage by day since discharge.

    The number of distinct days is bounded by the date range, so unpartitioned windows are safe.
    """
    daily_df = discharges_df.groupBy(
        F.coalesce("days_to_return", "days_observed").alias("day")
    ).agg(
        F.expr("count(days_to_return) AS returns"),
        F.expr("count_if(days_to_return IS NULL) AS censored"),
    )
    at_risk = F.sum(F.col("returns") + F.col("censored")).over(
        Window.orderBy(F.desc("day"))
    )
    survival = F.product(1 - F.col("returns") / F.col("at_risk")).over(
        Window.orderBy("day")
    )
    return daily_df.withColumn("at_risk", at_risk).withColumn(
        "returned_percent", 100 * (1 - survival)
    )


def reasons_for_return(discharges_df: DataFrame, column: str) -> DataFrame:
    """Summarize 30-day readmissions by ``column`` at discharge: total, same-value count and most common next value."""
    readmitted_df = discharges_df.filter(F.col("days_to_return") <= WINDOW_DAYS).dropna(
        subset=[column, f"next_{column}"]
    )
    pairs_df = readmitted_df.groupBy(
        column, F.col(f"next_{column}").alias("on_return")
    ).agg(F.expr("count(*) AS pairs"))
    return pairs_df.groupBy(column).agg(
        F.expr("sum(pairs) AS returns"),
        F.expr(f"sum(if(on_return = `{column}`, pairs, 0)) AS returns_with_same"),
        F.expr("min_by(on_return, struct(-pairs, on_return)) AS commonest_on_return"),
        F.expr("max(pairs) AS returns_with_commonest"),
    )
