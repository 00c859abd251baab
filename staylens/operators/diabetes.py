"""Readmission rates in the diabetes register, by test result and medication."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import (
    find_first_containing,
    find_outcome_column,
    text_columns,
)
from staylens.functions.ratios import percent
from staylens.operators.exploration import cross_tabulate
from staylens.operators.ordered import OrderedGroups
from staylens.runtime import materialize

# Minimum number of known outcomes required to report a combination of glucose result and medication.
MIN_COMBINED_OUTCOMES = 10
REPORT_SCHEMA = "section string, group_value string, sort_order int, row_count long, labelled_count long, readmission_rate double"


@dataclass(frozen=True)
class RegisterColumns:
    """The columns used by the reports, resolved by keyword because column names vary between registers."""

    outcome: str
    glucose: str | None
    a1c: str | None
    medication: str | None
    change: str | None

    @classmethod
    def find(cls, visits_df: DataFrame) -> "RegisterColumns":
        change_col = find_first_containing(visits_df.columns, "change")
        # Match whole words in text column names only: 'n_medications' and 'medical_specialty' are not statuses.
        status_cols = [
            name
            for name in text_columns(visits_df)
            if {"med", "medication"} & set(name.lower().split("_"))
        ]
        return cls(
            outcome=find_outcome_column(visits_df),
            glucose=find_first_containing(visits_df.columns, "glucose"),
            a1c=find_first_containing(visits_df.columns, "a1c"),
            medication=next((name for name in status_cols if name != change_col), None),
            change=change_col,
        )


def _outcome_aggregates(outcome_col: str) -> list[Column]:
    labelled_count = F.expr(f"count_if(double(`{outcome_col}`) IN (0, 1))")
    rate = percent(F.expr(f"count_if(double(`{outcome_col}`) = 1)"), labelled_count)
    return [labelled_count.alias("labelled_count"), rate.alias("readmission_rate")]


def rates_by_test_result(visits_df: DataFrame, columns: RegisterColumns) -> DataFrame:
    """Compute counts and readmission rates by glucose result, A1C result, and glucose result with medication status."""
    sections = {"glucose": F.col(columns.glucose), "a1c": F.col(columns.a1c)}
    if columns.medication:
        sections["glucose_medication"] = F.concat(
            columns.glucose, F.lit("_"), columns.medication
        )
    rates_df = (
        visits_df.select(
            columns.outcome,
            *(value.cast("string").alias(name) for name, value in sections.items()),
        )
        .unpivot(columns.outcome, None, "section", "group_value")
        .dropna(subset="group_value")
        .groupBy("section", "group_value")
        .agg(F.count("*").alias("row_count"), *_outcome_aggregates(columns.outcome))
        .filter(
            f"section <> 'glucose_medication' OR labelled_count >= {MIN_COMBINED_OUTCOMES}"
        )
        .selectExpr(
            "*",
            "if(section = 'glucose_medication', -readmission_rate, 0) AS highest_first",
        )
    )
    section_groups = OrderedGroups.of(
        materialize(rates_df), ["section"], ["highest_first", "group_value"]
    )
    return section_groups.with_row_number("position").rows.selectExpr(
        "section",
        "group_value",
        "int(position) AS sort_order",
        "row_count",
        "labelled_count",
        "readmission_rate",
    )


def medication_by_change(visits_df: DataFrame, columns: RegisterColumns) -> DataFrame:
    """Cross-tabulate visit counts and readmission rates by medication status and medication change."""
    _, rate = _outcome_aggregates(columns.outcome)
    return cross_tabulate(visits_df, columns.medication, columns.change, rate)
