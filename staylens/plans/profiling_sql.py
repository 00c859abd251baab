"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`staylens.plans.profiling`."""

from staylens.plans.shared_sql import (
    days_between,
    finite_or_null,
    timestamp_of,
    union_all,
)
from staylens.sources.schemas import RAW_ADMISSIONS

_ADMISSIONS_WITH_STAY_LENGTH = f"""(
    SELECT *, {days_between(timestamp_of("admission_date"), timestamp_of("discharge_date"))} AS length_of_stay
    FROM raw_admissions
)"""
_STATISTICS = {
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "min_value": "min(value)",
    "q25": "quantile_cont(value, 0.25)",
    "median": "quantile_cont(value, 0.5)",
    "q75": "quantile_cont(value, 0.75)",
    "max_value": "max(value)",
}
_TYPE_CATEGORIES = {
    "string": "text",
    "boolean": "boolean",
    "timestamp_ntz": "timestamp",
}


def _describe_column(name: str, type_category: str) -> str:
    has_stats = type_category == "number" and name != "row_id"
    statistics = ", ".join(
        f"{expr if has_stats else 'NULL::DOUBLE'} AS {alias}"
        for alias, expr in _STATISTICS.items()
    )
    return f"""SELECT '{name}' AS column_name, '{type_category}' AS kind, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count, {statistics}
    FROM (SELECT {finite_or_null(name) if has_stats else name} AS value FROM measured)"""


ADMISSION_COLUMNS = f"WITH measured AS {_ADMISSIONS_WITH_STAY_LENGTH}\n" + union_all(
    [
        *(
            _describe_column(
                field.name, _TYPE_CATEGORIES.get(field.dataType.typeName(), "number")
            )
            for field in RAW_ADMISSIONS.schema
        ),
        _describe_column("length_of_stay", "number"),
    ]
)

STAY_LENGTHS = f"""
SELECT length_of_stay, count(*) AS row_count FROM {_ADMISSIONS_WITH_STAY_LENGTH} WHERE length_of_stay IS NOT NULL GROUP BY length_of_stay
"""

TOP_CONDITIONS = """
SELECT medical_condition, row_number() OVER (ORDER BY count(*) DESC, medical_condition)::INT AS sort_order,
       count(*) AS row_count
FROM raw_admissions WHERE medical_condition IS NOT NULL GROUP BY medical_condition QUALIFY sort_order <= 10
"""

HOSPITAL_RANKING = f"""
SELECT hospital, count(*) AS row_count, count(length_of_stay) AS measured_count,
       sum(length_of_stay)::DOUBLE / count(length_of_stay) AS mean_length_of_stay,
       row_number() OVER (ORDER BY mean_length_of_stay DESC NULLS LAST, hospital) AS sort_order,
       sort_order <= 10 AS is_top_ten
FROM {_ADMISSIONS_WITH_STAY_LENGTH} WHERE hospital IS NOT NULL GROUP BY hospital
"""

_OUTCOME_RATE = """100.0::DOUBLE * count(*) FILTER (readmitted = 1)
    / nullif(count(*) FILTER (readmitted IN (0, 1)), 0) AS readmission_rate"""

RATES_BY_TEST_RESULT = union_all(
    f"""SELECT '{section}' AS section, group_value, row_number() OVER (ORDER BY {order_by})::INT AS sort_order,
        row_count, labelled_count, readmission_rate
    FROM (
        SELECT {group_expr} AS group_value, count(*) AS row_count, count(*) FILTER (readmitted IN (0, 1)) AS labelled_count,
               {_OUTCOME_RATE}
        FROM raw_readmissions GROUP BY group_value
    ) WHERE group_value IS NOT NULL AND labelled_count >= {min_labelled_count}"""
    for section, group_expr, order_by, min_labelled_count in (
        ("glucose", "glucose_test", "group_value", 0),
        ("a1c", "a1c_test", "group_value", 0),
        (
            "glucose_medication",
            "glucose_test || '_' || diabetes_med",
            "readmission_rate DESC, group_value",
            10,
        ),
    )
)

MEDICATION_BY_CHANGE = f"""
WITH taken AS (FROM raw_readmissions WHERE diabetes_med IS NOT NULL AND med_change IS NOT NULL)
SELECT diabetes_med, med_change, count(row_id) AS row_count, {_OUTCOME_RATE}
FROM (
    SELECT diabetes_med, unnest((SELECT list(DISTINCT med_change) FROM taken)) AS med_change
    FROM (SELECT DISTINCT diabetes_med FROM taken)
) LEFT JOIN taken USING (diabetes_med, med_change)
GROUP BY diabetes_med, med_change
"""
