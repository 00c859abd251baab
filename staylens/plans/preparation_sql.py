"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.preparation`."""

from staylens.plans.shared_sql import (
    days_between,
    impute_numeric,
    impute_text,
    finite_or_null,
    median_of,
    mode_of,
    number_of,
    timestamp_of,
    union_all,
)

_ADMISSION_NUMERIC_COLUMNS = ("age", "billing_amount", "icd_version")
_ADMISSION_CATEGORICAL_COLUMNS = (
    *(
        "gender",
        "race",
        "marital_status",
        "preferred_language",
        "socioeconomic_status",
        "insurance",
        "zipcode",
    ),
    *(
        "hospital",
        "medical_condition",
        "admission_type",
        "admission_source",
        "discharge_disposition",
    ),
    *("icd_code", "description", "diagnosis_type"),
)
_ADMISSION_TEXT_COLUMNS = ("patient_name", *_ADMISSION_CATEGORICAL_COLUMNS)
_VISIT_NUMERIC_COLUMNS = (
    *("age", "time_in_hospital", "n_lab_procedures", "n_procedures", "n_medications"),
    *("n_outpatient", "n_inpatient", "n_emergency", "screening_risk", "readmitted"),
)
_VISIT_TEXT_COLUMNS = (
    "medical_specialty",
    "diag_1",
    "diag_2",
    "glucose_test",
    "a1c_test",
    "diabetes_med",
    "med_change",
)
_RATING_NUMERIC_COLUMNS = ("reviews", "effective", "ease_of_use", "satisfaction")
_RATING_TEXT_COLUMNS = (
    "drug_name",
    "condition_name",
    "indication",
    "drug_type",
    "information",
)

TYPED_RATINGS = f"""(
    SELECT * REPLACE ({", ".join(f"{number_of(name)} AS {name}" for name in _RATING_NUMERIC_COLUMNS)}) FROM drug_performance
)"""


def _filled(
    table: str,
    numeric_columns: tuple[str, ...],
    text_columns: tuple[str, ...],
    fitted_on: str | None = None,
) -> str:
    impute_exprs = [
        f"{impute_numeric(name, fitted_on or table)} AS {name}"
        for name in numeric_columns
    ]
    impute_exprs += [
        f"{impute_text(name, fitted_on or table)} AS {name}" for name in text_columns
    ]
    return f"(SELECT * REPLACE ({', '.join(impute_exprs)}) FROM {table})"


def _label_codes(name: str, table: str) -> str:
    """Build a subquery of the column's distinct values with their zero-based codes and the column's cardinality."""
    return f"""(
        SELECT value, (row_number() OVER (ORDER BY value) - 1)::INT AS code, count(*) OVER () AS size
        FROM (SELECT DISTINCT {name} AS value FROM {table} WHERE {name} IS NOT NULL)
    )"""


def _standardized(name: str, table: str) -> str:
    stddev = f"(SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM {table})"
    return f"({name} - (SELECT avg({name}) FROM {table})) / {stddev}"


CLEANED_ADMISSIONS = f"""
WITH dated AS (
    SELECT * EXCLUDE (source_file, received_at)
             REPLACE ({timestamp_of("admission_date")} AS admission_date,
                      {timestamp_of("discharge_date")} AS discharge_date)
    FROM {_filled("raw_admissions", _ADMISSION_NUMERIC_COLUMNS, _ADMISSION_TEXT_COLUMNS)}
), predecessors AS (
    SELECT row_id, row_number() OVER timeline > 1 AS follows,
           lag(admission_date) OVER timeline AS previous_admission_date,
           lag(discharge_date) OVER timeline AS previous_discharge_date
    FROM dated WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY admission_date, row_id)
)
SELECT dated.*, {days_between("admission_date", "discharge_date")} AS length_of_stay,
       coalesce(follows, false) AS is_readmission, previous_admission_date, previous_discharge_date,
       {days_between("previous_discharge_date", "admission_date")} AS days_since_last_discharge
FROM dated LEFT JOIN predecessors USING (row_id)
"""

_VISIT_CODES = ", ".join(
    f"(SELECT code FROM {_label_codes(name, 'raw_readmissions')} WHERE value = visit.{name} AND size < 10) AS {name}_encoded"
    for name in _VISIT_TEXT_COLUMNS
)
CLEANED_VISITS = f"SELECT *, {_VISIT_CODES} FROM {_filled('raw_readmissions', _VISIT_NUMERIC_COLUMNS, _VISIT_TEXT_COLUMNS)} visit"

STANDARDIZED_RATINGS = f"""
WITH typed AS {TYPED_RATINGS}, filled AS {_filled("typed", _RATING_NUMERIC_COLUMNS, _RATING_TEXT_COLUMNS)}
SELECT * REPLACE ({", ".join(f"{_standardized(name, 'filled')} AS {name}" for name in _RATING_NUMERIC_COLUMNS)}) FROM filled
"""

MERGED_FEATURES = f"""
SELECT a.row_id, v.row_id AS row_id_readmission, coalesce(a.patient_id, v.patient_id) AS patient_id,
       a.stay_id, a.age, a.gender, a.admission_date, a.discharge_date, a.length_of_stay, a.is_readmission,
       a.days_since_last_discharge, v.age AS age_readmission, v.n_inpatient, v.glucose_test, v.glucose_test_encoded,
       coalesce(a.days_since_last_discharge BETWEEN 0 AND 30, false) AS readmitted_30_days,
       a.age * a.length_of_stay AS age_los_interaction
FROM ({CLEANED_ADMISSIONS}) a FULL JOIN ({CLEANED_VISITS}) v ON a.patient_id = v.patient_id
"""

HIGH_CARDINALITY_ONE_HOT = union_all(
    f"""SELECT row_id, '{name}' AS column_name, code - 1 AS feature_index, '{name}_' || value AS feature_name
    FROM {_filled("raw_admissions", (), (name,))} JOIN {_label_codes(name, "raw_admissions")} ON value = {name}
    WHERE size > 10 AND code > 0"""
    for name in _ADMISSION_CATEGORICAL_COLUMNS
)

_SAVED_NUMBERS = ("age", "billing_amount")
_SAVED_TEXT = ("gender", "insurance", "admission_type")
_SAVED_CODES = ", ".join(
    f"(SELECT code FROM {_label_codes(name, 'earlier')} WHERE value = line.{name}) AS {name}_encoded"
    for name in _SAVED_TEXT
)
LATER_ROWS_ENCODED = f"""
WITH earlier AS (SELECT * FROM raw_admissions WHERE received_at < '2024-01-01'),
     later AS (SELECT * FROM raw_admissions WHERE received_at >= '2024-01-01'),
     fitted AS {_filled("earlier", _SAVED_NUMBERS, ())}
SELECT row_id, {_SAVED_CODES},
       {", ".join(f"{_standardized(name, 'fitted')} AS {name}_scaled" for name in _SAVED_NUMBERS)}
FROM {_filled("later", _SAVED_NUMBERS, _SAVED_TEXT, fitted_on="earlier")} line
"""


def _imputation_summary(source: str, table: str, name: str, is_numeric: bool) -> str:
    valid_count = f"count({finite_or_null(name) if is_numeric else name})"
    return f"""SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS rows_before, count(*) AS rows_after,
        CASE WHEN {valid_count} > 0 THEN count(*) - {valid_count} ELSE 0 END AS values_filled,
        {median_of(name, table) if is_numeric else "NULL::DOUBLE"} AS fill_number,
        {"NULL::VARCHAR" if is_numeric else mode_of(name, table)} AS fill_text
    FROM {table}"""


IMPUTATION_SUMMARY = union_all(
    _imputation_summary(source, table, name, name in numeric_columns)
    for source, table, numeric_columns, text_columns in (
        (
            "raw_admissions",
            "raw_admissions",
            _ADMISSION_NUMERIC_COLUMNS,
            _ADMISSION_TEXT_COLUMNS,
        ),
        (
            "raw_readmissions",
            "raw_readmissions",
            _VISIT_NUMERIC_COLUMNS,
            _VISIT_TEXT_COLUMNS,
        ),
        (
            "drug_performance",
            TYPED_RATINGS,
            _RATING_NUMERIC_COLUMNS,
            _RATING_TEXT_COLUMNS,
        ),
    )
    for name in numeric_columns + text_columns
)
