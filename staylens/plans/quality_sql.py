"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.quality`."""

from staylens.plans.shared_sql import mode_of, number_of, timestamp_of, union_all

DUPLICATE_KEYS = union_all(
    f"""SELECT '{key}' AS key_name, {key} AS key_value, count(*) AS row_count,
        count(DISTINCT ({columns})) AS version_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM raw_admissions WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for key, columns in {
        "patient_id": "age, gender, race, marital_status, preferred_language, socioeconomic_status, insurance, zipcode",
        "stay_id": (
            "patient_id, admission_date, discharge_date, admission_type, discharge_disposition, admission_source"
        ),
        "diagnosis_id": "stay_id, icd_code, icd_version, description, diagnosis_type, is_primary",
    }.items()
)

ORPHAN_ROWS = union_all(
    f"""SELECT '{child}' AS table_name, {key} AS row_key, '{foreign_key}' AS column_name, {foreign_key} AS missing_value,
        '{parent}' AS parent_table
    FROM {child} WHERE {foreign_key} NOT IN (SELECT {foreign_key} FROM {parent})"""
    for child, key, foreign_key, parent in (
        ("hospital_stays", "stay_id", "patient_id", "patients"),
        ("comorbidities", "comorbidity_id", "patient_id", "patients"),
        ("lab_test_results", "test_id", "patient_id", "patients"),
        ("diagnoses", "diagnosis_id", "stay_id", "hospital_stays"),
        ("stay_procedures", "procedure_id", "stay_id", "hospital_stays"),
        ("medications", "medication_id", "stay_id", "hospital_stays"),
        ("lab_test_results", "test_id", "stay_id", "hospital_stays"),
        ("medication_drug_performance", "link_id", "medication_id", "medications"),
        ("medication_drug_performance", "link_id", "drug_id", "drug_performance"),
    )
)

REQUIRED_VALUES = union_all(
    f"""SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')) AS blank_count,
        count(*) FILTER (length({name}::VARCHAR) > {max_length}) AS too_long_count,
        null_count = 0 AND too_long_count = 0 AS passed
    FROM {source}"""
    for source, name, max_length in (
        ("raw_admissions", "patient_id", 20),
        ("raw_admissions", "stay_id", 20),
        ("raw_admissions", "diagnosis_id", 20),
        ("raw_admissions", "icd_code", 20),
        ("raw_admissions", "gender", 10),
        ("raw_admissions", "age", "NULL"),
        ("raw_admissions", "admission_date", "NULL"),
        ("drug_performance", "drug_id", 20),
        ("drug_performance", "drug_name", 100),
    )
)

PARSE_AUDIT = union_all(
    f"""SELECT '{source}' AS source, '{name}' AS column_name, '{target_type}' AS target_type,
        count(*) - count({name}) AS null_count,
        count({parse(name)}) AS readable_count,
        count({name}) - readable_count AS unreadable_count,
        {mode_of(name, f"(FROM {source} WHERE {parse(name)} IS NULL)")} AS commonest_unreadable,
        unreadable_count = 0 AS convertible
    FROM {source}"""
    for source, target_type, parse, columns in (
        ("raw_admissions", "date", timestamp_of, ("admission_date", "discharge_date")),
        (
            "drug_performance",
            "number",
            number_of,
            ("reviews", "effective", "ease_of_use", "satisfaction"),
        ),
    )
    for name in columns
)
