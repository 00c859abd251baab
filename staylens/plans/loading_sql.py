"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.loading`."""

from staylens.plans.drug_ratings_sql import SCORED_RATINGS
from staylens.plans.preparation_sql import CLEANED_ADMISSIONS
from staylens.plans.shared_sql import (
    with_previous_stay,
    number_of,
    timestamp_of,
    union_all,
)

_ACCEPTED_CTES = f"""
lines AS (
    SELECT * REPLACE (({timestamp_of("admission_date")})::DATE AS admission_date,
                      ({timestamp_of("discharge_date")})::DATE AS discharge_date,
                      coalesce(is_primary, false) AS is_primary),
           insurance AS insurance_type, zipcode AS zip_code
    FROM raw_admissions
), for_patients AS (
    SELECT * FROM lines WHERE patient_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
), known_patients AS (
    SELECT patient_id FROM patients UNION SELECT patient_id FROM for_patients
), for_hospital_stays AS (
    SELECT * FROM lines WHERE stay_id IS NOT NULL AND admission_date IS NOT NULL AND patient_id IN (FROM known_patients)
), known_stays AS (
    SELECT stay_id FROM hospital_stays UNION SELECT stay_id FROM for_hospital_stays
), for_diagnoses AS (
    SELECT * FROM lines WHERE diagnosis_id IS NOT NULL AND icd_code IS NOT NULL AND stay_id IN (FROM known_stays)
)"""


def _latest_per_key(source: str, key: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id DESC) = 1)"


def _after_load(table: str, key: str, columns: str, never_loaded: str = "") -> str:
    select_list = ", ".join(
        (
            f"old.{name}"
            if name in never_loaded.split()
            else f"if(line.{key} IS NULL, old.{name}, line.{name}) AS {name}"
        )
        for name in columns.split()
    )
    return f"""
WITH {_ACCEPTED_CTES}
SELECT coalesce(old.{key}, line.{key}) AS {key}, {select_list},
       CASE WHEN line.{key} IS NULL THEN 'kept' WHEN old.{key} IS NULL THEN 'inserted' ELSE 'updated' END AS load_action
FROM {table} old FULL JOIN {_latest_per_key(f"for_{table}", key)} line ON old.{key} = line.{key}
"""


PATIENTS_AFTER_LOAD = _after_load(
    "patients",
    "patient_id",
    "patient_name age gender blood_type race marital_status preferred_language socioeconomic_status insurance_type "
    "zip_code",
    never_loaded="patient_name blood_type",
)
STAYS_AFTER_LOAD = _after_load(
    "hospital_stays",
    "stay_id",
    "patient_id admission_date discharge_date n_outpatient n_inpatient n_emergency admission_type "
    "discharge_disposition admission_source room_number billing_amount",
    never_loaded="n_outpatient n_inpatient n_emergency room_number billing_amount",
)
DIAGNOSES_AFTER_LOAD = _after_load(
    "diagnoses",
    "diagnosis_id",
    "stay_id icd_code icd_version description diagnosis_type is_primary",
)

_COUNTS_PER_TABLE = union_all(
    f"""SELECT '{table}' AS table_name,
        (SELECT count(*) FROM lines) AS rows_processed,
        (SELECT count(*) FROM lines) - count(*) AS rows_rejected,
        count(DISTINCT line.{key}) - count(DISTINCT old.{key}) AS rows_inserted,
        count(DISTINCT old.{key}) AS rows_updated,
        (SELECT count(*) FROM {table}) + rows_inserted AS rows_after
    FROM for_{table} line LEFT JOIN {table} old ON old.{key} = line.{key}"""
    for table, key in (
        ("patients", "patient_id"),
        ("hospital_stays", "stay_id"),
        ("diagnoses", "diagnosis_id"),
    )
)
LOAD_COUNTS = f"""
WITH {_ACCEPTED_CTES}, counts AS ({_COUNTS_PER_TABLE})
SELECT * FROM counts UNION ALL SELECT 'total', sum(COLUMNS('rows_.*'))::BIGINT FROM counts
"""

REJECTED_ROWS = f"""
WITH {_ACCEPTED_CTES}
SELECT * FROM (
    SELECT row_id, 'patients' AS table_name,
           CASE WHEN patient_id IS NULL THEN 'missing_patient_id'
                WHEN age IS NULL THEN 'missing_age'
                WHEN gender IS NULL THEN 'missing_gender' END AS reason,
           source_file
    FROM lines
    UNION ALL
    SELECT row_id, 'hospital_stays',
           CASE WHEN stay_id IS NULL THEN 'missing_stay_id'
                WHEN patient_id IS NULL THEN 'missing_patient_id'
                WHEN admission_date IS NULL THEN 'bad_admission_date'
                WHEN patient_id NOT IN (FROM known_patients) THEN 'unknown_patient' END,
           source_file
    FROM lines
    UNION ALL
    SELECT row_id, 'diagnoses',
           CASE WHEN diagnosis_id IS NULL THEN 'missing_diagnosis_id'
                WHEN stay_id IS NULL THEN 'missing_stay_id'
                WHEN icd_code IS NULL THEN 'missing_icd_code'
                WHEN stay_id NOT IN (FROM known_stays) THEN 'unknown_stay' END,
           source_file
    FROM lines
) WHERE reason IS NOT NULL
"""

CHANGED_LINKS = f"""
SELECT stay_id, fresh.patient_id, if(old.stay_id IS NULL, 'new', 'relinked') AS change_kind,
       old.previous_stay_id AS old_previous_stay_id, fresh.previous_stay_id,
       old.gap AS old_gap_days, fresh.gap AS gap_days
FROM {with_previous_stay(f"({STAYS_AFTER_LOAD})")} fresh LEFT JOIN {with_previous_stay("hospital_stays")} old USING (stay_id)
WHERE old.stay_id IS NULL
   OR old.previous_stay_id IS DISTINCT FROM fresh.previous_stay_id
   OR old.gap IS DISTINCT FROM fresh.gap
"""

STAYS_LOADED_FROM_SCRATCH = f"""
WITH lines AS ({CLEANED_ADMISSIONS}),
people AS {_latest_per_key("lines WHERE patient_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL", "patient_id")},
of_people AS (SELECT * FROM lines WHERE patient_id IN (SELECT patient_id FROM people)),
stays AS {_latest_per_key("of_people WHERE stay_id IS NOT NULL AND admission_date IS NOT NULL", "stay_id")},
of_stays AS (SELECT * FROM lines WHERE stay_id IN (SELECT stay_id FROM stays)),
findings AS {_latest_per_key("of_stays WHERE diagnosis_id IS NOT NULL AND icd_code IS NOT NULL", "diagnosis_id")}
SELECT s.stay_id, s.patient_id, round(p.age)::INT AS age, p.gender,
       s.admission_date::DATE AS admission_date, s.discharge_date::DATE AS discharge_date,
       s.length_of_stay, s.is_readmission, s.days_since_last_discharge,
       (SELECT count(*) FROM findings WHERE findings.stay_id = s.stay_id) AS diagnosis_count
FROM stays s JOIN people p USING (patient_id)
"""

FLAGGED_LAB_RESULTS = f"""
SELECT test_id AS result_id, stay_id, test_name, test_date::TIMESTAMP AS test_date, test_result AS result_value,
       NULL::VARCHAR AS unit, normal_range AS reference_range,
       CASE WHEN test_result = 'low' OR is_span AND measured < low_end THEN 'L'
            WHEN test_result = 'normal' OR is_span AND measured <= high_end OR measured < bound THEN 'N'
            WHEN test_result IN ('raised', 'very high') OR is_span AND measured > high_end OR measured >= bound THEN 'H'
       END AS abnormal_flag
FROM (
    SELECT *, {number_of("test_result")} AS measured, string_split(normal_range, '-') AS ends,
           {number_of("ends[1]")} AS low_end, {number_of("ends[2]")} AS high_end,
           len(ends) = 2 AND NOT contains(normal_range, '+') AND low_end <= high_end AS is_span,
           if(normal_range[1] = '<', {number_of("normal_range[2:]")}, NULL) AS bound
    FROM lab_test_results WHERE stay_id IN (SELECT stay_id FROM hospital_stays)
)
"""

LINKED_RATINGS = f"""
SELECT drug_id, s.drug_name, s.condition_name, indication, s.drug_type,
       try_cast(round(s.reviews) AS INT) AS reviews_count,
       try_cast(s.effective::VARCHAR AS DECIMAL(5,2)) AS effectiveness_score,
       try_cast(s.ease_of_use::VARCHAR AS DECIMAL(5,2)) AS ease_of_use_score,
       try_cast(s.satisfaction::VARCHAR AS DECIMAL(5,2)) AS satisfaction_score,
       information AS additional_info, generic_name,
       (SELECT count(*) FROM medications WHERE lower(medication_name) = generic_name) AS linked_medications,
       (SELECT count(DISTINCT stay_id) FROM medications WHERE lower(medication_name) = generic_name) AS linked_stays
FROM ({SCORED_RATINGS}) s JOIN drug_performance USING (drug_id)
"""
