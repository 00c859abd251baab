"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.stays`."""

from staylens.plans.shared_sql import ALL_STAYS, STAYS_WITH_PATIENT, number_of

_FLAGS = (
    "is_readmission, gap AS days_since_last_discharge, flag AS is_30day_readmission"
)
_COUNTS = """(SELECT count(*) FROM comorbidities c WHERE c.patient_id = s.patient_id) AS comorbidity_count,
       (SELECT count(*) FROM medications m WHERE m.stay_id = s.stay_id) AS medication_count,
       (SELECT count(*) FROM stay_procedures r WHERE r.stay_id = s.stay_id) AS procedure_count"""

STAY_SUMMARY = f"""
SELECT patient_id, age, gender, race, socioeconomic_status, insurance_type, stay_id, admission_date, discharge_date,
       length_of_stay, {_FLAGS}, icd_code AS primary_diagnosis, description AS primary_diagnosis_description,
       {_COUNTS}
FROM {STAYS_WITH_PATIENT} s
LEFT JOIN (
    FROM diagnoses WHERE is_primary QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY diagnosis_id) = 1
) USING (stay_id)
"""

STAY_DETAIL = f"""
WITH rated AS (
    SELECT stay_id, {number_of("effective")} AS effective, {number_of("satisfaction")} AS satisfaction
    FROM medications JOIN medication_drug_performance USING (medication_id) JOIN drug_performance USING (drug_id)
)
SELECT patient_id, patient_name, age, gender, blood_type, race, socioeconomic_status, insurance_type, stay_id,
       admission_date, discharge_date, length_of_stay, n_outpatient, n_inpatient, n_emergency, admission_type,
       room_number, billing_amount, {_FLAGS},
       icd_code AS primary_diagnosis, description AS primary_diagnosis_description,
       {_COUNTS},
       (SELECT max(test_result) FROM lab_test_results t WHERE t.stay_id = s.stay_id AND test_name = 'Glucose')
           AS glucose_result,
       (SELECT max(test_result) FROM lab_test_results t WHERE t.stay_id = s.stay_id AND test_name = 'A1C')
           AS a1c_result,
       (SELECT avg(effective) FROM rated WHERE rated.stay_id = s.stay_id) AS avg_medication_effectiveness,
       (SELECT avg(satisfaction) FROM rated WHERE rated.stay_id = s.stay_id) AS avg_medication_satisfaction
FROM {STAYS_WITH_PATIENT} s
LEFT JOIN (SELECT DISTINCT stay_id, icd_code, description FROM diagnoses WHERE is_primary) USING (stay_id)
"""

ELDERLY_COHORT = f"""
SELECT primary_diagnosis, count(DISTINCT patient_id) AS patient_count, count(*) AS stays,
       sum(is_30day_readmission)::BIGINT AS readmissions, 100 * avg(is_30day_readmission) AS readmission_rate,
       avg(length_of_stay) AS mean_length_of_stay, avg(medication_count) AS mean_medication_count
FROM ({STAY_SUMMARY})
WHERE age BETWEEN 66 AND 120 AND insurance_type = 'Public Elder Plan' AND year(admission_date) = 2023
GROUP BY primary_diagnosis
"""

LINKED_STAYS = f"""
SELECT stay_id, patient_id, admission_date, discharge_date, length_of_stay, is_readmission, previous_stay_id,
       previous_admission_date, previous_discharge_date, gap AS days_since_last_discharge,
       coalesce(gap BETWEEN 0 AND 30, false) AS readmitted_30_days, flag AS is_30day_readmission
FROM {ALL_STAYS}
"""

READMISSION_CHAINS = f"""
SELECT first(stay_id ORDER BY admission_date, stay_id) AS index_stay_id, patient_id,
       last(stay_id ORDER BY admission_date, stay_id) AS last_stay_id,
       min(admission_date) AS first_admission_date, max(discharge_date) AS last_discharge_date, count(*) AS stays,
       sum(length_of_stay)::BIGINT AS bed_days, sum(billing_amount)::DECIMAL(20,2) AS billing_total
FROM (
    SELECT *, sum(1 - flag) OVER (PARTITION BY patient_id ORDER BY admission_date, stay_id) AS chain FROM {ALL_STAYS}
)
GROUP BY patient_id, chain
"""

PRIOR_HISTORY = """
SELECT s.stay_id, s.patient_id, s.admission_date,
       count(e.stay_id) AS earlier_stays,
       count(e.stay_id) FILTER (s.admission_date - e.admission_date <= 365) AS stays_last_year,
       coalesce(sum(e.discharge_date - e.admission_date) FILTER (
           s.admission_date - e.admission_date <= 365 AND e.discharge_date <= s.admission_date
       ), 0)::BIGINT AS bed_days_last_year,
       (SELECT count(DISTINCT condition_name) FROM comorbidities c
        WHERE c.patient_id = s.patient_id AND c.diagnosed_date < s.admission_date) AS known_conditions
FROM hospital_stays s LEFT JOIN hospital_stays e ON e.patient_id = s.patient_id AND e.admission_date < s.admission_date
GROUP BY s.stay_id, s.patient_id, s.admission_date
"""
