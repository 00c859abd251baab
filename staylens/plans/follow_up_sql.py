"""DuckDB reference SQL for :mod:`staylens.plans.follow_up`."""

from staylens.plans.shared_sql import REPORTED_STAYS

_DISCHARGES = """(
    SELECT *, lead(admission_date) OVER timeline - discharge_date AS days_to_return,
           lead(stay_id) OVER timeline AS next_stay_id,
           max(greatest(admission_date, discharge_date)) OVER () - discharge_date AS days_observed
    FROM hospital_stays
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY admission_date, stay_id)
    QUALIFY discharge_date IS NOT NULL AND (days_to_return IS NULL OR days_to_return >= 0)
)"""

RETURNS_BY_DISPOSITION = f"""
SELECT discharge_disposition, count(*) AS discharges, count(*) FILTER (days_to_return <= 30) AS "returns",
       100.0::DOUBLE * "returns" / discharges AS return_rate
FROM {_DISCHARGES} WHERE days_observed >= 30 GROUP BY discharge_disposition
"""

RETURN_CURVE = f"""
WITH ends AS (SELECT days_to_return, coalesce(days_to_return, days_observed)::INT AS day FROM {_DISCHARGES})
SELECT *, 100 * (1 - product(1 - "returns" / at_risk) OVER (ORDER BY day)) AS returned_percent
FROM (
    SELECT day, count(days_to_return) AS "returns", count(*) - "returns" AS censored,
           (SELECT count(*) FROM ends later WHERE later.day >= ends.day) AS at_risk
    FROM ends GROUP BY day
)
"""

RETURN_DIAGNOSES = f"""
WITH main AS (SELECT stay_id, arg_min(icd_code, diagnosis_id) AS code FROM diagnoses WHERE is_primary GROUP BY stay_id)
SELECT primary_diagnosis, sum(pairs)::BIGINT AS "returns",
       sum(pairs * (on_return = primary_diagnosis)::INT)::BIGINT AS returns_with_same,
       first(on_return ORDER BY pairs DESC, on_return) AS commonest_on_return, max(pairs) AS returns_with_commonest
FROM (
    SELECT leaving.code AS primary_diagnosis, coming.code AS on_return, count(*) AS pairs
    FROM {_DISCHARGES} JOIN main leaving USING (stay_id) JOIN main coming ON coming.stay_id = next_stay_id
    WHERE days_to_return <= 30 GROUP BY ALL
)
GROUP BY primary_diagnosis
"""

ADJUSTED_HOSPITALS = f"""
SELECT hospital, count(*) AS stays, sum(flag)::BIGINT AS readmissions, sum(risk) AS expected_readmissions,
       readmissions / nullif(sum(risk), 0) AS observed_to_expected,
       (readmissions - sum(risk)) / nullif(sqrt(sum(risk * (1 - risk))), 0) AS z_score
FROM (
    SELECT hospital, flag,
           CASE WHEN age BETWEEN 1 AND 120 THEN [age > 18, age > 35, age > 50, age > 65, age > 80] END AS age_group,
           avg(flag) OVER (PARTITION BY age_group, medical_condition, admission_type) AS risk
    FROM {REPORTED_STAYS} WHERE hospital IS NOT NULL
)
GROUP BY hospital
"""
