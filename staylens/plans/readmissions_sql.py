"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.readmissions`."""

from itertools import combinations

from staylens.plans.drug_ratings_sql import SCORED_RATINGS
from staylens.plans.shared_sql import (
    ALL_STAYS,
    RATE_AGGREGATES,
    STAYS_WITH_PATIENT,
    number_of,
    union_all,
)
from staylens.plans.stays_sql import STAY_SUMMARY

OVERVIEW = union_all(
    f"""SELECT '{definition}' AS definition, count(DISTINCT patient_id) AS total_patients, count(*) AS total_stays,
        count(*) FILTER ({predicate}) AS readmissions_count,
        100.0::DOUBLE * readmissions_count / nullif(total_stays, 0) AS readmission_rate,
        100 - readmission_rate AS not_readmitted_rate
    FROM {STAYS_WITH_PATIENT}"""
    for definition, predicate in {
        "readmitted_30_days": "gap BETWEEN 0 AND 30",
        "is_30day_readmission": "gap <= 30",
        "is_readmission": "is_readmission",
    }.items()
)

RATE_BY_AGE_GROUP = f"""
SELECT age_group, sort_order, {RATE_AGGREGATES}
FROM (
    VALUES ('0-18', 1, 1, 18), ('19-35', 2, 19, 35), ('36-50', 3, 36, 50), ('51-65', 4, 51, 65), ('66-80', 5, 66, 80),
           ('81+', 6, 81, 120)
) bands (age_group, sort_order, low, high)
LEFT JOIN {STAYS_WITH_PATIENT} ON age BETWEEN low AND high
GROUP BY age_group, sort_order
"""

RATE_BY_STAY_LENGTH = f"""
SELECT length_group, sort_order, {RATE_AGGREGATES}
FROM (
    VALUES ('1 day', 1, 1, 1), ('2-3 days', 2, 2, 3), ('4-7 days', 3, 4, 7), ('8-14 days', 4, 8, 14),
           ('15-30 days', 5, 15, 30), ('30+ days', 6, 31, 100)
) bands (length_group, sort_order, low, high)
LEFT JOIN {STAYS_WITH_PATIENT} ON length_of_stay BETWEEN low AND high
GROUP BY length_group, sort_order
"""

RATE_BY_DEMOGRAPHICS = union_all(
    f"""SELECT '{column}' AS dimension, {column} AS group_value, {RATE_AGGREGATES}
    FROM {STAYS_WITH_PATIENT} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in ("gender", "race")
)

RATE_BY_TOP_DIAGNOSES = f"""
SELECT primary_diagnosis, row_number() OVER (ORDER BY readmission_rate DESC, primary_diagnosis)::INT AS sort_order,
       stays, readmissions, readmission_rate
FROM (
    SELECT primary_diagnosis, {RATE_AGGREGATES} FROM (SELECT *, is_30day_readmission AS flag FROM ({STAY_SUMMARY}))
    WHERE primary_diagnosis IS NOT NULL GROUP BY 1 ORDER BY stays DESC, 1 LIMIT 10
)
"""

RATE_BY_LAB_RESULT = f"""
SELECT test_name, test_result, {RATE_AGGREGATES}
FROM {STAYS_WITH_PATIENT} JOIN (
    SELECT stay_id, test_name, max(test_result) AS test_result
    FROM lab_test_results WHERE test_name IN ('Glucose', 'A1C') GROUP BY ALL
) USING (stay_id)
GROUP BY test_name, test_result
"""

RATE_BY_DRUG_EFFECTIVENESS = f"""
WITH scored AS (
    SELECT stay_id, flag, avg({number_of("effective")}) AS score
    FROM {STAYS_WITH_PATIENT}
    JOIN medications USING (stay_id)
    JOIN medication_drug_performance USING (medication_id)
    JOIN drug_performance USING (drug_id)
    GROUP BY stay_id, flag HAVING score IS NOT NULL
), bands AS (
    SELECT n::INT AS band_no, low + span * if(n = 1, -0.001, (n - 1) / 5) AS lower_edge,
           low + span * n / 5 AS upper_edge
    FROM (SELECT min(score) AS low, max(score) - min(score) AS span, unnest(range(1, 6)) AS n FROM scored)
    WHERE low IS NOT NULL
), placed AS (
    SELECT flag, (SELECT min(band_no) FROM bands WHERE score <= upper_edge + 1e-9) AS band_no FROM scored
)
SELECT band_no, lower_edge, upper_edge, {RATE_AGGREGATES} FROM bands LEFT JOIN placed USING (band_no) GROUP BY 1, 2, 3
"""

RATE_BY_COMORBIDITY = f"""
WITH taken AS {STAYS_WITH_PATIENT}
SELECT *, 100.0::DOUBLE * ((SELECT sum(flag) FROM taken) - readmissions)
          / nullif((SELECT count(*) FROM taken) - stays, 0) AS rate_without
FROM (
    SELECT condition_name, count(DISTINCT patient_id) AS patient_count, {RATE_AGGREGATES}
    FROM taken JOIN (SELECT DISTINCT patient_id, condition_name FROM comorbidities) USING (patient_id)
    GROUP BY condition_name
)
"""

RATE_BY_MEDICATION = f"""
SELECT * FROM (
    SELECT generic_name, sum(orders)::BIGINT AS order_count, {RATE_AGGREGATES}
    FROM {STAYS_WITH_PATIENT} JOIN (
        SELECT stay_id, lower(medication_name) AS generic_name, count(*) AS orders FROM medications GROUP BY ALL
    ) USING (stay_id)
    GROUP BY generic_name
) LEFT JOIN (
    SELECT generic_name, max(avg_drug_effectiveness) AS avg_drug_effectiveness FROM ({SCORED_RATINGS}) GROUP BY 1
) USING (generic_name)
"""

_CORRELATION_COLUMNS = (
    *(
        "age",
        "length_of_stay",
        "is_readmission",
        "days_since_last_discharge",
        "is_30day_readmission",
    ),
    *("comorbidity_count", "medication_count", "procedure_count"),
)
STAY_CORRELATIONS = f"WITH summary AS MATERIALIZED ({STAY_SUMMARY})\n" + union_all(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count({col_a}::INT + {col_b}::INT) AS pair_count,
        nullif(corr({col_a}::INT, {col_b}::INT), 'NaN'::DOUBLE) AS correlation
    FROM summary"""
    for col_b, col_a in combinations(_CORRELATION_COLUMNS, 2)
)

GAP_DISTRIBUTION = f"""
SELECT gap AS gap_days, count(*) AS stays, 100.0::DOUBLE * stays / sum(stays) OVER () AS percent_of_returns,
       100.0::DOUBLE * sum(stays) OVER (ORDER BY gap) / sum(stays) OVER () AS cumulative_percent
FROM {ALL_STAYS} WHERE gap IS NOT NULL GROUP BY gap
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(admission_date))::TIMESTAMP, max(admission_date)::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM hospital_stays
)
SELECT *, 100.0::DOUBLE * sum(readmissions) OVER last_year / nullif(sum(stays) OVER last_year, 0) AS trailing_rate
FROM (
    SELECT month_start, {RATE_AGGREGATES}
    FROM months LEFT JOIN {ALL_STAYS} ON date_trunc('month', admission_date) = month_start GROUP BY month_start
)
WINDOW last_year AS (ORDER BY month_start ROWS 11 PRECEDING)
"""

SEASONAL_RATES = f"WITH taken AS {ALL_STAYS}\n" + union_all(
    f"""SELECT '{season_kind}' AS season_kind, {date_part}(admission_date)::INT AS season_no, {RATE_AGGREGATES},
        avg(flag) / nullif((SELECT avg(flag) FROM taken), 0) AS relative_rate
    FROM taken GROUP BY season_no"""
    for season_kind, date_part in {
        "quarter": "quarter",
        "month": "month",
        "weekday": "isodow",
    }.items()
)

FREQUENT_READMITTERS = f"""
SELECT patient_id, insurance_type,
       row_number() OVER (PARTITION BY insurance_type ORDER BY sum(flag) DESC, patient_id)::INT AS sort_order,
       count(*) AS stays, sum(flag)::BIGINT AS readmissions,
       (sum(billing_amount) FILTER (flag = 1))::DECIMAL(20,2) AS readmission_billing,
       max(admission_date) AS last_admission_date
FROM {STAYS_WITH_PATIENT} GROUP BY patient_id, insurance_type HAVING sum(flag) > 0 QUALIFY sort_order <= 20
"""

RATE_CUBE = f"""
SELECT grouping(admission_year, admission_type, gender, insurance_type)::INT AS rolled_up,
       admission_year, admission_type, gender, insurance_type, count(DISTINCT patient_id) AS patient_count, {RATE_AGGREGATES},
       sum(billing_amount)::DECIMAL(20,2) AS billing_total
FROM (SELECT *, year(admission_date)::INT AS admission_year FROM {STAYS_WITH_PATIENT})
GROUP BY CUBE (admission_year, admission_type, gender, insurance_type) HAVING count(*) > 0
"""
