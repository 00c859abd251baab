"""DuckDB SQL equivalents of the queries in :mod:`staylens.plans.ingestion`."""

from staylens.plans.shared_sql import (
    RATE_AGGREGATES,
    REPORTED_STAYS,
    number_of,
    timestamp_of,
    union_all,
)
from staylens.sources.schemas import RAW_SOURCES, STRING

LANDED_COLUMNS = union_all(
    f"""SELECT '{name}' AS source, '{field.name}' AS column_name, count(*) AS row_count,
        count(nullif({field.name}::VARCHAR, '')) AS filled_count,
        {f"coalesce(sum(length({field.name})), 0)" if field.dataType == STRING else "NULL"}::BIGINT AS text_length
    FROM {name} {"WHERE status_code = 200 AND payload <> ''" if name == "facility_responses" else ""}"""
    for name, spec in RAW_SOURCES.items()
    for field in spec.schema
)

LATEST_DELIVERY = r"""
SELECT * FROM raw_admissions
WHERE source_file = (
    SELECT max(source_file) FROM raw_admissions
    WHERE regexp_full_match(source_file, 'admissions_[0-9]{8}_[0-9]{6}\.csv')
)
"""


def _json_field(name: str) -> str:
    return f"json_extract_string(element, '$.{name}')"


def _json_date(name: str) -> str:
    return f"(CASE WHEN length({_json_field(name)}) = 10 THEN {timestamp_of(_json_field(name))} END)::DATE AS {name}"


FACILITY_MEASURES = f"""
WITH answers AS (
    SELECT DISTINCT response_id, fetched_at,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.results[*]') AS elements
    FROM facility_responses WHERE status_code = 200
), elements AS (
    SELECT response_id, fetched_at, unnest(elements) AS element, unnest(range(len(elements)))::INT AS record_no
    FROM answers
)
SELECT response_id, record_no, fetched_at,
       {_json_field("facility_id")} AS facility_id,
       {_json_field("facility_name")} AS facility_name,
       {_json_field("state")} AS state,
       {_json_field("measure_name")} AS measure_name,
       {number_of(_json_field("excess_readmission_ratio"), "DECIMAL(5,4)")} AS excess_readmission_ratio,
       {number_of(_json_field("predicted_readmission_rate"), "DECIMAL(5,4)")} AS predicted_readmission_rate,
       {number_of(_json_field("expected_readmission_rate"), "DECIMAL(5,4)")} AS expected_readmission_rate,
       CASE WHEN regexp_full_match({_json_field("number_of_readmissions")}, '[0-9]+')
            THEN try_cast({_json_field("number_of_readmissions")} AS INT) END AS number_of_readmissions,
       {_json_date("start_date")},
       {_json_date("end_date")}
FROM elements
QUALIFY bool_and(json_type(element) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY response_id)
"""

CURRENT_MEASURES = f"""
SELECT facility_id, measure_name, facility_name, state, excess_readmission_ratio, predicted_readmission_rate,
       expected_readmission_rate, number_of_readmissions, start_date, end_date, fetched_at
FROM ({FACILITY_MEASURES})
WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL AND state IS NOT NULL AND measure_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY facility_id, measure_name ORDER BY fetched_at DESC, response_id DESC, record_no DESC
) = 1
"""

OBSERVED_AND_EXPECTED_RATES = f"""
WITH observed AS (
    SELECT hospital, {RATE_AGGREGATES} FROM {REPORTED_STAYS} WHERE hospital IS NOT NULL GROUP BY hospital
), published AS (
    SELECT facility_name AS hospital, count(expected_readmission_rate) AS measures,
           100 * avg(expected_readmission_rate::DOUBLE) AS expected_rate
    FROM ({CURRENT_MEASURES}) GROUP BY 1
)
SELECT observed.*, coalesce(measures, 0) AS measure_count, expected_rate,
       readmission_rate / nullif(expected_rate, 0) AS observed_to_expected
FROM observed LEFT JOIN published USING (hospital)
"""
