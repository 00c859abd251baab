"""SQL fragments shared by the DuckDB queries."""


def timestamp_of(text: str) -> str:
    """Build SQL that parses a date with an optional time as a timestamp, returning null for invalid input."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN try_cast({text} AS TIMESTAMP) END"


def number_of(text: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that casts a plain decimal string to ``data_type``, returning null for any other input."""
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(trim({text}) AS {data_type}) END"


def days_between(start: str, end: str) -> str:
    """Build SQL for the elapsed time from ``start`` to ``end``, floored to whole days."""
    return f"floor((epoch({end}) - epoch({start})) / 86400)::INT"


def mode_of(column: str, table: str) -> str:
    """Build a subquery for the most frequent non-null value, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def median_of(column: str, table: str) -> str:
    return f"(SELECT median({finite_or_null(column)}) FROM {table})"


def impute_text(column: str, table: str) -> str:
    return f"coalesce({column}, {mode_of(column, table)})"


def impute_numeric(column: str, table: str) -> str:
    return f"coalesce({finite_or_null(column)}, {median_of(column, table)})"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def with_previous_stay(stays_relation: str) -> str:
    """Build a subquery that adds previous-stay columns, the ``gap`` in days and the 30-day readmission ``flag``."""
    return f"""(
    SELECT *, (admission_date - previous_discharge_date)::INT AS gap, coalesce(gap <= 30, false)::INT AS flag
    FROM (
        SELECT *, row_number() OVER timeline > 1 AS is_readmission,
               lag(stay_id) OVER timeline AS previous_stay_id,
               lag(admission_date) OVER timeline AS previous_admission_date,
               lag(discharge_date) OVER timeline AS previous_discharge_date,
               (discharge_date - admission_date)::INT AS length_of_stay
        FROM {stays_relation}
        WINDOW timeline AS (PARTITION BY patient_id ORDER BY admission_date, stay_id)
    )
)"""


ALL_STAYS = with_previous_stay("hospital_stays")
STAYS_WITH_PATIENT = f"""(
    SELECT s.*, p.* EXCLUDE (patient_id, created_at, updated_at) FROM {ALL_STAYS} s JOIN patients p USING (patient_id)
)"""
REPORTED_STAYS = with_previous_stay(f"""(
    FROM (
        SELECT * REPLACE (({timestamp_of("admission_date")})::DATE AS admission_date,
                          ({timestamp_of("discharge_date")})::DATE AS discharge_date)
        FROM raw_admissions
    )
    WHERE stay_id IS NOT NULL AND patient_id IS NOT NULL AND admission_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY row_id DESC) = 1
)""")
RATE_AGGREGATES = """count(flag) AS stays, coalesce(sum(flag), 0)::BIGINT AS readmissions,
    100.0::DOUBLE * sum(flag) / count(flag) AS readmission_rate"""
