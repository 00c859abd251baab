"""Parse published hospital measures from raw JSON responses and compare observed with expected readmission rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylens.functions.parsing import plain_count, parse_decimal, strict_date
from staylens.operators.rates import rate_by
from staylens.operators.upsert import latest_per_key
from staylens.sources.schemas import (
    DATE,
    FACILITY_MEASURES,
    BOOLEAN,
    INT,
    RATE,
    STRING,
    build_schema,
)

HTTP_OK = 200
MEASURE_KEY = ("facility_id", "measure_name")
ARRIVAL_ORDER = ("fetched_at", "response_id", "record_no")

_RESULT_SCHEMA = build_schema(**dict.fromkeys(FACILITY_MEASURES.schema.names, STRING))
_ENVELOPE_SCHEMA = build_schema(
    answers=ArrayType(build_schema(results=ArrayType(_RESULT_SCHEMA))),
    closed=BOOLEAN,
    damage=STRING,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_PARSERS = {
    STRING: lambda text: text,
    RATE: lambda text: parse_decimal(text, RATE.precision, RATE.scale),
    INT: plain_count,
    DATE: strict_date,
}


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with status 200 and a non-empty payload."""
    return responses.filter(f"status_code = {HTTP_OK} AND payload <> ''")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse their ``results`` as strings. Failed or malformed responses get a ``reason``."""
    # Spark stops parsing after the first JSON value. Wrapping the payload in an envelope makes trailing text an error.
    envelope = F.from_json(
        F.expr("""'{"answers": [' || payload || '], "closed": true}'"""),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    return (
        responses.dropDuplicates(["response_id"])
        .withColumn("envelope", envelope)
        .selectExpr("*", "get(envelope.answers, 0).results AS results")
        .selectExpr(
            *responses.columns,
            "results",
            f"""CASE
                WHEN status_code <> {HTTP_OK} THEN 'failed_call'
                WHEN envelope.closed AND envelope.damage IS NULL AND size(envelope.answers) = 1
                    AND forall(results, element -> element IS NOT NULL) THEN NULL
                ELSE 'malformed_payload'
            END AS reason""",
        )
    )


def parse_measures(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one typed row per result. Unparseable numbers and dates become null."""
    exploded = parsed_responses.filter("reason IS NULL").selectExpr(
        "*", "posexplode(results) AS (record_no, element)"
    )
    element = F.col("element")
    typed_columns = [
        _PARSERS[field.dataType](element[field.name]).alias(field.name)
        for field in FACILITY_MEASURES.schema
    ]
    return exploded.select("response_id", "record_no", "fetched_at", *typed_columns)


def latest_measures(measures: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each facility and measure, among those with all required fields."""
    valid = measures.dropna(subset=list(FACILITY_MEASURES.required))
    value_columns = [
        name for name in FACILITY_MEASURES.schema.names if name not in MEASURE_KEY
    ]
    return latest_per_key(valid, MEASURE_KEY, ARRIVAL_ORDER).select(
        *MEASURE_KEY, *value_columns, "fetched_at"
    )


def benchmark_hospitals(stays: DataFrame, current_measures: DataFrame) -> DataFrame:
    """Compare each hospital's observed 30-day rate in the linked stays with the mean of its published expected rates.

    A readmission is attributed to the admitting hospital, regardless of where the previous stay took place.
    """
    expected_rates = current_measures.groupBy(
        F.col("facility_name").alias("hospital")
    ).agg(
        F.expr("count(expected_readmission_rate) AS measure_count"),
        F.expr(
            "try_divide(double(100 * sum(expected_readmission_rate)), measure_count) AS expected_rate"
        ),
    )
    return (
        rate_by(stays.dropna(subset="hospital"), "hospital")
        .join(expected_rates, "hospital", "left")
        .fillna({"measure_count": 0})
        .withColumn(
            "observed_to_expected", F.try_divide("readmission_rate", "expected_rate")
        )
    )
