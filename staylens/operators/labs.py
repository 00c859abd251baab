"""Flag lab test results against their reference ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import conform_to_schema
from staylens.functions.parsing import plain_number
from staylens.sources.schemas import LAB_TEST_RESULTS

# Maps each qualitative result to its abnormal flag.
GRADE_FLAGS = {"low": "L", "normal": "N", "raised": "H", "very high": "H"}
_BETWEEN = r"\A([ 0-9.]+)-([ 0-9.]+)\z"
_BELOW = r"\A<(.*)\z"


def abnormal_flag(result: Column, normal_range: Column) -> Column:
    """Return 'L', 'N' or 'H' for a known grade or a number with a range like '3.5-5' (inclusive) or '<200', else null."""
    value = plain_number(result)
    upper_limit = plain_number(F.regexp_extract(normal_range, _BELOW, 1))
    low, high = (
        plain_number(F.regexp_extract(normal_range, _BETWEEN, group_index))
        for group_index in (1, 2)
    )
    return F.coalesce(
        *(F.when(result == grade, flag) for grade, flag in GRADE_FLAGS.items()),
        F.when(
            low <= high,
            F.when(value < low, "L").when(value <= high, "N").when(value > high, "H"),
        ),
        F.when(value < upper_limit, "N").when(value >= upper_limit, "H"),
    )


def flag_results(lab_tests: DataFrame) -> DataFrame:
    """Map lab tests to the ``lab_results`` columns and add ``abnormal_flag``. The source provides no units."""
    return conform_to_schema(lab_tests, LAB_TEST_RESULTS.schema).select(
        F.col("test_id").alias("result_id"),
        "stay_id",
        "test_name",
        F.col("test_date").cast("timestamp_ntz"),
        F.col("test_result").alias("result_value"),
        F.col("normal_range").alias("reference_range"),
        abnormal_flag(F.col("test_result"), F.col("normal_range")).alias(
            "abnormal_flag"
        ),
        "updated_at",
    )
