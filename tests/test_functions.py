from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.functions import columns, parsing
from staylens.functions.bands import AGE_BANDS, STAY_LENGTH_BANDS, equal_width_edges
from staylens.functions.drug_text import condition_category, generic_name
from staylens.runtime import create_local_df
from staylens.sources.schemas import INT, STRING, build_schema
from tests.support import setting


def evaluate(spark, expression, inputs, schema="x string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, expected: dict, schema="x string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, schema))) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_plain_numbers(spark, ansi):
    valid_cases = {"4": 4.0, " -3.50 ": -3.5, "+007": 7.0}
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "1e3", "3,5", ".5", "5.", "4\n", "\t4", "٤", "9" * 400]
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_maps(spark, parsing.plain_number("x"), valid_cases | invalid_cases)


def test_decimals_round_half_away_from_zero_and_overflow_to_null(spark):
    expected = {
        "0.12345": Decimal("0.1235"),
        "-0.00005": Decimal("-0.0001"),
        "9.99994": Decimal("9.9999"),
    }
    assert_maps(
        spark,
        parsing.parse_decimal("x", 5, 4),
        expected | {"9.99995": None, "n/a": None},
    )


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-31 23:59:59": datetime(2024, 1, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-31",
        "2024-01-31T10:00:00",
        "2024-01-31 24:00:00",
    ]
    invalid_inputs += [
        "2024-01-31 23:59:60",
        "2024-01-31 10:00",
        "2024-01-31 ",
        "2024-01-31\n",
    ]
    assert_maps(
        spark,
        parsing.strict_timestamp("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    assert_maps(
        spark,
        parsing.strict_date("x"),
        {"2024-02-29": date(2024, 2, 29), "2024-02-29 00:00:00": None},
    )


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    expected = {
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00"): 0,
        ("2024-01-01 10:00:00", "2024-01-01 09:00:00"): -1,
        ("2024-03-09 02:30:00", "2024-03-10 02:30:00"): 1,
        ("2024-03-10", "2024-03-11"): 1,
        ("2024-01-01", None): None,
    }
    days = parsing.elapsed_days(
        parsing.strict_timestamp("a"), parsing.strict_timestamp("b")
    )
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert_maps(spark, days, expected, "a string, b string")


def test_bands_exclude_lower_bound_and_include_upper_bound(spark):
    assert_maps(
        spark,
        AGE_BANDS.number_of(F.col("x")),
        {0: None, 1: 1, 18: 1, 19: 2, 120: 6, 121: None},
        "x int",
    )
    band_by_length = {None: None, 0: None, 1: 1, 2: 2, 30: 5, 31: 6, 100: 6, 101: None}
    assert_maps(spark, STAY_LENGTH_BANDS.number_of(F.col("x")), band_by_length, "x int")


def test_equal_width_edges_start_just_below_minimum():
    assert equal_width_edges(0, 10, 5) == pytest.approx((-0.01, 2, 4, 6, 8, 10))


def test_condition_categories(spark):
    expected = {
        "Heart PAIN": "pain",
        "Type 2, lung": "respiratory",
        "blood sugar": "diabetes",
        " Rash , a": " Rash ",
    }
    assert_maps(spark, condition_category("x"), expected)


def test_normalize_drug_name(spark):
    expected = {
        ("Abc XR", "Brand"): "abc",
        ("Abc XR", "GENERIC"): "abc xr",
        ("Abc Cream", "generic "): "abceam",
        ("Abc e xrr", "Brand"): "abc",
    }
    assert_maps(
        spark, generic_name("name", "kind"), expected, "name string, kind string"
    )


def test_snake_case():
    names = [
        "Date of Admission",
        "EaseOfUse",
        "A1C test",
        "diag_1",
        " Billing-Amount ($) ",
    ]
    expected = [
        "date_of_admission",
        "ease_of_use",
        "a1c_test",
        "diag_1",
        "billing_amount",
    ]
    assert list(map(columns.snake_case, names)) == expected


def test_id_and_date_columns_are_matched_on_whole_words():
    assert all(
        map(
            columns.is_id_or_date,
            ["row_id", "row_id_readmission", "previous_discharge_date"],
        )
    )
    assert not any(
        map(columns.is_id_or_date, ["updated_by", "comorbidity_count", "candidate"])
    )


def test_outcome_column_is_selected_by_priority(spark):
    def find_outcome(*column_names):
        return columns.find_outcome_column(
            create_local_df(spark, [], build_schema(**dict.fromkeys(column_names, INT)))
        )

    assert (
        find_outcome("is_readmission", "is_30day_readmission", "readmitted_30_days")
        == "readmitted_30_days"
    )
    assert find_outcome("readmitted", "is_readmission") == "is_readmission"
    assert find_outcome("age", "Was_Readmitted", "readmitted") == "Was_Readmitted"
    with pytest.raises(columns.MissingColumnsError):
        find_outcome("age")


def test_conform_to_schema_reorders_casts_and_adds_columns(spark):
    df = create_local_df(spark, [("1", "dropped")], "b string, c string")
    assert columns.conform_to_schema(
        df, build_schema(a=STRING, b=INT)
    ).first().asDict() == {"a": None, "b": 1}
