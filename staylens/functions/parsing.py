"""Strict parsers for numeric and date strings. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_REGEX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
TIMESTAMP_PATTERN = rf"\A{_DATE_REGEX}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _cast_if_matching(text: Column | str, pattern: str, data_type: str) -> Column:
    text = _to_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def finite_or_null(number: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = _to_column(number).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def plain_number(text: Column | str) -> Column:
    """Parse digits with an optional sign, fraction and space padding as a double. 'NaN', '1e3' and '3,5' yield null."""
    text = _to_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse the :func:`plain_number` format as a decimal, rounding half away from zero. Overflow yields null."""
    return _cast_if_matching(text, DECIMAL_PATTERN, f"decimal({precision},{scale})")


def plain_count(text: Column | str) -> Column:
    """Parse a string containing only ASCII digits as an int."""
    return _cast_if_matching(text, DIGITS_PATTERN, "int")


def strict_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return _cast_if_matching(text, DATE_PATTERN, "date")


def strict_timestamp(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return _cast_if_matching(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounded down: 23:00 to 01:00 is 0, and minus one hour is -1."""
    seconds = (_to_column(end) - _to_column(start)).cast("long")
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")
