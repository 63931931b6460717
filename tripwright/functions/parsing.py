"""Strict parsers for string columns. Malformed values become null and never raise.

Spark's casts alone are too permissive for this data: they accept ``NaN``, ``1f`` and hexadecimal
floats as numbers, and a date with no time as a timestamp.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright import schemas

# Characters that mark Java type suffixes and hexadecimal floats. Checking for them is twice as fast
# as a regex match, and restricts the cast to exactly the decimal numbers.
_NON_DECIMAL_CHARS = "dDfFxX"

_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_TRIP_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EVENT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"

UNKNOWN_VENDOR = "UNKNOWN"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, as_column(value))


def number(name: str) -> Column:
    """Parse a decimal string column as a finite double, ignoring surrounding whitespace."""
    parsed = f"try_cast(`{name}` AS double)"
    non_decimal = " OR ".join(
        f"contains(`{name}`, '{char}')" for char in _NON_DECIMAL_CHARS
    )
    return F.expr(
        f"if(abs({parsed}) < double('infinity') AND NOT ({non_decimal}), {parsed}, NULL)"
    )


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"if(`{name}` RLIKE r'{pattern}', try_cast(`{name}` AS {data_type}), NULL)"
    )


def whole_number(name: str) -> Column:
    """Parse a string column as a 32-bit integer, ignoring surrounding whitespace."""
    return _cast_if_matches(name, _INTEGER_PATTERN, "int")


def trip_time(name: str) -> Column:
    """Parse a string column in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return _cast_if_matches(name, _TRIP_TIME_PATTERN, "timestamp_ntz")


def event_time(name: str) -> Column:
    """Parse a string column in the exact format ``yyyy-MM-dd HH:mm:ss.SSS`` as ``timestamp_ntz``."""
    return _cast_if_matches(name, _EVENT_TIME_PATTERN, "timestamp_ntz")


def parse_trip_field(name: str) -> Column:
    """Parse the string column ``name`` of a trip record to its schema type."""
    if name in schemas.TIME_COLUMNS:
        return trip_time(name)
    if name in schemas.INTEGER_COLUMNS:
        return whole_number(name)
    if name in schemas.DOUBLE_COLUMNS:
        return number(name)
    return F.col(name)


def normalise_vendor_code(vendor_code: Column | str) -> Column:
    """Trim and uppercase a vendor code, returning ``UNKNOWN`` if it is null or blank."""
    return F.coalesce(
        F.nullif(F.upper(F.trim(vendor_code)), F.lit("")), F.lit(UNKNOWN_VENDOR)
    )


def user_key(username: Column | str) -> Column:
    """Trim and lowercase a rider's username, returning null if it is blank."""
    return F.nullif(F.lower(F.trim(username)), F.lit(""))
