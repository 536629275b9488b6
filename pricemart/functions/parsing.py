"""Strict parsers for the feeds' text fields. Malformed values become null instead of raising errors."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricemart.functions import ColumnOrName

# Spark's built-in casts also accept "NaN", "5d" and hexadecimal, and stall on very large exponents.
_NUMBER_PATTERN = r"^\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?)\s*+\z"

_PADDED_TIMESTAMP_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"
# The second alternative is a catch-all, so any other format is rewritten to a string that fails the cast.
_DAY_FIRST_PATTERN = (
    r"(?s)^ *(\d\d?)/(\d\d?)/((?!0000)\d{4})( \d\d?:\d\d?:\d\d?) *\z|^.*"
)


def try_decimal(text: ColumnOrName, precision: int = 10, scale: int = 6) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(
        f"decimal({precision},{scale})"
    )


def decimal_sql(column: str) -> str:
    """Return the SQL equivalent of ``try_decimal``, for use in views."""
    return f"try_cast(regexp_extract(`{column}`, r'{_NUMBER_PATTERN}', 1) AS decimal(10,6))"


def try_double(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double. Return null on invalid input."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")


def try_cents(text: ColumnOrName) -> Column:
    """Parse a price in cents per litre to two decimal places."""
    return try_decimal(text, precision=10, scale=2)


def try_timestamp(column: str) -> Column:
    """Parse a day-first, 24-hour timestamp such as ``5/3/2024 7:04:09`` as ``timestamp_ntz``.

    The text is reordered and cast because Spark's pattern parser uses the session time zone and would
    shift timestamps that fall in a daylight-saving gap. Nearly all values are fully zero-padded, and
    slicing those by position takes less than half as long as rewriting them with a regex.
    """
    return F.expr(timestamp_sql(column))


def timestamp_sql(column: str) -> str:
    """Return the SQL equivalent of ``try_timestamp``, for use in views."""
    day, month, year, time = (
        f"substr(`{column}`, {span})" for span in ("1, 2", "4, 2", "7, 4", "11")
    )
    substring_sql = f"concat({year}, '-', {month}, '-', {day}, {time})"
    regex_sql = f"regexp_replace(`{column}`, r'{_DAY_FIRST_PATTERN}', '$3-$2-$1$4')"
    return f"try_cast(if(`{column}` RLIKE r'{_PADDED_TIMESTAMP_PATTERN}', {substring_sql}, {regex_sql}) AS timestamp_ntz)"


def date_prefilter(column: str, day: date) -> Column:
    """Build a cheap string predicate that every timestamp on ``day`` passes. It enables Parquet row group skipping."""
    unpadded, padded = (
        f"{day.day}/{day.month:0{width}}/{day.year:04}" for width in (1, 2)
    )
    return F.col(column).contains(unpadded) | F.col(column).contains(padded)


def normalize_key(text: ColumnOrName) -> Column:
    """Trim and lowercase text for use as a brand join key."""
    return F.lower(F.trim(text))


def normalize_station_code(code: ColumnOrName) -> Column:
    """Uppercase a station code and strip spreadsheet artifacts: spaces, tabs, a trailing ``.0``, leading zeros."""
    compact = F.upper(F.translate(code, " \t", ""))
    return F.regexp_replace(F.regexp_replace(compact, r"\.0\z", ""), "^0+", "")
