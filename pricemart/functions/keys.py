"""Surrogate keys for the star schema. They derive from natural keys, so the fact table needs no lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricemart.functions import ColumnOrName

# Hash key format: the placeholder for null or empty values, and the separator between values.
NULL_PLACEHOLDER = "*dbt_surrogate_key_null*"
KEY_SEPARATOR = "-"


def key_text(*columns: str) -> Column:
    """Build the string that ``surrogate_key`` hashes. It matches the same rows and is much smaller to shuffle."""
    key_parts = [
        F.expr(
            f"coalesce(nullif(cast(`{column}` AS string), ''), '{NULL_PLACEHOLDER}')"
        )
        for column in columns
    ]
    return F.concat_ws(KEY_SEPARATOR, *key_parts)


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the concatenated columns. Null and empty values hash identically."""
    return F.md5(key_text(*columns))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key, such as 20240305."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
