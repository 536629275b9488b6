"""Price arithmetic. Decimals avoid rounding errors: as a double, 179.95 cents rounds to $1.799, not $1.800."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(10, 2)
DOLLARS = DecimalType(12, 3)
PERCENT = DecimalType(18, 2)

SHARP_RISE_RATIO = Decimal("1.05")


def cents_to_dollars(cents: Column, scale: int = 3) -> Column:
    """Convert cents per litre to dollars per litre, rounding half away from zero."""
    return (cents * F.lit(Decimal("0.01"))).cast(DecimalType(9 + scale, scale))


def exact_mean(
    total: Column, count: Column, result_type: DecimalType = DOLLARS
) -> Column:
    """Return ``total / count`` rounded once to ``result_type``, half away from zero.

    ``avg`` first rounds to a slightly larger scale, and that double rounding can change a large group's mean.
    Reducing the total's precision leaves the quotient with 17 decimal places.
    """
    return F.try_divide(total.cast("decimal(24,3)"), count).cast(result_type)


def rounded_avg(price_col: str, result_type: DecimalType = DOLLARS) -> Column:
    """Return an aggregate expression for the exact mean of a price column."""
    return exact_mean(F.sum(price_col), F.count(price_col), result_type)


def price_range(price_col: str) -> list[Column]:
    """Return aggregate expressions for ``lowest_price`` and ``highest_price``."""
    return [
        F.min(price_col).alias("lowest_price"),
        F.max(price_col).alias("highest_price"),
    ]


def price_change(current: Column, previous: Column) -> Column:
    """Return the signed difference between two dollar prices."""
    return (current - previous).cast(DOLLARS)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change to two decimal places, or null if the previous price is zero."""
    return F.try_divide((current - previous) * 100, previous).cast(PERCENT)


def is_sharp_rise(current: Column, previous: Column) -> Column:
    """Return whether a price is at least 5% above the previous price, or null if there is none."""
    return current >= previous * F.lit(SHARP_RISE_RATIO)
