"""Date and time expressions. Feed timestamps are wall-clock values, so none of these uses a time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricemart.functions import ColumnOrName

LOOKBACK_DAYS = 2


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as its year and month, such as ``2024-03``."""
    return F.substring(F.to_date(date_col).cast("string"), 1, 7)


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= 5


def calendar_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes for a date, keyed by column name."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "month_name": F.monthname(date_col),
        "year_month": year_month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_name": F.dayname(date_col),
        "is_weekend": is_weekend(date_col),
    }


def lookback_start(run_date: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the earliest date for which a run accepts late-arriving and corrected prices."""
    return run_date - timedelta(days=lookback_days)


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the system time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def epoch_seconds(column: str) -> Column:
    """Convert a wall-clock timestamp to whole seconds since the Unix epoch, at 86,400 seconds per day."""
    return F.expr(f"cast(`{column}` - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS bigint)")


def as_utc_timestamp(column: str) -> Column:
    """Interpret a wall-clock value as a UTC timestamp with second precision. Watermarks require this type."""
    return F.timestamp_seconds(epoch_seconds(column))
