"""Cleaning of the raw feeds and validation rules for price rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import LOOKBACK_DAYS
from pricemart.functions.parsing import decimal_sql, timestamp_sql, try_cents
from pricemart.operators.evaluation import pushdown_barrier

IS_VALID = "price > 0 AND last_updated IS NOT NULL"

# Staged columns are SQL expressions, so DataFrames and catalog views share one definition.
STATION_COLUMNS = (
    "trim(stationid) AS station_id",
    "trim(code) AS station_code",
    "trim(brand) AS brand",
    "trim(brandid) AS brand_id",
    "trim(name) AS station_name",
    "trim(address) AS address",
    f"{decimal_sql('latitude')} AS latitude",
    f"{decimal_sql('longitude')} AS longitude",
    "loaded_at",
)
PRICE_COLUMNS = (
    "trim(stationcode) AS station_code",
    "trim(fueltype) AS fuel_type",
    "price",
    f"{timestamp_sql('lastupdated')} AS last_updated",
    "loaded_at",
)


def stage_stations(raw: DataFrame) -> DataFrame:
    """Trim and rename the station list's string columns and parse its coordinates. No rows are dropped.

    Only surrounding spaces are removed: case and leading zeros are significant in codes.
    """
    return raw.selectExpr(*STATION_COLUMNS)


def stage_prices(raw: DataFrame, *keep: str) -> DataFrame:
    """Trim the price feed's codes and parse its timestamps. No rows are dropped.

    The raw columns named in ``keep`` come first in the result.
    """
    return raw.selectExpr(*keep, *PRICE_COLUMNS)


def as_raw_prices(records: DataFrame) -> DataFrame:
    """Convert response price records to the raw table's schema, using fetch time as load time."""
    return records.withColumn("price", try_cents("price")).withColumnRenamed(
        "fetched_at", "loaded_at"
    )


def valid_prices(prices: DataFrame) -> DataFrame:
    """Return the staged rows with a positive price and a valid timestamp."""
    return prices.withColumn(
        "last_updated", pushdown_barrier(F.col("last_updated"))
    ).where(IS_VALID)


def coded_prices(prices: DataFrame) -> DataFrame:
    """Return the valid rows with non-empty station and fuel codes, including unknown codes."""
    return valid_prices(prices.where("station_code != '' AND fuel_type != ''"))


def is_within_lookback(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return whether a staged price's date was within the lookback window at load time."""
    return F.expr(
        f"datediff(to_date(loaded_at), to_date(last_updated)) <= {lookback_days:d}"
    )
