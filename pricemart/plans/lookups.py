"""Jobs that serve motorists' lookup requests for current prices."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.models import lookups
from pricemart.models.mart import Mart
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "current_prices",
    "prices_for_location",
    "prices_for_station",
    "prices_for_station_as_of",
    "prices_nearby",
    "station_directory",
]


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station, with cleaned coordinates, suburb and postcode."""
    return Mart.over(spark, data_dir).directory


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price per station and fuel, regardless of age."""
    return Mart.over(spark, data_dir).current


def prices_for_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current prices for each station request."""
    mart = Mart.over(spark, data_dir)
    return lookups.prices_for_station(mart.feeds.read("station_requests"), mart.current)


def prices_for_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each station request against the prices loaded as of its request time."""
    mart = Mart.over(spark, data_dir)
    return lookups.prices_for_station_as_of(
        mart.feeds.read("station_requests"), mart.prices
    )


def prices_nearby(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return fuel prices near each request's coordinates and quarantine invalid requests."""
    mart = Mart.over(spark, data_dir)
    requests = mart.feeds.read("nearby_requests")
    quarantine = Warehouse(spark, warehouse_dir).table("quarantine", "nearby_requests")
    quarantine.replace(lookups.invalid_nearby_requests(requests))
    return lookups.prices_nearby(requests, mart.offers)


def prices_for_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for the requested fuel in each request's postcode or suburb."""
    mart = Mart.over(spark, data_dir)
    return lookups.prices_for_location(
        mart.feeds.read("location_requests"), mart.offers
    )
