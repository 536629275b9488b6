"""Jobs that each build a single warehouse relation directly from the raw feeds.

Reports read the stored fact and dimension tables when available, so they stay consistent with them.
To refresh everything, use ``build.build_all``, which computes every step once.
"""

from pyspark.sql import DataFrame, SparkSession

from pricemart.models import reports, staging, star
from pricemart.models.mart import Mart
from pricemart.operators.evaluation import run_concurrently, materialize
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "cheapest_station",
    "daily_price_summary",
    "daily_prices",
    "dim_date",
    "dim_fuel_type",
    "dim_station",
    "fct_fuel_price",
    "price_movement",
    "price_observations",
    "price_star_table",
    "stage_prices",
    "stage_stations",
    "station_coverage",
    "station_entity",
]


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned and typed station list as the view ``bronze_stage_stations``."""
    staged = staging.stage_stations(Feeds(spark, data_dir).read("stations_raw"))
    return Warehouse.publish_view("bronze", "stage_stations", staged)


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price feed with cleaned codes and parsed timestamps as the view ``bronze_stage_prices``."""
    staged = staging.stage_prices(Feeds(spark, data_dir).read("prices_raw"))
    return Warehouse.publish_view("bronze", "stage_prices", staged)


def price_observations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the price feed deduplicated by station, fuel and timestamp."""
    observations = Mart.over(spark, data_dir).observations
    return Warehouse(spark, warehouse_dir).publish(
        "silver", "price_observations", observations
    )


def daily_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest valid price per listed station, fuel and day."""
    daily = Mart.over(spark, data_dir).daily
    return Warehouse(spark, warehouse_dir).publish("silver", "daily_prices", daily)


def station_entity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each station with its brand's legal entity."""
    entities = Mart.over(spark, data_dir).entities
    return Warehouse(spark, warehouse_dir).publish("silver", "station_entity", entities)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the date dimension for the dates that have prices."""
    dates = star.dim_date(Mart.over(spark, data_dir).priced_dates)
    return Warehouse(spark, warehouse_dir).publish("gold", "dim_date", dates)


def dim_fuel_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fuel type dimension."""
    fuels = Mart.over(spark, data_dir).dim_fuel_type
    return Warehouse(spark, warehouse_dir).publish("gold", "dim_fuel_type", fuels)


def dim_station(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the station dimension with each station's current attributes and legal entity."""
    stations = Mart.over(spark, data_dir).dim_station
    return Warehouse(spark, warehouse_dir).publish("gold", "dim_station", stations)


def fct_fuel_price(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the price fact table, partitioned by date."""
    return (
        Warehouse(spark, warehouse_dir)
        .fact.replace(Mart.over(spark, data_dir).traced_fact)
        .read()
    )


def price_star_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table for analysts that joins the fact table to all its dimensions."""
    mart = Mart.over(spark, data_dir)
    denormalized = star.price_star_table(
        mart.fact, mart.dim_fuel_type, materialize(mart.dim_station)
    )
    return Warehouse(spark, warehouse_dir).publish(
        "gold", "price_star_table", denormalized
    )


def daily_price_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report station count and average, lowest and highest price per date, fuel and brand."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    report = reports.daily_price_summary(
        mart.fact, mart.dim_fuel_type, mart.weighted_stations
    )
    return Warehouse(spark, warehouse_dir).publish(
        "gold", "daily_price_summary", report
    )


def price_movement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the change in each fuel's average price between successive dates with prices."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    report = reports.price_movement(mart.fact, mart.dim_fuel_type)
    return Warehouse(spark, warehouse_dir).publish("gold", "price_movement", report)


def station_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each brand's stations, fuels and average price on the latest date."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    latest_facts = materialize(mart.latest_fact)
    report = reports.station_coverage(
        latest_facts, mart.dim_fuel_type, mart.weighted_stations
    )
    return Warehouse(spark, warehouse_dir).publish("gold", "station_coverage", report)


def cheapest_station(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the cheapest stations for each fuel on the latest date, keeping ties."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    latest_facts, stations = run_concurrently(
        spark,
        lambda: materialize(mart.latest_fact),
        lambda: materialize(mart.dim_station),
    )
    report = reports.cheapest_station(latest_facts, mart.dim_fuel_type, stations)
    return Warehouse(spark, warehouse_dir).publish("gold", "cheapest_station", report)
