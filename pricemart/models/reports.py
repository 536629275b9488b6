"""The four standard reports. They read the star schema, so unmapped fuels are excluded.

Reports use each station's current brand, matched exactly. Fuel codes sharing a name are grouped together.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import year_month
from pricemart.functions.money import (
    percent_change,
    price_change,
    price_range,
    rounded_avg,
)
from pricemart.models.star import (
    filter_known_dates,
    filter_latest_date,
    weighted_avg_price,
    weighted_star,
    with_fuel,
    with_station_rows,
)
from pricemart.operators.ranking import min_rows_with_ties


def daily_price_summary(
    fact: DataFrame,
    fuels: DataFrame,
    stations: DataFrame,
    dates: DataFrame | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Return the station count and average, lowest and highest price per date, fuel and brand.

    Set ``dealt`` if the fact is already partitioned by station, to skip repartitioning it.
    """
    return (
        weighted_star(
            filter_known_dates(fact, dates),
            fuels,
            stations,
            "brand",
            by_station=not dealt,
        )
        .groupBy("price_date", "fueltype_name", "product_category", "brand")
        .agg(
            F.expr("count(DISTINCT station_key) AS station_count"),
            weighted_avg_price(),
            *price_range("price_per_litre_aud"),
        )
        .select(
            "price_date",
            year_month("price_date").alias("year_month"),
            "fueltype_name",
            "product_category",
            "brand",
            "station_count",
            "avg_price",
            "lowest_price",
            "highest_price",
        )
    )


def price_movement(
    fact: DataFrame, fuels: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Compare each fuel's daily average price with its previous one, regardless of date gaps."""
    daily_averages = (
        with_fuel(filter_known_dates(fact, dates), fuels)
        .groupBy("price_date", "fueltype_name")
        .agg(rounded_avg("price_per_litre_aud").alias("avg_price"))
    )
    fuel_window = Window.partitionBy("fueltype_name").orderBy("price_date")
    current = F.col("avg_price")
    previous = F.col("prev_avg_price")
    return daily_averages.withColumn(
        "prev_avg_price", F.lag(current).over(fuel_window)
    ).withColumns(
        {
            "price_movement": price_change(current, previous),
            "price_movement_pct": percent_change(current, previous),
        }
    )


def station_coverage(
    fact: DataFrame, fuels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each brand's station count, fuel code count and overall average price on the latest date."""
    return (
        weighted_star(filter_latest_date(fact), fuels, stations, "brand")
        .groupBy("brand")
        .agg(
            F.expr("count(DISTINCT station_key) AS station_count"),
            F.expr("count(DISTINCT fueltype_key) AS fuel_types_offered"),
            weighted_avg_price(),
        )
    )


def cheapest_station(
    fact: DataFrame,
    fuels: DataFrame,
    stations: DataFrame,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Return the stations with each fuel's lowest price on the latest date, including ties."""
    latest_prices = (
        with_fuel(filter_known_dates(filter_latest_date(fact), dates), fuels)
        .join(stations.select("station_key").distinct(), "station_key")
        .select("fueltype_name", "station_key", "price_per_litre_aud")
    )
    cheapest = min_rows_with_ties(
        latest_prices, ["fueltype_name"], "price_per_litre_aud"
    )
    return with_station_rows(cheapest, stations).select(
        "fueltype_name", "station_name", "brand", "address", "price_per_litre_aud"
    )
