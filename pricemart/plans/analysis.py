"""Jobs that analyse prices over time, across markets and between neighbours.

Given the ``warehouse_dir`` of an existing build, they read its tables instead of the raw feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.analytics import competition, intraday, market, network, sketches, trends
from pricemart.functions.dates import lookback_start
from pricemart.models import staging
from pricemart.models.mart import Mart
from pricemart.models.prices import current_prices
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "approx_brand_coverage",
    "approx_busiest_stations",
    "approx_price_percentiles",
    "brand_network_churn",
    "cheapest_by_postcode",
    "cheapest_plausible_offers",
    "daily_prices_carried_forward",
    "entity_market_share",
    "intraday_price_bars",
    "like_for_like_index",
    "local_markets",
    "local_price_gap",
    "nearest_rivals",
    "price_cycles",
    "price_dispersion",
    "price_followers",
    "price_intervals",
    "price_leader_rank",
    "price_outliers",
    "price_rollup",
    "rebrand_price_effect",
    "rolling_price_trend",
    "site_lineage",
    "station_attribute_changes",
    "station_price_movement",
    "summary_by_historic_brand",
    "time_weighted_daily_price",
    "weekday_price_pattern",
]


def price_intervals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the price history as validity intervals."""
    intervals = intraday.price_intervals(
        Mart.over(spark, data_dir, warehouse_dir).observations
    )
    return Warehouse(spark, warehouse_dir).publish(
        "silver", "price_intervals", intervals
    )


def intraday_price_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices and the number of price changes."""
    return intraday.intraday_price_bars(
        Mart.over(spark, data_dir, warehouse_dir).observations
    )


def time_weighted_daily_price(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each station's time-weighted average price per day."""
    return intraday.time_weighted_daily_price(
        Mart.over(spark, data_dir, warehouse_dir).observations
    )


def daily_prices_carried_forward(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forward-fill each station's last known price over days with no update."""
    return trends.daily_prices_carried_forward(
        Mart.over(spark, data_dir, warehouse_dir).daily
    )


def station_price_movement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the change between each station's consecutive daily prices."""
    return trends.station_price_movement(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )


def price_cycles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Segment each station's prices into cycles from one sharp rise to the next."""
    return trends.price_cycles(Mart.over(spark, data_dir, warehouse_dir).market_prices)


def rolling_price_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute 7-day and 28-day rolling average prices per brand and fuel."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return trends.rolling_price_trend(
        mart.fact, mart.dim_fuel_type, mart.weighted_stations
    )


def weekday_price_pattern(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare prices by day of the week for each fuel and postcode."""
    return trends.weekday_price_pattern(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )


def like_for_like_index(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute a chained price index per fuel, controlling for changes in which stations report."""
    return trends.like_for_like_index(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )


def price_dispersion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute exact price dispersion across stations for each fuel and day."""
    return market.price_dispersion(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )


def price_outliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag daily prices that are outliers for their fuel, such as those with a misplaced decimal point."""
    return market.price_outliers(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )


def cheapest_by_postcode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the three cheapest stations per postcode, fuel and day, keeping ties."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return market.cheapest_by_postcode(mart.market_prices, mart.directory)


def cheapest_plausible_offers(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Find the cheapest current offers for each fuel, excluding stale and mistyped prices.

    Lowercase fuel codes are treated as typos and uppercased before the latest price is selected.
    """
    mart = Mart.over(spark, data_dir)
    latest_prices = current_prices(
        mart.prices.withColumn("fuel_type", F.upper("fuel_type"))
    )
    offers = latest_prices.join(mart.directory, "station_code")
    return market.cheapest_plausible_offers(
        offers, lookback_start(mart.feeds.today(), max_age_days)
    )


def price_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize prices by month, product category and brand, with all subtotals."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return market.price_rollup(mart.fact, mart.dim_fuel_type, mart.weighted_stations)


def entity_market_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each legal entity's share of the stations selling a product category, by month."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return market.entity_market_share(
        mart.fact, mart.dim_fuel_type, mart.weighted_stations
    )


def station_attribute_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List how each station's name, brand, address and coordinates changed over time."""
    return network.station_attribute_changes(
        Mart.over(spark, data_dir, warehouse_dir).history
    )


def summary_by_historic_brand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize daily prices by point-in-time brand, so a rebrand doesn't change historical results."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return network.summary_by_historic_brand(mart.prices, mart.history)


def rebrand_price_effect(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how a station's prices changed relative to the market after a rebrand."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return network.rebrand_price_effect(mart.market_prices, mart.history)


def brand_network_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each brand's station count across loads: openings, closures and rebrands."""
    return network.brand_network_churn(Mart.over(spark, data_dir).station_loads)


def site_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link successive station codes for the same site, preserving its history across code changes."""
    return network.site_lineage(Mart.over(spark, data_dir).station_loads)


def local_price_gap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each daily price with those of competitors within 5 km on the same day."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return competition.local_price_gap(mart.market_prices, mart.directory)


def nearest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest stations of another brand, with no distance limit."""
    return competition.nearest_rivals(Mart.over(spark, data_dir).directory)


def local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into local markets: connected components, linking stations at most 2 km apart."""
    return competition.local_markets(Mart.over(spark, data_dir).directory)


def price_followers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count how often each neighbour follows a station's sharp price rises within a day."""
    mart = Mart.over(spark, data_dir, warehouse_dir)
    return competition.price_followers(mart.observations, mart.directory)


def price_leader_rank(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score stations on leading price rises, giving more weight to followers that are also leaders."""
    return competition.price_leader_rank(
        price_followers(spark, data_dir, warehouse_dir)
    )


def approx_brand_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the station count per brand and fuel over the trailing week, from stored daily sketches."""
    daily_sketches = sketches.daily_station_sketches(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )
    stored_sketches = Warehouse(spark, warehouse_dir).publish(
        "silver", "daily_station_sketches", daily_sketches
    )
    return sketches.trailing_station_estimates(stored_sketches)


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price percentiles per fuel over the whole intraday feed."""
    return sketches.monthly_price_percentiles(Mart.over(spark, data_dir).prices)


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's heavy-hitter stations for each load date, with estimated row counts."""
    return sketches.busiest_stations(
        staging.stage_prices(Feeds(spark, data_dir).read("prices_raw"))
    )
