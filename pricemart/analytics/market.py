"""Price distribution and market share analytics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY
from pricemart.functions.dates import year_month
from pricemart.functions.money import exact_mean, price_range
from pricemart.models.prices import DAILY_GRAIN
from pricemart.models.star import weighted_star, weighted_totals
from pricemart.operators.evaluation import materialize
from pricemart.operators.joins import join_group_aggregates
from pricemart.operators.quantiles import (
    histogram,
    median_per_group,
    nearest_rank_percentile,
    with_median,
    with_cumulative_counts,
)
from pricemart.operators.ranking import (
    groups_fit_in_task,
    min_rows_with_ties,
    top_ranked,
    top_ranked_by_histogram,
)


def price_dispersion(daily: DataFrame) -> DataFrame:
    """Compute the exact min, max, quartiles, p10 and p90 of prices per fuel and day."""
    return (
        with_cumulative_counts(
            histogram(daily, MARKET_DAY, "price"), MARKET_DAY, "price"
        )
        .groupBy(*MARKET_DAY)
        .agg(
            F.expr("sum(frequency) AS station_count"),
            F.expr("min(price) AS lowest_price"),
            *(
                nearest_rank_percentile("price", percent).alias(f"p{percent}")
                for percent in (10, 25, 50, 75, 90)
            ),
            F.expr("max(price) AS highest_price"),
        )
    )


def price_outliers(daily: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find daily prices more than ``mad_threshold`` median absolute deviations from their fuel's median.

    Medians are used because, unlike means, they are robust to the outliers being detected.
    """
    prices = materialize(daily.select(*DAILY_GRAIN, "price"))
    deviation = "abs(price - median_price)"
    price_histogram = with_median(
        histogram(prices, MARKET_DAY, "price"), MARKET_DAY, "price", "median_price"
    )
    price_histogram = price_histogram.withColumn("deviation", F.expr(deviation))
    market_stats = (
        with_median(price_histogram, MARKET_DAY, "deviation", "median_deviation")
        .where("median_deviation > 0")
        .select(*MARKET_DAY, "median_price", "median_deviation")
        .distinct()
    )
    return (
        join_group_aggregates(prices, market_stats, MARKET_DAY)
        .where(f"{deviation} > {mad_threshold:d} * median_deviation")
        .select(*prices.columns, "median_price", "median_deviation")
    )


def cheapest_plausible_offers(offers: DataFrame, since: date) -> DataFrame:
    """Return the stations with the lowest plausible current price for each fuel.

    The standard report covers only the latest date and can rank a misplaced decimal point as cheapest.
    This one includes prices set on or after ``since`` and excludes those below half the fuel's median.
    """
    recent_offers = materialize(
        offers.where(f"to_date(last_updated) >= DATE'{since}'").select(
            "fuel_type",
            "station_code",
            "station_name",
            "brand",
            "address",
            "price",
            "last_updated",
        )
    )
    medians = median_per_group(
        recent_offers, ["fuel_type"], "price", "median_price"
    ).drop("group_size")
    plausible_offers = join_group_aggregates(
        recent_offers, medians, ["fuel_type"]
    ).where("price * 2 >= median_price")
    return min_rows_with_ties(plausible_offers, ["fuel_type"], "price")


def cheapest_by_postcode(
    daily: DataFrame, directory: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the cheapest stations per postcode, fuel and day. Ties share a rank.

    ``directory`` is used to detect postcodes too large for a window partition without scanning the prices.
    """
    grain = ["postcode", *MARKET_DAY]
    price_col = "price_per_litre_aud"
    offers = daily.where("postcode IS NOT NULL").select(
        *grain, "station_code", "brand", price_col
    )
    if groups_fit_in_task(directory.where("postcode IS NOT NULL"), ["postcode"]):
        return top_ranked(offers, grain, [price_col], max_rank, "price_rank")
    return top_ranked_by_histogram(offers, grain, price_col, max_rank, "price_rank")


def _aggregate_station_months(
    fact: DataFrame, fuels: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Pre-aggregate the star schema by station, month and category, before subtotals multiply the rows."""
    month = F.trunc("price_date", "month").alias("month")
    return (
        weighted_star(fact, fuels, stations, *columns)
        .groupBy("station_key", "station_code", month, "product_category", *columns)
        .agg(*weighted_totals(), *price_range("price_per_litre_aud"))
        .withColumn("year_month", year_month("month"))
    )


def price_rollup(fact: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate prices by month, product category and brand, with all subtotals and the grand total."""
    return (
        _aggregate_station_months(fact, fuels, stations, "brand")
        .cube("year_month", "product_category", "brand")
        .agg(
            F.expr("grouping(year_month) = 1 AS all_months"),
            F.expr("grouping(product_category) = 1 AS all_categories"),
            F.expr("grouping(brand) = 1 AS all_brands"),
            F.expr("sum(price_count) AS price_count"),
            F.expr("count(DISTINCT station_code) AS station_count"),
            exact_mean(F.sum("price_total"), F.sum("price_count")).alias("avg_price"),
            F.expr("min(lowest_price) AS lowest_price"),
            F.expr("max(highest_price) AS highest_price"),
        )
    )


def entity_market_share(
    fact: DataFrame, fuels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each legal entity's share of the stations selling each product category per month."""
    market_keys = ["year_month", "product_category"]
    aggregates = (
        _aggregate_station_months(fact, fuels, stations, "abn", "brand")
        .groupingSets([[*market_keys, "abn"], market_keys], *market_keys, "abn")
        .agg(
            F.expr("grouping(abn) = 1 AS whole_market"),
            F.expr("count(DISTINCT station_code) AS station_count"),
            F.expr("count(DISTINCT lower(brand)) AS brand_count"),
            exact_mean(F.sum("price_total"), F.sum("price_count")).alias("avg_price"),
        )
    )
    market_size = F.expr("max(if(whole_market, station_count, 0))").over(
        Window.partitionBy(*market_keys)
    )
    return (
        aggregates.withColumn("station_share", F.col("station_count") / market_size)
        .where("NOT whole_market")
        .select(
            *market_keys,
            "abn",
            "station_count",
            "brand_count",
            "station_share",
            "avg_price",
        )
    )
