"""Time series analysis of daily prices."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY
from pricemart.functions.money import (
    exact_mean,
    is_sharp_rise,
    percent_change,
    price_change,
)
from pricemart.models.prices import DAILY_GRAIN, SERIES
from pricemart.models.star import weighted_star, weighted_totals
from pricemart.operators.evaluation import materialize
from pricemart.operators.joins import lookup_join
from pricemart.operators.ranking import max_row_per_key


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES).orderBy("price_date")


def daily_prices_carried_forward(all_daily_prices: DataFrame) -> DataFrame:
    """Forward-fill each series with a non-empty fuel type across all later dates present in the input.

    Dates are indexed first, so a gap only generates rows for dates that have prices, even if an outlier
    timestamp makes it span centuries. The date array is bounded by the calendar, not by feed volume.
    """
    prices = materialize(all_daily_prices.select(*DAILY_GRAIN, "price_per_litre_aud"))
    calendar = materialize(
        prices.select("price_date")
        .distinct()
        .agg(F.expr("sort_array(collect_list(price_date)) AS dates"))
        .selectExpr(
            "posexplode(dates) AS (number, price_date)", "size(dates) AS date_count"
        )
    )
    fill_end_index = (
        F.coalesce(F.lead("number").over(_series_window()), "date_count") - 1
    )
    filled = (
        lookup_join(prices.where("fuel_type != ''"), calendar, ["price_date"])
        .withColumn("until", fill_end_index)
        .selectExpr(
            *SERIES,
            "price_per_litre_aud",
            "price_date AS observed_date",
            "explode(sequence(number, until)) AS number",
        )
    )
    return lookup_join(filled, calendar, ["number"]).selectExpr(
        *DAILY_GRAIN,
        "price_per_litre_aud",
        "observed_date",
        "datediff(price_date, observed_date) AS age_days",
    )


def station_price_movement(daily_prices: DataFrame) -> DataFrame:
    """Compare each daily price with the previous price for the same station and fuel."""
    current = F.col("price_per_litre_aud")
    previous = F.col("prev_price")
    return daily_prices.select(
        *DAILY_GRAIN,
        current,
        F.lag("price_date").over(_series_window()).alias("prev_date"),
        F.lag(current).over(_series_window()).alias("prev_price"),
    ).withColumns(
        {
            "price_movement": price_change(current, previous),
            "price_movement_pct": percent_change(current, previous),
        }
    )


def price_cycles(daily_prices: DataFrame) -> DataFrame:
    """Split each series into cycles at sharp rises and return each cycle's length, peak and trough."""
    is_rise = is_sharp_rise(F.col("price"), F.lag("price").over(_series_window()))
    next_start = F.lead("start_date").over(
        Window.partitionBy(*SERIES).orderBy("start_date")
    )
    return (
        daily_prices.withColumn("rise_date", F.when(is_rise, F.col("price_date")))
        .withColumn("start_date", F.max("rise_date").over(_series_window()))
        .where("start_date IS NOT NULL")
        .groupBy(*SERIES, "start_date")
        .agg(
            F.expr("count(*) AS priced_days"),
            F.expr("max(price) AS peak_price"),
            F.expr(
                "min(struct(price AS trough_price, price_date AS trough_date)) AS trough"
            ),
        )
        .withColumn("length_days", F.datediff(next_start, "start_date"))
        .select(
            *SERIES,
            "start_date",
            "length_days",
            "priced_days",
            "peak_price",
            "trough.*",
        )
    )


def rolling_price_trend(
    fact: DataFrame, fuels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the exact mean price per brand and fuel over the trailing 7 and 28 calendar days."""
    grain = ["fueltype_name", "brand", "price_date"]
    daily_totals = (
        weighted_star(fact, fuels, stations, "brand")
        .groupBy(*grain)
        .agg(*weighted_totals())
    )
    brand_window = Window.partitionBy("fueltype_name", "brand").orderBy("day")
    metrics = []
    for window_days in (7, 28):
        trailing_window = brand_window.rangeBetween(1 - window_days, Window.currentRow)
        count = F.sum("price_count").over(trailing_window)
        total = F.sum("price_total").over(trailing_window)
        metrics += [
            count.alias(f"prices_{window_days}d"),
            exact_mean(total, count).alias(f"avg_price_{window_days}d"),
        ]
    return daily_totals.withColumn("day", F.unix_date("price_date")).select(
        *grain, *metrics
    )


def weekday_price_pattern(daily_prices: DataFrame) -> DataFrame:
    """Average the ratio of each price to its station's weekly mean, per postcode, fuel and weekday.

    Normalizing per station keeps expensive and cheap stations from skewing the pattern.
    """
    week_window = Window.partitionBy(*SERIES, "week")
    return (
        daily_prices.where("postcode IS NOT NULL")
        .selectExpr(
            *DAILY_GRAIN,
            "postcode",
            "double(price) AS cents",
            "trunc(price_date, 'week') AS week",
        )
        .withColumns(
            {
                "days": F.count("cents").over(week_window),
                "mean": F.avg("cents").over(week_window),
            }
        )
        .where("days > 1")
        .groupBy("postcode", "fuel_type", F.dayname("price_date").alias("day_name"))
        .agg(
            F.expr("count(*) AS price_count"),
            F.expr("avg(cents / mean) AS relative_price"),
        )
    )


def like_for_like_index(daily_prices: DataFrame) -> DataFrame:
    """Compute a chained price index per fuel, using only stations with prices on consecutive reporting dates."""
    steps = (
        daily_prices.select(
            *MARKET_DAY,
            F.lag("price_date").over(_series_window()).alias("since"),
            (F.log("price") - F.log(F.lag("price").over(_series_window()))).alias(
                "log_ratio"
            ),
        )
        .groupBy(*MARKET_DAY, "since")
        .agg(F.expr("count(*) AS stations"), F.expr("avg(log_ratio) AS log_ratio"))
    )
    # Only a date's shortest step can start on the fuel's previous reporting date.
    shortest_steps = max_row_per_key(
        steps, MARKET_DAY, ["since", "stations", "log_ratio"]
    )
    fuel_window = "OVER (PARTITION BY fuel_type ORDER BY price_date)"
    return (
        shortest_steps.withColumn(
            "chained", F.expr(f"since = lag(price_date) {fuel_window}")
        )
        .withColumn("step", F.expr("if(chained, log_ratio, 0)"))
        .selectExpr(
            *MARKET_DAY,
            "if(chained, stations, 0) AS matched_stations",
            "exp(step) AS day_ratio",
            f"100 * exp(sum(step) {fuel_window}) AS price_index",
        )
    )
