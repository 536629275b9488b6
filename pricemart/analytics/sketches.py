"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import year_month
from pricemart.models.staging import valid_prices

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_DISTINCT_COUNT_BITS = 14

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# With this many counters, the error in a station's count is below 0.1% of the day's rows.
_TRACKED_STATIONS = 3000


def daily_station_sketches(daily_prices: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the reporting stations per brand, fuel and day."""
    return daily_prices.groupBy("brand", "fuel_type", "price_date").agg(
        # Hash the station code first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("station_code"), _DISTINCT_COUNT_BITS).alias(
            "sketch"
        )
    )


def trailing_station_estimates(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate the distinct station count over the ``window_days`` ending on each daily sketch's date."""
    return (
        sketches.withColumn("age", F.expr(f"explode(sequence(0, {window_days - 1:d}))"))
        .groupBy(
            "brand", "fuel_type", F.expr("date_add(price_date, age) AS price_date")
        )
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS station_estimate"),
            F.expr("min(age) = 0 AS reported"),
        )
        .where("reported")
        .drop("reported")
    )


def monthly_price_percentiles(prices: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of valid staged prices per fuel and month."""
    return (
        valid_prices(prices.where("fuel_type != ''"))
        .groupBy("fuel_type", F.expr("trunc(to_date(last_updated), 'month') AS month"))
        .agg(
            F.expr("count(*) AS price_count"),
            F.percentile_approx("price", [0.05, 0.5, 0.95], _PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .withColumn("year_month", year_month("month"))
        .selectExpr(
            "fuel_type",
            "year_month",
            "price_count",
            "found[0] AS p05",
            "found[1] AS p50",
            "found[2] AS p95",
        )
    )


def busiest_stations(prices: DataFrame) -> DataFrame:
    """Return the stations that account for about 1% or more of a load date's staged rows.

    The 0.75% threshold allows for sketch error: every station with at least 1% is included and any below
    0.5% is excluded. At most 200 stations can reach 0.5%, so the top 200 are sufficient.
    """
    return (
        prices.where("station_code != ''")
        .groupBy(F.expr("to_date(loaded_at) AS load_date"))
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(f"approx_top_k(station_code, 200, {_TRACKED_STATIONS}) AS busiest"),
        )
        .selectExpr(
            "load_date",
            "inline(busiest) AS (station_code, estimated_rows)",
            "total_rows",
        )
        .where("estimated_rows >= 0.0075 * total_rows")
    )
