"""Intraday price analytics, covering movements that are lost at the daily grain.

These functions read ``observations``: one price per station, fuel and second. Window partitions hold at
most one day of observations, so a high-frequency station is spread across tasks by day to limit skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import epoch_seconds
from pricemart.functions.money import is_sharp_rise
from pricemart.models.prices import DAILY_GRAIN, SERIES
from pricemart.operators.series import constant_runs, with_lag

_DAY_SECONDS = 86_400


def _with_price_date(observations: DataFrame) -> DataFrame:
    return observations.selectExpr(
        *SERIES, "to_date(last_updated) AS price_date", "last_updated", "price"
    )


def price_intervals(observations: DataFrame) -> DataFrame:
    """Return the validity intervals of each price, with their observation counts."""
    runs = constant_runs(observations, SERIES, "last_updated", "price")
    return runs.withColumnRenamed("row_count", "observations")


def intraday_price_bars(observations: DataFrame) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices and the number of price changes."""
    day_window = Window.partitionBy(*DAILY_GRAIN).orderBy("last_updated")
    return (
        _with_price_date(observations)
        .withColumn("before", F.lag("price").over(day_window))
        .groupBy(*DAILY_GRAIN)
        .agg(
            F.expr("min_by(price, last_updated) AS open_price"),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr("max_by(price, last_updated) AS close_price"),
            F.expr("count(*) AS observations"),
            F.expr("count_if(price != before) AS price_changes"),
        )
    )


def time_weighted_daily_price(observations: DataFrame) -> DataFrame:
    """Compute the daily mean price, weighting each price by how long it was in effect.

    The most recent closing price is carried forward until the day's first observation.
    """
    day_window = Window.partitionBy(*DAILY_GRAIN).orderBy("second")
    daily_stats = (
        _with_price_date(observations)
        .withColumn("second", F.pmod(epoch_seconds("last_updated"), _DAY_SECONDS))
        .withColumn("until", F.lead("second", default=_DAY_SECONDS).over(day_window))
        .groupBy(*DAILY_GRAIN)
        .agg(
            F.expr("min(second) AS first_second"),
            F.expr("sum(double(price) * (until - second)) AS cent_seconds"),
            F.expr("max_by(double(price), second) AS closing"),
        )
    )
    previous_close = F.lag("closing").over(
        Window.partitionBy(*SERIES).orderBy("price_date")
    )
    covered_seconds = f"{_DAY_SECONDS} - if(overnight IS NULL, first_second, 0)"
    return daily_stats.withColumn("overnight", previous_close).selectExpr(
        *DAILY_GRAIN,
        f"{covered_seconds} AS covered_seconds",
        f"(cent_seconds + coalesce(overnight, 0) * first_second) / ({covered_seconds}) AS avg_price",
    )


def sharp_rises(observations: DataFrame) -> DataFrame:
    """Return observations at least 5% above the previous price, regardless of the time between them."""
    prices = observations.select(*SERIES, "last_updated", "price")
    lagged = with_lag(prices, SERIES, "last_updated", "price", "before")
    return lagged.where(is_sharp_rise(F.col("price"), F.col("before"))).select(
        *SERIES, "last_updated"
    )
