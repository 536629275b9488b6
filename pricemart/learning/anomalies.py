"""Detect anomalies in new price observations using a per-station baseline.

A fixed price band would flag every remote station and miss errors at cheap ones. Instead, a station
is expected to keep its typical offset from that day's local median price, within its own historical
dispersion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY
from pricemart.functions import geo
from pricemart.models.prices import DAILY_GRAIN, SERIES
from pricemart.operators.evaluation import materialize
from pricemart.operators.joins import join_group_aggregates
from pricemart.operators.quantiles import median_per_group

REVIEW_THRESHOLD = 5.0

_AREA_KM = 16
# With fewer sellers than this, an incorrect price could itself be the area's median.
_MIN_AREA_SELLERS = 5

# Shrinkage prior: each series starts with this many pseudo-observations at zero offset with this dispersion.
_PRIOR_DAYS = 3
_PRIOR_SCATTER = 0.1
_MIN_SCATTER = 0.04


def with_market_price(daily_prices: DataFrame) -> DataFrame:
    """Add ``market_price`` and the reference ``going_price``: the area median, or the market median if sparse."""
    area = F.when(
        F.col("x").isNotNull(), geo.cell_at(geo.level_spanning(_AREA_KM))
    ).alias("area")
    prices = materialize(
        daily_prices.withColumns(geo.position()).select(*DAILY_GRAIN, "price", area)
    )
    area_keys = ["area", *MARKET_DAY]
    area_medians = median_per_group(prices, area_keys, "price", "area_price").where(
        f"group_size >= {_MIN_AREA_SELLERS}"
    )
    market_medians = median_per_group(prices, MARKET_DAY, "price", "market_price")
    return (
        prices.transform(
            join_group_aggregates, area_medians.drop("group_size"), area_keys, "left"
        )
        .transform(join_group_aggregates, market_medians.drop("group_size"), MARKET_DAY)
        .withColumn("going_price", F.expr("double(coalesce(area_price, market_price))"))
        .select(*DAILY_GRAIN, "price", "market_price", "going_price")
    )


def fit_profiles(history: DataFrame) -> DataFrame:
    """Estimate the log ``offset`` from the reference price and its dispersion (``scatter``) per station and fuel.

    Both are based on percentiles, so past errors don't widen the normal range.
    """
    history_weight = f"history_days / (history_days + {_PRIOR_DAYS})"
    # Percentiles of a short history are not robust to even one outlier, so filter outliers first.
    offsets = history.selectExpr(*SERIES, "ln(price / going_price) AS offset").where(
        "abs(offset) < ln(2)"
    )
    return (
        offsets.groupBy(*SERIES)
        .agg(
            F.expr("count(*) AS history_days"),
            F.expr("percentile(offset, array(0.1, 0.5, 0.9)) AS spread"),
        )
        .selectExpr(
            *SERIES,
            "history_days",
            f"{history_weight} * spread[1] AS offset",
            f"""greatest({history_weight} * (spread[2] - spread[0]) / 2 + (1 - {history_weight}) * {_PRIOR_SCATTER}D,
                         {_MIN_SCATTER}D) AS scatter""",
        )
    )


def score_observations(
    observations: DataFrame, reference_prices: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each observation with its expected price and ``anomaly_score``.

    The score is the absolute log residual divided by the station's ``scatter``. Observations scoring above
    ``REVIEW_THRESHOLD`` are flagged with ``needs_review`` and given a ``likely_cause``. For an unlisted
    station, the expected price falls back to the market median, or to the observed price if no other
    station sold the fuel that day.
    """
    expected_prices = reference_prices.join(profiles, list(SERIES), "left").selectExpr(
        *DAILY_GRAIN,
        "going_price * exp(coalesce(offset, 0)) AS expected_price",
        "scatter",
        "history_days",
    )
    market_medians = reference_prices.select(*MARKET_DAY, "market_price").distinct()
    observed_prices = observations.selectExpr(
        *SERIES, "last_updated", "price", "to_date(last_updated) AS price_date"
    )
    decimal_shift_score = "abs(miss - round(miss / ln(10)) * ln(10)) / scatter"
    return (
        observed_prices.join(expected_prices, list(DAILY_GRAIN), "left")
        .transform(join_group_aggregates, market_medians, MARKET_DAY, "left")
        .withColumn(
            "expected_price", F.coalesce("expected_price", "market_price", "price")
        )
        .fillna({"scatter": _PRIOR_SCATTER, "history_days": 0})
        .withColumn("miss", F.expr("ln(price / expected_price)"))
        .withColumn("anomaly_score", F.expr("abs(miss) / scatter"))
        .selectExpr(
            *SERIES,
            "last_updated",
            "price",
            "expected_price",
            "history_days",
            "anomaly_score",
            f"anomaly_score > {REVIEW_THRESHOLD} AS needs_review",
            f"""CASE WHEN anomaly_score <= {REVIEW_THRESHOLD} THEN NULL
                     WHEN {decimal_shift_score} <= {REVIEW_THRESHOLD} THEN 'slipped_decimal_point'
                     WHEN miss > 0 THEN 'too_high'
                     ELSE 'too_low' END AS likely_cause""",
        )
    )
