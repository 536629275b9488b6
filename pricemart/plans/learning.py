"""Machine learning jobs trained on daily prices. Predictions are made on held-out dates.

Given the ``warehouse_dir`` of an existing build, the jobs read its stored tables instead of the raw feed.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pricemart.functions.dates import lookback_start
from pricemart.learning import anomalies, next_price, premiums, segments
from pricemart.models.mart import Mart
from pricemart.models.prices import DAILY_GRAIN
from pricemart.operators.evaluation import cached, materialize
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "brand_premium_model",
    "price_anomaly_scores",
    "price_forecast",
    "price_rise_odds",
    "station_segments",
]


def _train_before_test_period(
    mart: Mart,
    test_days: int,
    fit_model: Callable[[DataFrame], PipelineModel],
    model_path: str,
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save a model on dates before the test period; return the reloaded model and the test set."""
    daily_prices = materialize(mart.market_prices.select(*DAILY_GRAIN, "price"))
    is_test_date = (
        f"price_date >= DATE'{next_price.first_test_date(daily_prices, test_days)}'"
    )
    with cached(next_price.with_history(daily_prices)) as history:
        test_df = materialize(history.where(is_test_date))
        fit_model(history.where(f"NOT {is_test_date}")).save(model_path)
    return PipelineModel.load(model_path), test_df


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    test_days: int = 7,
) -> DataFrame:
    """Train a model to predict each station's next-day price, and forecast the last ``test_days``."""
    model_path = Warehouse(spark, warehouse_dir).new_model_path("price_forecast")
    model, test_df = _train_before_test_period(
        Mart.over(spark, data_dir, warehouse_dir),
        test_days,
        next_price.fit_price_model,
        model_path,
    )
    return next_price.predict_prices(model, test_df)


def price_rise_odds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    test_days: int = 14,
) -> DataFrame:
    """Estimate the probability that a station's next price is a sharp rise, to advise filling up early."""
    model_path = Warehouse(spark, warehouse_dir).new_model_path("price_rise_odds")
    model, test_df = _train_before_test_period(
        Mart.over(spark, data_dir, warehouse_dir),
        test_days,
        next_price.fit_rise_model,
        model_path,
    )
    return next_price.predict_rises(model, test_df)


def station_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster stations by price level, how often they undercut the market and how often they report."""
    daily_prices = Mart.over(spark, data_dir, warehouse_dir).market_prices
    return segments.segment_stations(segments.build_pricing_features(daily_prices))


def brand_premium_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each brand's price premium, controlling for location, fuel type and date."""
    return premiums.brand_premiums(
        Mart.over(spark, data_dir, warehouse_dir).market_prices
    )


def price_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    review_days: int = 7,
) -> DataFrame:
    """Compute anomaly scores for observations first loaded in the last ``review_days``.

    Each station's price profile is fitted on dates before the review window and persisted.
    """
    mart = Mart.over(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    review_start = f"DATE'{lookback_start(mart.feeds.today(), review_days - 1)}'"
    market_prices = anomalies.with_market_price(mart.market_prices)
    profiles = anomalies.fit_profiles(
        market_prices.where(f"price_date < {review_start}")
    )
    return anomalies.score_observations(
        mart.observations.where(f"to_date(first_loaded_at) >= {review_start}"),
        market_prices,
        warehouse.publish("models", "station_price_profiles", profiles),
    )
