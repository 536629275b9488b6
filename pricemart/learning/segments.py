"""Cluster stations by pricing behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY
from pricemart.models.prices import DAILY_GRAIN
from pricemart.operators.evaluation import run_concurrently, materialize
from pricemart.operators.joins import join_group_aggregates
from pricemart.operators.quantiles import median_per_group

PRICING_FEATURES = ("price_level", "undercut_share", "priced_days")


def build_pricing_features(daily: DataFrame) -> DataFrame:
    """Compute each station's median ratio to the market median, share of prices below it, and days priced."""
    prices = materialize(daily.select(*DAILY_GRAIN, "price"))
    return (
        join_group_aggregates(
            prices, median_per_group(prices, MARKET_DAY, "price", "market"), MARKET_DAY
        )
        # All three aggregates share one shuffle by station; a station has one row per fuel and day.
        .repartition("station_code")
        .groupBy("station_code")
        .agg(
            F.expr("median(double(price) / double(market)) AS price_level"),
            F.expr("avg(double(price < market)) AS undercut_share"),
            F.expr("bigint(size(collect_set(price_date))) AS priced_days"),
        )
    )


def segment_stations(
    features: DataFrame, segments: int = 5, attempts: int = 4
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the pricing features, scaled to unit variance.

    K-means can converge to a poor local optimum, so this fits ``attempts`` models with different seeds
    and uses the one with the lowest training cost.
    """
    features = materialize(features)
    if len(features.select(*PRICING_FEATURES).distinct().take(2)) < 2:
        return features.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(PRICING_FEATURES), outputCol="habits"
    ).transform(features)
    scaled = (
        StandardScaler(inputCol="habits", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    fit_tasks = [
        partial(
            KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit, scaled
        )
        for seed in range(attempts)
    ]
    best_model = min(
        run_concurrently(features.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*features.columns, "segment")
