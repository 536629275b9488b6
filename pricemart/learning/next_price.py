"""Predict a station's next daily price and the probability of a sharp rise.

Petrol prices follow a sawtooth pattern: they decline for one to three weeks, then jump. A single
regression would average the two regimes and fit neither. Instead, a classifier predicts whether the
price jumps, and separate regressions predict the size of the decline and of the jump.
"""

from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.money import SHARP_RISE_RATIO, is_sharp_rise
from pricemart.models.prices import DAILY_GRAIN, SERIES
from pricemart.operators.evaluation import run_concurrently

_RELATIVE_CHANGE_SQL = "(double(price) / was.level - 1)"

# Relative changes larger than this are treated as data entry errors.
_MAX_PLAUSIBLE_CHANGE = 0.5
_RIDGE_PENALTY = 1e-4

# Features for a series' position in its price cycle. "was" holds its state as of the previous observation.
_CYCLE_FEATURES = (
    "day - was.day",
    "coalesce(day - was.last_rise, 99)",
    "coalesce(day - was.last_rise - was.mean_cycle, -99)",
    "coalesce(day - was.last_rise - was.last_cycle, -99)",
    "coalesce(was.level / was.last_trough - 1, 1)",
    "was.level / was.low - 1",
    "was.high / was.level - 1",
    "was.high / was.low - 1",
    "was.slide",
    "was.step",
    "double(prev_price) / was.level",
    "weekday(price_date)",
)

# Linear regression features for the size of a price change. The last seven capture weekly seasonality.
_MOVE_FEATURES = (
    "was.slide * least(day - was.day, 7)",
    "was.level / was.low - 1",
    "was.high / was.level - 1",
    "was.step",
    *(
        f"(int(day % 7 = {weekday}) - int(was.day % 7 = {weekday})) / 10"
        for weekday in range(7)
    ),
)


def _clip_features(features: tuple[str, ...], limit: float) -> list[str]:
    return [
        f"least(greatest(double({feature}), -{limit}D), {limit}D)"
        for feature in features
    ]


def with_history(daily_prices: DataFrame) -> DataFrame:
    """Add lagged features to each daily price, dropping the first row of each series.

    ``was`` uses only earlier dates, so future prices can't leak into a prediction. Partitioning and row
    order are deterministic, so the same training data produces the same random forest.
    """
    num_partitions = int(
        daily_prices.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    window_spec = f"PARTITION BY {', '.join(SERIES)} ORDER BY day"
    series_window = f"OVER ({window_spec})"
    trailing_window = f"OVER ({window_spec} RANGE 21 PRECEDING)"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    lags = [
        f"lag(cents, {offset}, 0) {series_window} AS back_{offset}" for offset in (1, 2)
    ]
    rolling_median = (
        "greatest(least(cents, back_1), least(greatest(cents, back_1), back_2))"
    )
    is_outlier = f"back_2 > 0 AND abs(cents - {rolling_median}) > {_MAX_PLAUSIBLE_CHANGE} * {rolling_median}"
    rise_day = "if(rose, day, NULL)"
    state_fields = """day - gap AS day, before AS level, step, slide, low, high, last_rise,
               mean_cycle, last_cycle, last_trough"""
    return (
        daily_prices.select(*DAILY_GRAIN, "price")
        .repartition(num_partitions, *SERIES)
        .selectExpr("*", "double(price) AS cents", "unix_date(price_date) AS day")
        .selectExpr("*", *lags)
        .selectExpr("*", f"if({is_outlier}, {rolling_median}, cents) AS level")
        .selectExpr(
            "*",
            f"lag(level) {series_window} AS before",
            f"day - lag(day) {series_window} AS gap",
        )
        .selectExpr("*", "coalesce(level / before - 1, 0) AS change")
        .selectExpr("*", f"level >= {SHARP_RISE_RATIO} * before AS rose")
        .selectExpr(
            "*",
            f"coalesce(avg(if(rose, NULL, change / gap)) {preceding_window}, 0) AS slide",
            f"min(level) {trailing_window} AS lowest",
            f"max(level) {trailing_window} AS highest",
            f"min({rise_day}) {preceding_window} AS first_rise",
            f"max({rise_day}) {preceding_window} AS last_rise",
            f"count_if(rose) {preceding_window} AS rises",
            f"last(if(rose, before, NULL), true) {preceding_window} AS last_trough",
        )
        .selectExpr(
            "*",
            "try_divide(last_rise - first_rise, rises - 1) AS mean_cycle",
            f"last({rise_day} - last_rise, true) {preceding_window} AS last_cycle",
            f"lag(change) {series_window} AS step",
            f"lag(lowest) {series_window} AS low",
            f"lag(highest) {series_window} AS high",
            f"lag(price) {series_window} AS prev_price",
        )
        .selectExpr(
            *DAILY_GRAIN, "day", "price", "prev_price", f"struct({state_fields}) AS was"
        )
        .where("prev_price IS NOT NULL")
        .withColumn("is_rise", is_sharp_rise(F.col("price"), F.col("prev_price")))
        .withColumn(
            "cycle_features",
            array_to_vector(F.array(*map(F.expr, _clip_features(_CYCLE_FEATURES, 99)))),
        )
    )


def first_test_date(daily_prices: DataFrame, test_days: int) -> date:
    """Return the start of the holdout period: the ``test_days`` calendar days ending on the latest price date."""
    latest_date = daily_prices.agg(F.max("price_date")).first()[0] or date.max
    return latest_date - timedelta(days=test_days - 1)


def _constant_transformer(value: float, column: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {value}D AS {column} FROM __THIS__")


def _fit_classifier(history: DataFrame) -> Transformer:
    # Declaring the number of classes in the label metadata saves the estimator a pass over the data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    training_data = history.select(
        "cycle_features",
        F.expr("double(is_rise)").alias("rose", metadata=label_metadata),
    )
    if training_data.where("rose = 1").isEmpty():
        return _constant_transformer(0.0, "rise_probability")
    return RandomForestClassifier(
        featuresCol="cycle_features",
        labelCol="rose",
        numTrees=10,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=1,
    ).fit(training_data)


def _fit_change_regressor(history: DataFrame, column: str) -> Transformer:
    """Fit a ridge regression for the relative price change, standardized as in MLlib's ``LinearRegression``.

    The Gram matrix takes a single aggregation, whereas that estimator would build each row's vector twice.
    """
    features = _clip_features(_MOVE_FEATURES, _MAX_PLAUSIBLE_CHANGE)
    terms = ["1D", *features, _RELATIVE_CHANGE_SQL]
    row_indices, col_indices = np.triu_indices(len(terms))
    term_values = history.selectExpr(
        *(f"{term} AS x{i}" for i, term in enumerate(terms))
    )
    sums = term_values.selectExpr(
        *(f"sum(x{i} * x{j})" for i, j in zip(row_indices, col_indices))
    ).first()
    if sums[0] is None:
        return _constant_transformer(0.0, column)
    moments = np.empty((len(terms), len(terms)))
    moments[row_indices, col_indices] = moments[col_indices, row_indices] = (
        np.array(tuple(sums)) / sums[0]
    )
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variance = covariance.diagonal()
    if variance[-1] <= 0:
        return _constant_transformer(float(means[-1]), column)
    # A zero-variance feature gets zero weight under any penalty, but needs one to keep the matrix non-singular.
    penalty = (
        np.where(variance[:-1] > 1e-15, variance[:-1], 1)
        * _RIDGE_PENALTY
        / np.sqrt(variance[-1])
    )
    weights = np.linalg.solve(
        covariance[:-1, :-1] + np.diag(penalty), covariance[:-1, -1]
    )
    formula = " + ".join(
        f"{weight}D * {feature}" for weight, feature in zip(weights.tolist(), features)
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return SQLTransformer(
        statement=f"SELECT *, {formula} + {intercept}D AS {column} FROM __THIS__"
    )


def fit_rise_model(history: DataFrame) -> PipelineModel:
    """Fit the sharp-rise classifier on the output of ``with_history``, which should be cached."""
    return PipelineModel([_fit_classifier(history)])


def fit_price_model(history: DataFrame) -> PipelineModel:
    """Fit the sharp-rise classifier and the decline and jump regressors. ``history`` should be cached."""
    inliers = history.where(f"abs({_RELATIVE_CHANGE_SQL}) < {_MAX_PLAUSIBLE_CHANGE}")
    is_jump = f"{_RELATIVE_CHANGE_SQL} + 1 >= {SHARP_RISE_RATIO}"
    stages = run_concurrently(
        history.sparkSession,
        partial(_fit_classifier, history),
        partial(_fit_change_regressor, inliers.where(f"NOT {is_jump}"), "slide"),
        partial(_fit_change_regressor, inliers.where(is_jump), "jump"),
    )
    return PipelineModel(stages)


def _score(model: PipelineModel, history: DataFrame) -> DataFrame:
    scored = model.transform(history)
    if "rise_probability" in scored.columns:
        return scored
    return scored.withColumn(
        "rise_probability", vector_to_array(F.col("probability"))[1]
    )


def predict_rises(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Return each row's ``rise_probability`` along with the actual ``is_rise`` label."""
    return _score(model, history).select(*DAILY_GRAIN, "is_rise", "rise_probability")


def predict_prices(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Return each row's ``predicted_price`` in cents along with the previous and actual prices."""
    # After an erroneously low price, an apparent rise is only a return to the normal level.
    is_jump_predicted = "rise_probability > 0.5 AND double(prev_price) = was.level"
    predicted_change = (
        f"greatest(if({is_jump_predicted}, jump, slide), -{_MAX_PLAUSIBLE_CHANGE}D)"
    )
    return _score(model, history).selectExpr(
        *DAILY_GRAIN,
        "prev_price",
        "price AS actual_price",
        f"round(was.level * (1 + {predicted_change}), 3) AS predicted_price",
    )
