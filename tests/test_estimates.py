"""Tests for sketch error bounds and model predictions on held-out dates."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricemart.analytics import sketches
from pricemart.learning import next_price, premiums, segments
from pricemart.models.mart import Mart
from pricemart.operators.evaluation import materialize
from pricemart.plain_sql import load_sql_statements
from pricemart.plans import learning
from tests.builders import make_dataframe, append_raw_files
from tests.comparison import (
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    capture_write_plans,
)
from tests.worked_example import TABLES

GRAIN = ["station_code", "fuel_type", "price_date"]


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(load_sql_statements()[name]).df()


@pytest.fixture(scope="module")
def daily(sample_dir) -> pd.DataFrame:
    prices_pdf = run_reference_sql(sample_dir, "market_prices").sort_values(GRAIN)
    prices_pdf["price_date"] = prices_pdf.price_date.dt.date
    prices_pdf["before"] = prices_pdf.groupby(GRAIN[:2]).price.shift()
    return prices_pdf


@pytest.fixture(scope="module")
def awkward_daily(spark, awkward_dir):
    return materialize(Mart.over(spark, awkward_dir).market_prices)


def join_actual_prices(
    predictions_df, daily: pd.DataFrame, test_days: int
) -> pd.DataFrame:
    """Join predictions to the held-out daily prices, asserting a one-to-one match."""
    held_out_pdf = daily[
        (daily.price_date > daily.price_date.max() - timedelta(test_days))
        & daily.before.notna()
    ]
    joined_pdf = held_out_pdf.merge(
        predictions_df.toPandas(),
        on=GRAIN,
        how="outer",
        validate="1:1",
        indicator="found_in",
    )
    assert (joined_pdf.found_in == "both").all()
    return joined_pdf


def test_future_prices_do_not_leak_into_forecast(awkward_daily):
    test_start = next_price.first_test_date(awkward_daily, 3)
    perturbed_price = F.expr(f"if(price_date > DATE'{test_start}', price * 2, price)")

    def forecast(prices_df):
        model = next_price.fit_price_model(
            next_price.with_history(prices_df.where(f"price_date < '{test_start}'"))
        )
        predictions_df = next_price.predict_prices(
            model, next_price.with_history(prices_df)
        )
        return predictions_df.where(
            f"price_date <= date_add('{test_start}', 1)"
        ).select(*GRAIN, "predicted_price")

    assert_rows(
        forecast(awkward_daily.withColumn("price", perturbed_price)),
        collect_sorted_rows(forecast(awkward_daily)),
    )


def test_random_forest_receives_all_rows_and_class_count_metadata(
    awkward_daily, monkeypatch
):
    monkeypatch.setattr(
        next_price.RandomForestClassifier, "fit", lambda classifier, df: df
    )
    history_df = next_price.with_history(awkward_daily)
    (train_df,) = next_price.fit_rise_model(history_df).stages
    assert train_df.schema["rose"].metadata["ml_attr"]["num_vals"] == 2
    assert train_df.count() == history_df.count()


def test_forecast_falls_back_to_previous_price_without_training_data(spark, tmp_path):
    rows = learning.price_forecast(
        spark, append_raw_files(tmp_path, **TABLES)
    ).collect()
    assert len(rows) == 3
    assert all(row.predicted_price == float(row.prev_price) for row in rows)


def test_stations_with_identical_features_share_a_segment(spark):
    schema = "station_code string, price_level double, undercut_share double, priced_days bigint"
    features_df = make_dataframe(spark, schema, [("1", 1, 0, 3), ("2", 1, 0, 3)])
    assert_rows(
        segments.segment_stations(features_df, attempts=1).select("segment"),
        [(0,), (0,)],
    )


@pytest.mark.usefixtures("either_plan")
def test_brand_premiums_match_full_least_squares_fit(awkward_daily):
    prices_pdf = awkward_daily.where("brand != '' AND postcode IS NOT NULL").toPandas()
    brand_dummies = pd.get_dummies(prices_pdf.brand.str.lower())
    market_dummies = pd.get_dummies(
        prices_pdf.groupby(["postcode", "fuel_type", "price_date"]).ngroup()
    )
    design = np.hstack([brand_dummies, market_dummies]).astype(float)
    penalty = np.eye(brand_dummies.shape[1], design.shape[1])
    target = np.concatenate(
        [np.log(prices_pdf.price.astype(float)), np.zeros(len(penalty))]
    )
    effects = np.linalg.lstsq(np.vstack([design, penalty]), target)[0]
    assert_rows(
        premiums.brand_premiums(awkward_daily),
        zip(brand_dummies.columns, brand_dummies.sum(), np.exp(effects)),
    )


def test_brand_premium_solver_does_not_rescan_market_data(awkward_daily, monkeypatch):
    with capture_write_plans() as plans:
        pairwise_result = collect_sorted_rows(premiums.brand_premiums(awkward_daily))
    iteration_plans = [plan for plan in plans if "direction" in plan]
    assert iteration_plans and "postcode" not in "".join(iteration_plans)
    monkeypatch.setattr(premiums, "PAIRED_BRANDS", 2)
    assert_rows(premiums.brand_premiums(awkward_daily), pairwise_result)


@pytest.mark.usefixtures("either_plan")
def test_anomaly_scores_flag_implausible_prices(spark, sample_dir):
    scored_pdf = learning.price_anomaly_scores(spark, sample_dir).toPandas()
    is_implausible = ~scored_pdf.price.astype(float).between(50, 500)
    assert is_implausible.any()
    assert scored_pdf.needs_review[is_implausible].mean() >= 0.9
    assert scored_pdf.needs_review[~is_implausible].mean() <= 0.002
    assert (scored_pdf.likely_cause.notna() == scored_pdf.needs_review).all()


def test_finds_heavy_hitters_when_station_count_exceeds_sketch_capacity(spark):
    code_expr = """CASE WHEN id % 1000 < 333 THEN 'a third'
                   WHEN id % 1000 < 343 THEN 'one percent'
                   WHEN id % 1000 < 347 THEN 'too few'
                   ELSE string(id) END AS station_code"""
    prices_df = spark.range(200_000).selectExpr(
        code_expr, "TIMESTAMP_NTZ'2024-03-05 06:00:00' AS loaded_at"
    )
    estimates = {
        row.station_code: row.estimated_rows
        for row in sketches.busiest_stations(prices_df).collect()
    }
    assert estimates == pytest.approx(
        {"a third": 66_600, "one percent": 2000}, abs=1000
    )
