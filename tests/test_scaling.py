"""Tests for scalability: skew handling, predicate pushdown and bounded pairwise comparisons."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricemart.analytics import competition
from pricemart.functions.geo import haversine_km
from pricemart.models import lookups, star
from pricemart.models.mart import Mart
from pricemart.operators.evaluation import materialize
from pricemart.plans import marts, quality
from tests.builders import make_dataframe, append_raw_files
from tests.comparison import assert_rows, collect_sorted_rows, capture_write_plans
from tests.worked_example import LOADED_AT, TABLES

TOWN = (
    "station_code string, brand string, fuel_type string, price decimal(10,2), "
    "latitude decimal(10,6), longitude decimal(10,6)"
)


def make_town_stations(spark, num_stations: int, *extra_rows: tuple):
    """Generate synthetic stations randomly distributed over roughly 11 km by 11 km."""
    rng = random.Random(num_stations)
    rows = [
        (
            code,
            "Acme",
            "U91",
            rng.randint(150, 250),
            *(f"{1 + rng.random() / 10:.6f}" for _ in "xy"),
        )
        for code in range(num_stations)
    ]
    return materialize(make_dataframe(spark, TOWN, [*rows, *extra_rows]))


def test_duplicate_station_code_fanout_is_distributed_across_partitions(
    spark, tmp_path
):
    station_rows = [
        ("a", "1001", "Acme", "1", f"Name {n}", None, None, None, LOADED_AT)
        for n in range(2_000)
    ]
    mart = Mart.over(
        spark, append_raw_files(tmp_path, **(TABLES | {"stations_raw": station_rows}))
    )
    wide_df = star.price_star_table(
        mart.fact, mart.dim_fuel_type, materialize(mart.dim_station)
    )
    for df, expected_count in ((mart.dim_station, 4_000_000), (wide_df, 12_000_000)):
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert (
            sum(partition_sizes) == expected_count
            and max(partition_sizes) < expected_count / 2
        )


@pytest.mark.parametrize("job", [marts.station_coverage, marts.cheapest_station])
def test_latest_date_reports_push_date_filter_down_to_scan(spark, tmp_path, job):
    with capture_write_plans() as plans:
        job(spark, append_raw_files(tmp_path, **TABLES))
    (plan,) = (plan for plan in plans if "prices_raw" in plan)
    assert "StringContains(lastupdated,9/08/2026)" in plan


def test_quality_checks_share_fact_scans(spark, tmp_path):
    with capture_write_plans() as plans:
        quality.run_checks(spark, append_raw_files(tmp_path, **TABLES))
    (latest_date_plan,) = (plan for plan in plans[:-1] if "Subquery" in plan)
    fact_location = re.search("Location: .*", latest_date_plan)[0]
    assert plans[-1].count(fact_location) == 4 and "price_key" not in "".join(plans)


def test_rejected_prices_does_not_shuffle_feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with capture_write_plans() as plans:
        assert (
            quality.rejected_prices(
                session, append_raw_files(tmp_path, **TABLES)
            ).count()
            == 4
        )
    assert not re.search("stations_raw|hashpartitioning", plans[-1])


def test_radius_search_partial_aggregates_grow_sublinearly(spark):
    searches_df = make_dataframe(
        spark,
        "fuel_type string, from_latitude double, from_longitude double, radius_km double",
        [("U91", 1.05, 1.05, 5.0)],
    )
    partial_counts = []
    for num_stations in (4_000, 16_000):
        offers_df = make_town_stations(spark, num_stations)
        partials_df = materialize(lookups.index_offers(offers_df).parts(searches_df))
        in_radius_df = offers_df.where(
            haversine_km("1.05D", "1.05D", "latitude", "longitude") <= 5
        )
        expected = collect_sorted_rows(
            in_radius_df.selectExpr(
                "count(*)", "min(struct(price, station_code)).station_code"
            )
        )
        assert_rows(
            partials_df.selectExpr("sum(matches)", "min(cheapest).station_code"),
            expected,
        )
        partial_counts.append(partials_df.count())
    assert partial_counts[1] < min(4 * partial_counts[0], 16_000 / 5)


def test_local_markets_compares_only_boundary_stations_pairwise(spark, monkeypatch):
    input_counts = []
    original_fn = competition.neighbourhoods
    monkeypatch.setattr(
        competition,
        "neighbourhoods",
        lambda df, km: input_counts.append(df.count()) or original_fn(df, km),
    )
    isolated_station = ("alone", "Zed", "U91", 200, "1.05", "1.1185")
    markets_df = competition.local_markets(
        make_town_stations(spark, 4_000, isolated_station)
    )
    assert_rows(
        markets_df.select("market_id", "market_size").distinct(),
        [("0", 4_000), ("alone", 1)],
    )
    assert 0 < input_counts[0] < 4_000 / 5


def test_local_price_gap_compares_colocated_stations_with_nearby_competitors(spark):
    # Synthetic data: "near" is 4.4 km from the co-located stations, and "far" is another 1.1 km away.
    colocated_rows = [(code, "Acme", "U91", 180, "1.0", "1.0") for code in range(5_000)]
    competitor_rows = [
        ("near", "Zed", "U91", 130, "1.04", "1.0"),
        ("far", "Zed", "U91", 120, "1.05", "1.0"),
    ]
    stations_df = materialize(
        make_dataframe(spark, TOWN, colocated_rows + competitor_rows)
    )
    daily_prices_df = stations_df.selectExpr(
        "station_code", "fuel_type", "DATE'2024-03-05' AS price_date", "price"
    )
    gaps_df = competition.local_price_gap(daily_prices_df, stations_df)
    assert_rows(
        gaps_df.groupBy(
            "price",
            "rival_count",
            "cheaper_rivals",
            "lowest_rival_price",
            "gap_to_rivals",
        ).count(),
        [
            (120, 1, 0, 130, Decimal("-10"), 1),
            (130, 5_001, 1, 120, Decimal("-49.99"), 1),
            (180, 5_000, 1, 130, Decimal("0.01"), 5_000),
        ],
    )
