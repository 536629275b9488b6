"""Tests for generic operators: correctness against brute force, and scalability."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.functions.geo import EARTH_RADIUS_KM
from pricemart.models import star
from pricemart.operators import evaluation, joins, neighbours
from pricemart.operators.graph import connected_components
from pricemart.operators.spatial import radius_join
from pricemart.plans import analysis, lookups
from tests.builders import make_dataframe
from tests.comparison import assert_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and auto-broadcast so partition coalescing and broadcast joins cannot mask skew."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", "0"), ("left", "NULL"), ("left_anti", "1")]
)
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, plain_shuffles, monkeypatch, how, hot_key
):
    monkeypatch.setattr(evaluation, "SMALL_BYTES", -1)
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 50)
    skewed_df = spark.range(9000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("int(id) AS key", "-id AS partner")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], how)
    assert_rows(joined_df, collect_sorted_rows(skewed_df.join(lookup_df, "key", how)))
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_lookup_join_broadcasts_only_small_tables(spark, plain_shuffles):
    df = spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        joins.lookup_join(df, spark.range(10), ["id"])
    )
    assert "BroadcastHashJoin" not in physical_plan(
        joins.lookup_join(df, spark.range(10**9), ["id"])
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    components_df = connected_components(
        make_dataframe(spark, "node bigint, other bigint", edges)
    )
    members_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(members_df, [(list(range(300)),), (list(range(1000, 1200)),)])


def generate_skewed_points() -> list[tuple[float, float]]:
    """Generate points: a third identical, a third tightly clustered, and the rest across a town and the globe."""
    rng = random.Random(1)

    def sample_points(
        lat: float, lon: float, spread_deg: float, count: int
    ) -> list[tuple[float, float]]:
        offsets = [
            (rng.uniform(-spread_deg, spread_deg), rng.uniform(-spread_deg, spread_deg))
            for _ in range(count)
        ]
        return [
            (lat + lat_offset, (lon + 2 * lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    town_points = sample_points(-17, 180, 0.05, 150)
    return (
        [(-17.01, 179.99)] * 200
        + sample_points(-17, 180, 0.002, 200)
        + town_points
        + sample_points(0, 0, 90, 50)
    )


def haversine_distances(points: list[tuple[float, float]]) -> np.ndarray:
    lat, lon = np.radians(points).T
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon))
    )


def test_radius_join_matches_brute_force(spark):
    points = generate_skewed_points()[190::3]
    radii = [[0, 0.3, 5, 900, 25_000][i % 5] for i in range(len(points))]
    probes = [(i, *point, radii[i]) for i, point in enumerate(points)]
    places = [(i, *point) for i, point in enumerate(points)]
    joined_df = radius_join(
        make_dataframe(
            spark,
            "probe int, from_latitude double, from_longitude double, radius_km double",
            probes,
        ),
        make_dataframe(
            spark,
            "place int, latitude double, longitude double",
            [*places, (-1, None, None)],
        ),
    )
    assert_rows(
        joined_df.select("probe", "place"),
        np.argwhere(haversine_distances(points) <= np.c_[radii]).tolist(),
    )


def test_neighbourhoods_represent_exact_pairs_in_fewer_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED_POINTS", 8)
    locations_df = neighbours.index_locations(
        make_dataframe(
            spark, "latitude double, longitude double", generate_skewed_points()
        )
    )
    result = neighbours.neighbourhoods(locations_df, 5)
    location_ids, *coordinates = zip(
        *collect_sorted_rows(locations_df.select("spot", "latitude", "longitude"))
    )
    expected_pairs = np.array(location_ids)[
        np.argwhere(haversine_distances(list(zip(*coordinates))) <= 5)
    ].tolist()
    cell_pairs_df = result.whole_cells.join(
        result.cell_members.toDF("cell", "other"), "cell"
    ).drop("cell")
    assert_rows(result.single_spots.union(cell_pairs_df), expected_pairs)
    assert (
        result.single_spots.count() + result.whole_cells.count()
        < len(expected_pairs) / 3
    )


def test_nearest_of_other_kinds_matches_brute_force(spark):
    points = generate_skewed_points()
    kinds = ["big" if i < 400 and i % 97 else str(i % 3) for i in range(len(points))]
    rows = [(i, kinds[i], *point) for i, point in enumerate(points)]
    nearest_df = neighbours.nearest_of_other_kinds(
        make_dataframe(
            spark, "id int, kind string, latitude double, longitude double", rows
        ),
        3,
    )
    expected = []
    for i, distances in enumerate(haversine_distances(points)):
        neighbour_ids = [
            j
            for j in np.argsort(distances, stable=True).tolist()
            if kinds[j] != kinds[i]
        ]
        expected += [(i, rank, j) for rank, j in enumerate(neighbour_ids[:3], 1)]
    assert_rows(nearest_df.select("id", "position", "other_id"), expected)


def test_raw_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    assert "GreaterThan(price,0.00)" in physical_plan(
        lookups.current_prices(spark, awkward_dir)
    )
    assert "ReadSchema: struct<code:string>" in physical_plan(
        analysis.price_cycles(spark, awkward_dir)
    )


def test_timestamps_are_parsed_once(spark, awkward_dir):
    assert (
        physical_plan(lookups.current_prices(spark, awkward_dir)).count(
            "regexp_replace("
        )
        == 1
    )


def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "3, Partial" in physical_plan(
        analysis.cheapest_by_postcode(spark, awkward_dir)
    )


def test_latest_date_filter_prunes_fact_partitions(spark, warehouse):
    rows = [(1, date(2024, 3, 4)), (2, date(2024, 3, 5))]
    latest_df = star.filter_latest_date(
        warehouse.fact.replace(
            make_dataframe(spark, "id int, price_date date", rows)
        ).read()
    )
    partition_filters = [
        line
        for line in physical_plan(latest_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert any("Subquery" in line for line in partition_filters)
    assert_rows(latest_df, rows[1:])
