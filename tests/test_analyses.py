"""Tests for analytics behavior not covered by the reference SQL comparisons."""

import random
from functools import cache

import pytest

from pricemart.analytics import competition, feed_health
from tests.awkward_feeds import BRAND_ENTITIES
from tests.builders import make_dataframe
from tests.comparison import assert_rows


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.usefixtures("either_plan")
def test_fuzzy_match_minimizes_code_point_edit_distance(spark):
    brands = [
        "ACME",
        "acem",
        "Acme\t",
        "A",
        "Ac",
        "Acme Go",
        "zèd",
        "ZÉD",
        "z😀😀",
        "twin",
        "Twins",
        "",
        None,
    ]
    expected = []
    for station_code, brand in enumerate(brands):
        distance, known_brand, abn = min(
            (
                edits((brand or "").lower(), known_brand.strip(" ").lower()),
                known_brand,
                abn,
            )
            for known_brand, abn, *_ in BRAND_ENTITIES
        )
        match = (
            (known_brand, abn, distance)
            if brand and distance <= 2
            else (None, None, None)
        )
        expected.append((str(station_code), brand, *match))
    stations_df = make_dataframe(
        spark, "station_code string, brand string", enumerate(brands)
    )
    lookup_df = make_dataframe(spark, "brand_entities", BRAND_ENTITIES)
    assert_rows(feed_health.brand_fuzzy_match(stations_df, lookup_df), expected)


@pytest.mark.usefixtures("either_plan")
def test_market_spans_cells_with_representatives_beyond_twice_link_distance(spark):
    # Synthetic stations in two grid cells. Representatives A1 and B1 are 4.21 km apart; A2 is 1.96 km from B2.
    stations = [
        ("A1", "Acme", "-33.7812", "151.1022"),
        ("A2", "Acme", "-33.7770", "151.1158"),
        ("B2", "Zed", "-33.7661", "151.1324"),
        ("B1", "Zed", "-33.7664", "151.1441"),
    ]
    schema = "station_code string, brand string, latitude decimal(10,6), longitude decimal(10,6)"
    markets_df = competition.local_markets(make_dataframe(spark, schema, stations))
    assert_rows(markets_df, [(code, "A1", 4, 2) for code, *_ in stations])
