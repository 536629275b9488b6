"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

from pyspark.sql import functions as F

from pricemart.functions import addresses, dates, geo, keys, money, parsing
from tests.builders import make_dataframe
from tests.comparison import assert_rows


def assert_maps_text(spark, column_fn, cases: dict) -> None:
    df = make_dataframe(spark, "text string", [(text,) for text in cases])
    assert_rows(df.select("text", column_fn("text")), cases.items())


def test_try_decimal_rounds_half_away_from_zero_and_rejects_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "n/a",
        "-27,5",
        "NaN",
        "5d",
        "0x10",
        "1 2",
        "9999.9999995",
        "1e-999999999",
    ]
    cases = {
        " -33.8688\t": Decimal("-33.8688"),
        "+.5": Decimal("0.5"),
        "1.5E2": Decimal("150"),
        "-0.0000005": Decimal("-0.000001"),
        "9999.9999994": Decimal("9999.999999"),
    }
    assert_maps_text(spark, parsing.try_decimal, cases | dict.fromkeys(invalid_inputs))


def test_try_timestamp_parses_day_first_without_time_zone(spark):
    invalid_inputs = [
        None,
        "",
        "05/03/2024",
        "2024-03-05 07:04:09",
        "05/03/24 07:04:09",
        "05/03/2024 07:04:09 PM",
        "05/03/2024  07:04:09",
        "05/03/2024 07:04:09\n",
        "05/03/2024 24:00:00",
        "05/03/2024 07:04:60",
        "29/02/2023 07:04:09",
        "01/01/0000 00:00:00",
    ]
    cases = {
        " 5/3/2024 7:4:9 ": datetime(2024, 3, 5, 7, 4, 9),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "06/10/2024 02:30:00": datetime(2024, 10, 6, 2, 30),
    }
    assert_maps_text(
        spark, parsing.try_timestamp, cases | dict.fromkeys(invalid_inputs)
    )


def test_normalize_station_code(spark):
    cases = {
        " 00 41\t2.0": "412",
        "7-b": "7-B",
        "1.0.0": "1.0",
        "100": "100",
        "0.0": "",
    }
    assert_maps_text(spark, parsing.normalize_station_code, cases)


def test_extracts_suburb_and_postcode(spark):
    cases = {
        "Unit 1, 2 Main St,  West ÖRNBY  ST  004120": ("west örnby", "004120"),
        "2 Main St,Town ST 2000": ("town", "2000"),
        "2 Main St, ST 2000": (None, "2000"),
        "2 Main St Town ST 2000": (None, "2000"),
        "2 Main St, Town ST\t2000": (None, None),
        "2 Main St, Town ST 2000\n": (None, None),
        "2000": (None, "2000"),
    }
    assert_maps_text(
        spark,
        lambda text: F.struct(addresses.suburb(text), addresses.postcode(text)),
        cases,
    )


def test_surrogate_key_treats_null_and_empty_as_equal(spark):
    df = make_dataframe(
        spark,
        "code string, day date",
        [(code, "2026-08-09") for code in ("é1", "", None)],
    )
    hash_inputs = ["é1-2026-08-09", *[f"{keys.NULL_PLACEHOLDER}-2026-08-09"] * 2]
    expected = [(md5(text.encode()).hexdigest(), 20260809) for text in hash_inputs]
    assert_rows(
        df.select(keys.surrogate_key("code", "day"), keys.date_key("day")), expected
    )


def test_calendar_parts(spark):
    dates_df = make_dataframe(spark, "day date", [("2026-08-09",), ("2024-12-30",)])
    assert_rows(
        dates_df.withColumns(dates.calendar_parts("day")),
        [
            (date(2026, 8, 9), 2026, 8, "Aug", "2026-08", 9, "Sun", True),
            (date(2024, 12, 30), 2024, 12, "Dec", "2024-12", 30, "Mon", False),
        ],
    )


def test_cents_to_dollars_rounds_half_up(spark):
    cents_df = make_dataframe(
        spark, "price decimal(10,2)", [(179.95,), (0.04,), (99999999.99,)]
    )
    expected = [(Decimal("1.800"),), (Decimal("0.000"),), (Decimal("1000000.000"),)]
    assert_rows(cents_df.select(money.cents_to_dollars(F.col("price"))), expected)


def test_rounded_avg_avoids_double_rounding(spark):
    prices_df = spark.range(20_001).selectExpr(
        "cast(1 + id % 2 * 0.001 AS decimal(12,3)) AS price"
    )
    assert_rows(prices_df.agg(money.rounded_avg("price")), [(Decimal("1.000"),)])


def test_percent_change(spark):
    prices_df = make_dataframe(
        spark,
        "now decimal(12,3), before decimal(12,3)",
        [(1.599, 1.6), (3.999, 4), (1, 0)],
    )
    change = money.percent_change(F.col("now"), F.col("before"))
    assert_rows(
        prices_df.select(change), [(Decimal("-0.06"),), (Decimal("-0.03"),), (None,)]
    )


def test_haversine_distance_across_antimeridian(spark):
    points_df = make_dataframe(
        spark, "a double, b double, c double, d double", [(0, 179.5, 0, -179.5)]
    )
    assert_rows(
        points_df.select(F.round(geo.haversine_km("a", "b", "c", "d"), 3)), [(111.195,)]
    )
