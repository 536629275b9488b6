"""Tests for feed alerts and repairs, using synthetic rows and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pricemart.functions.parsing import try_decimal
from pricemart.plans import analysis, quality
from tests.builders import make_dataframe, append_raw_files
from tests.comparison import assert_rows
from tests.worked_example import LOADED_AT, TABLES

START = datetime(2026, 8, 1)


def test_load_volume_alerts_flag_ongoing_outage(spark, tmp_path):
    counts_by_hour = {0: 4, 1: 4, 2: 4, 168: 1, 169: 9, 170: 4}
    load_times = [
        START + timedelta(hours=hour)
        for hour, count in counts_by_hour.items()
        for _ in range(count)
    ]
    data_dir = append_raw_files(
        tmp_path,
        prices_raw=[("1", "U91", 150, None, loaded_at) for loaded_at in load_times],
    )
    alerts_df = quality.load_volume_alerts(
        spark, data_dir, as_of=START + timedelta(hours=172, minutes=30)
    )
    statuses = [row.status for row in alerts_df.orderBy("hour_start").collect()]
    assert statuses[:168] == ["no_history"] * 3 + ["missing"] * 165
    assert statuses[168:] == ["low", "high", "normal", "missing", "missing"]


def test_fuel_codes_are_case_insensitive(spark, tmp_path):
    prices = [
        ("1001", "U91", 150, "09/08/2026 07:00:00", LOADED_AT),
        ("1001", "u91", 212.5, "09/08/2026 08:00:00", LOADED_AT),
        ("1002", "U91", 199.9, "09/08/2026 08:00:00", LOADED_AT),
        ("1003", "U91", 19.9, "09/08/2026 08:00:00", LOADED_AT),
        ("1004", "U91", 160, "01/07/2026 08:00:00", LOADED_AT),
    ]
    offers_df = analysis.cheapest_plausible_offers(
        spark, append_raw_files(tmp_path, **(TABLES | {"prices_raw": prices}))
    )
    assert_rows(
        offers_df.select("fuel_type", "station_code", "price"),
        [("U91", "1002", Decimal("199.9"))],
    )


def test_coordinates_are_repaired_or_imputed_from_postcode(spark, tmp_path):
    locations = [
        ("good", -33.5, 151),
        ("comma", "-33,5", 151),
        ("swapped", 151, -33),
        ("lost", 0, 0),
    ]
    rows = [
        (None, code, *[None] * 3, "1 Main St, Town ST 020000", *coords, LOADED_AT)
        for code, *coords in locations
    ]
    assert_rows(
        quality.coordinate_repair(
            spark, append_raw_files(tmp_path, stations_raw=rows)
        ).drop("latitude", "longitude"),
        [
            ("comma", "decimal_comma", -33.5, 151.0),
            ("swapped", "swapped", -33.0, 151.0),
            ("lost", "unknown", -33.5, 151.0),
        ],
    )


def test_busiest_stations_per_load_date(spark, tmp_path):
    loads = [("1", "2026-08-01")] * 3 + [
        ("2", "2026-08-01"),
        ("2", "2026-08-02"),
        ("2", "2026-08-02"),
    ]
    data_dir = append_raw_files(
        tmp_path, prices_raw=[(code, "U91", 150, None, day) for code, day in loads]
    )
    busiest_df = analysis.approx_busiest_stations(spark, data_dir)
    assert_rows(
        busiest_df.select("load_date", "station_code", "estimated_rows", "total_rows"),
        [
            (date(2026, 8, 1), "1", 3, 4),
            (date(2026, 8, 1), "2", 1, 4),
            (date(2026, 8, 2), "2", 2, 2),
        ],
    )


def test_try_decimal_accepts_leading_zeros_in_exponent(spark):
    df = make_dataframe(
        spark, "text string", [("1e00001",), ("25E-0000000000001",), ("1e99999",)]
    )
    assert_rows(
        df.select(try_decimal("text")), [(Decimal(10),), (Decimal("2.5"),), (None,)]
    )
