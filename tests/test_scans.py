"""Tests for scan counts on large tables and the correctness of shared scans."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pricemart.models import prices
from pricemart.operators import joins
from pricemart.plans import build, incremental
from tests.builders import append_raw_files
from tests.comparison import assert_rows, physical_plan, capture_write_plans
from tests.worked_example import LOADED_AT, TABLES

NEXT_DAY = "2026-08-10 06:00:00"

# Synthetic hot keys: a known, an unknown and a null station code, each on a closed and an open date.
HOT_KEY_ROWS = 2 * [
    (code, fuel, price, f"{day}/08/2026 10:00:00", LOADED_AT)
    for code in ("1001", "9999", None)
    for fuel in ("U91", "", None)
    for price in (None, 0, 150, 151)
    for day in ("01", "09")
]


@contextmanager
def capture_file_scans() -> Iterator[list[str]]:
    """Capture file scan nodes from writes and collects. The yielded list is populated on exit."""
    scans, original_collect = [], DataFrame.collect

    with capture_write_plans() as plans, pytest.MonkeyPatch.context() as patch:

        def collect_spy(df: DataFrame) -> list:
            plans.append(physical_plan(df))
            return original_collect(df)

        patch.setattr(DataFrame, "collect", collect_spy)
        yield scans
    scans += [
        node for plan in plans for node in plan.split("\n\n") if "\nLocation: " in node
    ]


@pytest.fixture
def session(spark):
    """Return a session that does not truncate paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def large_feed(monkeypatch) -> None:
    """Treat every feed as large and any station with more than 40 prices as a hot key."""
    for module in (prices, incremental, build):
        monkeypatch.setattr(module, "is_small", lambda df: False, raising=False)
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 40)


@pytest.mark.usefixtures("large_feed")
def test_late_arriving_hot_key_station_is_loaded_only_for_open_dates(
    spark, tmp_path, warehouse
):
    data_dir = append_raw_files(tmp_path, **(TABLES | {"prices_raw": HOT_KEY_ROWS}))
    incremental.update_fact(spark, data_dir, warehouse.root)
    append_raw_files(data_dir, stations_raw=[("e", "9999", *[None] * 6, NEXT_DAY)])
    inserted_df = incremental.update_fact(spark, data_dir, warehouse.root).where(
        "station_code = '9999'"
    )
    assert_rows(inserted_df.groupBy("date_key").count(), [(20260809, 3)])


@pytest.mark.usefixtures("large_feed")
def test_empty_feed_produces_empty_fact(spark, tmp_path, warehouse):
    data_dir = append_raw_files(tmp_path, **(TABLES | {"prices_raw": []}))
    assert incremental.update_fact(spark, data_dir, warehouse.root).isEmpty()
    assert incremental.refresh_fact(spark, data_dir, warehouse.root).isEmpty()


@pytest.mark.usefixtures("large_feed")
def test_empty_feed_builds_empty_latest_date_report_and_passes_checks(
    spark, tmp_path, warehouse
):
    build.build_all(
        spark,
        append_raw_files(tmp_path, **(TABLES | {"prices_raw": []})),
        warehouse.root,
    )
    assert warehouse.read("gold", "cheapest_station").isEmpty()
    assert_rows(
        warehouse.read("audit", "check_results").groupBy("failures").count(), [(0, 39)]
    )
