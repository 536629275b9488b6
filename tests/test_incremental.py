"""Tests for incremental updates to the fact table, station history and consumer cursors."""

from datetime import date, datetime

import pytest
from pricemart.plans import incremental, quality
from pricemart.streaming.marts import stream_daily_fact
from tests.builders import append_raw_files
from tests.comparison import assert_rows, collect_sorted_rows, capture_write_plans
from tests.worked_example import TABLES

# The next day's loads. A two-day lookback window includes prices from 8 August onward.
NEXT_DAY = "2026-08-10 06:00:00"
NEW_PRICES = [
    ("1001", "U91", 111, "07/08/2026 23:00:00", NEXT_DAY),
    ("1002", None, 112, "07/08/2026 23:00:00", NEXT_DAY),
    ("1001", "U91", 113, "06/08/2026 01:00:00", NEXT_DAY),
    ("1001", None, 121, "08/08/2026 00:00:00", NEXT_DAY),
    ("1001", "", 122, "08/08/2026 00:00:00", NEXT_DAY),
    ("1001", "U91", 131, "09/08/2026 01:00:00", NEXT_DAY),
    ("1002", "U91", 132, "09/08/2026 08:00:00", NEXT_DAY),
    ("1001", "U91", 141, "20/08/2026 00:00:00", NEXT_DAY),
]


def new_prices_in_fact(fact_df) -> list[int]:
    """Return the next day's prices present in the fact table, in cents."""
    cents = (
        int(price * 100)
        for (price,) in collect_sorted_rows(fact_df.select("price_per_litre_aud"))
    )
    return [price for price in cents if 110 < price < 150]


@pytest.fixture
def data_dir(spark, tmp_path, warehouse) -> str:
    """Write the worked example's feeds, run the initial fact load and return the feed directory."""
    feeds_dir = append_raw_files(tmp_path / "feeds", **TABLES)
    incremental.update_fact(spark, feeds_dir, warehouse.root)
    return feeds_dir


def test_fact_retains_history_when_raw_table_is_replaced(
    spark, data_dir, tmp_path, warehouse
):
    extract_dir = append_raw_files(
        tmp_path / "extract", **(TABLES | {"prices_raw": NEW_PRICES[3:]})
    )
    fact_df = incremental.update_fact(
        spark, extract_dir, warehouse.root, date(2026, 8, 10), lookback_days=1
    )
    assert (new_prices_in_fact(fact_df), fact_df.count()) == ([131, 132, 141], 9)
    orphans_df = quality.check_stored_fact(spark, extract_dir, warehouse.root)
    assert_rows(
        orphans_df.groupBy("column_name").count(),
        [("date_key", 4), ("fueltype_key", 1)],
    )


def test_merges_loads_into_station_history(spark, tmp_path, warehouse):
    def write_station_load(day: int, **brands: str | None) -> str:
        loaded_at = datetime(2024, 1, day)
        rows = [
            ("id", code, brand, str(day), *[None] * 4, loaded_at)
            for code, brand in brands.items()
        ]
        return append_raw_files(tmp_path / str(day), stations_raw=rows)

    def merge(load_dir: str):
        changes_df = incremental.snapshot_station_list(spark, load_dir, warehouse.root)
        return changes_df.select("station_code", "brand", "merge_action")

    first_load_dir = write_station_load(
        1, padded="Acme", rebranded="Acme", absent="Acme", unknown=None, named=None
    )
    merge(first_load_dir)
    assert_rows(
        merge(
            write_station_load(
                2,
                padded=" Acme ",
                rebranded="ACME",
                unknown=None,
                named="Zed",
                new="Zed",
            )
        ),
        [
            ("rebranded", "Acme", "closed"),
            ("rebranded", "ACME", "opened"),
            ("named", None, "closed"),
            ("named", "Zed", "opened"),
            ("new", "Zed", "inserted"),
        ],
    )
    history = collect_sorted_rows(warehouse.station_history.read())
    assert sum(valid_to is None for *_, valid_to in history) == 6
    merge(first_load_dir)
    assert_rows(warehouse.station_history.read(), history)


def test_each_consumer_receives_every_row_once(spark, tmp_path, warehouse):
    def consume_prices(consumer: str = "app") -> int:
        return incremental.prices_since(
            spark, str(tmp_path), warehouse.root, consumer
        ).count()

    append_raw_files(tmp_path, prices_raw=TABLES["prices_raw"])
    assert (consume_prices(), consume_prices()) == (13, 0)
    append_raw_files(tmp_path, prices_raw=NEW_PRICES)
    assert (consume_prices(), consume_prices("newcomer")) == (8, 21)


def test_stream_upserts_into_batch_built_fact(spark, data_dir, tmp_path, warehouse):
    existing_keys = set(collect_sorted_rows(warehouse.fact.read().select("price_key")))
    extract_dir = append_raw_files(
        tmp_path / "extract", **(TABLES | {"prices_raw": NEW_PRICES})
    )
    fact_df = stream_daily_fact(spark, extract_dir, warehouse.root)
    assert existing_keys <= set(collect_sorted_rows(fact_df.select("price_key")))
    # 131 has an earlier timestamp than the stored price for that day, so it must not overwrite it.
    assert (new_prices_in_fact(fact_df), fact_df.count()) == ([121, 122, 132, 141], 11)


def test_update_scans_only_new_loads_and_includes_future_dated_prices(
    spark, data_dir, warehouse
):
    unmatched_future_price = ("2000", "U91", 145, "20/08/2026 10:00:00", NEXT_DAY)
    append_raw_files(
        data_dir,
        prices_raw=[
            unmatched_future_price,
            ("1001", "U91", 0, None, "2026-08-11 06:00:00"),
        ],
    )
    incremental.update_fact(spark, data_dir, warehouse.root)

    earlier_price = ("2000", "U91", 146, "20/08/2026 09:00:00", "2026-08-20 12:00:00")
    append_raw_files(
        data_dir,
        prices_raw=[earlier_price],
        stations_raw=[("e", "2000", *[None] * 6, NEXT_DAY)],
    )
    with capture_write_plans() as plans:
        fact_df = incremental.update_fact(spark, data_dir, warehouse.root)
    assert new_prices_in_fact(fact_df) == [145]
    (scan_plan,) = (plan for plan in plans if "prices_raw" in plan)
    assert "GreaterThanOrEqual(loaded_at,2026-08-11T06:00)" in scan_plan


@pytest.mark.usefixtures("as_if_large")
class TestLargeInputPlan:
    @pytest.mark.parametrize(
        ("timely", "late", "changes"),
        [
            ({None: 150}, {None: 160, "": 150}, (1, 1, 2)),
            ({None: 150, "": 160}, {None: 160, "": 150}, (0, 2, 2)),
        ],
    )
    def test_backfill_distinguishes_null_from_empty_fuel_type(
        self, spark, tmp_path, warehouse, timely, late, changes
    ):
        def make_price_rows(prices: dict, loaded_at: str) -> list[tuple]:
            return [
                ("1001", fuel, price, "01/08/2026 08:00:00", loaded_at)
                for fuel, price in prices.items()
            ]

        data_dir = append_raw_files(
            tmp_path,
            **(TABLES | {"prices_raw": make_price_rows(timely, "2026-08-01 09:00:00")})
        )
        incremental.update_fact(spark, data_dir, warehouse.root)
        append_raw_files(data_dir, prices_raw=make_price_rows(late, NEXT_DAY))
        result_df = incremental.backfill_late_prices(spark, data_dir, warehouse.root)
        assert_rows(result_df, [(date(2026, 8, 1), *changes)])

    def test_detects_orphans_in_stored_fact(self, spark, data_dir, warehouse):
        orphans_df = quality.check_stored_fact(spark, data_dir, warehouse.root)
        assert_rows(
            orphans_df.select("column_name", "station_code"), [("fueltype_key", "1003")]
        )
