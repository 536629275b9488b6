"""Tests for revisions to an existing warehouse and its catalog entries. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from pricemart.plans import analysis, build, incremental, marts, publishing, revisions
from pricemart.sources.feeds import Feeds
from tests.builders import append_raw_files
from tests.comparison import assert_rows, collect_sorted_rows
from tests.worked_example import TABLES

NEXT_DAY = "2026-08-10 06:00:00"
CORRECTION = ("1003", "U91", 160.9, "09/08/2026 09:00:00", NEXT_DAY)


@pytest.fixture
def data_dir(spark, tmp_path, warehouse) -> str:
    """Write the worked example's feeds, build the warehouse and return the feed directory."""
    feeds = Feeds(spark, append_raw_files(tmp_path / "feeds", **TABLES))
    build.Build(build.append_loads(feeds, warehouse), warehouse).store_all()
    return feeds.data_dir


def live_files(warehouse) -> set[tuple[str, str]]:
    tables = warehouse.tables().items()
    return {
        (name, file)
        for (_, name), table in tables
        for file in table.read().inputFiles()
    }


def test_report_is_rebuilt_from_stored_fact_only(spark, data_dir, tmp_path, warehouse):
    extract_dir = append_raw_files(
        tmp_path / "extract", **(TABLES | {"prices_raw": [CORRECTION]})
    )
    incremental.update_fact(spark, extract_dir, warehouse.root)
    files_before = live_files(warehouse)
    expected = [
        ("Acme", Decimal("1.699")),
        ("acme", Decimal("1.699")),
        ("Zed", Decimal("1.609")),
    ]
    for report_df in (
        revisions.rebuild_report(spark, warehouse.root, "station_coverage"),
        marts.station_coverage(spark, data_dir, warehouse.root),
    ):
        assert_rows(report_df.select("brand", "avg_price"), expected)
    assert {name for name, _ in files_before ^ live_files(warehouse)} == {
        "station_coverage"
    }
    with pytest.raises(ValueError, match="none of the reports"):
        revisions.rebuild_report(spark, warehouse.root, "fct_fuel_price")


def test_lookup_changes_rebuild_only_downstream_tables(
    spark, data_dir, tmp_path, warehouse
):
    fuel_types = [*TABLES["fuel_types"], ("ZZZ", "Other", "Other")]
    edited_feeds = Feeds(
        spark,
        append_raw_files(tmp_path / "edited", **(TABLES | {"fuel_types": fuel_types})),
    )
    for name in ("fuel_types", "brand_entities"):
        edited_feeds.read(name).write.csv(str(tmp_path / f"{name}.csv"), header=True)
    files_before = live_files(warehouse)
    result_df = revisions.reload_lookups(spark, data_dir, str(tmp_path), warehouse.root)
    assert_rows(
        result_df.where("rows_added + rows_removed > 0"),
        [
            ("fuel_types", "reloaded", 3, 1, 0),
            ("dim_fuel_type", "rebuilt", 3, 1, 0),
            ("daily_price_summary", "rebuilt", 8, 1, 0),
            ("price_movement", "rebuilt", 5, 1, 0),
            ("station_coverage", "rebuilt", 3, 1, 1),
            ("cheapest_station", "rebuilt", 3, 1, 0),
        ],
    )
    rewritten_tables = {
        row.relation_name for row in result_df.where("action != 'untouched'").collect()
    }
    assert {
        name for name, _ in files_before - live_files(warehouse)
    } == rewritten_tables and len(rewritten_tables) == 9


def test_new_station_list_restates_published_reports(
    spark, data_dir, tmp_path, warehouse
):
    rebranded_rows = [(*row[:2], "Zed", *row[3:]) for row in TABLES["stations_raw"][1:]]
    changes = {
        "stations_raw": [TABLES["stations_raw"][0], *rebranded_rows],
        "prices_raw": [CORRECTION],
    }
    restated_df = revisions.restate_reports(
        spark, append_raw_files(tmp_path / "next", **(TABLES | changes)), warehouse.root
    )
    assert_rows(
        restated_df.select(
            "price_date", "brand", "change_type", "old_avg_price", "new_avg_price"
        ),
        [
            (date(2026, 8, 6), "acme", "removed", Decimal("1.759"), None),
            (date(2026, 8, 6), "Zed", "added", None, Decimal("1.759")),
            (date(2026, 8, 9), "acme", "removed", Decimal("1.699"), None),
            (date(2026, 8, 9), "Zed", "restated", Decimal("1.749"), Decimal("1.654")),
        ],
    )


def test_catalog_relations_reflect_subsequent_build(spark, data_dir, warehouse):
    publishing.register_relations(warehouse)
    build.append_and_build(
        spark, append_raw_files(data_dir, prices_raw=[CORRECTION]), warehouse.root
    )
    new_session = spark.newSession()
    assert_rows(
        new_session.sql("SELECT station_name FROM gold.cheapest_station"),
        [("Zed West",)],
    )
    assert_rows(
        new_session.sql(
            "SELECT count(*), count(last_updated) FROM bronze.stage_prices"
        ),
        [(14, 13)],
    )
    assert_rows(
        new_session.table("gold.fct_fuel_price"),
        collect_sorted_rows(warehouse.fact.read()),
    )
    assert new_session.catalog.getTable("bronze.stage_stations").tableType == "VIEW"
    profile_df = publishing.column_profile(
        new_session.table("bronze.stage_stations").select("brand", "latitude")
    )
    assert_rows(profile_df, [("brand", 4, 0, 3), ("latitude", 4, 1, 3)])


def test_attribute_changes_include_loads_predating_stored_history(
    spark, data_dir, warehouse
):
    assert analysis.station_attribute_changes(spark, data_dir, warehouse.root).isEmpty()
    station = TABLES["stations_raw"][0]
    append_raw_files(
        data_dir,
        station_loads=[
            (*station[:2], "Former", *station[3:-1], "2026-07-01 06:00:00"),
            station,
        ],
    )
    assert (
        analysis.station_attribute_changes(spark, data_dir, warehouse.root).count() == 1
    )
