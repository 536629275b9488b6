"""End-to-end build tests: outputs, data quality gates and recovery after an interruption."""

import csv
from datetime import date
from decimal import Decimal

import pytest
from pricemart.plans import build, stored
from pricemart.sources.schemas import RAW_SCHEMAS
from pricemart.sources.tables import Table
from pricemart.sources.warehouse import Warehouse
from tests.builders import append_raw_files
from tests.comparison import assert_rows, collect_sorted_rows
from tests.worked_example import TABLES


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    """Build the worked example warehouse from plain CSV files."""
    csv_dir = tmp_path_factory.mktemp("csv")
    root = str(tmp_path_factory.mktemp("warehouse"))
    for name, rows in TABLES.items():
        header = [
            field.split()[0]
            for field in RAW_SCHEMAS[name].split(", ")
            if "loaded_at" not in field
        ]
        with open(
            csv_dir / f"{name.removesuffix('_raw')}.csv", "w", newline=""
        ) as file:
            csv.writer(file).writerows([header, *(row[: len(header)] for row in rows)])
    build.build_from_csv_files(spark, str(csv_dir), root)
    return Warehouse(spark, root)


def test_worked_example_row_counts(built):
    expected_counts = {"fct_fuel_price": 8, "daily_price_summary": 7, "dim_date": 3}
    assert {
        name: built.read("gold", name).count() for name in expected_counts
    } == expected_counts


def test_price_movement_skips_days_without_prices(built):
    assert_rows(
        built.read("gold", "price_movement"),
        [
            (date(2026, 8, 6), "Unleaded", Decimal("1.780"), None, None, None),
            (
                date(2026, 8, 7),
                "Unleaded",
                *map(Decimal, ("1.819", "1.780", "0.039", "2.19")),
            ),
            (
                date(2026, 8, 9),
                "Unleaded",
                *map(Decimal, ("1.716", "1.819", "-0.103", "-5.66")),
            ),
            (date(2026, 8, 7), "Ethanol", Decimal("1.599"), None, None, None),
        ],
    )


def test_cheapest_station_keeps_ties_and_does_not_forward_fill(built):
    assert_rows(
        built.read("gold", "cheapest_station").drop("brand", "address"),
        [
            ("Unleaded", "Acme Central", Decimal("1.699")),
            ("Unleaded", "Acme South", Decimal("1.699")),
        ],
    )


def test_brand_matching_is_case_insensitive_and_preserves_original_case(built):
    assert_rows(
        built.read("gold", "dim_station")
        .select("brand", "abn", "abr_match_confidence")
        .distinct(),
        [
            ("Acme", "00000000000", "HIGH"),
            ("acme", "00000000000", "HIGH"),
            ("Zed", None, "UNMATCHED"),
        ],
    )
    assert_rows(
        built.read("gold", "station_coverage"),
        [
            ("Acme", 1, 1, Decimal("1.699")),
            ("acme", 1, 1, Decimal("1.699")),
            ("Zed", 1, 1, Decimal("1.749")),
        ],
    )


def test_quality_checks_fail_only_on_injected_errors(built):
    results_df = built.read("audit", "check_results")
    assert results_df.count() == 39
    assert_rows(
        results_df.where("status = 'fail'").drop("status"),
        [
            ("stage_prices", "price", "not_null", 1),
            ("stage_prices", "last_updated", "not_null", 1),
            ("fct_fuel_price", "fueltype_key", "relationships", 1),
        ],
    )


def test_rerunning_checks_on_stored_tables_matches_build_results(
    spark, built, tmp_path
):
    build_results = collect_sorted_rows(built.read("audit", "check_results"))
    assert_rows(
        stored.check_warehouse(spark, append_raw_files(tmp_path, **TABLES), built.root),
        build_results,
    )
    assert_rows(
        stored.superseded_folders(spark, built.root).drop("folder"),
        [("audit", "check_results")],
    )


def test_stored_tables_can_be_queried_in_sql(spark, built):
    query = """
        SELECT day_name, count(*) FROM gold_fct_fuel_price JOIN gold_dim_date USING (date_key) GROUP BY ALL"""
    assert_rows(
        stored.run_sql(spark, built.root, query), [("Thu", 2), ("Fri", 2), ("Sun", 4)]
    )


def test_gated_build_publishes_all_tables_for_valid_data(spark, tmp_path, warehouse):
    mapped_tables = TABLES | {
        "fuel_types": [*TABLES["fuel_types"], ("ZZZ", "Other", "Other")]
    }
    status_df = build.build_gated(
        spark, append_raw_files(tmp_path, **mapped_tables), warehouse.root
    )
    assert status_df.count() == 14
    assert_rows(
        status_df.where("status != 'passed'"), [("stage_prices", "warned", 13, 2)]
    )


def test_gated_build_skips_reports_when_fact_table_fails(spark, tmp_path, warehouse):
    status_df = build.build_gated(
        spark, append_raw_files(tmp_path, **TABLES), warehouse.root
    )
    assert_rows(
        status_df.where("status = 'failed'"), [("fct_fuel_price", "failed", 8, 1)]
    )
    skipped = collect_sorted_rows(status_df.where("status = 'skipped'"))
    assert len(skipped) == 4
    assert not any(warehouse.table("gold", name).exists() for name, *_ in skipped)


def test_interrupted_daily_build_recovers_on_next_run(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = append_raw_files(tmp_path, **TABLES)
    original_replace = Table.replace

    def fail_on_dim_date(table, *args):
        if table.path.endswith("dim_date"):
            raise InterruptedError
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_dim_date)
        build.append_and_build(spark, data_dir, warehouse.root)

    corrected_row = ("1003", "U91", 160.9, "09/08/2026 09:00:00", "2026-08-10 06:00:00")
    late_row = ("1003", "E10", 100.0, "07/08/2026 23:00:00", "2026-08-10 06:00:00")
    build.append_and_build(
        spark,
        append_raw_files(data_dir, prices_raw=[corrected_row, late_row]),
        warehouse.root,
    )

    assert warehouse.read("bronze", "prices_raw").count() == 15
    assert warehouse.station_history.read().count() == 4
    summary_df = warehouse.read("gold", "daily_price_summary")
    assert_rows(
        summary_df.where("brand = 'Zed'").select("fueltype_name", "avg_price"),
        [("Ethanol", Decimal("1.599")), ("Unleaded", Decimal("1.609"))],
    )
