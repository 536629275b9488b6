"""Shuffles of the large tables exclude hashed keys, avoid redundant copies and move each row only once."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from pricemart.models import prices, reports, star
from pricemart.models.mart import Mart
from pricemart.operators import evaluation, joins
from pricemart.plans import build, incremental, marts, quality, revisions
from pricemart.streaming import marts as live_marts
from pricemart.streaming import monitors
from tests.builders import make_dataframe, append_raw_files
from tests.comparison import (
    assert_rows,
    physical_plan,
    collect_sorted_rows,
    capture_write_plans,
)
from tests.worked_example import TABLES


def shuffle_descriptions(plans: list[str]) -> list[str]:
    """Return the input columns and arguments of every Exchange node in the plans."""
    return re.findall(r"\(\d+\) Exchange\n(.*\n.*)", "\n".join(plans))


def station_shuffle_partition_counts(plans: list[str]) -> list[int]:
    """Return the partition count of each shuffle by station that AQE cannot coalesce."""
    pattern = r"hashpartitioning\(station_\w+#\d+, (\d+)\), REPARTITION_BY_NUM"
    return [
        int(count)
        for count in re.findall(pattern, "".join(shuffle_descriptions(plans)))
    ]


def shuffles_category_with_prices(plans: list[str]) -> bool:
    """Return whether any shuffle includes the fuel category on individual price rows."""
    return any(
        "product_category" in shuffle and "station_key" in shuffle
        for shuffle in shuffle_descriptions(plans)
    )


def delta_encoded_columns(df) -> set[str]:
    """Return the string columns that use DELTA_BYTE_ARRAY encoding in the largest input file."""
    footers = (
        pq.read_metadata(file.removeprefix("file://")) for file in df.inputFiles()
    )
    columns = (
        max(footers, key=lambda footer: footer.num_rows)
        .row_group(0)
        .to_dict()["columns"]
    )
    return {
        column["path_in_schema"]
        for column in columns
        if "DELTA_BYTE_ARRAY" in column["encodings"]
    }


@pytest.fixture
def large_feed(tmp_path, monkeypatch) -> str:
    """Write the worked example and patch the size checks so prices count as large while lookups stay small."""
    for module in (prices, star):
        monkeypatch.setattr(module, "is_small", lambda df: False, raising=False)
    monkeypatch.setattr(evaluation, "INPUT_BYTES_PER_TASK", 150, raising=False)
    return append_raw_files(tmp_path / "feeds", **TABLES)


def test_refresh_hashes_keys_after_shuffles(spark, tmp_path, warehouse):
    data_dir = append_raw_files(tmp_path, **TABLES)
    with capture_write_plans() as plans:
        incremental.update_fact(spark, data_dir, warehouse.root)
        plans.append(
            physical_plan(incremental.refresh_fact(spark, data_dir, warehouse.root))
        )
    assert shuffle_descriptions(plans) and not re.search(
        "_key", "".join(shuffle_descriptions(plans))
    )
    assert all(
        file.endswith(".zstd.parquet") for file in warehouse.fact.read().inputFiles()
    )


def test_daily_prices_add_origin_after_station_join(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mart = Mart.over(session, append_raw_files(tmp_path, **TABLES))
    shuffles = shuffle_descriptions(
        [physical_plan(prices.daily_prices_with_load_time(mart.prices, mart.stations))]
    )
    assert shuffles and not re.search("_origin|price_per_litre_aud", "".join(shuffles))


def test_summary_joins_stations_without_hashing_station_codes(spark, tmp_path):
    mart = Mart.over(spark, append_raw_files(tmp_path, **TABLES))
    plan = physical_plan(
        reports.daily_price_summary(
            mart.fact, mart.dim_fuel_type, mart.weighted_stations
        )
    )
    assert "station_key" in plan and not re.search(
        r"md5\([^\n]{0,120}station_code", plan
    )


def test_streaming_summary_scales_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_marts, "SUMMARY_ROWS_PER_TASK", 2)
    # Synthetic data: one price for each of 200 stations.
    raw_prices = [
        (code, "U91", 180, "05/03/2024 10:30:00", "2024-03-05 11:00")
        for code in range(200)
    ]
    with capture_write_plans() as plans:
        live_marts.stream_daily_summary(
            spark, append_raw_files(tmp_path, **(TABLES | {"prices_raw": raw_prices}))
        )
    assert re.search(r"hashpartitioning\(station_key#\d+, 101\)", plans[-1])


def test_jump_alerts_reuse_arrivals_exchange(spark, tmp_path):
    arrivals = monitors.deduplicate_by_first_arrival(
        Mart.over(spark, append_raw_files(tmp_path, **TABLES)).prices
    )
    jumps = monitors.detect_price_jumps(arrivals, percent=0)
    jumps.collect()
    assert re.search(r"ReusedExchange.*\nOutput.*quote", physical_plan(jumps))


def test_uniqueness_check_does_not_materialize_all_fact_keys(spark, tmp_path):
    with capture_write_plans() as plans:
        quality.check_unique(spark, append_raw_files(tmp_path, **TABLES))
    (feed_plan,) = (plan for plan in plans if "prices_raw" in plan)
    assert "price_key" not in feed_plan


def test_rebuild_after_lookups_does_not_shuffle_lookup_attributes(
    spark, large_feed, warehouse
):
    build.Build(Mart.over(spark, large_feed).feeds, warehouse).store_all()
    with capture_write_plans() as plans:
        revisions.rebuild_after_lookups(spark, warehouse.root)
    assert len(
        station_shuffle_partition_counts(plans)
    ) == 1 and not shuffles_category_with_prices(plans)


def test_fact_keys_use_delta_encoding(spark, tmp_path):
    fact = marts.fct_fuel_price(spark, append_raw_files(tmp_path, **TABLES))
    assert delta_encoded_columns(fact) >= {"price_key", "station_code", "station_key"}


def test_relationship_check_does_not_shuffle_prices(spark, large_feed, warehouse):
    marts.fct_fuel_price(spark, large_feed, warehouse.root)
    with capture_write_plans() as plans:
        orphans = quality.check_stored_fact(spark, large_feed, warehouse.root)
    assert "last_updated" not in "".join(shuffle_descriptions(plans))
    assert delta_encoded_columns(orphans) >= {"price_key", "station_code"}
    assert_rows(
        orphans.select("column_name", "station_code"), [("fueltype_key", "1003")]
    )


def test_streaming_fact_deduplicates_and_joins_stations_in_one_shuffle(
    spark, large_feed, warehouse
):
    with capture_write_plans() as plans:
        live_marts.stream_daily_fact(spark, large_feed, warehouse.root)
    assert len(station_shuffle_partition_counts(plans)) == 1
    append_raw_files(
        large_feed,
        prices_raw=[("1001", "U91", 171, "09/08/2026 23:00:00", "2026-08-10 06:00")],
    )
    with capture_write_plans() as plans:
        fact = live_marts.stream_daily_fact(spark, large_feed, warehouse.root)
    assert "REBALANCE" not in plans[-1]
    assert (fact.count(), fact.where("price_per_litre_aud = 1.71").count()) == (6, 1)


def test_feed_is_sorted_only_after_repartitioning(spark, tmp_path):
    staged = Mart.over(spark, append_raw_files(tmp_path, **TABLES)).prices
    latest = prices.latest_daily_records(staged, by_station=True)
    plan_nodes = re.findall(
        r"^\(\d+\) (Sort|Exchange)$", physical_plan(latest), re.MULTILINE
    )
    assert plan_nodes.count("Sort") == 1 and plan_nodes[-2:] == ["Exchange", "Sort"]
    assert_rows(latest, collect_sorted_rows(prices.latest_daily_records(staged)))


def test_shuffle_by_station_preserves_prices_and_fuel_types(spark, monkeypatch):
    # Synthetic data: boundary prices, and duplicate, null or unmapped fuel keys.
    amounts = (None, "0", "0.001", "-0.001", "1.799", "999999999.999", "-999999999.999")
    fact_rows = [
        ("s", fuel, amount)
        for fuel in ("a", "b", "c", "unmapped", None)
        for amount in amounts
    ]
    fuel_rows = [
        ("a", "Unleaded"),
        ("b", "Diesel"),
        ("b", "Gas oil"),
        ("c", None),
        (None, "Unknown"),
    ]
    fact = make_dataframe(
        spark,
        "station_key string, fueltype_key string, price_per_litre_aud decimal(12,3)",
        fact_rows,
    )
    fuels = evaluation.materialize(
        make_dataframe(spark, "fueltype_key string, fueltype_name string", fuel_rows)
    )
    stations = make_dataframe(
        spark, "station_key string, brand string", [("s", "Acme"), ("s", "Acme")]
    )
    expected = star.weighted_star(fact, fuels, stations, "brand")
    monkeypatch.setattr(star, "is_small", lambda df: False)
    for small_bytes in (evaluation.SMALL_BYTES, -1):
        monkeypatch.setattr(evaluation, "SMALL_BYTES", small_bytes)
        repartitioned = star.weighted_star(
            fact, fuels, stations, "brand", by_station=True
        )
        assert sorted(repartitioned.dtypes) == sorted(expected.dtypes)
        assert_rows(
            repartitioned.select(*expected.columns), collect_sorted_rows(expected)
        )


def test_hot_key_is_detected_without_counting_every_station(
    spark, tmp_path, monkeypatch
):
    key_counts, count_salts = [], joins._count_salts

    def spy_count_salts(df, key, rows_per_salt):
        key_counts.append(df.select(key).distinct().count())
        return count_salts(df, key, rows_per_salt)

    monkeypatch.setattr(joins, "_count_salts", spy_count_salts)
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 100)
    # Synthetic data: one price for each of 60,000 stations, plus 200 more for a single hot key.
    station_prices = [(code, 180) for code in range(60_000)] + [
        (5, price) for price in range(1, 201)
    ]
    raw_prices = [
        (code, "U91", price, "05/03/2024 10:30:00", "2024-03-05 11:00")
        for code, price in station_prices
    ]
    staged = Mart.over(spark, append_raw_files(tmp_path, prices_raw=raw_prices)).prices
    hot_rows = collect_sorted_rows(
        staged.where(joins.hot_key_predicate(staged, "station_code")).select(
            "station_code"
        )
    )
    assert hot_rows.count(("5",)) == 201 and len(hot_rows) < 220
    assert max(key_counts) < 60_000 / 3
    latest_price_counts = (
        prices.latest_daily_records(staged, by_station=True).groupBy("price").count()
    )
    assert_rows(latest_price_counts, [(180, 59_999), (200, 1)])
