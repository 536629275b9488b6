"""Tests for profiling published relations: column statistics and per-task data volume."""

import re

import pytest

from pricemart.operators import evaluation
from pricemart.plans import publishing
from tests.builders import make_dataframe, append_raw_files
from tests.comparison import assert_rows, physical_plan
from tests.worked_example import TABLES

SCHEMA = "code string, name string, price decimal(10,2), seen timestamp_ntz, listed boolean, unset int"

# Synthetic data with duplicate rows, nulls, an empty string, and the same value in two columns.
ROWS = [
    ("a", "a", "1.50", "2026-08-09 06:00:00", True, None),
    ("a", "a", "1.50", "2026-08-09 06:00:00", True, None),
    ("A", "", "1.51", "2026-08-09 06:00:00.000001", False, None),
    ("a ", None, None, None, None, None),
    (None, None, None, None, None, None),
]
EXPECTED_STATS = [
    ("code", 5, 1, 3),
    ("name", 5, 2, 2),
    ("price", 5, 2, 2),
    ("seen", 5, 2, 2),
    ("listed", 5, 2, 2),
    ("unset", 5, 5, 0),
]
COLUMNS = [name for name, *_ in EXPECTED_STATS]


@pytest.mark.parametrize("seldom_repeated", [[], ["code", "seen"], COLUMNS])
def test_stats_are_exact_for_any_choice_of_high_cardinality_columns(
    spark, seldom_repeated
):
    assert_rows(
        publishing.column_profile(make_dataframe(spark, SCHEMA, ROWS), seldom_repeated),
        EXPECTED_STATS,
    )
    empty_stats = [(name, 0, 0, 0) for name in COLUMNS]
    assert_rows(
        publishing.column_profile(make_dataframe(spark, SCHEMA, []), seldom_repeated),
        empty_stats,
    )


def test_grouping_key_count_is_bounded_for_wide_tables(spark):
    wide_df = spark.range(10).selectExpr(
        *(f"string(id + {i}) AS text_{i}" for i in range(12))
    )
    key_counts = re.findall(
        r"Keys \[(\d+)\]", physical_plan(publishing.column_profile(wide_df))
    )
    assert max(map(int, key_counts)) == 2


def test_key_and_timestamp_profiling_scales_partitions_with_table_size(
    spark, tmp_path, warehouse, monkeypatch
):
    plans = []
    original_column_profile = publishing.column_profile

    def column_profile_spy(*args):
        plans.append(physical_plan(profile_df := original_column_profile(*args)))
        return profile_df

    monkeypatch.setattr(publishing, "column_profile", column_profile_spy)
    monkeypatch.setattr(evaluation, "INPUT_BYTES_PER_TASK", 150)
    profile_df = publishing.build_and_publish(
        spark, append_raw_files(tmp_path, **TABLES), warehouse.root
    )
    partition_counts = re.findall(
        r"hashpartitioning\(\w+#\d+, (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) > 16
    assert_rows(
        profile_df.where("column_name IN ('price_key', 'last_updated')"),
        [
            ("bronze", "stage_prices", "last_updated", 13, 1, 10),
            ("silver", "daily_prices", "last_updated", 8, 0, 7),
            ("gold", "fct_fuel_price", "price_key", 8, 0, 8),
        ],
    )
