"""Register warehouse relations in the catalog so that any SQL client can query their current data.

Each relation is exposed as a view in the session catalog, such as ``gold.fct_fuel_price``. The views
persist if the catalog is backed by a metastore; otherwise they last only for the session.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import LOOKBACK_DAYS
from pricemart.models import staging
from pricemart.operators.evaluation import (
    literal_dataframe,
    estimate_num_partitions,
    union_all,
)
from pricemart.plans.build import RELATIONS, append_and_build
from pricemart.sources.tables import create_or_replace_view
from pricemart.sources.warehouse import Warehouse

__all__ = ["build_and_publish"]

_STAGED_COLUMNS = {
    "stage_stations": staging.STATION_COLUMNS,
    "stage_prices": staging.PRICE_COLUMNS,
}

# Columns that are mostly unique within a file: the fact key, and timestamps in data clustered by station.
_HIGH_CARDINALITY_COLUMNS = {
    "fct_fuel_price": ("price_key",),
    "daily_prices": ("last_updated",),
}

_PROFILE_SCHEMA = (
    "layer string, relation_name string, column_name string, "
    "row_count bigint, null_count bigint, distinct_count bigint"
)


def register_relations(warehouse: Warehouse) -> None:
    """Register a catalog view per relation. Requires stored raw tables; later writes refresh the views."""
    for relation in RELATIONS.values():
        table_name = relation.inputs[0] if relation.kept_as == "view" else relation.name
        warehouse.table(relation.layer, table_name).publish_as(
            f"{relation.layer}.{table_name}"
        )
        if relation.kept_as == "view":
            view_name = f"{relation.layer}.{relation.name}"
            columns = _STAGED_COLUMNS[relation.name]
            create_or_replace_view(
                warehouse.spark, view_name, columns, f"{relation.layer}.{table_name}"
            )


def column_profile(rows: DataFrame, seldom_repeated: Collection[str] = ()) -> DataFrame:
    """Return exact row, null and distinct counts for each ``column_name``.

    Each column is scanned once and partially aggregated before the shuffle. For the high-cardinality
    columns in ``seldom_repeated`` that would buffer nearly every value, so they are repartitioned first.
    """
    low_cardinality_cols = [
        name for name in rows.columns if name not in seldom_repeated
    ]
    # Double the partitions: repartitioned values are buffered in both the partial and final aggregates.
    high_cardinality_profiles = [
        _profile_columns(rows.select(name), 2 * estimate_num_partitions(rows))
        for name in seldom_repeated
    ]
    return union_all(
        [
            _profile_columns(rows.select(low_cardinality_cols)),
            *high_cardinality_profiles,
        ]
        if low_cardinality_cols
        else high_cardinality_profiles
    )


def _cells(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the column index in ``place`` and one value column per data type.

    Only the value column matching the cell's type is populated.
    """
    distinct_types = list(dict.fromkeys(dtype for _, dtype in rows.dtypes))
    stack_args = (
        f"{index}, "
        + ", ".join(
            f"`{name}`" if dtype == column_type else "NULL" for dtype in distinct_types
        )
        for index, (name, column_type) in enumerate(rows.dtypes)
    )
    stacked = rows.selectExpr(f"stack({len(rows.columns)}, {', '.join(stack_args)})")
    return stacked.withColumnRenamed("col0", "place")


def _profile_columns(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Profile all columns in one pass, first repartitioning by value if ``num_partitions`` is given."""
    unpivoted = _cells(rows)
    value_cols = unpivoted.columns[1:]
    if num_partitions:
        unpivoted = unpivoted.repartition(num_partitions, *value_cols)
    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in value_cols)
    counts = (
        unpivoted.groupBy("place", *value_cols)
        .count()
        .selectExpr("place", f"{is_null} AS is_null", "count")
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE place = {index}), 0) AS row_count"
            ),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE place = {index} AND is_null), 0) AS null_count"
            ),
            F.expr(f"count_if(place = {index} AND NOT is_null) AS distinct_count"),
        )
        for index, name in enumerate(rows.columns)
    )
    return counts.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def build_and_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the daily build, register its relations as catalog views, and profile each view's columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    append_and_build(spark, data_dir, warehouse.root, run_date, lookback_days)
    register_relations(warehouse)
    # Profile one relation at a time: Spark would replan a union of all profiles after each of its many stages.
    profiles = []
    for relation in RELATIONS.values():
        profile = column_profile(
            spark.table(f"{relation.layer}.{relation.name}"),
            _HIGH_CARDINALITY_COLUMNS.get(relation.name, ()),
        )
        relation_fields = {"layer": relation.layer, "relation_name": relation.name}
        profiles += [relation_fields | row.asDict() for row in profile.collect()]
    return literal_dataframe(spark, profiles, _PROFILE_SCHEMA)
