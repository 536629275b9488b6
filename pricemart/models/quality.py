"""Data quality checks for the warehouse's relations, and queries that list their failures."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from pricemart.operators.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    not_null,
    explode_null_columns,
    orphan_rows,
    relationship,
    duplicate_values,
    unique,
)
from pricemart.operators.evaluation import union_all

# Checks that run in every build, ordered by layer.
CHECKS = (
    *not_null("stage_stations", "station_code"),
    unique("stage_stations", "station_code"),
    *not_null("stage_prices", "station_code", "fuel_type", "price", "last_updated"),
    *not_null("fuel_types", "fueltype_code"),
    unique("fuel_types", "fueltype_code"),
    *not_null("brand_entities", "brand", "is_verified_via_live_abr_api"),
    unique("brand_entities", "brand"),
    *not_null("station_entity", "station_code", "abr_match_confidence"),
    *not_null("dim_station", "station_key", "station_code", "abr_match_confidence"),
    unique("dim_station", "station_key"),
    *not_null("dim_fuel_type", "fueltype_code"),
    *not_null(
        "fct_fuel_price",
        "station_key",
        "fueltype_key",
        "date_key",
        "price_per_litre_aud",
    ),
    relationship("fct_fuel_price", "station_key", "dim_station"),
    relationship("fct_fuel_price", "fueltype_key", "dim_fuel_type"),
    relationship("fct_fuel_price", "date_key", "dim_date"),
    *not_null(
        "daily_price_summary", "price_date", "fueltype_name", "brand", "avg_price"
    ),
    *not_null("price_movement", "price_date", "fueltype_name", "avg_price"),
    *not_null("station_coverage", "brand", "station_count", "fuel_types_offered"),
    unique("station_coverage", "brand"),
    *not_null(
        "cheapest_station", "fueltype_name", "station_name", "price_per_litre_aud"
    ),
)

# Shuffles the entire fact table, so it runs on demand rather than in every build.
FACT_KEY_CHECK = unique("fct_fuel_price", "price_key")


def checks_on(
    relation_names: Collection[str], available: Collection[str] = ()
) -> list[Check]:
    """Return the checks for the given relations, skipping relationship checks whose parent is not ``available``."""
    return [
        check
        for check in CHECKS
        if check.relation_name in relation_names
        and (check.parent is None or check.parent in available)
    ]


def failing_not_null(relation_name: str, df: DataFrame) -> DataFrame:
    """Return the rows that fail the relation's not-null checks, once per failed check."""
    columns = [
        check.column_name
        for check in checks_on([relation_name])
        if check.check_type == NOT_NULL
    ]
    return explode_null_columns(df, columns)


def failing_unique(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return duplicate values and their counts for the uniqueness checks in ``checks``."""
    return union_all(
        [
            duplicate_values(
                relations[check.relation_name], check.column_name
            ).selectExpr(
                f"'{check.relation_name}' AS relation_name",
                f"'{check.column_name}' AS column_name",
                f"string({check.column_name}) AS repeated_value",
                "occurrences",
            )
            for check in checks
            if check.check_type == UNIQUE
        ]
    )


def failing_relationships(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return orphaned fact rows, once per foreign key that is missing from its dimension."""
    return union_all(
        [
            orphan_rows(fact, check.column_name, dimensions[check.parent]).selectExpr(
                f"'{check.column_name}' AS column_name",
                f"string({check.column_name}) AS missing_key",
                "price_key",
                "station_code",
                "price_date",
            )
            for check in CHECKS
            if check.check_type == RELATIONSHIPS
        ]
    )
