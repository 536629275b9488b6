"""Station models: current attributes, legal entities and SCD Type 2 history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.addresses import postcode, suburb
from pricemart.functions.geo import valid_coordinates_sql
from pricemart.functions.parsing import normalize_key
from pricemart.operators.history import merge_scd2_history, build_scd2_history
from pricemart.operators.joins import lookup_join
from pricemart.operators.ranking import max_row_per_key

ATTRIBUTES = ("station_name", "brand", "address", "latitude", "longitude")


def listed_codes(stations: DataFrame) -> DataFrame:
    """Return the distinct non-null codes in the staged station list."""
    return stations.select("station_code").where("station_code IS NOT NULL").distinct()


def listed_stations(stations: DataFrame) -> DataFrame:
    """Return the latest row per non-null code, breaking ties by the greatest attribute values."""
    stations_with_code = stations.where("station_code IS NOT NULL")
    return max_row_per_key(
        stations_with_code, ["station_code"], ["loaded_at", *ATTRIBUTES]
    ).drop("loaded_at")


def station_directory(stations: DataFrame) -> DataFrame:
    """Return ``listed_stations`` with suburb and postcode added and invalid coordinates set to null."""
    return listed_stations(stations).select(
        "station_code",
        "station_name",
        "brand",
        "address",
        suburb("address").alias("suburb"),
        postcode("address").alias("postcode"),
        F.expr(f"if({valid_coordinates_sql()}, latitude, NULL) AS latitude"),
        F.expr(f"if({valid_coordinates_sql()}, longitude, NULL) AS longitude"),
    )


def station_entity(stations: DataFrame, brand_entities: DataFrame) -> DataFrame:
    """Join each distinct code, name and brand to the brand's legal entity.

    The join ignores case and padding, so two lookup rows that differ only in case both match.
    Stations without a match are retained and marked ``UNMATCHED``.
    """
    distinct_stations = stations.select(
        "station_code", "station_name", "brand"
    ).distinct()
    lookup = brand_entities.withColumn("brand_key", normalize_key("brand")).drop(
        "brand"
    )
    joined = lookup_join(
        distinct_stations.withColumn("brand_key", normalize_key("brand")),
        lookup,
        ["brand_key"],
        "left",
    )
    return joined.selectExpr(
        *distinct_stations.columns,
        "abn",
        "entity_name AS abr_entity_name",
        "entity_type AS abr_entity_type",
        "coalesce(match_confidence, 'UNMATCHED') AS abr_match_confidence",
        "coalesce(match_method, 'NO_MATCH') AS abr_match_method",
        "coalesce(is_verified_via_live_abr_api, false) AS abr_is_verified_via_live_abr_api",
    )


def station_states(loads: DataFrame) -> DataFrame:
    """Deduplicate to one row per non-null code and load, keeping the row with the greatest attributes."""
    stations_with_code = loads.where("station_code IS NOT NULL")
    return max_row_per_key(
        stations_with_code, ["station_code", "loaded_at"], ATTRIBUTES
    )


def with_latest_load_time(stations: DataFrame) -> DataFrame:
    """Set ``loaded_at`` on every row to the station list's latest load time."""
    return stations.withColumn("loaded_at", stations.agg(F.max("loaded_at")).scalar())


def station_history(
    loads: DataFrame, existing_history: DataFrame | None = None
) -> DataFrame:
    """Build the SCD2 history of each station's name, brand, address and coordinates from staged ``loads``.

    If ``existing_history`` is given, the loads are merged into it. All loads are processed in one
    pass, and reapplying a load is a no-op.
    """
    snapshots = station_states(loads)
    if existing_history is None:
        return build_scd2_history(snapshots, "station_code", ATTRIBUTES, "loaded_at")
    return merge_scd2_history(
        existing_history, snapshots, "station_code", ATTRIBUTES, "loaded_at"
    )


def versions_changed_at(history: DataFrame, change_time: Column) -> DataFrame:
    """Return the versions that started or ended at ``change_time``, labelled with a ``merge_action``.

    The action is ``inserted`` for a first version, ``opened`` for a later one, or ``closed`` if it ended.
    """
    valid_from = F.col("valid_from")
    action = (
        F.when(F.col("valid_to") == change_time, "closed")
        .when(valid_from != change_time, None)
        .when(
            valid_from == F.min(valid_from).over(Window.partitionBy("station_code")),
            "inserted",
        )
        .otherwise("opened")
    )
    return history.withColumn("merge_action", action).where("merge_action IS NOT NULL")
