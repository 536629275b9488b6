"""Data quality reports on missing, late and invalid feed records, with suggested repairs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.addresses import postcode
from pricemart.functions.dates import (
    LOOKBACK_DAYS,
    epoch_seconds,
    timestamp_ntz_literal,
)
from pricemart.functions.geo import valid_coordinates_sql
from pricemart.functions.parsing import (
    normalize_station_code,
    normalize_key,
    try_decimal,
)
from pricemart.models.prices import SERIES, latest_daily_records
from pricemart.models.staging import IS_VALID, coded_prices, stage_prices, valid_prices
from pricemart.models.stations import listed_codes
from pricemart.operators.evaluation import materialize
from pricemart.operators.joins import join_group_aggregates, lookup_join


def rejected_prices(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the raw rows that are ineligible for daily prices, unchanged, with a rejection ``reason``."""
    reason_sql = """
        CASE WHEN price IS NULL THEN 'missing_price'
             WHEN price <= 0 THEN 'non_positive_price'
             WHEN last_updated IS NULL THEN 'bad_timestamp'
        END AS reason"""
    raw_cols = ("stationcode", "fueltype", "lastupdated")
    invalid = (
        stage_prices(raw, *raw_cols)
        .selectExpr(*raw.columns, reason_sql)
        .where("reason IS NOT NULL")
    )

    # Join the feed to the unknown codes, which are a small set even when the station list is large.
    keyed_prices = raw.selectExpr(
        "*", "struct(trim(stationcode) AS station_code) AS code"
    )
    known_codes = listed_codes(stations).selectExpr(
        "struct(station_code) AS code", "true AS listed"
    )
    feed_codes = (
        keyed_prices.select("code").distinct().join(known_codes, "code", "left")
    )
    unknown_codes = materialize(feed_codes.where("listed IS NULL"))
    orphans = valid_prices(
        stage_prices(lookup_join(keyed_prices, unknown_codes, ["code"]), *raw_cols)
    )
    return invalid.union(orphans.selectExpr(*raw.columns, "'unknown_station'"))


def load_reconciliation(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the invalid, orphaned, superseded and retained staged rows per load date."""
    grain = [F.expr("to_date(loaded_at) AS load_date"), "station_code"]
    loaded_counts = prices.groupBy(*grain).agg(
        F.expr("count(*) AS loaded"),
        F.expr(f"count_if({IS_VALID}) AS valid"),
        F.expr("0L AS won"),
    )
    latest_counts = (
        latest_daily_records(prices)
        .groupBy(*grain)
        .agg(F.expr("0L AS loaded"), F.expr("0L AS valid"), F.expr("count(*) AS won"))
    )
    return (
        loaded_counts.unionByName(latest_counts)
        .join(
            listed_codes(stations).withColumn("listed", F.lit(True)),
            "station_code",
            "left",
        )
        .groupBy("load_date")
        .agg(
            F.expr("sum(loaded) AS raw_rows"),
            F.expr("sum(loaded - valid) AS invalid_rows"),
            F.expr("sum(if(listed, 0, valid)) AS orphan_rows"),
            F.expr("sum(if(listed, valid - won, 0)) AS superseded_rows"),
            F.expr("sum(if(listed, won, 0)) AS kept_rows"),
        )
    )


def load_volume_alerts(
    raw: DataFrame, as_of: datetime | None = None, weeks: int = 4
) -> DataFrame:
    """Compare hourly row counts with a baseline, from the first load to ``as_of`` or the last load.

    The baseline is the mean for the same hour of the week over the preceding ``weeks``. The status is
    ``missing`` with no rows, ``no_history`` in the first week, ``low`` below half the baseline, ``high``
    above twice the baseline, and ``normal`` otherwise. The first aggregation leaves one row per hour.
    """
    loads = raw.selectExpr("loaded_at", "1 AS rows")
    if as_of:
        sentinel_row = raw.sparkSession.range(1).select(
            timestamp_ntz_literal(as_of), F.lit(0)
        )
        loads = loads.where(F.col("loaded_at") <= timestamp_ntz_literal(as_of)).union(
            sentinel_row
        )
    hour = F.floor(epoch_seconds("loaded_at") / 3600).alias("hour")
    hourly_counts = materialize(loads.groupBy(hour).agg(F.expr("sum(rows) AS rows")))
    # Explode weeks first, so an outlier timestamp centuries away does not create one huge array.
    hour_spine = (
        hourly_counts.agg(F.expr("min(hour) AS first"), F.expr("max(hour) AS last"))
        .selectExpr("explode(sequence(first, last, 7 * 24)) AS week", "last")
        .repartition(raw.sparkSession.sparkContext.defaultParallelism, "week")
        .selectExpr("explode(sequence(week, least(week + 7 * 24 - 1, last))) AS hour")
    )
    baseline_window = (
        Window.partitionBy(F.pmod("hour", 7 * 24))
        .orderBy("hour")
        .rowsBetween(-weeks, -1)
    )
    return (
        hour_spine.join(hourly_counts, "hour", "left")
        .selectExpr("hour", "coalesce(rows, 0) AS loaded_rows")
        .withColumn("usual_rows", F.avg("loaded_rows").over(baseline_window))
        .selectExpr(
            "TIMESTAMP_NTZ'1970-01-01 00:00:00' + hour * INTERVAL 1 HOUR AS hour_start",
            "loaded_rows",
            "usual_rows",
            """CASE WHEN loaded_rows = 0 THEN 'missing'
                    WHEN usual_rows IS NULL THEN 'no_history'
                    WHEN loaded_rows < usual_rows / 2 THEN 'low'
                    WHEN loaded_rows > usual_rows * 2 THEN 'high'
                    ELSE 'normal' END AS status""",
        )
    )


def late_arrival_profile(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Count observations by brand and first-arrival delay in days, with each brand's cumulative share."""
    delay = F.expr(
        "datediff(to_date(first_loaded_at), to_date(last_updated)) AS delay_days"
    )
    brand_window = Window.partitionBy("brand")
    total = F.sum("observations")
    return (
        observations.groupBy("station_code", delay)
        .count()
        .join(directory, "station_code")
        .groupBy("brand", "delay_days")
        .agg(F.expr("sum(count) AS observations"))
        .withColumn(
            "cumulative_share",
            total.over(brand_window.orderBy("delay_days")) / total.over(brand_window),
        )
    )


def change_feed_gaps(prices: DataFrame) -> DataFrame:
    """Find updates made after the first full pull that appear in full pulls but not in the change feed.

    ``prices`` are staged price records with their source ``endpoint``.
    """
    update_keys = [*SERIES, "last_updated", "price"]
    pulled_updates = materialize(
        coded_prices(prices)
        .groupBy(*update_keys)
        .agg(
            F.expr(
                "min(loaded_at) FILTER (WHERE endpoint = 'prices') AS first_pulled_at"
            ),
            F.expr("bool_or(endpoint = 'prices_new') AS announced"),
        )
        .where("first_pulled_at IS NOT NULL")
    )
    first_pull = pulled_updates.agg(F.min("first_pulled_at")).scalar()
    return (
        pulled_updates.where("NOT announced")
        .where(F.col("last_updated") > first_pull)
        .drop("announced")
    )


def unmapped_fuel_codes(
    prices: DataFrame, source_fuels: DataFrame, fuel_types: DataFrame
) -> DataFrame:
    """Find fuel codes in the price feed or source fuel list that are missing from the lookup table."""
    feed_codes = prices.groupBy("fuel_type").agg(
        F.expr("count(*) AS price_rows"),
        F.expr("count(DISTINCT station_code) AS station_count"),
    )
    source_codes = source_fuels.groupBy(F.trim("code").alias("fuel_type")).agg(
        F.expr("true AS in_source_list"), F.expr("max(name) AS source_name")
    )
    return (
        source_codes.join(feed_codes, "fuel_type", "full")
        .where("fuel_type != ''")
        .join(
            fuel_types.selectExpr("fueltype_code AS fuel_type"),
            "fuel_type",
            "left_anti",
        )
        .fillna({"in_source_list": False, "price_rows": 0, "station_count": 0})
    )


def orphan_code_repair(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unlisted station codes in the price feed, suggesting a listed code on a unique normalized match."""
    known_codes = listed_codes(stations)
    normalized_code = normalize_station_code("station_code").alias("loose")
    candidates = (
        known_codes.groupBy(normalized_code)
        .agg(F.expr("count(*) AS candidates"), F.expr("min(station_code) AS candidate"))
        .where("loose != ''")
    )
    return (
        prices.where("station_code IS NOT NULL")
        .groupBy("station_code")
        .agg(F.expr("count(*) AS price_rows"))
        .join(known_codes, "station_code", "left_anti")
        .select("station_code", "price_rows", normalized_code)
        .join(candidates, "loose", "left")
        .selectExpr(
            "station_code",
            "price_rows",
            "coalesce(candidates, 0) AS candidates",
            "if(candidates = 1, candidate, NULL) AS suggested_code",
        )
    )


def coordinate_repair(raw: DataFrame) -> DataFrame:
    """Return raw station rows with unusable coordinates, with the ``fault`` and a suggested repair.

    Decimal commas and swapped coordinates are corrected. Unrecoverable coordinates are imputed with
    the centroid of the other stations in the postcode, if there are any.
    """
    parsed = raw.select(
        F.trim("code").alias("station_code"),
        "latitude",
        "longitude",
        postcode(F.trim("address")).alias("postcode"),
        try_decimal(F.translate("latitude", ",", ".")).alias("north"),
        try_decimal(F.translate("longitude", ",", ".")).alias("east"),
    )
    fault_sql = f"""
        CASE WHEN {valid_coordinates_sql("north", "east")}
                  THEN if(contains(latitude || longitude, ','), 'decimal_comma', NULL)
             WHEN {valid_coordinates_sql("east", "north")} THEN 'swapped'
             WHEN latitude IS NULL OR longitude IS NULL OR north = 0 AND east = 0 THEN 'unknown'
             ELSE 'unreadable' END"""
    classified = materialize(parsed.withColumn("fault", F.expr(fault_sql)))
    # Use the circular mean of longitudes to handle postcodes that cross the antimeridian.
    mean_longitude = "degrees(atan2(avg(sin(radians(east))), avg(cos(radians(east)))))"
    centroids = (
        classified.where("fault IS NULL")
        .groupBy("postcode")
        .agg(
            F.expr("avg(double(north)) AS centre_north"),
            F.expr(f"{mean_longitude} AS centre_east"),
        )
    )
    return join_group_aggregates(
        classified.where("fault IS NOT NULL"), centroids, ["postcode"], "left"
    ).selectExpr(
        "station_code",
        "latitude",
        "longitude",
        "fault",
        "decode(fault, 'decimal_comma', north, 'swapped', east, centre_north) AS suggested_latitude",
        "decode(fault, 'decimal_comma', east, 'swapped', north, centre_east) AS suggested_longitude",
    )


def station_freshness(
    directory: DataFrame,
    current_prices: DataFrame,
    today: date,
    stale_after_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Classify each listed station's prices as ``fresh``, ``stale`` or ``never`` received."""
    age_days = f"datediff(DATE'{today}', to_date(last_updated))"
    activity = current_prices.groupBy("station_code").agg(
        F.expr("max(last_updated) AS last_updated"),
        F.expr("count(*) AS fuel_count"),
        F.expr(f"count_if({age_days} > {stale_after_days:d}) AS stale_fuels"),
    )
    return directory.join(activity, "station_code", "left").selectExpr(
        "station_code",
        "brand",
        "last_updated",
        f"{age_days} AS age_days",
        "coalesce(fuel_count, 0) AS fuel_count",
        "coalesce(stale_fuels, 0) AS stale_fuels",
        f"""CASE WHEN last_updated IS NULL THEN 'never'
                 WHEN {age_days} > {stale_after_days:d} THEN 'stale'
                 ELSE 'fresh' END AS status""",
    )


def brand_fuzzy_match(
    directory: DataFrame, brand_entities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each station to the closest lookup brand, if any, within Levenshtein distance ``max_edits``.

    Each distinct spelling is matched once, only against brands within ``max_edits`` of its length.
    """
    stations = directory.select(
        "station_code", "brand", normalize_key("brand").alias("spelling")
    )
    spellings = stations.where("spelling != ''").selectExpr(
        "spelling", "length(spelling) AS length"
    )
    lookup = brand_entities.withColumn("known", normalize_key("brand")).selectExpr(
        "brand AS matched_brand",
        "abn",
        "known",
        f"explode(sequence(length(known) - {max_edits:d}, length(known) + {max_edits:d})) AS length",
    )
    best_matches = (
        spellings.distinct()
        .join(lookup, "length")
        .withColumn("edit_distance", F.levenshtein("spelling", "known"))
        .where(f"edit_distance <= {max_edits:d}")
        .groupBy("spelling")
        .agg(F.expr("min(struct(edit_distance, matched_brand, abn)) AS nearest"))
    )
    return lookup_join(stations, best_matches, ["spelling"], "left").select(
        "station_code",
        "brand",
        "nearest.matched_brand",
        "nearest.abn",
        "nearest.edit_distance",
    )
