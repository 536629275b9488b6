"""The star schema: a daily price fact table, and dimensions for date, fuel and station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import calendar_parts
from pricemart.functions.keys import date_key, key_text, surrogate_key
from pricemart.functions.money import DOLLARS, exact_mean
from pricemart.models.prices import (
    LOAD_TIME,
    ORIGIN,
    RECENCY,
    SERIES,
    with_dollar_price,
    with_origin,
)
from pricemart.models.stations import ATTRIBUTES
from pricemart.operators.evaluation import is_small, estimate_num_partitions
from pricemart.operators.joins import lookup_join, salted_join, filter_to_known_keys
from pricemart.operators.ranking import max_row_per_key, with_row_number

# Encodes a null price. Exceeds any representable dollar price, measured in tenths of a cent.
_NULL_PRICE_SENTINEL = 10**DOLLARS.precision


def dim_date(daily: DataFrame) -> DataFrame:
    """Build the date dimension from the dates that have a price. Gaps are not filled."""
    dates = daily.select("price_date").distinct()
    keyed_dates = dates.select(date_key("price_date").alias("date_key"), "price_date")
    return keyed_dates.withColumns(calendar_parts("price_date"))


def dim_fuel_type(fuel_types: DataFrame) -> DataFrame:
    """Build the fuel dimension by adding a surrogate key to the lookup. Includes fuels with no prices."""
    return fuel_types.select(
        surrogate_key("fueltype_code").alias("fueltype_key"),
        "fueltype_code",
        "fueltype_name",
        "product_category",
    )


def dim_station(stations: DataFrame, entities: DataFrame) -> DataFrame:
    """Build the station dimension: every staged station with its legal entity and surrogate key.

    Rows are not deduplicated, so that the uniqueness check can report duplicate codes.
    """
    station_attrs = stations.select("station_code", *ATTRIBUTES)
    entity_attrs = entities.drop("station_name", "brand")
    joined = salted_join(
        station_attrs, entity_attrs, ["station_code"], "left", fans_out=True
    )
    return joined.select(surrogate_key("station_code").alias("station_key"), "*")


def station_weights(stations: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the ``dim_station`` row count per key, code, brand and ``abn`` as an aggregation ``weight``.

    A code listed under a thousand names fans out to a million dimension rows. Multiplying the two
    sides' counts avoids that fan-out.
    """
    listing_counts = stations.groupBy("station_code", "brand").agg(
        F.expr("count(*) AS listings")
    )
    entity_counts = entities.groupBy("station_code", "abn").agg(
        F.expr("count(*) AS matches")
    )
    return listing_counts.join(entity_counts, "station_code", "left").select(
        surrogate_key("station_code").alias("station_key"),
        "station_code",
        "brand",
        "abn",
        F.expr("listings * coalesce(matches, 1) AS weight"),
    )


def fct_fuel_price(daily: DataFrame, *keep: str) -> DataFrame:
    """Build the fact table: one row per daily price, with keys computed from its codes and date.

    Unmapped fuels are retained for the relationship check to report. The origin column is included if
    the input has it, or has the load time needed to build it. The columns named in ``keep`` come last.
    """
    if LOAD_TIME in daily.columns:
        daily = with_origin(daily.withColumnRenamed(LOAD_TIME, "loaded_at"))
    return daily.select(
        surrogate_key("station_code", "fuel_type", "price_date").alias("price_key"),
        date_key("price_date").alias("date_key"),
        "station_code",
        surrogate_key("station_code").alias("station_key"),
        surrogate_key("fuel_type").alias("fueltype_key"),
        "price_date",
        "price_per_litre_aud",
        *{ORIGIN}.intersection(daily.columns),
        *keep,
    )


def build_fact_rows(
    latest_prices: DataFrame, codes: DataFrame | None = None
) -> DataFrame:
    """Convert each day's latest prices to fact rows with origin, filtered to station ``codes`` if given."""
    filtered_prices = (
        latest_prices if codes is None else filter_to_known_keys(latest_prices, codes)
    )
    return fct_fuel_price(with_origin(with_dollar_price(filtered_prices)))


def rebuild_from_origin(fact: DataFrame) -> DataFrame:
    """Recompute fact rows from station, date and origin. No-op without an origin column."""
    if ORIGIN not in fact.columns:
        return fact
    return build_fact_rows(fact.select("station_code", "price_date", f"{ORIGIN}.*"))


def upsert_facts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Upsert fact rows using their origins. No key is deleted; an older price never replaces a newer one.

    The result is range-partitioned by date and station, so it can be written without another shuffle.
    """
    combined = stored.unionByName(arrived).select(
        "price_date", "station_code", f"{ORIGIN}.*"
    )
    # Each side is already deduplicated. Range partitioning keeps the stored order, which compresses well.
    partitioned = combined.repartitionByRange("price_date", "station_code")
    return build_fact_rows(
        max_row_per_key(partitioned, ["price_date", *SERIES], RECENCY)
    )


def with_station_rows(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Join facts to all matching station rows. The dimension is salted because duplicate codes skew it."""
    return salted_join(
        stations.drop("station_code"), fact, ["station_key"], fans_out=True
    )


def filter_known_dates(fact: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Return the fact rows whose date is in the date dimension.

    A stored fact can outlive the prices that the dimension is rebuilt from. When both come from the
    same prices, pass None to skip the join.
    """
    return (
        fact
        if dates is None
        else lookup_join(fact, dates.select("date_key"), ["date_key"], "left_semi")
    )


def with_fuel(fact: DataFrame, fuels: DataFrame) -> DataFrame:
    """Join the fact to the fuel dimension, dropping unmapped fuels."""
    return lookup_join(fact, fuels, ["fueltype_key"])


def filter_latest_date(fact: DataFrame) -> DataFrame:
    """Return the latest date's fact rows. The scalar subquery enables partition pruning on a stored fact."""
    return fact.where(F.col("price_date") == fact.agg(F.max("price_date")).scalar())


def price_star_table(
    fact: DataFrame,
    fuels: DataFrame,
    stations: DataFrame,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Join the fact to all dimensions, returning one row per fact row and matching station row."""
    return (
        with_station_rows(with_fuel(filter_known_dates(fact, dates), fuels), stations)
        .withColumns(calendar_parts("price_date"))
        .select(
            "price_key",
            "price_date",
            "year_month",
            "day_name",
            "is_weekend",
            "fueltype_code",
            "fueltype_name",
            "product_category",
            "station_code",
            "station_name",
            "brand",
            "abn",
            "abr_entity_name",
            "price_per_litre_aud",
        )
    )


def with_short_station_key(df: DataFrame) -> DataFrame:
    """Replace the hashed ``station_key`` of fact or station rows with its unhashed key string."""
    return df.withColumn("station_key", key_text("station_code"))


def weighted_star(
    fact: DataFrame,
    fuels: DataFrame,
    stations: DataFrame,
    *columns: str,
    by_station: bool = False,
) -> DataFrame:
    """Build the star join for aggregations that need only the given station ``columns``.

    ``stations`` is the dimension or its ``station_weights``. It is pre-aggregated by key and ``columns``,
    with the row count as ``weight``, so duplicate codes don't fan out the fact.
    Use the result's ``station_key`` only to distinguish stations: it is unhashed if both sides have codes.
    With ``by_station``, a large fact is shuffled once for both the join and a distinct station count.
    """
    if "station_code" in fact.columns and "station_code" in stations.columns:
        fact = with_short_station_key(fact)
        stations = with_short_station_key(stations)
    weight_sql = "sum(weight)" if "weight" in stations.columns else "count(*)"
    weights = stations.groupBy("station_key", *columns).agg(
        F.expr(f"{weight_sql} AS weight")
    )
    if by_station and not is_small(fact):
        return _join_star_by_station(fact, fuels, weights)
    return with_fuel(fact, fuels).join(weights, "station_key")


def _join_star_by_station(
    fact: DataFrame, fuels: DataFrame, weights: DataFrame
) -> DataFrame:
    """Join fuels and station weights to a large fact, repartitioning it by station.

    To reduce shuffle size, fuel and price are packed into one integer and unmapped fuels are dropped first.
    """
    fuel_keys = fuels.selectExpr("0 AS _all", "fueltype_key").distinct()
    fuel_ids = with_row_number(fuel_keys, ["_all"], ["fueltype_key"], "_fuel").drop(
        "_all"
    )
    base = fuel_keys.count() + 1
    packed = F.expr(
        f"coalesce(bigint(price_per_litre_aud * 1000), {_NULL_PRICE_SENTINEL}) * {base} + _fuel"
    )
    fuel_id_sql = f"pmod(_offer, {base})"
    price = F.expr(
        f"nullif((_offer - {fuel_id_sql}) DIV {base}, {_NULL_PRICE_SENTINEL}) * 0.001"
    ).cast(DOLLARS)
    weighted_prices = (
        with_fuel(fact, fuel_ids)
        .withColumn("_offer", packed)
        .drop("fueltype_key", "_fuel", "price_per_litre_aud")
        .repartition(estimate_num_partitions(fact), "station_key")
        .join(weights.hint("shuffle_hash"), "station_key")
        .withColumns(
            {"_fuel": F.expr(fuel_id_sql).cast("int"), "price_per_litre_aud": price}
        )
    )
    return lookup_join(weighted_prices, with_fuel(fuels, fuel_ids), ["_fuel"]).drop(
        "_fuel", "_offer"
    )


def weighted_totals() -> list[Column]:
    """Return the additive ``price_total`` and ``price_count`` aggregates over ``weighted_star``."""
    return [
        F.expr("sum(price_per_litre_aud * weight) AS price_total"),
        F.expr("sum(weight) AS price_count"),
    ]


def weighted_avg_price() -> Column:
    """Return the exact weighted mean price as an aggregate over ``weighted_star``."""
    return exact_mean(
        F.expr("sum(price_per_litre_aud * weight)"), F.sum("weight")
    ).alias("avg_price")
