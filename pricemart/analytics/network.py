"""Station network changes and their effect on prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY
from pricemart.functions.money import CENTS, price_range, rounded_avg
from pricemart.models.prices import DAILY_GRAIN, latest_daily_records
from pricemart.models.stations import ATTRIBUTES, station_states
from pricemart.operators.evaluation import materialize, materialize_if_large
from pricemart.operators.graph import connected_components
from pricemart.operators.joins import join_group_aggregates
from pricemart.operators.series import with_lag


def _with_previous_version(history: DataFrame) -> DataFrame:
    """Add the previous version's attributes as ``old``, dropping each station's first version."""
    version_window = Window.partitionBy("station_code").orderBy("valid_from")
    return (
        history.withColumn("old", F.lag(F.struct(*ATTRIBUTES)).over(version_window))
        .where("old IS NOT NULL")
        .withColumnRenamed("valid_from", "changed_at")
    )


def station_attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per changed attribute and version, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in ATTRIBUTES
    )
    return (
        _with_previous_version(history)
        .selectExpr(
            "station_code",
            "changed_at",
            f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def summary_by_historic_brand(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate daily prices by fuel and brand, using a point-in-time join to the station history.

    Prices that predate a station's first listing use its first brand. To limit join fan-out, the feed
    is first deduplicated to the daily grain; a station has at most one version per station list load.
    """
    version_window = Window.partitionBy("station_code").orderBy("valid_from")
    brand_periods = history.select(
        "station_code",
        "brand",
        F.lag("valid_to").over(version_window).alias("since"),
        "valid_to",
    )
    return (
        latest_daily_records(prices.where("station_code != '' AND fuel_type != ''"))
        .join(brand_periods, "station_code")
        .where(
            "last_updated < since IS NOT TRUE AND last_updated >= valid_to IS NOT TRUE"
        )
        .groupBy("price_date", "fuel_type", "brand")
        .agg(
            F.expr("count(*) AS station_count"),
            rounded_avg("price", CENTS).alias("avg_price"),
            *price_range("price"),
        )
    )


def rebrand_price_effect(
    daily: DataFrame, history: DataFrame, days: int = 7
) -> DataFrame:
    """Compare a station's prices with the market average in the ``days`` before and after a rebrand."""
    prices = materialize(daily.selectExpr(*DAILY_GRAIN, "double(price) AS cents"))
    market_averages = prices.groupBy(*MARKET_DAY).agg(
        F.expr("avg(cents) AS market_cents")
    )
    rebrand_prices = (
        _with_previous_version(history)
        .where("lower(brand) != lower(old.brand)")
        .selectExpr(
            "station_code",
            "changed_at",
            "old.brand AS old_brand",
            "brand AS new_brand",
            f"explode(sequence(-{days:d}, {days:d})) AS shift",
        )
        .withColumn("price_date", F.expr("date_add(to_date(changed_at), shift)"))
        .join(prices, ["station_code", "price_date"])
    )
    return (
        join_group_aggregates(rebrand_prices, market_averages, MARKET_DAY)
        .groupBy("station_code", "changed_at", "fuel_type", "old_brand", "new_brand")
        .agg(
            F.expr("count_if(shift < 0) AS days_before"),
            F.expr("count_if(shift > 0) AS days_after"),
            F.expr(
                "avg(cents / market_cents) FILTER (WHERE shift < 0) AS level_before"
            ),
            F.expr("avg(cents / market_cents) FILTER (WHERE shift > 0) AS level_after"),
        )
        .where("days_before > 0 AND days_after > 0")
    )


def brand_network_churn(loads: DataFrame) -> DataFrame:
    """Count stations, openings, closures, and rebranding gains and losses per load and brand.

    Each listing produces two rows: one in its own load to detect openings and gains, and one in the
    next load to detect closures and losses.
    """
    load_times = loads.select("loaded_at").distinct()
    next_loads = with_lag(
        load_times, [], "loaded_at", "loaded_at", "previous"
    ).selectExpr("previous AS loaded_at", "loaded_at AS next_load")
    listings = station_states(loads).select("station_code", "loaded_at", "brand")
    over_clause = "OVER (PARTITION BY station_code ORDER BY loaded_at)"
    transitions = (
        join_group_aggregates(listings, next_loads, ["loaded_at"], "left")
        .selectExpr(
            "*",
            f"lag(next_load) {over_clause} <=> loaded_at AS was_listed",
            f"lag(brand) {over_clause} <=> brand AS had_brand",
            f"lead(loaded_at) {over_clause} <=> next_load AS stays_listed",
            f"lead(brand) {over_clause} <=> brand AS keeps_brand",
        )
        .selectExpr(
            "brand",
            """stack(2, loaded_at, true, was_listed, had_brand,
                        next_load, false, stays_listed, keeps_brand)
               AS (loaded_at, present, in_both_loads, same_brand)""",
        )
    )
    return (
        transitions.where("loaded_at IS NOT NULL")
        .groupBy("loaded_at", "brand")
        .agg(
            F.expr("count_if(present) AS station_count"),
            F.expr("count_if(present AND NOT in_both_loads) AS opened"),
            F.expr("count_if(NOT present AND NOT in_both_loads) AS closed"),
            F.expr("count_if(present AND in_both_loads AND NOT same_brand) AS gained"),
            F.expr(
                "count_if(NOT present AND in_both_loads AND NOT same_brand) AS lost"
            ),
        )
    )


def site_lineage(loads: DataFrame) -> DataFrame:
    """Group station codes into sites: connected components of codes that ever shared an ID or address.

    Codes that share a value are linked to the smallest such code rather than pairwise, so a
    placeholder address on a million stations creates only a million edges.
    """
    listings = loads.where("station_code IS NOT NULL")
    match_keys = materialize_if_large(
        listings.selectExpr(
            "station_code AS node",
            "stack(2, 'identifier', station_id, 'address', lower(address)) AS (clue, value)",
        )
        .where("value != ''")
        .distinct()
    )
    shared_keys = (
        match_keys.groupBy("clue", "value")
        .agg(F.expr("min(node) AS other"), F.expr("count(*) AS codes"))
        .where("codes > 1")
    )
    components = connected_components(
        join_group_aggregates(match_keys, shared_keys, ["clue", "value"])
    )
    codes = materialize(
        listings.groupBy("station_code")
        .agg(
            F.expr("min(loaded_at) AS first_listed_at"),
            F.expr("max(loaded_at) AS last_listed_at"),
        )
        .join(
            components.withColumnRenamed("node", "station_code"), "station_code", "left"
        )
        .withColumn("component", F.coalesce("component", "station_code"))
    )
    sites = codes.groupBy("component").agg(
        F.expr("min(struct(first_listed_at, station_code)).station_code AS site_id"),
        F.expr("count(*) AS code_count"),
    )
    return join_group_aggregates(codes, sites, ["component"]).select(
        "station_code", "site_id", "code_count", "first_listed_at", "last_listed_at"
    )
