"""Deduplicate the intraday price feed into per-timestamp, daily and current prices.

Every grain uses the same precedence: latest observation, then latest load (so a later load acts as
a correction), then highest price. Invalid rows are filtered out first, so they never supersede a
valid row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.money import cents_to_dollars
from pricemart.models.staging import coded_prices, valid_prices
from pricemart.models.stations import listed_stations
from pricemart.operators.evaluation import is_small, estimate_num_partitions
from pricemart.operators.joins import hot_key_predicate
from pricemart.operators.ranking import max_row_per_key

SERIES = ("station_code", "fuel_type")
DAILY_GRAIN = (*SERIES, "price_date")
RECENCY = ("last_updated", "loaded_at", "price")
ORIGIN = "_origin"
LOAD_TIME = "_loaded_at"

# Packs station, fuel type and day into one numeric sort key, which sorts much faster than strings.
# It is only used to order rows, so hash collisions between series are harmless.
_PACKED_GRAIN_SQL = """shiftleft(bigint(hash(station_code)), 32)
            | shiftleft(hash(fuel_type) & 65535L, 16)
            | (unix_date(to_date(last_updated)) & 65535L)"""


@dataclass(frozen=True)
class Floods:
    """A predicate matching skewed stations (``test``) and their latest daily records (``winners``).

    Both are None if no station is skewed.
    """

    test: Column | None = None
    winners: DataFrame | None = None


def price_observations(prices: DataFrame) -> DataFrame:
    """Return one price per station, fuel type and timestamp, with source row and distinct price counts."""
    observation_keys = [*SERIES, "last_updated"]
    return max_row_per_key(
        coded_prices(prices),
        observation_keys,
        ["loaded_at", "price"],
        F.expr("min(loaded_at) AS first_loaded_at"),
        F.expr("count(*) AS copies"),
        F.expr("count(DISTINCT price) AS distinct_prices"),
    ).select(*observation_keys, "price", "first_loaded_at", "copies", "distinct_prices")


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest record per station and fuel type, regardless of age, including its load time."""
    return max_row_per_key(coded_prices(prices), SERIES, RECENCY).select(
        *SERIES, "price", "last_updated", "loaded_at"
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the current price per station and fuel type."""
    return latest_prices(prices).drop("loaded_at")


def latest_daily_records(
    prices: DataFrame, by_station: bool = False, floods: Floods | None = None
) -> DataFrame:
    """Return the latest record per station, fuel type and day, including null and empty fuel types.

    With ``by_station``, the output is partitioned by station for downstream joins and aggregations.
    This takes a single pass if precomputed skew information is passed as ``floods``.
    """
    price_date = F.to_date("last_updated")
    if not by_station:
        return max_row_per_key(
            valid_prices(prices).withColumn("price_date", price_date),
            DAILY_GRAIN,
            RECENCY,
        )
    partitioned = _repartition_by_station(prices, floods).withColumns(
        {"_place": F.expr(_PACKED_GRAIN_SQL), "price_date": price_date}
    )
    return max_row_per_key(partitioned, ["_place", *DAILY_GRAIN], RECENCY).drop(
        "_place"
    )


def find_skewed_stations(prices: DataFrame, counts: DataFrame | None = None) -> Floods:
    """Detect skewed station keys, reusing precomputed station ``bucket_counts`` if provided."""
    is_hot_key = hot_key_predicate(prices, "station_code", counts)
    return (
        Floods()
        if is_hot_key is None
        else Floods(is_hot_key, latest_daily_records(prices.where(is_hot_key)))
    )


def _repartition_by_station(prices: DataFrame, floods: Floods | None) -> DataFrame:
    """Repartition valid prices by station, first reducing skewed stations to their latest daily records.

    Other stations are shuffled without pre-aggregation. A task reading large files has far more rows
    than it can sort in memory, and the spill would cost more bytes than sorting would save.
    """
    # This column order compresses best.
    candidates = valid_prices(prices).select(
        "loaded_at", *SERIES, "price", "last_updated"
    )
    floods = floods or find_skewed_stations(prices)
    if floods.test is not None:
        candidates = candidates.where(~floods.test).unionByName(
            floods.winners.select(*candidates.columns)
        )
    return candidates.repartition(estimate_num_partitions(prices), "station_code")


def listed_daily_records(
    prices: DataFrame, stations: DataFrame, floods: Floods | None = None
) -> DataFrame:
    """Inner join the latest daily records to ``stations``, which must have one row per station code.

    A large feed is shuffled once, by station, for both the deduplication and the join.
    """
    if is_small(prices):
        return latest_daily_records(prices).join(stations, "station_code")
    daily_records = latest_daily_records(prices, by_station=True, floods=floods)
    return daily_records.join(stations.hint("shuffle_hash"), "station_code")


def priced_dates(prices: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each distinct ``price_date`` on which a station in ``codes`` has a daily price.

    To avoid shuffling price rows, each station's dates are aggregated into one bitmask per 64 days.
    """
    epoch_day_sql = "unix_date(to_date(last_updated))"
    return (
        valid_prices(prices)
        .groupBy("station_code", F.expr(f"{epoch_day_sql} & -64 AS period"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {epoch_day_sql} & 63)) AS days"))
        .join(codes, "station_code")
        .groupBy("period")
        .agg(F.expr("bit_or(days) AS days"))
        .withColumn("day", F.expr("explode(sequence(0, 63))"))
        .where("getbit(days, day) = 1")
        .selectExpr("date_from_unix_date(period + day) AS price_date")
    )


def with_dollar_price(df: DataFrame) -> DataFrame:
    """Add the price in dollars."""
    return df.withColumn("price_per_litre_aud", cents_to_dollars(F.col("price")))


def with_origin(df: DataFrame) -> DataFrame:
    """Add the ``ORIGIN`` provenance struct, used to compare a stored price with late-arriving records."""
    return df.withColumn(ORIGIN, F.struct(*RECENCY, "fuel_type"))


def daily_prices(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the latest valid price per listed station, fuel type and day, without forward-filling.

    The feed is deduplicated before the join to the station list, so high-volume stations do not skew
    the join and station string columns stay out of the large shuffle.
    """
    return daily_prices_with_load_time(prices, stations).drop(LOAD_TIME)


def daily_prices_with_load_time(
    prices: DataFrame, stations: DataFrame, floods: Floods | None = None
) -> DataFrame:
    """Return ``daily_prices`` in its storage schema, adding ``LOAD_TIME`` to complete the provenance fields."""
    return with_dollar_price(
        listed_daily_records(prices, listed_stations(stations), floods)
    ).select(
        *SERIES,
        "price",
        "price_per_litre_aud",
        "last_updated",
        "brand",
        "station_name",
        "address",
        "latitude",
        "longitude",
        "price_date",
        F.col("loaded_at").alias(LOAD_TIME),
    )
