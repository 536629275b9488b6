"""Price lookups by station, by radius around a point, and by named location.

Each function processes a whole table of requests. Many requests are identical, so each distinct
query is evaluated once and its results are joined back to the requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import timestamp_ntz_literal
from pricemart.functions.geo import haversine_km
from pricemart.functions.parsing import try_double
from pricemart.models.prices import RECENCY, SERIES
from pricemart.models.staging import coded_prices
from pricemart.operators.evaluation import materialize, materialize_if_large
from pricemart.operators.joins import join_group_aggregates, lookup_join, salted_join
from pricemart.operators.neighbours import SpatialAggregator
from pricemart.operators.ranking import max_row_per_key, with_row_number
from pricemart.operators.series import with_running_max
from pricemart.operators.spatial import radius_join

_SEARCH_COLUMNS = ("fuel_type", "from_latitude", "from_longitude", "radius_km")
_DESCENDING = "lower(trim(sortascending)) <=> 'false'"
_STATION_RESPONSE_COLUMNS = ("request_id", *SERIES, "price", "last_updated")


def prices_for_station(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Return all current prices for each requested station, even if it is not in the station list."""
    parsed_requests = requests.selectExpr(
        "request_id", "trim(stationcode) AS station_code"
    )
    return lookup_join(parsed_requests, current, ["station_code"]).select(
        *_STATION_RESPONSE_COLUMNS
    )


def prices_for_station_as_of(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return point-in-time prices for each station request, using the staged prices loaded by request time.

    The as-of join unions loads and requests into one timeline per station and fuel type, then carries
    the latest price forward with a running max. This avoids joining each request to all earlier prices.
    """
    parsed_requests = requests.selectExpr(
        "request_id", "trim(stationcode) AS station_code", "requested_at AS moment"
    )
    # Loads after a station's last request can be dropped, and those before its first can be collapsed.
    # Apply the global request time bounds first to reduce the feed before the join.
    bounds = [F.expr("min(moment) AS first"), F.expr("max(moment) AS last")]
    start_time, end_time = map(
        timestamp_ntz_literal, parsed_requests.agg(*bounds).first()
    )
    pruned_prices = _latest_prices_per_load(coded_prices(prices), start_time, end_time)
    prices_with_bounds = pruned_prices.join(
        parsed_requests.groupBy("station_code").agg(*bounds), "station_code"
    )
    loads = materialize(
        _latest_prices_per_load(prices_with_bounds, F.col("first"), F.col("last"))
    )
    request_times = parsed_requests.select("station_code", "moment").distinct()
    queries = lookup_join(
        request_times, loads.select(*SERIES).distinct(), ["station_code"]
    )
    price_events = loads.select(*SERIES, "moment", F.struct(*RECENCY).alias("loaded"))
    timeline = price_events.unionByName(queries, allowMissingColumns=True)
    results = (
        with_running_max(
            timeline, SERIES, ["moment"], "loaded", "known", inclusive=True
        )
        .where("loaded IS NULL AND known IS NOT NULL")
        .select(*SERIES, "moment", "known.price", "known.last_updated")
    )
    return salted_join(parsed_requests, results, ["station_code", "moment"]).select(
        *_STATION_RESPONSE_COLUMNS
    )


def _latest_prices_per_load(
    prices: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    """Return the latest price per station, fuel type and load up to ``end_time``.

    Load times before ``start_time`` are clamped to it.
    """
    bounded_prices = prices.where(F.col("loaded_at") <= end_time).withColumn(
        "moment", F.greatest("loaded_at", start_time)
    )
    return max_row_per_key(bounded_prices, [*SERIES, "moment"], RECENCY)


def parse_nearby_requests(requests: DataFrame) -> DataFrame:
    """Add typed search columns and a ``problem`` column holding the validation error, if any."""
    validation_sql = """
        CASE WHEN abs(from_latitude) <= 90 IS NOT TRUE THEN 'bad_latitude'
             WHEN abs(from_longitude) <= 180 IS NOT TRUE THEN 'bad_longitude'
             WHEN (radius_km >= 0 AND radius_km < double('inf')) IS NOT TRUE THEN 'bad_radius'
        END"""
    return requests.withColumns(
        {
            "fuel_type": F.trim("fueltype"),
            "from_latitude": try_double("latitude"),
            "from_longitude": try_double("longitude"),
            "radius_km": try_double("radius"),
            "by_distance": F.expr("lower(trim(sortby)) <=> 'distance'"),
            "descending": F.expr(_DESCENDING),
        }
    ).withColumn("problem", F.expr(validation_sql))


def invalid_nearby_requests(requests: DataFrame) -> DataFrame:
    """Return requests with invalid coordinates or radius, with their original columns plus ``problem``."""
    invalid_requests = parse_nearby_requests(requests).where("problem IS NOT NULL")
    return invalid_requests.select(*requests.columns, "problem")


def prices_nearby(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return all offers for the requested fuel type within the radius, ranked in the requested order.

    ``offers`` are current prices joined to the station directory.
    """
    query_keys = [*_SEARCH_COLUMNS, "by_distance", "descending"]
    valid_requests = parse_nearby_requests(requests).where("problem IS NULL")
    parsed_requests = materialize(valid_requests.select("request_id", *query_keys))
    output_columns = ["station_name", "brand", "price", "last_updated", "distance_km"]
    matches = radius_join(
        parsed_requests.select(*query_keys).distinct(), offers, ["fuel_type"]
    )
    return _join_ranked_matches(
        parsed_requests,
        query_keys,
        matches,
        "if(by_distance, distance_km, double(price))",
        output_columns,
    )


def index_offers(offers: DataFrame) -> SpatialAggregator:
    """Build a spatial index of the offer count and cheapest offer for each fuel type."""
    offer = F.struct("price", "station_code", "latitude", "longitude")
    offers_by_location = (
        offers.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy("latitude", "longitude", "fuel_type")
        .agg(F.expr("count(*) AS matches"), F.min(offer).alias("cheapest"))
    )
    return SpatialAggregator(
        offers_by_location, ["fuel_type"], matches=F.sum, cheapest=F.min
    )


def cheapest_nearby(requests: DataFrame, offers: SpatialAggregator) -> DataFrame:
    """Return one row per nearby request with its ``status``, match count and cheapest match."""
    parsed_requests = parse_nearby_requests(requests).select(
        "request_id", "problem", *_SEARCH_COLUMNS
    )
    queries = (
        parsed_requests.where("problem IS NULL").select(*_SEARCH_COLUMNS).distinct()
    )
    distance = haversine_km(
        "from_latitude", "from_longitude", "cheapest.latitude", "cheapest.longitude"
    )
    results = offers.within(queries).withColumn("distance_km", distance)
    return salted_join(parsed_requests, results, _SEARCH_COLUMNS, "left").selectExpr(
        "request_id",
        """CASE WHEN problem IS NOT NULL THEN 'invalid'
                WHEN matches IS NULL THEN 'no_match'
                ELSE 'answered' END AS status""",
        "coalesce(matches, 0) AS match_count",
        "cheapest.station_code",
        "cheapest.price",
        "distance_km",
    )


def prices_for_location(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return all offers for the requested fuel type in a postcode or suburb, ranked by price."""
    query_keys = ["place", "fuel_type", "descending"]
    parsed_requests = requests.selectExpr(
        "request_id",
        "lower(trim(namedlocationid)) AS place",
        "trim(fueltype) AS fuel_type",
        f"{_DESCENDING} AS descending",
    )
    place = F.expr("explode(array_distinct(array_compact(array(postcode, suburb))))")
    offers_by_place = materialize_if_large(offers).withColumn("place", place)
    matches = join_group_aggregates(
        offers_by_place,
        parsed_requests.select(*query_keys).distinct(),
        ["place", "fuel_type"],
    )
    output_columns = ["station_name", "brand", "address", "price", "last_updated"]
    return _join_ranked_matches(
        parsed_requests, query_keys, matches, "price", output_columns
    )


def _join_ranked_matches(
    requests: DataFrame,
    query_keys: Sequence[str],
    matches: DataFrame,
    sort_by: str,
    output_columns: Sequence[str],
) -> DataFrame:
    """Rank each query's matches, breaking ties by station code, and join them back to the requests."""
    sortable_matches = matches.selectExpr(
        *query_keys,
        "station_code",
        *output_columns,
        f"if(descending, -1, 1) * {sort_by} AS sort_value",
    )
    ranked_matches = with_row_number(
        sortable_matches, query_keys, ["sort_value", "station_code"], "position"
    )
    return salted_join(requests, ranked_matches, query_keys, fans_out=True).select(
        "request_id", "station_code", "position", *output_columns
    )
