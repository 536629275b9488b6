"""Competition analytics for nearby stations."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY, rival_prices
from pricemart.analytics.intraday import sharp_rises
from pricemart.functions import geo
from pricemart.functions.dates import epoch_seconds
from pricemart.functions.money import CENTS
from pricemart.models.prices import DAILY_GRAIN, SERIES
from pricemart.operators.evaluation import (
    run_concurrently,
    materialize,
    materialize_if_large,
)
from pricemart.operators.graph import connected_components, page_rank
from pricemart.operators.joins import join_group_aggregates, lookup_join, salted_join
from pricemart.operators.neighbours import (
    Neighbourhoods,
    nearest_of_other_kinds,
    neighbourhoods,
    index_locations,
)
from pricemart.operators.series import with_lag
from pricemart.operators.spatial import radius_join

_COORDINATES = ("latitude", "longitude")

# Minimum station count at which using a cell's histogram is cheaper than comparing individual prices.
HISTOGRAM_STATIONS = 1024

# Time bucket sizes, in seconds, for the range join between price rises.
_PERIOD_LENGTHS = (4, 120, 3600, 86_400)


def _geocoded_stations(directory: DataFrame) -> DataFrame:
    return directory.where("latitude IS NOT NULL").select(
        "station_code", "brand", *_COORDINATES
    )


def nearest_rivals(directory: DataFrame, num_rivals: int = 3) -> DataFrame:
    """Find each station's nearest neighbours of another brand. Unbranded stations compete with all others."""
    stations = materialize(_geocoded_stations(directory))
    points = stations.selectExpr(
        "station_code AS id",
        "coalesce('brand ' || lower(brand), 'station ' || station_code) AS kind",
        *_COORDINATES,
    )
    nearest = nearest_of_other_kinds(points, num_rivals).selectExpr(
        "id AS station_code", "position", "other_id AS rival_code", "distance_km"
    )
    brands = stations.selectExpr("station_code AS rival_code", "brand AS rival_brand")
    return lookup_join(materialize_if_large(nearest), brands, ["rival_code"]).select(
        "station_code", "position", "rival_code", "rival_brand", "distance_km"
    )


def local_price_gap(
    daily: DataFrame, directory: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Compare each daily price with prices for the same fuel and day within ``radius_km``.

    Neighbourhoods are computed once, not per day. Each price is then compared with the individual
    locations and whole grid cells within the radius, and the partial aggregates are combined.
    """
    stations = materialize(_geocoded_stations(directory))
    locations = index_locations(stations)
    neighbours = neighbourhoods(locations, radius_km, HISTOGRAM_STATIONS)
    station_locations = lookup_join(stations, locations, _COORDINATES).select(
        "station_code", "spot"
    )
    located_prices = rival_prices.pack_daily_prices(
        daily.where("fuel_type IS NOT NULL")
    ).join(station_locations, "station_code")
    packed_prices, reach_masks = run_concurrently(
        daily.sparkSession,
        partial(materialize, located_prices),
        partial(
            materialize,
            rival_prices.build_reach_masks(neighbours.single_spots, locations),
        ),
    )
    if neighbours.whole_cells.isEmpty():
        price_stats = rival_prices.tally_single_spots(packed_prices, reach_masks)
    else:
        price_stats = _tally_spots_and_cells(packed_prices, reach_masks, neighbours)

    def to_cents(hundredths_sql: str) -> Column:
        return F.expr(f"({hundredths_sql}) * 0.01").cast(CENTS)

    # Each station falls within its own radius, so exclude it from the rival statistics.
    rival_count = "nullif(sellers - 1, 0)"
    mean_gap = f"(2 * gap + if(gap < 0, -{rival_count}, {rival_count})) div (2 * {rival_count})"
    return price_stats.select(
        *DAILY_GRAIN,
        to_cents("own").alias("price"),
        F.expr("sellers - 1 AS rival_count"),
        F.expr("cheaper AS cheaper_rivals"),
        to_cents("least(lowest_other, if(equal > 1, own, NULL))").alias(
            "lowest_rival_price"
        ),
        to_cents(mean_gap).alias("gap_to_rivals"),
    )


def _tally_spots_and_cells(
    packed_prices: DataFrame, reach_masks: DataFrame, neighbours: Neighbourhoods
) -> DataFrame:
    """Return one row of statistics per price. Only blocks with a whole cell in range need re-aggregating."""
    dense_blocks = materialize(
        neighbours.whole_cells.select(rival_prices.block_of_spot()).distinct()
    )
    complete_stats, partial_stats = (
        rival_prices.tally_single_spots(
            packed_prices, lookup_join(reach_masks, dense_blocks, ["block"], how)
        )
        for how in ("left_anti", "left_semi")
    )
    cell_stats = _tally_whole_cells(
        rival_prices.unpack(packed_prices), neighbours
    ).select(*partial_stats.columns)
    sums = [F.sum(name).alias(name) for name in ("sellers", "cheaper", "equal", "gap")]
    min_price = F.min("lowest_other").alias("lowest_other")
    return complete_stats.unionByName(
        partial_stats.unionByName(cell_stats)
        .groupBy(*DAILY_GRAIN, "own")
        .agg(*sums, min_price)
    )


def _tally_whole_cells(prices: DataFrame, neighbours: Neighbourhoods) -> DataFrame:
    """Compare prices with dense cells, returning one row per price and cell regardless of station count.

    Each distinct price in or near a cell is ranked against the cell's histogram only once.
    """
    market_keys = ["cell", *MARKET_DAY]
    probe_prices = lookup_join(prices, neighbours.whole_cells, ["spot"])
    member_prices = join_group_aggregates(prices, neighbours.cell_members, ["spot"])
    histogram = (
        member_prices.selectExpr(*market_keys, "own", "1 AS sells")
        .union(probe_prices.selectExpr(*market_keys, "own", "0 AS sells"))
        .groupBy(*market_keys, "own")
        .agg(F.expr("sum(sells) AS equal"))
    )
    market_window = f"PARTITION BY {', '.join(market_keys)}"
    lower_window, higher_window = (
        f"{market_window} ORDER BY own {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        for direction in ("ASC", "DESC")
    )
    min_price = "min(if(equal > 0, own, NULL))"
    price_stats = histogram.selectExpr(
        "*",
        f"sum(equal) OVER ({market_window}) AS sellers",
        f"coalesce(sum(equal) OVER ({lower_window}), 0) AS cheaper",
        f"coalesce({min_price} OVER ({lower_window}), {min_price} OVER ({higher_window})) AS lowest_other",
        f"own * sum(equal) OVER ({market_window}) - sum(own * equal) OVER ({market_window}) AS gap",
    )
    return salted_join(probe_prices, price_stats, [*market_keys, "own"])


def local_markets(directory: DataFrame, link_km: float = 2.0) -> DataFrame:
    """Cluster stations into markets: connected components of stations at most ``link_km`` apart.

    Graph nodes are patches: grid cells small enough that all their stations are linked. A patch has a
    bounded number of neighbours, so the graph stays sparse at any station density. Patches are first
    linked using one representative station each; all stations are compared only for ambiguous patches.
    """
    patch_level = geo.level_spanning(geo.chord_km(link_km) / math.sqrt(3)) + 1
    if patch_level > geo.FINEST_LEVEL:
        raise ValueError(f"a link distance of {link_km} km is finer than the grid")
    patch_id = geo.cell_at(patch_level).alias("node")
    stations = materialize(
        _geocoded_stations(directory).withColumns(geo.position()).select("*", patch_id)
    )
    patches = _link_representatives(stations, link_km)
    initial_assignments = materialize(
        lookup_join(stations, patches, ["node"]).drop("node")
    )
    ambiguous_stations = initial_assignments.where("in_doubt")
    locations = index_locations(ambiguous_stations)
    groups = locations.join(
        ambiguous_stations.select(*_COORDINATES, "group").distinct(), list(_COORDINATES)
    )
    edges = _patch_links(
        neighbourhoods(locations, link_km), groups.selectExpr("spot", "group AS node")
    )
    components = connected_components(edges).withColumnRenamed("node", "group")
    assignments = join_group_aggregates(
        initial_assignments, components, ["group"], "left"
    ).selectExpr("station_code", "brand", "coalesce(component, group) AS component")
    markets = assignments.groupBy("component").agg(
        F.expr("min(station_code) AS market_id"),
        F.expr("count(*) AS market_size"),
        F.expr("count(DISTINCT lower(brand)) AS brand_count"),
    )
    return join_group_aggregates(assignments, markets, ["component"]).drop(
        "component", "brand"
    )


def _link_representatives(stations: DataFrame, link_km: float) -> DataFrame:
    """Assign each patch a ``group`` by linking one representative station per patch.

    A patch's extent is the distance from its representative to its farthest station, always less than
    ``link_km``. Two patches can be linked only if their representatives are within ``link_km`` plus
    both extents. A patch is flagged ``in_doubt`` if any such candidate is in a different group.
    """
    location = F.min(F.struct(*_COORDINATES)).alias("spot")
    extent = F.max(
        geo.haversine_km("spot.latitude", "spot.longitude", *_COORDINATES)
    ).alias("extent_km")
    members = join_group_aggregates(
        stations, stations.groupBy("node").agg(location), ["node"]
    )
    representatives = materialize(
        members.groupBy("node", "spot")
        .agg(extent)
        .select("node", "spot.*", "extent_km")
    )
    probes = representatives.toDF(
        "other", "from_latitude", "from_longitude", "other_extent_km"
    )
    pairs = radius_join(
        probes, representatives, radius_km=3 * link_km + geo.TOLERANCE_KM
    )
    pairs = pairs.where(
        f"distance_km <= {link_km + geo.TOLERANCE_KM}D + extent_km + other_extent_km"
    )
    pairs = materialize(
        pairs.selectExpr("node", "other", f"distance_km <= {link_km}D AS linked")
    )
    components = connected_components(pairs.where("linked"))
    groups = materialize(
        representatives.join(components, "node", "left").selectExpr(
            "node", "coalesce(component, node) AS group"
        )
    )
    ambiguity_flags = (
        pairs.join(groups.withColumnRenamed("node", "other"), "other")
        .groupBy("node")
        .agg(F.expr("min(group) != max(group) AS in_doubt"))
    )
    return groups.join(ambiguity_flags, "node")


def _patch_links(neighbours: Neighbourhoods, patches: DataFrame) -> DataFrame:
    """Return the edges (``node``, ``other``) between patches with stations in range of each other."""

    def map_to_patches(df: DataFrame, other_col: str) -> DataFrame:
        return df.join(patches, "spot").select("node", other_col).distinct()

    patch_location_edges = map_to_patches(neighbours.single_spots, "other").toDF(
        "other", "spot"
    )
    cell_patches = map_to_patches(neighbours.cell_members, "cell").toDF("other", "cell")
    cell_edges = (
        map_to_patches(neighbours.whole_cells, "cell")
        .join(cell_patches, "cell")
        .drop("cell")
    )
    return map_to_patches(patch_location_edges, "other").unionByName(cell_edges)


def price_followers(
    observations: DataFrame,
    directory: DataFrame,
    radius_km: float = 5.0,
    within_hours: int = 24,
) -> DataFrame:
    """Measure how often and how quickly each neighbour follows a station's sharp rises with its own.

    The join is keyed on location, fuel and time bucket. This avoids pairing rises that are far apart in
    time, and avoids a quadratic self-join for a station that raises its price every few seconds.
    """
    rises = with_lag(
        sharp_rises(observations), SERIES, "last_updated", "last_updated", "previous"
    )
    rises = materialize(
        rises.select(*SERIES, epoch_seconds("last_updated").alias("rose"), "previous")
    )
    rises = materialize(
        lookup_join(
            rises, _geocoded_stations(directory).drop("brand"), ["station_code"]
        )
    )
    leader_rises = rises.withColumn(
        "length", F.explode(F.lit(list(_PERIOD_LENGTHS)))
    ).selectExpr(
        "station_code AS leader_code",
        "fuel_type",
        "rose AS led",
        "length",
        "floor(rose / length) AS period",
        *_COORDINATES,
    )
    follower_stats = (
        radius_join(
            _response_windows(rises, within_hours),
            leader_rises,
            ["fuel_type", "length", "period"],
            radius_km,
        )
        .where("since <= led AND led < rose AND leader_code != follower_code")
        .groupBy("leader_code", "follower_code")
        .agg(
            F.expr("count(*) AS followed_rises"),
            F.expr("avg(rose - led) / 3600 AS mean_lag_hours"),
        )
    )
    totals = rises.groupBy(F.expr("station_code AS leader_code")).agg(
        F.expr("count(*) AS leader_rises")
    )
    return follower_stats.join(totals, "leader_code").select(
        "leader_code",
        "follower_code",
        "leader_rises",
        "followed_rises",
        "mean_lag_hours",
    )


def _response_windows(rises: DataFrame, within_hours: int) -> DataFrame:
    """Explode each rise into one row per time bucket that its lookback window overlaps.

    A window starts no earlier than the station's previous rise, so a leader's rise matches at most the
    first response of each follower. Buckets are sized to roughly the window length to keep them small.
    """
    window_start = F.greatest(
        epoch_seconds("previous"), F.col("rose") - within_hours * 3600
    )
    *shorter_lengths, max_length = _PERIOD_LENGTHS
    when_clauses = " ".join(
        f"WHEN rose - since <= {length} THEN {length}" for length in shorter_lengths
    )
    return (
        rises.withColumn("since", window_start)
        .withColumn("length", F.expr(f"CASE {when_clauses} ELSE {max_length} END"))
        .selectExpr(
            "station_code AS follower_code",
            "fuel_type",
            "since",
            "rose",
            "latitude AS from_latitude",
            "longitude AS from_longitude",
            "length",
            "explode(sequence(floor(since / length), floor((rose - 1) / length))) AS period",
        )
    )


def price_leader_rank(followers: DataFrame) -> DataFrame:
    """Score stations by PageRank on the follower graph, so followers that lead others carry more weight."""
    edges = materialize(
        followers.selectExpr(
            "follower_code AS source",
            "leader_code AS target",
            "followed_rises AS weight",
        )
    )
    follower_counts = edges.groupBy(F.col("target").alias("node")).count()
    return (
        page_rank(edges)
        .join(follower_counts, "node", "left")
        .selectExpr(
            "node AS station_code",
            "score AS leader_score",
            "coalesce(count, 0) AS followers",
        )
    )
