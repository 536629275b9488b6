"""Neighbourhood searches that avoid enumerating every pair of nearby points.

A fixed grid produces a quadratic number of pairs in dense areas. Here a dense cell is first tested
by its bounding box: it is pruned if out of range, accepted whole if the box alone decides the result,
and otherwise split into smaller cells. Individual points are only compared in cells that contain
few of them.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions import geo
from pricemart.operators.evaluation import materialize, repartition_if_small, union_all
from pricemart.operators.joins import join_group_aggregates, lookup_join, salted_join
from pricemart.operators.ranking import top_ranked
from pricemart.operators.spatial import explode_cells_in_radius

# Cells above CROWDED_POINTS are split; cells with at least WHOLE_CELL_POINTS are worth accepting whole.
CROWDED_POINTS = 128
WHOLE_CELL_POINTS = 48
_LEVELS_PER_SPLIT = 2

# Euclidean distance bounds from a row's position to a cell's bounding box.
_MIN_DISTANCE_SQL = geo.min_box_distance_sql("{axis}", "low_{axis}", "high_{axis}")
_MAX_DISTANCE_SQL = geo.max_box_distance_sql("{axis}", "low_{axis}", "high_{axis}")


def _explode_to_cells(points: DataFrame, coarsest: int) -> DataFrame:
    """Explode each point into one row per searchable grid level, with its ``cell`` and ``parent``."""
    levels_sql = (
        f"explode(sequence({coarsest}, {geo.FINEST_LEVEL}, {_LEVELS_PER_SPLIT}))"
    )
    return points.withColumn("level", F.expr(levels_sql)).withColumns(
        {
            "cell": geo.cell_at("level"),
            "parent": F.when(
                F.expr(f"level > {coarsest}"),
                geo.cell_at(f"level - {_LEVELS_PER_SPLIT}"),
            ),
        }
    )


def _cell_bounding_boxes(
    members: DataFrame, size: str, *aggregates: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty cell, with its ``size``, bounding box and ``crowded`` flag."""
    box_bounds = [
        F.expr(f"{agg_func}({axis}) AS {prefix}_{axis}")
        for axis in geo.AXES
        for agg_func, prefix in (("min", "low"), ("max", "high"))
    ]
    splittable = f"level + {_LEVELS_PER_SPLIT} <= {geo.FINEST_LEVEL}"
    return (
        members.groupBy(*keys, "cell", "parent", "level")
        .agg(F.expr(f"{size} AS size"), *box_bounds, *aggregates)
        .withColumn("crowded", F.expr(f"size > {CROWDED_POINTS} AND {splittable}"))
        .drop("level")
    )


def _refine_cell_pairs(
    pairs: DataFrame,
    cells: DataFrame,
    classify_pairs: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Refine (probe, ``cell``) pairs until no cell needs splitting.

    ``classify_pairs`` receives the pairs joined to their cells, prunes those that cannot match and
    flags unresolved ones as ``split``. Cells are separate for each combination of ``keys``.
    """
    probe_cols = [column for column in pairs.columns if column != "cell"]
    children = cells.selectExpr(*keys, "parent AS cell", "cell AS child")
    resolved = []
    while True:
        classified = materialize(
            classify_pairs(lookup_join(pairs, cells, [*keys, "cell"]))
        )
        resolved.append(classified.where("NOT split"))
        unresolved = classified.where("split").select(*probe_cols, "cell")
        if unresolved.isEmpty():
            return union_all(resolved)
        pairs = lookup_join(unresolved, children, [*keys, "cell"]).selectExpr(
            *probe_cols, "child AS cell"
        )


def index_locations(points: DataFrame) -> DataFrame:
    """Return distinct coordinates with their ``points`` count and a spatially ordered ``spot`` ID."""
    locations = points.groupBy("latitude", "longitude").agg(
        F.expr("count(*) AS points")
    )
    grid_sort_keys = [geo.cell_at(level) for level in range(4, geo.FINEST_LEVEL, 2)]
    sorted_locations = locations.withColumns(geo.position()).orderBy(*grid_sort_keys)
    return materialize(
        sorted_locations.withColumn("spot", F.monotonically_increasing_id())
    )


class Neighbourhoods(NamedTuple):
    """The neighbours of each location, including itself. Each is listed once, directly or via a cell."""

    single_spots: DataFrame
    """Pairs of locations (``spot``, ``other``) within the radius of each other."""
    whole_cells: DataFrame
    """Pairs (``spot``, ``cell``) where every location in the cell is within the radius."""
    cell_members: DataFrame
    """Pairs (``cell``, ``spot``) listing the locations in each cell of ``whole_cells``."""


def neighbourhoods(
    spots: DataFrame, radius_km: float, whole_from: int | None = None
) -> Neighbourhoods:
    """Find the neighbours within ``radius_km`` of each location returned by ``index_locations``.

    A cell is accepted whole only if it has at least ``whole_from`` points (default ``WHOLE_CELL_POINTS``).
    """
    whole_from = whole_from or WHOLE_CELL_POINTS
    chord_km = geo.chord_km(radius_km)
    coarsest = geo.level_spanning(radius_km)
    members = _explode_to_cells(spots, coarsest)

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        whole_cell_sql = f"size >= {whole_from} AND {_MAX_DISTANCE_SQL} < {chord_km - geo.TOLERANCE_KM}D"
        return (
            pairs.where(f"{_MIN_DISTANCE_SQL} <= {chord_km + geo.TOLERANCE_KM}D")
            .withColumn("whole", F.expr(whole_cell_sql))
            .selectExpr(
                *spots.columns, "cell", "whole", "crowded AND NOT whole AS split"
            )
        )

    probes = spots.withColumns({"reach_km": F.lit(chord_km), "level": F.lit(coarsest)})
    cells = materialize(_cell_bounding_boxes(members, "sum(points)"))
    cell_pairs = _refine_cell_pairs(
        explode_cells_in_radius(probes).drop("reach_km"), cells, classify_pairs
    )

    whole_cells = cell_pairs.where("whole").select("spot", "cell")
    other_locations = members.selectExpr(
        "cell",
        "spot AS other",
        "latitude AS other_latitude",
        "longitude AS other_longitude",
    )
    cells_to_scan = repartition_if_small(cell_pairs.where("NOT whole"), "cell")
    candidates = salted_join(cells_to_scan, other_locations, ["cell"], fans_out=True)
    distance = geo.haversine_km(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    return Neighbourhoods(
        single_spots=candidates.where(distance <= radius_km).select("spot", "other"),
        whole_cells=whole_cells,
        cell_members=join_group_aggregates(
            members.select("cell", "spot"),
            whole_cells.select("cell").distinct(),
            ["cell"],
        ),
    )


class SpatialAggregator:
    """Aggregates locations within any radius, using precomputed aggregates per grid cell.

    ``spots`` has one row per ``latitude``, ``longitude`` and ``keys``. ``agg_funcs`` maps its other columns
    to aggregate functions that can merge their own partial results, such as ``sum`` or ``min``.
    """

    def __init__(
        self,
        spots: DataFrame,
        keys: Sequence[str],
        **agg_funcs: Callable[[str], Column],
    ):
        self._keys, self._names = keys, list(agg_funcs)
        self._totals = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        self._members = materialize(
            _explode_to_cells(spots.withColumns(geo.position()), coarsest=0)
        )
        self._cells = materialize(
            _cell_bounding_boxes(self._members, "count(*)", *self._totals, keys=keys)
        )

    def within(self, queries: DataFrame) -> DataFrame:
        """Return the aggregates for each distinct query that matches at least one location.

        ``queries`` has the key columns, ``from_latitude``, ``from_longitude`` and ``radius_km``.
        """
        return self.parts(queries).groupBy(*queries.columns).agg(*self._totals)

    def parts(self, queries: DataFrame) -> DataFrame:
        """Return each query's partial aggregates: fully contained cells and matches in boundary cells."""
        earth_radius = geo.EARTH_RADIUS_KM
        chord_km = F.expr(
            f"2 * {earth_radius}D * sin(least(radius_km / {earth_radius}D, pi()) / 2)"
        )
        probes = queries.withColumns(
            {**geo.position("from_latitude", "from_longitude"), "reach_km": chord_km}
        )

        def classify_pairs(pairs: DataFrame) -> DataFrame:
            return (
                pairs.where(f"{_MIN_DISTANCE_SQL} <= reach_km + {geo.TOLERANCE_KM}D")
                .withColumn(
                    "whole",
                    F.expr(f"{_MAX_DISTANCE_SQL} < reach_km - {geo.TOLERANCE_KM}D"),
                )
                .selectExpr(
                    *probes.columns,
                    *self._names,
                    "cell",
                    "whole",
                    "crowded AND NOT whole AS split",
                )
            )

        cell_pairs = _refine_cell_pairs(
            explode_cells_in_radius(materialize(_with_search_level(probes))),
            self._cells,
            classify_pairs,
            self._keys,
        )
        boundary_cells = cell_pairs.where("NOT whole").select(*queries.columns, "cell")
        distance = geo.haversine_km(
            "from_latitude", "from_longitude", "latitude", "longitude"
        )
        candidates = salted_join(
            boundary_cells, self._members, [*self._keys, "cell"], fans_out=True
        )
        partials = (
            cell_pairs.where("whole"),
            candidates.where(distance <= F.col("radius_km")),
        )
        return union_all([df.select(*queries.columns, *self._names) for df in partials])


def _with_search_level(probes: DataFrame) -> DataFrame:
    """Add the finest tree ``level`` whose cells are at least as wide as the probe's ``reach_km``."""
    level = geo.level_spanning_column("reach_km")
    return probes.withColumn("level", level - level % _LEVELS_PER_SPLIT)


def nearest_of_other_kinds(points: DataFrame, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours of a different ``kind``, with no distance limit.

    Points have ``id``, a non-null ``kind``, ``latitude`` and ``longitude``. The result has ``id``,
    a 1-based ``position``, ``other_id`` and ``distance_km``; ties are broken by the lower ``other_id``.

    Any cell with at least ``k`` points of other kinds gives an upper bound on the search radius. The
    cells containing the point provide the initial bound, and each split tightens it.
    """
    points = materialize(points.withColumns(geo.position()))
    members = _explode_to_cells(materialize(_prune_candidates(points, k)), coarsest=0)
    most_common_kind = (
        members.groupBy("cell", "kind")
        .count()
        .groupBy("cell")
        .agg(F.expr("max(struct(count, kind)) AS commonest"))
    )
    cells = materialize(
        _cell_bounding_boxes(members, "count(*)").join(most_common_kind, "cell")
    )
    # Lower bound on the number of points in a cell whose kind differs from the probe's.
    min_other_count = "greatest(size - commonest.count, if(kind = commonest.kind, 0, commonest.count))"
    radius_bound = F.min(
        F.expr(
            f"if({min_other_count} >= {k}, {_MAX_DISTANCE_SQL}, {geo.ROOT_SIDE_KM}D)"
        )
    )

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.where(f"{min_other_count} > 0")
            .withColumn(
                "reach_km",
                F.least("reach_km", radius_bound.over(Window.partitionBy("id"))),
            )
            .where(f"{_MIN_DISTANCE_SQL} <= reach_km + {geo.TOLERANCE_KM}D")
            .selectExpr(*points.columns, "reach_km", "cell", "crowded AS split")
        )

    probes = (
        lookup_join(
            _explode_to_cells(points, coarsest=0).drop("level", "parent"),
            cells,
            ["cell"],
        )
        .groupBy(*points.columns)
        .agg(radius_bound.alias("reach_km"))
        .transform(_with_search_level)
    )
    cell_pairs = _refine_cell_pairs(
        explode_cells_in_radius(materialize(probes)), cells, classify_pairs
    )
    candidates = members.selectExpr(
        "cell",
        *(
            f"{name} AS other_{name}"
            for name in ("id", "kind", "latitude", "longitude")
        ),
    )
    distance = geo.haversine_km(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    pair_distances = (
        salted_join(
            repartition_if_small(cell_pairs, "id"), candidates, ["cell"], fans_out=True
        )
        .where("kind != other_kind")
        .select("id", "other_id", distance.alias("distance_km"))
    )
    return top_ranked(
        pair_distances, ["id"], ["distance_km", "other_id"], k, "position"
    )


def _prune_candidates(points: DataFrame, k: int) -> DataFrame:
    """Drop co-located points that cannot be among any probe's ``k`` nearest neighbours.

    Ties at one location are broken by ID. A probe excludes only its own kind, so each location needs
    only the first ``k`` points of each kind, and only the first ``2 * k`` of those.
    """
    location_cols = ["latitude", "longitude"]
    top_per_kind = top_ranked(points, [*location_cols, "kind"], ["id"], k, "_place")
    return top_ranked(top_per_kind, location_cols, ["id"], 2 * k, "_place").drop(
        "_place"
    )
