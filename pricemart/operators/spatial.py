"""Distance joins, implemented as equi-joins on grid cells followed by an exact distance filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import geo
from pricemart.operators.joins import salted_join


def explode_cells_in_radius(probes: DataFrame) -> DataFrame:
    """Explode each probe into one row per ``cell`` at its ``level`` within ``reach_km`` of its position."""
    radius_sql = f"(reach_km + {geo.TOLERANCE_KM}D)"
    index_cols = [f"_slab_{axis}" for axis in geo.AXES]
    for axis, name in zip(geo.AXES, index_cols):
        first, last = (
            geo.grid_index_sql(f"{axis} {sign} {radius_sql}", "level") for sign in "-+"
        )
        probes = probes.withColumn(name, F.expr(f"explode(sequence({first}, {last}))"))

    # Prune cells that are out of range or do not intersect the Earth's surface (about half of them).
    cell_bounds = [
        f"({geo.ROOT_SIDE_KM}D / shiftleft(1, level) * (_slab_{{axis}} + {offset}))"
        for offset in (0, 1)
    ]
    earth_centre = f"{geo.ROOT_SIDE_KM / 2}D"
    return (
        probes.where(
            f"{geo.min_box_distance_sql('{axis}', *cell_bounds)} <= {radius_sql}"
        )
        .where(
            f"{geo.min_box_distance_sql(earth_centre, *cell_bounds)} <= {geo.EARTH_RADIUS_KM + geo.TOLERANCE_KM}D"
        )
        .where(
            f"{geo.max_box_distance_sql(earth_centre, *cell_bounds)} >= {geo.EARTH_RADIUS_KM - geo.TOLERANCE_KM}D"
        )
        .withColumn("cell", geo.encode_cell_id(index_cols, "level"))
        .drop("level", *index_cols)
    )


def radius_join(
    probes: DataFrame,
    locations: DataFrame,
    keys: Sequence[str] = (),
    radius_km: float | None = None,
) -> DataFrame:
    """Join each probe to all locations that match on ``keys`` and lie within its radius.

    Probes have ``from_latitude``, ``from_longitude`` and, unless passed as an argument, ``radius_km``.
    Locations have ``latitude`` and ``longitude``. The result has the columns of both and ``distance_km``.

    Each probe uses the grid level that matches its radius, so it visits at most about 27 cells
    regardless of the radius, and the area scanned stays proportional to the area requested.
    Dense cells are salted. ``probes`` should be cheap to recompute or materialized.
    """
    positions = locations.withColumns(geo.position()).where(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    if radius_km is None:
        level = geo.level_spanning_column("radius_km")
        probe_levels = F.broadcast(
            probes.select(level.alias("level")).distinct()
        )  # At most one row per level.
        all_levels = F.expr(f"explode(sequence(0, {geo.FINEST_LEVEL}))")
        positions = positions.withColumn("level", all_levels).join(
            probe_levels, "level", "left_semi"
        )
    else:
        level = F.lit(geo.level_spanning(radius_km))
        probes = probes.withColumn("radius_km", F.lit(float(radius_km)))
        positions = positions.withColumn("level", level)

    location_cells = positions.select(
        *locations.columns, geo.cell_at("level").alias("cell")
    )
    search_exprs = {
        **geo.position("from_latitude", "from_longitude"),
        "reach_km": F.col("radius_km"),
    }
    probe_cells = explode_cells_in_radius(
        probes.withColumns({**search_exprs, "level": level})
    ).select(*probes.columns, "cell")
    distance = geo.haversine_km(
        "from_latitude", "from_longitude", "latitude", "longitude"
    )
    # Hint a sort-merge join to prevent a broadcast: Spark's size estimates ignore the explode on both sides.
    return (
        salted_join(
            probe_cells.hint("merge"), location_cells, ["cell", *keys], fans_out=True
        )
        .withColumn("distance_km", distance)
        .where("distance_km <= radius_km")
        .drop("cell")
    )
