"""Point-in-polygon joins against a zone map. Coordinates are treated as planar."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from farelake.functions.numbers import clamp, is_finite
from farelake.sources.scratch import materialize

INDEX_CELLS_PER_SIDE = 64


@dataclass(frozen=True)
class Grid:
    """A bounding box of ``side`` by ``side`` cells. Outside points clamp to the nearest cell."""

    west: float
    east: float
    south: float
    north: float
    side: int

    def column_of(self, longitude: Column) -> Column:
        """Return the grid column index for a longitude."""
        return self._step(longitude, self.west, self.east)

    def row_of(self, latitude: Column) -> Column:
        """Return the grid row index for a latitude."""
        return self._step(latitude, self.south, self.north)

    def _step(self, value: Column, low: float, high: float) -> Column:
        cell_size = (high / self.side - low / self.side) or 1.0
        return clamp((value - low) / cell_size, 0, self.side - 1).cast("int")


def get_finite_vertices(zones_df: DataFrame) -> DataFrame:
    """Return the ``lon`` and ``lat`` of every zone vertex where both are finite."""
    return zones_df.select(inline("boundary")).filter(
        is_finite("lon") & is_finite("lat")
    )


def join_points_to_zones(
    points_df: DataFrame, longitude: str, latitude: str, zones_df: DataFrame
) -> DataFrame:
    """Return points inside a zone (even-odd rule), with the lowest matching ``located_zone_id``.

    Zones are indexed by grid cell. Each point joins to the single index row for its cell, and is
    tested only against a few edges of the nearby zones.
    """
    grid = _build_index_grid(zones_df)
    x, y = col(longitude), col(latitude)

    def intersects_eastward_ray(edge: Column) -> Column:
        return (
            (edge.south <= y)
            & (y < edge.north)
            & (x < edge.foot + edge.lean * (y - edge.south))
        )

    def get_zone_id_if_inside(zone: Column) -> Column:
        crossings = size(F.filter(zone.edges, intersects_eastward_ray))
        return when(crossings.bitwiseAND(1) == 1, zone.zone_id)

    # Unlike a projection, a generator is not re-evaluated by each downstream filter.
    located_zone_id = explode(
        array(array_min(transform("_zones", get_zone_id_if_inside)))
    )
    return (
        points_df.filter(is_finite(x) & is_finite(y))
        .withColumns({"_column": grid.column_of(x), "_row": grid.row_of(y)})
        .join(
            materialize(_index(zones_df, grid), "zone-index").frame, ["_column", "_row"]
        )
        .select(*points_df.columns, located_zone_id.alias("located_zone_id"))
        .filter(col("located_zone_id").isNotNull())
    )


def _build_index_grid(zones_df: DataFrame) -> Grid:
    """Build a grid over the 1st to 99th percentile of vertices, so outliers do not coarsen it."""
    vertices_df = get_finite_vertices(zones_df)
    lon_bounds, lat_bounds = vertices_df.approxQuantile(
        ["lon", "lat"], [0.01, 0.99], 0.001
    )
    return Grid(
        *(lon_bounds or (0.0, 0.0)), *(lat_bounds or (0.0, 0.0)), INDEX_CELLS_PER_SIDE
    )


def _index(zones_df: DataFrame, grid: Grid) -> DataFrame:
    """Build a spatial index of the zones whose bounding box overlaps each grid cell.

    Each zone lists only the edges that an eastward ray from the cell can cross. An edge's ``foot``
    is the longitude of its southern endpoint, and ``lean`` is its change in longitude per degree
    of latitude.
    """
    boundary = col("boundary")

    def is_finite_vertex(vertex: Column) -> Column:
        return coalesce(is_finite(vertex.lon) & is_finite(vertex.lat), lit(False))

    def build_edge(vertex: Column, position: Column) -> Column:
        next_vertex = coalesce(get(boundary, position + 1), get(boundary, 0))
        fields = {
            "south": least(vertex.lat, next_vertex.lat),
            "north": greatest(vertex.lat, next_vertex.lat),
            "east": greatest(vertex.lon, next_vertex.lon),
            "foot": when(vertex.lat < next_vertex.lat, vertex.lon).otherwise(
                next_vertex.lon
            ),
            "lean": try_divide(
                next_vertex.lon - vertex.lon, next_vertex.lat - vertex.lat
            ),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def spans_row(edge: Column) -> Column:
        return col("_row").between(grid.row_of(edge.south), grid.row_of(edge.north))

    def reaches_column(edge: Column) -> Column:
        return grid.column_of(edge.east) >= col("_column")

    bound_fns = (array_min, array_max)
    row_indices = sequence(
        *(grid.row_of(bound_fn(boundary.lat)) for bound_fn in bound_fns)
    )
    column_indices = sequence(
        *(grid.column_of(bound_fn(boundary.lon)) for bound_fn in bound_fns)
    )
    return (
        zones_df.filter(
            (array_size(boundary) >= 3) & forall(boundary, is_finite_vertex)
        )
        .withColumn("_row", explode(row_indices))
        .withColumn("edges", F.filter(transform(boundary, build_edge), spans_row))
        .withColumn("_column", explode(column_indices))
        .withColumn("edges", F.filter("edges", reaches_column))
        .groupBy("_column", "_row")
        .agg(collect_list(struct("zone_id", "edges")).alias("_zones"))
    )
