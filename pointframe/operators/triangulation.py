"""Build an exact Delaunay mesh for each survey from overlapping tiles.

A vertex is finalized when the circumcircles of all its triangles lie within its tile's overlap, since no
outside point can then change them. It emits the triangles in which it is the first corner and is dropped.
Open (unfinalized) vertices, on the hull and around holes, are carried over to larger tiles with their current
neighbours, which is sufficient to triangulate them correctly. Each level processes a small fraction of the
previous one. Zones where a tile would have too many vertices are processed first with smaller tiles.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pointframe.cloud import POSITION_KEY, XY, XYZ
from pointframe.functions.delaunay import GHOST_VERTEX, triangulate
from pointframe.functions.expressions import (
    grid_cell_columns,
    cells_within_sql,
    double_sql,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, release, ship_package, task_count

TILE_SIZE = 128.0
TILE_VERTICES = 50_000
VERTICES_PER_TASK = 2_000_000
CORNER_COLUMNS = tuple(f"{axis}{corner}" for corner in (1, 2, 3) for axis in XYZ)

_OVERLAP_FRACTION = 1 / 16
_TILE_GROWTH_FACTOR = 4
_TILE_KEY = ("survey_id", "tile_x", "tile_y")
_ZONE_KEY = ("survey_id", "zone_x", "zone_y")
_VERTEX_COLUMNS = (*POSITION_KEY, "is_open")
# Each result row is either a triangle or a vertex for the next level, stored in the first corner's columns.
_RESULT_SCHEMA = f"survey_id bigint, {', '.join(f'{name} double' for name in CORNER_COLUMNS)}, role string"


def _has_small_circumcircle(
    xy: np.ndarray, triangles: np.ndarray, max_diameter: float
) -> np.ndarray:
    a, b, c = (xy[triangles[:, corner]] for corner in range(3))
    twice_area = np.abs((b - a)[:, 0] * (c - a)[:, 1] - (b - a)[:, 1] * (c - a)[:, 0])
    side_product = np.prod(
        [np.hypot(*side.T) for side in (b - a, c - b, a - c)], axis=0
    )
    return (triangles[:, 0] != GHOST_VERTEX) & (
        side_product < 0.99 * max_diameter * twice_area
    )


def _triangulate_tile(tile: pa.Table) -> pa.Table:
    """Triangulate a tile, finalizing ``is_wanted`` vertices where possible and deferring ``is_waiting`` vertices."""
    tile = tile.sort_by([("x", "ascending"), ("y", "ascending")])
    xyz = np.column_stack([tile[axis].to_numpy() for axis in XYZ])
    is_candidate = tile["is_wanted"].to_numpy()
    is_open = tile["is_waiting"].to_numpy()
    triangles = (
        triangulate(xyz[:, 0], xyz[:, 1])
        if (is_candidate | is_open).any()
        else np.empty((0, 3), np.int64)
    )
    finite_triangles = triangles[triangles[:, 0] != GHOST_VERTEX]

    def to_vertex_mask(faces: np.ndarray) -> np.ndarray:
        return np.bincount(faces[faces != GHOST_VERTEX], minlength=len(xyz)) > 0

    if not tile["is_whole_survey"][0].as_py():
        provisional = triangles[
            ~_has_small_circumcircle(xyz[:, :2], triangles, tile["overlap"][0].as_py())
        ]
        is_open = is_open | (
            is_candidate & (to_vertex_mask(provisional) | ~to_vertex_mask(triangles))
        )
    finalized = finite_triangles[(is_candidate & ~is_open)[finite_triangles[:, 0]]]
    carryover = np.flatnonzero(
        is_open
        | to_vertex_mask(finite_triangles[is_open[finite_triangles].any(axis=1)])
    )
    corners = xyz[
        np.concatenate([finalized, np.repeat(carryover, 3).reshape(-1, 3)])
    ].reshape(-1, 9)
    roles = np.concatenate(
        [
            np.full(len(finalized), "triangle"),
            np.where(is_open[carryover], "open", "neighbour"),
        ]
    )
    survey_ids = pa.repeat(tile["survey_id"][0], len(roles))
    return pa.table(
        {
            "survey_id": survey_ids,
            **dict(zip(CORNER_COLUMNS, corners.T.copy())),
            "role": pa.array(roles, pa.string()),
        }
    )


def _assign_zones(vertices: DataFrame, size: float) -> DataFrame:
    return vertices.select(*_VERTEX_COLUMNS, *grid_cell_columns(size, "zone"))


def _find_dense_zones(vertices: DataFrame) -> dict[float, DataFrame]:
    """Map each tile size, ascending, to the zones it must process: the oversized tiles of the next size up."""
    zones, size = {}, TILE_SIZE
    while True:
        oversized = (
            _assign_zones(vertices, size)
            .groupBy(*_ZONE_KEY)
            .count()
            .filter(f"count > {TILE_VERTICES}")
        )
        if oversized.isEmpty():
            return dict(reversed(zones.items()))
        zones[size / _TILE_GROWTH_FACTOR] = oversized = materialize(
            oversized.selectExpr(*_ZONE_KEY, "true AS is_dense")
        )
        vertices = materialize(
            skew_safe_join(_assign_zones(vertices, size), oversized, _ZONE_KEY, "semi")
        )
        size /= _TILE_GROWTH_FACTOR


def _assign_tiles(vertices: DataFrame, size: float) -> DataFrame:
    """Assign vertices to overlapping tiles, or to a single tile where ``is_whole_survey`` is set."""
    size_sql = double_sql(size)
    overlap_sql = double_sql(size * _OVERLAP_FRACTION)
    for axis in XY:
        tile_indexes = cells_within_sql(axis, size * _OVERLAP_FRACTION, size)
        vertices = vertices.selectExpr(
            "*",
            f"explode(IF(is_whole_survey, array(0L), {tile_indexes})) AS tile_{axis}",
        )
    is_owner_tile = f"is_whole_survey OR (tile_x = floor(x / {size_sql}) AND tile_y = floor(y / {size_sql}))"
    return vertices.selectExpr(
        "*", f"is_open AND ({is_owner_tile}) AS is_wanted", f"{overlap_sql} AS overlap"
    )


def _tile_all_vertices(vertices: DataFrame, size: float) -> tuple[DataFrame, DataFrame]:
    """Return the tiled vertices for one level and an empty DataFrame of deferred vertices.

    Hull vertices always stay open, so a survey only completes once it fits in one tile by extent or vertex count.
    """
    fits_tile = f"count(*) <= {TILE_VERTICES} OR greatest(max(x) - min(x), max(y) - min(y)) <= {double_sql(size)}"
    surveys = vertices.groupBy("survey_id").agg(expr(f"{fits_tile} AS is_whole_survey"))
    flagged = skew_safe_join(vertices, surveys, "survey_id").withColumn(
        "is_waiting", lit(False)
    )
    return _assign_tiles(flagged, size), vertices.limit(0)


def _tile_dense_zones(
    vertices: DataFrame, size: float, zones: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles within the dense zones and the deferred vertices outside them."""
    zoned = skew_safe_join(
        _assign_zones(vertices, size * _TILE_GROWTH_FACTOR), zones, _ZONE_KEY, "left"
    )
    flagged = zoned.selectExpr(
        "*", "is_open AND is_dense IS NULL AS is_waiting", "false AS is_whole_survey"
    )
    tiles = _assign_tiles(flagged, size).withColumns(
        {f"zone_{a}": expr(f"floor(tile_{a} / {_TILE_GROWTH_FACTOR})") for a in XY}
    )
    return skew_safe_join(tiles, zones, _ZONE_KEY, "semi"), zoned.filter(
        "is_dense IS NULL"
    ).select(*_VERTEX_COLUMNS)


def delaunay_mesh(points: DataFrame) -> DataFrame:
    """Triangulate each survey's distinct (x, y) positions at their minimum z. Corners are sorted by x, then y."""
    spark = points.sparkSession
    ship_package(spark)
    vertices = materialize(
        points.groupBy("survey_id", *XY).agg(
            F.min("z").alias("z"), lit(True).alias("is_open")
        )
    )
    zones = _find_dense_zones(vertices)
    size = min(zones, default=TILE_SIZE)
    levels = [spark.createDataFrame([], _RESULT_SCHEMA).limit(0)]
    while vertex_count := vertices.count():
        is_dense_level = size in zones
        tiles, deferred = (
            _tile_dense_zones(vertices, size, zones[size])
            if is_dense_level
            else _tile_all_vertices(vertices, size)
        )
        tiles = tiles.repartition(
            2 * task_count(spark, vertex_count, VERTICES_PER_TASK), *_TILE_KEY
        )
        levels.append(
            materialize(
                tiles.groupBy(*_TILE_KEY).applyInArrow(
                    _triangulate_tile, _RESULT_SCHEMA
                )
            )
        )
        carryover = (
            levels[-1]
            .filter("role != 'triangle'")
            .selectExpr("survey_id", "x1", "y1", "z1", "role = 'open'")
        )
        remaining = materialize(
            deferred.union(carryover)
            .groupBy(*POSITION_KEY)
            .agg(expr("bool_or(is_open) AS is_open"))
        )
        release(vertices)
        vertices = remaining
        size *= _TILE_GROWTH_FACTOR
    return (
        reduce(DataFrame.unionByName, levels).filter("role = 'triangle'").drop("role")
    )
