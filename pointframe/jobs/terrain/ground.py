"""Jobs for ground classification, height above ground, triangulation, contour lines and drainage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import POINT_KEY, POSITION_KEY, XY
from pointframe.functions.classes import GROUND, NOISE, NOT_NOISE
from pointframe.functions.expressions import (
    to_agg_columns,
    grid_cell_columns,
    double_sql,
)
from pointframe.jobs.inputs import read_archive_points
from pointframe.jobs.terrain.grids import CELL_SIZE, build_min_ground_grid
from pointframe.operators.contours import trace_contours
from pointframe.operators.drainage import drainage
from pointframe.operators.rasters import CELL_KEY, open_surface, rasterise
from pointframe.operators.skew import skew_safe_join
from pointframe.operators.tiled_search import with_nearest
from pointframe.operators.triangulation import delaunay_mesh
from pointframe.runtime import materialize, materialize_step, output_folder, write_table

# For each morphological opening: (radius in cells, maximum height of a ground point above the opened surface).
OPENINGS = ((1, 0.5), (2, 1.0), (4, 2.0))


def ground_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ground points from geometry alone, using a progressive morphological filter (Zhang et al., 2003)."""
    points = read_archive_points(spark, data_dir)
    min_z_grid = rasterise(points.filter(NOT_NOISE), CELL_SIZE, height="min(z)")
    surfaces = materialize(
        open_surface(min_z_grid, "height", [radius for radius, _ in OPENINGS])
    )
    within_tolerance = " AND ".join(
        f"z - surface_{index} <= {double_sql(limit)}"
        for index, (_, limit) in enumerate(OPENINGS)
    )
    gridded_points = points.select(
        *POINT_KEY, "survey_id", *grid_cell_columns(CELL_SIZE), "z", "classification"
    )
    return skew_safe_join(gridded_points, surfaces, CELL_KEY, "left").selectExpr(
        *POINT_KEY,
        f"IF({NOISE}, NULL, surface_{len(OPENINGS) - 1}) AS surface_z",
        f"{NOT_NOISE} AND {within_tolerance} AS is_ground",
    )


def height_above_ground(
    spark: SparkSession, data_dir: str, radius: float = 10.0
) -> DataFrame:
    """Compute each point's height above the nearest ground point in XY (lowest on ties), if within ``radius``."""
    points = read_archive_points(spark, data_dir)
    nearest_ground = with_nearest(
        points.select(*POINT_KEY, *POSITION_KEY),
        points.filter(GROUND).select(*POSITION_KEY),
        radius,
        axes=XY,
    )
    return nearest_ground.selectExpr(
        *POINT_KEY, "near_z AS ground_z", "z - near_z AS above_ground"
    )


def terrain_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one seamless Delaunay mesh of the ground points for each survey."""
    return delaunay_mesh(read_archive_points(spark, data_dir).filter(GROUND))


def terrain_drainage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depression-filled elevation, outlet and flow accumulation of each 2 m cell."""
    min_z_grid = rasterise(
        read_archive_points(spark, data_dir).filter(NOT_NOISE),
        CELL_SIZE,
        surface_z="min(z)",
    )
    return materialize_step(drainage, min_z_grid)


def contour_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace one-metre contours over each survey's ground grid and summarise each line.

    Lines can be arbitrarily long, so they are written as one row per vertex, numbered in order.
    """
    output_path = output_folder(spark, "contours", out_dir)
    contours = trace_contours(
        build_min_ground_grid(read_archive_points(spark, data_dir)), "height"
    ).withColumnRenamed("level", "elevation")
    coords_in_metres = {
        f"{end}_{axis}": expr(f"({end}_{axis} + 0.5D) * {CELL_SIZE}")
        for end in ("from", "to")
        for axis in XY
    }
    segments = materialize(contours.withColumns(coords_in_metres))
    line_key = ["survey_id", "elevation", "line_id"]
    endpoints_sql = "stack(2, position, from_x, from_y, position + 1, to_x, to_y) AS (vertex_no, x, y)"
    vertices = (
        segments.selectExpr(*line_key, "position", endpoints_sql)
        .filter("vertex_no = 0 OR vertex_no > position")
        .drop("position")
    )
    write_table(vertices.orderBy(*line_key, "vertex_no"), f"{output_path}/vertices")
    summary_columns = to_agg_columns(
        segment_count="count(*)",
        line_length="sum(hypot(to_x - from_x, to_y - from_y))",
        is_closed="bool_and(has_previous)",
        min_x="min(least(from_x, to_x))",
        min_y="min(least(from_y, to_y))",
    )
    return write_table(
        segments.groupBy(*line_key).agg(*summary_columns), f"{output_path}/lines"
    ).drop("line_id")
