"""Forest plot metrics and individual tree segmentation."""

from __future__ import annotations

from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.classes import GROUND, HIGH_VEGETATION, NOT_NOISE, VEGETATION
from pointframe.functions.expressions import to_agg_columns
from pointframe.jobs.inputs import read_archive_points, read_valid_areas
from pointframe.operators.graphs import connected_components
from pointframe.operators.polygons import points_in_rings
from pointframe.operators.ranking import with_row_ids, with_sort_rank
from pointframe.operators.rasters import CELL, CELL_KEY, filter_raster, rasterise
from pointframe.runtime import materialize

PEAK_SEARCH_RADIUS = 2


def forest_plot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field plot's canopy cover and exact statistics of vegetation height above its mean ground level."""
    plots = read_valid_areas(spark, data_dir, "plot")
    points = read_archive_points(spark, data_dir).filter(NOT_NOISE)
    plot_points = materialize(
        points_in_rings(
            points.select(
                *POINT_KEY, "survey_id", *XYZ, "classification", "return_number"
            ),
            plots,
        )
    )
    cover_stats = plot_points.groupBy("area_id").agg(
        *to_agg_columns(
            point_count="count(*)",
            canopy_cover=f"avg(IF(return_number = 1, double({HIGH_VEGETATION}), NULL))",
            ground_z=f"avg(IF({GROUND}, z, NULL))",
        )
    )
    vegetation = plot_points.filter(VEGETATION).select("area_id", "z", *POINT_KEY)
    elevation_aggs = {
        "mean": "avg(z)",
        "max": "max(z)",
        "p50": "min(IF(2 * (rank + 1) >= group_size, z, NULL))",
        "p95": "min(IF(20 * (rank + 1) >= 19 * group_size, z, NULL))",
    }
    canopy_stats = (
        with_sort_rank(vegetation, ["area_id"], ["z", *POINT_KEY], "rank")
        .groupBy("area_id")
        .agg(*to_agg_columns(**elevation_aggs))
    )
    return (
        plots.join(cover_stats, "area_id", "left")
        .join(canopy_stats, "area_id", "left")
        .selectExpr(
            "area_id",
            "coalesce(point_count, 0) AS point_count",
            "canopy_cover",
            "ground_z",
            *[f"{name} - ground_z AS {name}_height" for name in elevation_aggs],
        )
    )


def _find_uphill_offsets(heights: np.ndarray) -> list[np.ndarray]:
    """Return the east and north offsets to the highest cell in each window, breaking ties by lowest x, then y."""
    window_size = 2 * PEAK_SEARCH_RADIUS + 1
    windows = sliding_window_view(
        np.pad(heights, PEAK_SEARCH_RADIUS, constant_values=np.nan), heights.shape
    )
    max_height = np.full(heights.shape, -np.inf)
    east = np.zeros(heights.shape)
    north = np.zeros(heights.shape)
    for i, j in product(range(window_size), repeat=2):
        is_higher = windows[i, j] > max_height
        max_height[is_higher], east[is_higher], north[is_higher] = (
            windows[i, j][is_higher],
            i - PEAK_SEARCH_RADIUS,
            j - PEAK_SEARCH_RADIUS,
        )
    return [np.where(np.isnan(heights), np.nan, east), north]


def tree_crowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect treetops as local maxima on a 1 m canopy grid, and assign cells to their crowns by hill climbing."""
    canopy = read_archive_points(spark, data_dir).filter(HIGH_VEGETATION)
    cells = with_row_ids(
        rasterise(canopy, 1, height="max(z)", lowest="min(z)", points="count(*)"),
        "node",
    )
    uphill_offsets = filter_raster(
        cells, "height", _find_uphill_offsets, PEAK_SEARCH_RADIUS, ["east", "north"]
    )
    cells = materialize(
        cells.join(uphill_offsets, list(CELL_KEY)).withColumn(
            "is_top", expr("east = 0 AND north = 0")
        )
    )
    uphill_neighbours = cells.selectExpr(
        "node AS a",
        "survey_id",
        "cell_x + bigint(east) AS cell_x",
        "cell_y + bigint(north) AS cell_y",
    )
    edges = uphill_neighbours.join(cells, list(CELL_KEY)).selectExpr(
        "a", "node AS b", "survey_id", "double(cell_x) AS x", "double(cell_y) AS y"
    )
    crowns = cells.join(connected_components(edges), "node").groupBy(
        "survey_id", "component"
    )
    return crowns.agg(
        *to_agg_columns(
            **{name: f"max(IF(is_top, {name}, NULL))" for name in CELL},
            top_z="max(height)",
            crown_cells="count(*)",
            point_count="sum(points)",
            min_z="min(lowest)",
        )
    ).drop("component")
