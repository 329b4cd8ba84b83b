"""Elevation rasters and derived terrain products. Cells are ``CELL_SIZE`` metres wide."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import XY
from pointframe.functions.classes import GROUND, NOT_NOISE, VEGETATION
from pointframe.functions.expressions import (
    to_agg_columns,
    double_sql,
    squared_length_sql,
)
from pointframe.jobs.inputs import read_archive_points, read_repeat_survey_pairs
from pointframe.operators.rasters import (
    CELL,
    CELL_KEY,
    fill_voids,
    explode_to_neighbours,
    rasterise,
)
from pointframe.operators.skew import skew_safe_join

CELL_SIZE = 2
FILL_PASSES = 10


def build_min_ground_grid(points: DataFrame) -> DataFrame:
    """Rasterise ground points, using the minimum elevation in each cell as its ``height``."""
    return rasterise(points.filter(GROUND), CELL_SIZE, height="min(z)")


def surface_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a surface model per survey with first-return intensity and canopy height, excluding noise points."""
    ground_z_sql = f"min(IF({GROUND}, z, NULL))"
    return rasterise(
        read_archive_points(spark, data_dir).filter(NOT_NOISE),
        CELL_SIZE,
        point_count="count(*)",
        min_z="min(z)",
        max_z="max(z)",
        mean_z="avg(z)",
        first_intensity="avg(IF(return_number = 1, intensity, NULL))",
        canopy_height=f"greatest(max(IF({VEGETATION}, z, NULL)), {ground_z_sql}) - {ground_z_sql}",
    )


def terrain_model_grid(
    spark: SparkSession, data_dir: str, radius: float = 3.0
) -> DataFrame:
    """Build a bare-earth model by inverse-distance weighting ground points within ``radius`` of each cell centre."""
    radius_sql = double_sql(radius)
    points = read_archive_points(spark, data_dir).filter(GROUND)
    for axis in XY:
        first, last = (
            f"({axis} - {double_sql(CELL_SIZE / 2 + sign * radius)}) / {CELL_SIZE}"
            for sign in (1, -1)
        )
        points = points.selectExpr(
            "*", f"explode(sequence(ceil({first}), floor({last}))) AS cell_{axis}"
        )
    squared_distance = squared_length_sql(
        f"{axis} - (cell_{axis} + 0.5D) * {CELL_SIZE}" for axis in XY
    )
    weighted = points.filter(
        f"{squared_distance} <= {radius_sql} * {radius_sql}"
    ).withColumn("weight", expr(f"1 / greatest({squared_distance}, 1e-4D)"))
    terrain_z = "least(greatest(sum(weight * z) / sum(weight), min(z)), max(z))"
    return weighted.groupBy(*CELL_KEY).agg(
        *to_agg_columns(neighbour_count="count(*)", terrain_z=terrain_z)
    )


def terrain_slope_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slope, aspect and north-west hillshade (Horn's method) for cells with ground in all eight neighbours.

    Heights are summed as integer millimetres so that flat terrain has exactly zero slope and a null aspect.
    """
    cells = build_min_ground_grid(read_archive_points(spark, data_dir)).withColumn(
        "millimetres", expr("floor(height * 1000 + 0.5D)")
    )
    denominator = f"{8 * CELL_SIZE * 1000}D"
    gradients = (
        explode_to_neighbours(cells, list(product((-1, 0, 1), repeat=2)))
        .groupBy(*CELL_KEY)
        .agg(
            *to_agg_columns(
                known="count(*)",
                p=f"sum(millimetres * east * (2 - abs(north))) / {denominator}",
                q=f"sum(millimetres * north * (2 - abs(east))) / {denominator}",
            )
        )
    )
    return gradients.filter("known = 9").selectExpr(
        *CELL_KEY,
        "degrees(atan(sqrt(p * p + q * q))) AS slope",
        "IF(p = 0 AND q = 0, NULL, (degrees(atan2(-p, -q)) + 360) % 360) AS aspect",
        "greatest((sqrt(0.5D) + (p - q) / 2) / sqrt(1 + p * p + q * q), 0) AS hillshade",
    )


def terrain_void_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill voids left in the ground grid by buildings and water, iterating inwards from their edges."""
    cells = rasterise(
        read_archive_points(spark, data_dir).filter(GROUND),
        CELL_SIZE,
        terrain_z="avg(z)",
    )
    return fill_voids(cells, "terrain_z", FILL_PASSES).selectExpr(
        *CELL_KEY, "terrain_z", "int(filled_in) AS fill_round"
    )


def cut_fill_volumes(
    spark: SparkSession, data_dir: str, threshold: float = 0.25
) -> DataFrame:
    """Compute cut and fill volumes between repeat surveys, over cells whose elevation change exceeds ``threshold``."""
    pairs = read_repeat_survey_pairs(spark, data_dir)
    cells = build_min_ground_grid(read_archive_points(spark, data_dir))
    earlier_cells = cells.selectExpr(
        "survey_id AS earlier_survey_id", *CELL, "height AS earlier_height"
    )
    paired_cells = skew_safe_join(cells, pairs, "survey_id").join(
        earlier_cells, ["earlier_survey_id", *CELL]
    )
    is_cut = f"dz < -{double_sql(threshold)}"
    is_fill = f"dz > {double_sql(threshold)}"
    cell_area = CELL_SIZE**2
    agg_exprs = {
        "cell_count": "count(*)",
        "cut_cells": f"count_if({is_cut})",
        "fill_cells": f"count_if({is_fill})",
        "cut_volume": f"{cell_area} * sum(IF({is_cut}, -dz, 0))",
        "fill_volume": f"{cell_area} * sum(IF({is_fill}, dz, 0))",
    }
    grouped = paired_cells.withColumn("dz", expr("height - earlier_height")).groupBy(
        *pairs.columns
    )
    return pairs.join(
        grouped.agg(*to_agg_columns(**agg_exprs, mean_dz="avg(dz)")),
        pairs.columns,
        "left",
    ).fillna(0, list(agg_exprs))
