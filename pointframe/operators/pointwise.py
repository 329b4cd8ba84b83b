"""Per-point transformations, implemented as plain projections and filters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pointframe.cloud import XYZ, get_cloud_metadata, with_cloud_metadata
from pointframe.functions.expressions import double_sql


def _apply_per_axis(
    points: DataFrame, operator: str, values: tuple[float, float, float]
) -> DataFrame:
    return points.withColumns(
        {
            axis: expr(f"{axis} {operator} {double_sql(value)}")
            for axis, value in zip(XYZ, values)
        }
    )


def translate(
    points: DataFrame, x: float = 0.0, y: float = 0.0, z: float = 0.0
) -> DataFrame:
    """Add a constant offset to each axis."""
    return _apply_per_axis(points, "+", (x, y, z))


def scale(
    points: DataFrame, x: float = 1.0, y: float = 1.0, z: float = 1.0
) -> DataFrame:
    """Scale each axis about the origin. Zero and negative factors are allowed."""
    return _apply_per_axis(points, "*", (x, y, z))


def swap_xy(points: DataFrame) -> DataFrame:
    """Swap the x and y coordinates, updating the ``latitude_axis`` metadata if it is set."""
    swapped = points.withColumns({"x": col("y"), "y": col("x")})
    lat_axis = get_cloud_metadata(points).get("latitude_axis")
    return (
        with_cloud_metadata(swapped, latitude_axis={"x": "y", "y": "x"}[lat_axis])
        if lat_axis
        else swapped
    )


def filter_box(
    points: DataFrame,
    min_x: float = -math.inf,
    min_y: float = -math.inf,
    min_z: float = -math.inf,
    max_x: float = math.inf,
    max_y: float = math.inf,
    max_z: float = math.inf,
) -> DataFrame:
    """Filter points to a bounding box with inclusive bounds.

    A null or NaN on any axis drops the point even where that axis is unbounded, while infinities
    compare as usual. A NaN bound, or a minimum above its maximum, makes the box empty.
    """
    lower_bounds = (min_x, min_y, min_z)
    upper_bounds = (max_x, max_y, max_z)
    if any(math.isnan(bound) for bound in lower_bounds + upper_bounds):
        return points.filter("false")
    # Spark orders NaN above infinity, so the upper bound is always applied to filter out NaN.
    for axis, lower, upper in zip(XYZ, lower_bounds, upper_bounds):
        points = points.filter(
            f"{axis} >= {double_sql(lower)} AND {axis} <= {double_sql(upper)}"
        )
    return points
