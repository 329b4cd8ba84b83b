"""The standard delivery pipeline: reproject, translate by (2, 0.5, 2), drop points below 3 m, keep every third."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pointframe.operators.pointwise import filter_box, translate
from pointframe.operators.thinning import decimate

STANDARD_CRS = "epsg:26911"
STANDARD_POINTS_PER_CHUNK = 10_000_000
SHIFT_X, SHIFT_Y, SHIFT_Z = 2.0, 0.5, 2.0
MIN_Z = 3.0
DECIMATION_STRIDE = 3


def reproject_and_thin(
    points: DataFrame, reprojection: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Apply the standard pipeline to a cloud of finite points. Without ``reprojection``, the CRS is unchanged.

    Filtering and decimation depend only on elevation and point order, and a map projection changes neither.
    The horizontal steps therefore run last, giving the same result with a third of the trigonometry.
    """
    # A filter on translated z can't be pushed down to the scan, so prefilter on stored z with a rounding tolerance.
    prefiltered = filter_box(points, min_z=MIN_Z - SHIFT_Z - 1e-9)
    decimated = decimate(
        filter_box(translate(prefiltered, z=SHIFT_Z), min_z=MIN_Z), DECIMATION_STRIDE
    )
    return translate(
        reprojection(decimated) if reprojection else decimated, x=SHIFT_X, y=SHIFT_Y
    )
