"""Jobs that run user-defined functions and stages. They double as examples of those interfaces."""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointframe.cloud import CLOUD_COLUMNS, POINT_KEY, XYZ
from pointframe.functions import classes
from pointframe.functions.expressions import double_sql, finite_sql
from pointframe.jobs.inputs import (
    read_archive_clouds,
    read_archive_points,
    read_deduplicated_frames,
)
from pointframe.operators.thinning import decimate
from pointframe.operators.user_functions import (
    map_chunks,
    map_points,
    split,
    with_split_key,
)
from pointframe.plans.stages import StageLibrary, run_stages
from pointframe.runtime import materialize, output_folder
from pointframe.sources.arrays import from_array_column
from pointframe.sources.outputs import write_per_key

FRAME_POINTS_PER_CHUNK = 100
FUNCTION_POINTS_PER_CHUNK = 1000
ROTATE_AND_SHIFT = ((0.8, -0.6, 0.0, 2.0), (0.6, 0.8, 0.0, 1.0), (0.0, 0.0, 1.0, 4.0))
CLASS_KEY = f"""CASE WHEN {classes.GROUND} THEN 'ground' WHEN {classes.VEGETATION} THEN 'vegetation'
    WHEN {classes.BUILDING} THEN 'building' WHEN {classes.WATER} THEN 'water'
    WHEN {classes.BRIDGE} THEN 'bridge' ELSE 'other' END"""


def exchange_axes(xyz: np.ndarray) -> np.ndarray:
    """Swap x and y."""
    return xyz[:, [1, 0, 2]]


def centre(xyz: np.ndarray) -> np.ndarray:
    """Subtract the mean, first offsetting by the first point to avoid precision loss on large coordinates."""
    local_xyz = xyz - xyz[0]
    return local_xyz - local_xyz.mean(axis=0)


def despike(xyz: np.ndarray, reach: int, *, limit: float) -> np.ndarray:
    """Drop points whose z is more than ``limit`` from the rolling lower median over ``reach`` points on each side."""
    padded = np.pad(xyz[:, 2], reach, constant_values=np.nan)
    windows = np.sort(sliding_window_view(padded, 2 * reach + 1), axis=1)
    median_indices = (np.count_nonzero(~np.isnan(windows), axis=1) - 1) // 2
    return xyz[
        np.abs(xyz[:, 2] - windows[np.arange(len(xyz)), median_indices]) <= limit
    ]


def affine(xyz: np.ndarray, matrix: tuple[tuple[float, ...], ...]) -> np.ndarray:
    """Apply a 3 x 4 affine matrix whose last column is the translation."""
    x, y, z = xyz.T
    return np.column_stack([a * x + b * y + c * z + shift for a, b, c, shift in matrix])


def height_band(xyz: np.ndarray, low_share: float, high_share: float) -> np.ndarray:
    """Label each point 'low', 'middle' or 'high' by two quantiles of the chunk's heights."""
    heights = xyz[:, 2]
    low, high = np.sort(heights)[
        [math.ceil(quantile * len(heights)) - 1 for quantile in (low_share, high_share)]
    ]
    return np.select([heights <= low, heights > high], ["low", "high"], "middle")


def range_gate(points: DataFrame, near: float, far: float) -> DataFrame:
    """Keep finite points whose distance from the sensor is between ``near`` and ``far``, inclusive."""
    in_range = f"x * x + y * y + z * z BETWEEN {double_sql(near * near)} AND {double_sql(far * far)}"
    return points.filter(f"{finite_sql(*XYZ)} AND {in_range}")


def _read_frame_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = read_deduplicated_frames(spark, data_dir).select("frame_id", "xyz")
    return from_array_column(frames, "frame_id", "xyz", FRAME_POINTS_PER_CHUNK)


def apply_example_stages(points: DataFrame) -> list[DataFrame]:
    """Return the cloud after each of five stages: decimate, filter, translate, scale and a user function."""
    stage = StageLibrary().stage
    remaining_stages = [
        stage("filter", min_x=-1, max_y=2),
        stage("translate", -1, 1, 0.5),
        stage("scale", 2, 1, 3),
        stage("map_points", exchange_axes),
    ]
    # Only the first stage shuffles; materialize it so the other four don't repeat the shuffle.
    return list(
        accumulate(
            remaining_stages,
            DataFrame.transform,
            initial=materialize(decimate(points, 2)),
        )
    )


def array_stage_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five example stages on every vehicle scan and return the union of their outputs."""
    results = apply_example_stages(_read_frame_clouds(spark, data_dir))
    numbered_results = [
        result.selectExpr(
            "source_id AS frame_id", f"{stage_no} AS stage_no", "point_index", *XYZ
        )
        for stage_no, result in enumerate(results, 1)
    ]
    return reduce(DataFrame.unionByName, numbered_results)


def custom_stage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain a user-defined range filter with built-in stages on every vehicle scan."""
    library = StageLibrary()
    library.define("range_gate")(range_gate)
    points = run_stages(
        _read_frame_clouds(spark, data_dir),
        ["range_gate=2,30", "translate=0,0,1.8", "decimate=2"],
        library,
    )
    return points.selectExpr("source_id AS frame_id", "point_index", *XYZ)


def chunk_function_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each chunk of the archive on its own mean."""
    centred = map_chunks(
        read_archive_clouds(spark, data_dir, FUNCTION_POINTS_PER_CHUNK), centre
    )
    return centred.select("source_id", "chunk_id", "out_index", *XYZ)


def chunk_function_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop points that are more than 30 m from the rolling median height in scan order."""
    despiked = map_chunks(
        read_archive_clouds(spark, data_dir, FUNCTION_POINTS_PER_CHUNK),
        despike,
        (2,),
        {"limit": 30},
    )
    return despiked.select("source_id", "chunk_id", "out_index", *XYZ)


def point_function_affine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate and translate the archive with an affine matrix, preserving keys and attributes."""
    points = read_archive_points(spark, data_dir).select(
        *POINT_KEY, *XYZ, "intensity", "classification", "gps_time"
    )
    return map_points(points, affine, (ROTATE_AND_SHIFT,))


def split_by_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive's ground, vegetation, building and bridge points to separate outputs."""
    keys = ["ground", "vegetation", "building", "bridge"]
    keyed = with_split_key(
        read_archive_points(spark, data_dir), CLASS_KEY, keys
    ).select(*POINT_KEY, "split_key", *XYZ)
    return write_per_key(
        keyed, f"{output_folder(spark, 'classes', out_dir)}/points", "split_key", keys
    )


def split_by_chunk_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split out each chunk's bottom and top height quartiles, then keep every third point of each resulting cloud."""
    points = read_archive_clouds(spark, data_dir, FUNCTION_POINTS_PER_CHUNK).select(
        *CLOUD_COLUMNS
    )
    clouds = split(points, height_band, ["low", "high"], args=(0.25, 0.75), store=True)
    decimated = [
        decimate(cloud, 3).select(*POINT_KEY, lit(key).alias("split_key"), *XYZ)
        for key, cloud in clouds.items()
    ]
    return reduce(DataFrame.unionByName, decimated)
