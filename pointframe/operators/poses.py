"""Transform vehicle scans to map coordinates using the poses measured around each frame's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, isnull

from pointframe.cloud import XYZ
from pointframe.functions.expressions import epoch_micros_sql, finite_sql
from pointframe.operators.skew import skew_safe_join

INSTANT_KEY = ("sensor_id", "captured_at")
MAX_POSE_GAP_MICROS = 1_000_000
_TIME_BUCKET_MICROS = 30 * MAX_POSE_GAP_MICROS


def valid_poses(poses: DataFrame) -> DataFrame:
    """Return the poses whose position and yaw are all finite."""
    return poses.filter(finite_sql(*XYZ, "yaw"))


def _surrounding_poses(frames: DataFrame, poses: DataFrame) -> DataFrame:
    """Find the nearest poses ``before`` and ``after`` each distinct frame ``time``, within one second.

    This as-of join unions and sorts frame timestamps and poses instead of joining them pairwise. It partitions
    by sensor and 30-second bucket, so data skewed towards one sensor is spread over many tasks.
    """
    gap = MAX_POSE_GAP_MICROS
    bucket = _TIME_BUCKET_MICROS
    instants = frames.select(*INSTANT_KEY).distinct()
    instants = instants.selectExpr(
        "*", f"{epoch_micros_sql('captured_at')} AS time", f"time div {bucket} AS slot"
    )
    bucketed_poses = (
        valid_poses(poses)
        .dropDuplicates(["sensor_id", "measured_at"])
        .selectExpr(
            "sensor_id",
            f"{epoch_micros_sql('measured_at')} AS time",
            "struct(time, x, y, z, yaw) AS pose",
        )
        .withColumn(
            "slot",
            expr(
                f"explode(sequence((time - {gap}) div {bucket}, (time + {gap}) div {bucket}))"
            ),
        )
    )
    time_window = Window.partitionBy("slot", "sensor_id").orderBy(
        "time", isnull("pose")
    )
    return (
        instants.unionByName(bucketed_poses, allowMissingColumns=True)
        .withColumn("before", expr("lag(pose) IGNORE NULLS").over(time_window))
        .withColumn("after", expr("lead(pose) IGNORE NULLS").over(time_window))
        .filter("pose IS NULL")
        .selectExpr(
            *INSTANT_KEY,
            "time",
            f"IF(time - before.time <= {gap}, before, NULL) AS before",
            f"CASE WHEN before.time = time THEN before WHEN after.time - time <= {gap} THEN after END AS after",
        )
    )


def latest_poses(frames: DataFrame, poses: DataFrame) -> DataFrame:
    """Return the latest ``pose`` within the preceding second for each ``INSTANT_KEY`` that has one."""
    return (
        _surrounding_poses(frames, poses)
        .filter("before IS NOT NULL")
        .selectExpr(*INSTANT_KEY, "before AS pose")
    )


def interpolated_poses(frames: DataFrame, poses: DataFrame) -> DataFrame:
    """Linearly interpolate the ``pose`` for each ``INSTANT_KEY`` that has a pose both before and after it.

    Yaw is interpolated along the shortest arc.
    """
    weight = "coalesce(try_divide(time - before.time, after.time - before.time), 0)"
    position = ", ".join(
        f"before.{axis} + {weight} * (after.{axis} - before.{axis}) AS {axis}"
        for axis in XYZ
    )
    yaw = f"before.yaw + {weight} * (pmod(after.yaw - before.yaw + 180, 360) - 180) AS yaw"
    bracketed = _surrounding_poses(frames, poses).filter(
        "before IS NOT NULL AND after IS NOT NULL"
    )
    return bracketed.selectExpr(*INSTANT_KEY, f"struct({position}, {yaw}) AS pose")


def transform_to_map_frame(frames: DataFrame, poses_by_instant: DataFrame) -> DataFrame:
    """Explode frames into points with ``point_index``, ``map_x``, ``map_y`` and ``map_z``.

    Non-finite points and frames without a pose are dropped.
    """
    passthrough_columns = [name for name in frames.columns if name != "xyz"]
    return (
        skew_safe_join(frames, poses_by_instant, INSTANT_KEY)
        .selectExpr(
            "*", "cos(radians(pose.yaw)) AS cosine", "sin(radians(pose.yaw)) AS sine"
        )
        .selectExpr("*", "posexplode(xyz) AS (position, point)")
        .filter(finite_sql("point.x", "point.y", "point.z"))
        .selectExpr(
            *passthrough_columns,
            "bigint(position) AS point_index",
            "pose.x + point.x * cosine - point.y * sine AS map_x",
            "pose.y + point.x * sine + point.y * cosine AS map_y",
            "pose.z + point.z AS map_z",
        )
    )
