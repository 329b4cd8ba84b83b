"""Transform vehicle scans from sensor coordinates to map coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.jobs.inputs import read_deduplicated_frames
from pointframe.operators.poses import (
    INSTANT_KEY,
    interpolated_poses,
    transform_to_map_frame,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, output_folder, write_table
from pointframe.sources.tables import read_table


def frame_georeference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Georeference each scan using its interpolated pose. Frames without a pose are written to a report."""
    output_dir = output_folder(spark, "georeferenced", out_dir)
    frames = read_deduplicated_frames(spark, data_dir).select(
        "frame_id", *INSTANT_KEY, "xyz"
    )
    poses = materialize(
        interpolated_poses(frames, read_table(spark, data_dir, "sensor_poses"))
    )
    write_table(
        skew_safe_join(frames.drop("xyz"), poses, INSTANT_KEY, "anti"),
        f"{output_dir}/without_pose",
    )
    return transform_to_map_frame(frames, poses).drop(*INSTANT_KEY)
