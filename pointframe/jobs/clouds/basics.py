"""Jobs that apply a single built-in stage to the whole archive, with stage options as keyword arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.jobs.inputs import read_archive_clouds
from pointframe.operators.pointwise import filter_box, scale, swap_xy, translate
from pointframe.operators.thinning import decimate


def translate_archive(
    spark: SparkSession, data_dir: str, x: float = 2, y: float = 1, z: float = 4
) -> DataFrame:
    """Translate every point by a constant offset."""
    return translate(read_archive_clouds(spark, data_dir), x, y, z).select(
        *POINT_KEY, *XYZ
    )


def scale_archive(
    spark: SparkSession, data_dir: str, x: float = 2, y: float = 1, z: float = 3
) -> DataFrame:
    """Scale every point cloud about the origin."""
    return scale(read_archive_clouds(spark, data_dir), x, y, z).select(*POINT_KEY, *XYZ)


def swap_archive_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap x and y so the northing comes first, as some national grids expect."""
    return swap_xy(read_archive_clouds(spark, data_dir)).select(*POINT_KEY, *XYZ)


def filter_archive_heights(
    spark: SparkSession, data_dir: str, min_z: float = 3, max_z: float = 1500
) -> DataFrame:
    """Filter points to a height range. The predicates are pushed down to the Parquet scan."""
    return filter_box(
        read_archive_clouds(spark, data_dir), min_z=min_z, max_z=max_z
    ).select(*POINT_KEY, *XYZ)


def decimate_archive(
    spark: SparkSession, data_dir: str, n: int = 3, points_per_chunk: int = 1000
) -> DataFrame:
    """Keep every ``n``-th point of each chunk."""
    return decimate(read_archive_clouds(spark, data_dir, points_per_chunk), n).select(
        *POINT_KEY, "chunk_id", *XYZ
    )
