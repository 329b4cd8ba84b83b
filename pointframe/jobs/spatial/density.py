"""Downsample and deduplicate points, and estimate downsampled point counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.classes import NOT_NOISE
from pointframe.jobs.inputs import read_archive_points
from pointframe.operators.clustering import poisson_disk_sample
from pointframe.operators.voxels import estimate_voxels, remove_duplicates, voxel_means

VOXEL_SIZES = (1, 2, 4, 8, 16)


def voxel_downsample(
    spark: SparkSession, data_dir: str, size: float = 2.0
) -> DataFrame:
    """Downsample each survey to one averaged point per voxel, excluding noise."""
    return voxel_means(read_archive_points(spark, data_dir).filter(NOT_NOISE), size)


def occupied_voxel_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each survey's point count after voxel downsampling, at five voxel sizes."""
    return estimate_voxels(read_archive_points(spark, data_dir), VOXEL_SIZES)


def duplicate_point_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points with identical coordinates within each survey."""
    return remove_duplicates(
        read_archive_points(spark, data_dir).select(
            *POINT_KEY, "survey_id", *XYZ, "classification"
        )
    )


def min_spacing_thinning(
    spark: SparkSession, data_dir: str, spacing: float = 1.0
) -> DataFrame:
    """Flag a maximal subset of the original points that are at least ``spacing`` apart (Poisson disk sampling)."""
    points = read_archive_points(spark, data_dir)
    sampled = poisson_disk_sample(points, spacing).withColumn("is_kept", lit(True))
    flagged = points.join(sampled, list(POINT_KEY), "left").fillna({"is_kept": False})
    return flagged.select(*POINT_KEY, "survey_id", *XYZ, "is_kept")
