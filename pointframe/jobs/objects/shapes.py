"""Surface normal estimation and density-based clustering of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.cloud import POINT_KEY, POSITION_KEY
from pointframe.functions.classes import BUILDING, VEGETATION
from pointframe.jobs.inputs import read_archive_points
from pointframe.operators.clustering import density_clusters
from pointframe.operators.local_shape import with_surface_normals


def surface_normals(
    spark: SparkSession, data_dir: str, radius: float = 1.5
) -> DataFrame:
    """Estimate each point's surface normal, planarity and curvature from all points within ``radius``."""
    return with_surface_normals(
        read_archive_points(spark, data_dir).select(*POINT_KEY, *POSITION_KEY), radius
    ).drop(*POSITION_KEY)


def object_clusters(
    spark: SparkSession, data_dir: str, radius: float = 2.0, min_neighbours: int = 6
) -> DataFrame:
    """Segment vegetation and building points into objects using density-based clustering."""
    points = (
        read_archive_points(spark, data_dir)
        .filter(f"{VEGETATION} OR {BUILDING}")
        .select(*POINT_KEY, *POSITION_KEY)
    )
    cluster_key_columns = [f"cluster.{name} AS cluster_{name}" for name in POINT_KEY]
    return density_clusters(points, radius, min_neighbours).selectExpr(
        *POINT_KEY, "point_role", *cluster_key_columns
    )
