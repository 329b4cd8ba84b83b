"""Heights, roof planes and outlines of buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import POINT_KEY, POSITION_KEY
from pointframe.functions.classes import BUILDING, GROUND
from pointframe.functions.expressions import to_agg_columns
from pointframe.functions.rings import RING_AREA
from pointframe.jobs.inputs import read_archive_points, read_valid_areas
from pointframe.operators.clustering import density_clusters
from pointframe.operators.outlines import square_outlines
from pointframe.operators.planes import fit_dominant_planes
from pointframe.operators.polygons import points_around_rings, points_in_rings
from pointframe.operators.ranking import with_sort_rank
from pointframe.runtime import materialize

GROUND_BUFFER_DISTANCE = 3.0
ROOF_TOLERANCE, LEAST_ROOF_POINTS = 0.15, 10
ROOF_LINK_RADIUS, ROOF_LINK_NEIGHBOURS = 2.0, 6
MIN_BUILDING_AREA = 6.0


def building_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's median roof level, median ground level within 3 m of its walls, height and volume."""
    buildings = read_valid_areas(spark, data_dir, "building")
    points = (
        read_archive_points(spark, data_dir)
        .filter(f"{GROUND} OR {BUILDING}")
        .selectExpr(*POINT_KEY, *POSITION_KEY, f"{BUILDING} AS is_roof")
    )
    matched_points = points_around_rings(
        points, buildings, GROUND_BUFFER_DISTANCE
    ).filter("IF(is_roof, is_inside, is_near_edge)")
    ranked = with_sort_rank(
        materialize(matched_points.select("area_id", "is_roof", "z", *POINT_KEY)),
        ["area_id", "is_roof"],
        ["z", *POINT_KEY],
        "rank",
    )
    is_median_rank = "abs(2 * rank + 1 - group_size) <= 1"
    elevations = ranked.groupBy("area_id").agg(
        *to_agg_columns(
            roof_count="count_if(is_roof)",
            ground_count="count_if(NOT is_roof)",
            roof_z=f"avg(IF(is_roof AND {is_median_rank}, z, NULL))",
            ground_z=f"avg(IF(NOT is_roof AND {is_median_rank}, z, NULL))",
        )
    )
    return (
        buildings.join(elevations, "area_id", "left")
        .fillna(0, ["roof_count", "ground_count"])
        .selectExpr(
            *elevations.columns,
            "roof_z - ground_z AS building_height",
            f"{RING_AREA} AS footprint_area",
            "footprint_area * building_height AS building_volume",
        )
    )


def roof_plane_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each building's dominant roof plane. The fit is robust to other roof faces and misclassified points."""
    points = (
        read_archive_points(spark, data_dir)
        .filter(BUILDING)
        .select(*POINT_KEY, *POSITION_KEY)
    )
    roof_points = points_in_rings(points, read_valid_areas(spark, data_dir, "building"))
    return fit_dominant_planes(
        roof_points, "area_id", ROOF_TOLERANCE, LEAST_ROOF_POINTS
    ).withColumnRenamed("point_count", "roof_count")


def building_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a rectilinear outline from each cluster of roof points, for sites without existing footprints.

    Clustering in 3D excludes misclassified ground and tree points. A building is identified by its first core
    point. ``holes`` contains its courtyards, and ``is_speck`` flags outlines smaller than ``MIN_BUILDING_AREA``.
    """
    points = (
        read_archive_points(spark, data_dir)
        .filter(BUILDING)
        .select(*POINT_KEY, *POSITION_KEY)
    )
    roof_points = materialize(
        density_clusters(points, ROOF_LINK_RADIUS, ROOF_LINK_NEIGHBOURS).filter(
            "cluster IS NOT NULL"
        )
    )
    roof_stats = roof_points.groupBy("cluster").agg(
        expr("count(*) AS roof_count"), expr("max(z) AS top_z")
    )
    outlines = square_outlines(
        roof_points, "cluster", cell_size=1.5, shortest_side=2.5, margin=0.1
    ).join(roof_stats, "cluster")
    return outlines.selectExpr(
        "survey_id",
        *[f"cluster.{name} AS building_{name}" for name in POINT_KEY],
        "roof_count",
        "top_z",
        "orientation AS orientation_degrees",
        "size(ring) AS corner_count",
        "area AS outline_area",
        f"area < {MIN_BUILDING_AREA} AS is_speck",
        "ring",
        "holes",
    )
