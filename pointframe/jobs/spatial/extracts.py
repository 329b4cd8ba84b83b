"""Extract archived points within areas of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.rings import HAS_VALID_RING
from pointframe.jobs.inputs import read_archive_points
from pointframe.operators.polygons import points_in_boxes, points_in_rings
from pointframe.runtime import output_folder, write_table
from pointframe.sources.outputs import write_clustered
from pointframe.sources.tables import read_table


def crop_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points within each area's bounding box and height limits, processing all areas in one batch."""
    points = read_archive_points(spark, data_dir).select(*POINT_KEY, *XYZ, "survey_id")
    return points_in_boxes(points, read_table(spark, data_dir, "areas")).drop(
        "survey_id"
    )


def clip_to_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the points inside each polygon, clustered by ``area_id``, and report areas with invalid rings."""
    output_path = output_folder(spark, "clipped", out_dir)
    areas = read_table(spark, data_dir, "areas")
    write_table(areas.filter(f"NOT {HAS_VALID_RING}"), f"{output_path}/unusable_areas")
    points = read_archive_points(spark, data_dir).select(
        *POINT_KEY, *XYZ, "classification", "survey_id"
    )
    return write_clustered(
        points_in_rings(points, areas).drop("survey_id"),
        f"{output_path}/points",
        ["area_id", *POINT_KEY],
    )
