"""Preview the first points of each file, before and after reprojection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointframe.functions.crs import Catalog, filter_projected_systems
from pointframe.jobs.inputs import (
    as_file_table,
    read_delivered_files,
    deliveries_from_listing,
    has_projected_crs,
    read_catalog,
    reproject_by_crs_column,
)
from pointframe.runtime import output_folder
from pointframe.sources.incremental import publish_version
from pointframe.sources.las.headers import IS_READABLE, Paths, list_files
from pointframe.sources.las.reader import limit_to_first_chunks, read_points

PREVIEW_CRS = "epsg:4326"


def _read_points_with_lat_lon(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Read points and add latitude and longitude, which are null for files without a known projected CRS."""
    has_known_crs = has_projected_crs(catalog)
    unknown_crs_points = read_points(files.filter(~has_known_crs)).selectExpr(
        "source_id AS file_id",
        "point_index",
        "x",
        "y",
        "z",
        "double(NULL) AS latitude",
        "double(NULL) AS longitude",
    )
    if not filter_projected_systems(catalog):
        return unknown_crs_points
    known_crs_points = read_points(
        files.filter(has_known_crs), carry=["crs"]
    ).selectExpr("*", "x AS easting", "y AS northing")
    reprojected = reproject_by_crs_column(known_crs_points, catalog, PREVIEW_CRS)
    return unknown_crs_points.union(
        reprojected.select(
            "source_id", "point_index", "easting", "northing", "z", "x", "y"
        )
    )


def las_preview_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    points_per_chunk: int = 1000,
    chunks: int = 1,
    paths: Paths | None = None,
    crs: str | None = None,
) -> DataFrame:
    """Return the first chunks of each delivered file, in source coordinates and as latitude and longitude.

    Nothing after those chunks is decoded, so a file truncated beyond them can still be previewed. If ``paths`` is
    given, those files are previewed instead, with ``crs`` as their CRS. The ``report`` table lists every file,
    with the failure reason for any that could not be previewed.
    """
    if paths is None:
        files = read_delivered_files(spark, data_dir)
    else:
        files = as_file_table(
            deliveries_from_listing(list_files(spark, paths)).withColumn(
                "crs", lit(crs).cast("string")
            )
        )
    files = limit_to_first_chunks(files, points_per_chunk, chunks)
    report = files.selectExpr(
        "file_id", "file_path", f"IF({IS_READABLE}, 'previewed', verdict) AS status"
    )
    publish_version(report, f"{output_folder(spark, 'previews', out_dir)}/report")
    return _read_points_with_lat_lon(
        files.filter(IS_READABLE), read_catalog(spark, data_dir)
    )
