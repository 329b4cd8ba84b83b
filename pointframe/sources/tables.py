"""Schemas and readers for the LiDAR archive tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per archived point; (source_id, point_index) is unique and coordinates are finite.
    "points": """
        source_id bigint, point_index bigint, survey_id bigint, x double, y double, z double,
        intensity int, return_number int, number_of_returns int, classification int, scan_angle int,
        flight_line int, gps_time double, red int, green int, blue int""",
    # The header of each archived file. The crs column was entered manually.
    "sources": """
        source_id bigint, survey_id bigint, earlier_survey_id bigint, file_path string, crs string,
        las_version string, point_format int, scale_x double, scale_y double, scale_z double,
        offset_x double, offset_y double, offset_z double, flown_at timestamp_ntz""",
    # Newly delivered files as raw bytes, including corrupt ones. A path may be delivered many times.
    "las_files": """
        file_id bigint, delivery_id bigint, file_path string, crs string, delivered_at timestamp_ntz,
        file_bytes binary""",
    # Command lines that users submitted against delivered files.
    "job_requests": """
        request_id bigint, file_id bigint, outfile string, may_overwrite boolean, points_per_chunk bigint,
        stages array<string>, submitted_at timestamp_ntz""",
    # Points of archived files as output by a second tool.
    "rerun_points": "source_id bigint, point_index bigint, x double, y double, z double",
    # Manual corrections. This feed and the next two contain late-arriving and duplicate rows.
    "point_edits": """
        edit_id bigint, source_id bigint, point_index bigint, op string, x double, y double, z double,
        classification int, edited_at timestamp_ntz, received_at timestamp_ntz""",
    # Vehicle scans in sensor coordinates: x forward, y left and z up, in metres.
    "sensor_frames": """
        frame_id bigint, sensor_id bigint, frame_no bigint, captured_at timestamp_ntz,
        received_at timestamp_ntz, xyz array<struct<x: double, y: double, z: double>>""",
    # Sensor positions and headings; yaw is in degrees counter-clockwise from east.
    "sensor_poses": """
        sensor_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz,
        x double, y double, z double, yaw double""",
    # User-drawn polygons, in their survey's coordinate system.
    "areas": """
        area_id bigint, survey_id bigint, area_kind string, area_name string,
        ring array<struct<x: double, y: double>>, min_z double, max_z double, biomass double""",
    # Ground control points measured in the field.
    "control_points": """
        control_id bigint, survey_id bigint, latitude double, longitude double, height double,
        land_cover string, measured_at timestamp_ntz""",
    "crs_defs": """
        crs string, projection string, semi_major double, inv_flattening double, lat_origin double,
        lon_origin double, parallel_1 double, parallel_2 double, scale_factor double,
        false_easting double, false_northing double, unit_metres double""",
    "geoid_grid": "latitude double, longitude double, undulation double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
