"""Write tables, deliveries and vehicle scans as LAS files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pointframe.cloud import XYZ
from pointframe.functions.expressions import double_sql, path_sql
from pointframe.jobs.inputs import (
    read_archive_points,
    read_archive_sources,
    read_delivered_files,
    read_deduplicated_frames,
    read_catalog,
)
from pointframe.operators.ranking import first_per_key, with_sort_rank
from pointframe.runtime import materialize, output_folder, write_table
from pointframe.sources.arrays import from_array_column
from pointframe.sources.incremental import publish_version
from pointframe.sources.las.headers import IS_READABLE, OFFSETS, SCALES
from pointframe.sources.las.layout import FIELDS
from pointframe.sources.las.reader import (
    STORED_COORDINATES,
    read_points,
    get_written_files,
)
from pointframe.sources.las.writer import (
    INT32_RANGE,
    METRE_SCALE,
    with_wkt,
    write_las_files,
)

MERGED_FORMAT = 6


def las_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each archived cloud as one LAS file with its own header values, and return the records as written."""
    output_dir = output_folder(spark, "export", out_dir)
    path_expr = f"{path_sql(output_dir, 'files/%s.las', 'source_id')} AS path"
    header_columns = ["las_version", "point_format", *SCALES, *OFFSETS, "crs"]
    targets = read_archive_sources(spark, data_dir).selectExpr(
        "source_id", path_expr, *header_columns
    )
    targets = with_wkt(targets, read_catalog(spark, data_dir))
    report = write_las_files(
        read_archive_points(spark, data_dir), targets, overwrite=overwrite, cache=False
    )
    publish_version(report, f"{output_dir}/report")
    output_columns = [
        *STORED_COORDINATES,
        "intensity",
        "return_number",
        "classification",
        "gps_time",
        "red",
    ]
    return read_points(get_written_files(report), attributes=output_columns).selectExpr(
        "source_id", "point_index AS out_index", *output_columns
    )


def las_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest readable version of each tile of a delivery into one LAS 1.4 file, in millimetres."""
    output_dir = output_folder(spark, "merged", out_dir)
    files = read_delivered_files(spark, data_dir)
    listing = materialize(
        files.select("file_id", "delivery_id", "file_path", "delivered_at", "verdict")
    )
    latest_files = first_per_key(
        listing.filter(IS_READABLE),
        ["delivery_id", "file_path"],
        desc("delivered_at"),
        desc("file_id"),
    )
    file_statuses = listing.join(
        latest_files.selectExpr("file_id", "true AS is_newest"), "file_id", "left"
    ).selectExpr(
        "file_id",
        "delivery_id",
        "file_path",
        f"CASE WHEN is_newest THEN 'used' WHEN {IS_READABLE} THEN 'superseded' ELSE verdict END AS status",
    )
    file_statuses = write_table(file_statuses, f"{output_dir}/inputs")
    files_to_merge = file_statuses.filter("status = 'used'")
    points = read_points(
        files.join(files_to_merge, "file_id", "semi"),
        attributes=list(FIELDS[MERGED_FORMAT]),
        carry=["delivery_id"],
    )
    targets = (
        file_statuses.select("delivery_id")
        .distinct()
        .selectExpr(
            "delivery_id",
            f"{path_sql(output_dir, 'files/%s.las', 'delivery_id')} AS path",
            "'1.4' AS las_version",
            f"{MERGED_FORMAT} AS point_format",
        )
    )
    report = write_table(
        write_las_files(points, targets, "delivery_id"), f"{output_dir}/report"
    )
    attribute_columns = ["intensity", "return_number", "classification"]
    merged = get_written_files(report, "delivery_id").selectExpr(
        "*", f"array({', '.join(OFFSETS)}) AS origin"
    )
    return read_points(
        merged, attributes=[*STORED_COORDINATES, *attribute_columns], carry=["origin"]
    ).selectExpr(
        "source_id AS delivery_id",
        "point_index AS out_index",
        *[
            f"stored_{axis} + try_cast(1000 * origin[{i}] AS bigint) AS {axis}_milli"
            for i, axis in enumerate(XYZ)
        ],
        *attribute_columns,
    )


def array_to_las(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sensor's scans, in time order, as one LAS file; points that LAS can't represent are quarantined."""
    output_dir = output_folder(spark, "scans", out_dir)
    frames = materialize(
        read_deduplicated_frames(spark, data_dir).select(
            "frame_id", "sensor_id", "captured_at", "xyz"
        )
    )
    points = (
        from_array_column(frames, "frame_id", "xyz")
        .withColumnRenamed("source_id", "frame_id")
        .drop("chunk_id")
    )
    fits_int32 = " AND ".join(
        f"rint({axis} / {double_sql(METRE_SCALE)}) BETWEEN {INT32_RANGE}"
        for axis in XYZ
    )
    write_table(points.filter(f"NOT ({fits_int32})"), f"{output_dir}/quarantine")
    ranked = with_sort_rank(
        points.filter(fits_int32),
        ["sensor_id"],
        ["captured_at", "frame_id", "point_index"],
        "position",
    )
    targets = (
        frames.select("sensor_id")
        .distinct()
        .selectExpr(
            "sensor_id AS source_id",
            f"{path_sql(output_dir, 'files/%s.las', 'sensor_id')} AS path",
            *[f"0D AS {name}" for name in OFFSETS],
        )
    )
    clouds = ranked.selectExpr(
        "sensor_id AS source_id", "position AS point_index", *XYZ
    )
    report = write_las_files(clouds, targets, cache=False)
    records = read_points(
        get_written_files(write_table(report, f"{output_dir}/report")),
        attributes=STORED_COORDINATES,
    )
    return records.selectExpr(
        "source_id AS sensor_id", "point_index AS out_index", *STORED_COORDINATES
    )
