"""Catalogue, validate and audit delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from pointframe.functions.expressions import (
    BOUNDS_COLUMNS,
    to_agg_columns,
    bounds,
    is_one_of,
    path_sql,
)
from pointframe.jobs.inputs import read_delivered_files, read_catalog
from pointframe.runtime import output_folder, write_table
from pointframe.sources.las.copier import copy_las_files
from pointframe.sources.las.headers import (
    IS_READABLE,
    HAS_VALID_HEADER,
    OFFSETS,
    SCALES,
    embedded_crs,
    is_inline,
)
from pointframe.sources.las.layout import RETURN_NUMBERS
from pointframe.sources.las.reader import read_points, scan_blocks

QUARANTINE_SCHEMA = "file_id bigint, file_path string, delivered_at timestamp_ntz, verdict string, file_bytes binary"


def clear_readable_file_bytes(files: DataFrame) -> DataFrame:
    """Set ``file_bytes`` to null except for unreadable files that were delivered inline."""
    file_bytes_sql = (
        f"IF({IS_READABLE}, NULL, file_bytes)" if is_inline(files) else "binary(NULL)"
    )
    return files.withColumn("file_bytes", expr(file_bytes_sql))


def get_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files to quarantine, with the failure reason and, for inline files, their bytes."""
    unreadable = clear_readable_file_bytes(files).filter(f"NOT ({IS_READABLE})")
    return unreadable.select(
        "file_id", "file_path", "delivered_at", "verdict", "file_bytes"
    )


def las_header_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table of the metadata in each valid header, without decoding any points."""
    valid_files = read_delivered_files(spark, data_dir).filter(HAS_VALID_HEADER)
    format_columns = ["las_version", "point_format", "is_compressed", "record_length"]
    catalog = valid_files.select(
        "file_id",
        "file_path",
        *format_columns,
        "point_count",
        *SCALES,
        *OFFSETS,
        *BOUNDS_COLUMNS,
    )
    return write_table(catalog, f"{output_folder(spark, 'headers', out_dir)}/catalog")


def las_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each delivered file is readable and how many records are missing; quarantine unreadable files."""
    files = read_delivered_files(spark, data_dir)
    write_table(
        get_unreadable_files(files),
        f"{output_folder(spark, 'validation', out_dir)}/quarantine",
    )
    declared_count_sql = f"IF({HAS_VALID_HEADER}, point_count, NULL) AS declared_count"
    return files.selectExpr(
        "file_id", "byte_count", "verdict", declared_count_sql, "lost_count"
    )


def laz_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every complete LAS and LAZ file block by block, and report its point count and bounds.

    A compressed file and its uncompressed equivalent give the same results. The ``status`` is 'read'; 'damaged' if
    a block fails to decompress; or 'no_decoder' for LAZ when the optional decoder isn't installed.
    """
    files = read_delivered_files(spark, data_dir).filter(
        "verdict IN ('readable', 'compressed')"
    )
    bounds_aggs = {name: f"{name[:3]}({name})" for name in BOUNDS_COLUMNS}
    stats = scan_blocks(files).groupBy("source_id")
    stats = stats.agg(
        *to_agg_columns(
            points_read="sum(points_read)", **bounds_aggs, problem="min(problem)"
        )
    )
    headers = files.selectExpr(
        "source_id", "file_path", "is_compressed", "point_count AS declared_count"
    )
    status_sql = """CASE WHEN points_read = declared_count THEN 'read'
        WHEN problem IS NULL THEN 'no_decoder' ELSE 'damaged' END"""
    scanned = headers.join(stats, "source_id", "left").fillna({"points_read": 0})
    return scanned.withColumn("status", expr(status_sql)).withColumnRenamed(
        "source_id", "file_id"
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Compute each readable file's actual bounds and ``return_counts``, and check them against its header."""
    return_counts_sql = f"array({', '.join(f'count_if(return_number = {number})' for number in RETURN_NUMBERS)})"
    readable = files.filter(IS_READABLE)
    points = read_points(readable, attributes=["return_number"])
    actual_stats = points.groupBy("source_id").agg(
        *bounds(), *to_agg_columns(returns=return_counts_sql)
    )
    header_exprs = [
        f"{name} AS stated_{name}" for name in (*BOUNDS_COLUMNS, "return_counts")
    ]
    within_tolerance = " AND ".join(
        f"abs(stated_{name} - {name}) <= scale_{name[-1]}" for name in BOUNDS_COLUMNS
    )
    return (
        readable.selectExpr("source_id", "point_count", *SCALES, *header_exprs)
        .join(actual_stats, "source_id", "left")
        .selectExpr(
            "source_id",
            "point_count",
            *BOUNDS_COLUMNS,
            f"coalesce(returns, array_repeat(0L, {len(RETURN_NUMBERS)})) AS return_counts",
            f"point_count = 0 OR ({within_tolerance}) AS bounds_ok",
            "slice(return_counts, 1, 5) = slice(stated_return_counts, 1, 5) AS returns_ok",
        )
    )


def las_header_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check header bounds and return counts against the points, and write corrected copies of stale files."""
    output_dir = output_folder(spark, "audit", out_dir)
    files = read_delivered_files(spark, data_dir)
    audit = write_table(audit_headers(files), f"{output_dir}/audit")
    corrections = audit.filter("NOT (bounds_ok AND returns_ok)").select(
        "source_id", "return_counts", *BOUNDS_COLUMNS
    )
    stale_files = files.drop("return_counts", *BOUNDS_COLUMNS).join(
        corrections, "source_id"
    )
    copy_las_files(
        stale_files, path_sql(output_dir, "corrected/%s.las", "source_id"), restate=True
    )
    return audit.selectExpr(
        "source_id AS file_id",
        "point_count",
        *BOUNDS_COLUMNS,
        "bounds_ok",
        "returns_ok",
    )


def las_crs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the user-supplied CRS with the embedded CRS for each file with a valid header."""
    files = read_delivered_files(spark, data_dir).filter(HAS_VALID_HEADER)
    stated_crs = when(is_one_of("crs", read_catalog(spark, data_dir)), col("crs"))
    verdict_sql = """CASE WHEN stated_crs = embedded_crs THEN 'agree' WHEN stated_crs != embedded_crs THEN 'conflict'
        WHEN stated_crs IS NOT NULL THEN 'stated_only' WHEN embedded_crs IS NOT NULL THEN 'embedded_only'
        ELSE 'none' END"""
    crs_pairs = files.select(
        "file_id",
        stated_crs.alias("stated_crs"),
        embedded_crs(files).alias("embedded_crs"),
    )
    return crs_pairs.withColumn("verdict", expr(verdict_sql))
