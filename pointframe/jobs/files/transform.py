"""File-to-file jobs over all delivered files at once: read LAS, apply stages, write LAS.

Each job writes ``files/`` and a versioned ``report`` table with the status of every input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import DEFAULT_POINTS_PER_CHUNK, XYZ
from pointframe.functions.classes import NOISE_CLASSES
from pointframe.functions.expressions import path_sql
from pointframe.jobs.inputs import (
    read_delivered_files,
    has_projected_crs,
    read_catalog,
    reproject_by_crs_column,
)
from pointframe.operators.pointwise import translate
from pointframe.operators.skew import skew_safe_join
from pointframe.plans.standard import (
    STANDARD_CRS,
    STANDARD_POINTS_PER_CHUNK,
    reproject_and_thin,
)
from pointframe.runtime import materialize, meanwhile, output_folder
from pointframe.sources.incremental import publish_version
from pointframe.sources.las.copier import (
    RecordFilter,
    read_copied_files,
    copy_las_files,
    with_record_digest,
)
from pointframe.sources.las.headers import IS_READABLE, OFFSETS, SCALES, headers_only
from pointframe.sources.las.reader import (
    LOSSLESS_ATTRIBUTES,
    STORED_COORDINATES,
    read_points,
    get_written_files,
)
from pointframe.sources.las.writer import LAYOUT_COLUMNS, write_las_files
from pointframe.sources.tables import read_table


def _write_report(
    headers: DataFrame, write_results: DataFrame, output_dir: str
) -> None:
    """Publish the status of every input file. A readable file is skipped only if its CRS is unknown."""
    outputs = write_results.selectExpr(
        "source_id", "status", "path", "point_count AS output_count"
    )
    report = headers.join(outputs, "source_id", "left").selectExpr(
        "file_id",
        "file_path",
        f"coalesce(status, IF({IS_READABLE}, 'unknown_crs', verdict)) AS status",
        f"IF({IS_READABLE}, point_count, NULL) AS input_count",
        "IF(status = 'written', output_count, NULL) AS output_count",
        "path AS output_path",
    )
    publish_version(report, f"{output_dir}/report")


def _output_path_sql(output_dir: str) -> str:
    return path_sql(output_dir, "files/%s.las", "source_id")


def _build_output_targets(
    headers: DataFrame, output_dir: str, *extra_exprs: str
) -> DataFrame:
    """Build an output target in the same format for each readable file, adding the SQL columns in ``extra_exprs``."""
    return headers.filter(IS_READABLE).selectExpr(
        "source_id",
        f"{_output_path_sql(output_dir)} AS path",
        *LAYOUT_COLUMNS,
        *extra_exprs,
    )


def las_translate_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
) -> DataFrame:
    """Translate every delivered file by (2, 1, 4), preserving its header values, and return the points as written."""
    output_dir = output_folder(spark, "translated", out_dir)
    files = read_delivered_files(spark, data_dir)
    headers = headers_only(files)
    translated = translate(
        read_points(files.filter(IS_READABLE), points_per_chunk, LOSSLESS_ATTRIBUTES),
        2,
        1,
        4,
    )
    write_results = write_las_files(
        translated,
        _build_output_targets(headers, output_dir, *SCALES, *OFFSETS),
        overwrite=overwrite,
    )
    _write_report(headers, write_results, output_dir)
    return read_points(get_written_files(write_results)).selectExpr(
        "source_id AS file_id", "point_index", *XYZ
    )


def las_reproject_thin_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the standard reproject-and-thin pipeline on every file with a known CRS, and return the points as written."""
    output_dir = output_folder(spark, "thinned", out_dir)
    files = read_delivered_files(spark, data_dir)
    with meanwhile(headers_only, files) as headers_future:
        catalog = read_catalog(spark, data_dir)
        has_known_crs = has_projected_crs(catalog)
        points = reproject_and_thin(
            read_points(
                files.filter(IS_READABLE).filter(has_known_crs),
                STANDARD_POINTS_PER_CHUNK,
                LOSSLESS_ATTRIBUTES,
                carry=["crs"],
            ),
            lambda df: reproject_by_crs_column(df, catalog, STANDARD_CRS),
        )
    headers = headers_future.result()
    write_results = write_las_files(
        points,
        _build_output_targets(
            headers.filter(has_known_crs), output_dir, f"'{STANDARD_CRS}' AS crs"
        ),
    )
    _write_report(headers, write_results, output_dir)
    return read_points(get_written_files(write_results)).selectExpr(
        "source_id AS file_id", "point_index AS out_index", *XYZ
    )


def las_units_to_metres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert every file with a known CRS from its CRS unit to metres, and return the unrounded points."""
    output_dir = output_folder(spark, "metres", out_dir)
    units = (
        read_table(spark, data_dir, "crs_defs")
        .filter("projection != 'geographic'")
        .select("crs", "unit_metres")
    )
    files = skew_safe_join(read_delivered_files(spark, data_dir), units, "crs", "left")
    headers = headers_only(files)
    has_known_crs = "unit_metres IS NOT NULL"
    points = read_points(
        files.filter(IS_READABLE).filter(has_known_crs),
        attributes=LOSSLESS_ATTRIBUTES,
        carry=["unit_metres"],
    )
    points = points.withColumns({axis: expr(f"{axis} * unit_metres") for axis in XYZ})
    # A CRS in feet no longer describes the scaled points, so its record is dropped from the header.
    write_results = write_las_files(
        points,
        _build_output_targets(
            headers.filter(has_known_crs),
            output_dir,
            "IF(unit_metres = 1, NULL, '') AS crs",
        ),
    )
    _write_report(headers, write_results, output_dir)
    return points.selectExpr("source_id AS file_id", "point_index", *XYZ)


def las_copy_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
) -> DataFrame:
    """Copy every readable file with its header and attributes, and return each copy's header and record hash."""
    output_dir = output_folder(spark, "copies", out_dir)
    files = read_delivered_files(spark, data_dir)
    headers = headers_only(files)
    write_results = copy_las_files(
        files.filter(IS_READABLE),
        _output_path_sql(output_dir),
        overwrite=True,
        block_points=points_per_chunk,
        headers=headers.filter(IS_READABLE),
    )
    _write_report(headers, write_results, output_dir)
    return with_record_digest(read_copied_files(write_results)).selectExpr(
        "source_id AS file_id",
        "las_version",
        "point_format",
        "record_length",
        "vlr_count",
        "scale_x",
        "offset_x",
        "point_count",
        "records_sha256",
    )


def _is_clean(withheld: np.ndarray, classification: np.ndarray) -> np.ndarray:
    return ~withheld & ~np.isin(classification, NOISE_CLASSES)


def las_clean_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
) -> DataFrame:
    """Drop withheld and noise points from every readable file, and return the remaining records as written.

    The remaining records, the header settings and the embedded CRS are preserved byte for byte.
    """
    output_dir = output_folder(spark, "cleaned", out_dir)
    files = read_delivered_files(spark, data_dir)
    headers = headers_only(files)
    write_results = copy_las_files(
        files.filter(IS_READABLE),
        _output_path_sql(output_dir),
        overwrite,
        block_points=points_per_chunk,
        sieve=RecordFilter(("withheld", "classification"), _is_clean),
        headers=headers.filter(IS_READABLE),
    )
    _write_report(headers, write_results, output_dir)
    format_columns = ["las_version", "point_format"]
    attribute_columns = [
        "intensity",
        "return_number",
        "number_of_returns",
        "classification",
        "flight_line",
        "gps_time",
    ]
    output_columns = [*STORED_COORDINATES, *attribute_columns, "red", "green", "blue"]
    points = read_points(
        materialize(read_copied_files(write_results)),
        attributes=output_columns,
        carry=format_columns,
    )
    return points.selectExpr(
        "source_id AS file_id",
        "point_index AS out_index",
        *format_columns,
        *output_columns,
    )
