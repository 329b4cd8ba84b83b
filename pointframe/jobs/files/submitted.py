"""Validate and run the command lines that users submitted against delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import XYZ
from pointframe.functions.crs import Catalog
from pointframe.functions.expressions import double_sql, one_of_sql, path_sql
from pointframe.jobs.inputs import read_delivered_files, read_catalog
from pointframe.operators.skew import skew_safe_join
from pointframe.plans.requests import (
    run_requests,
    validate_requests,
    with_request_status,
)
from pointframe.runtime import materialize, output_folder
from pointframe.sources.incremental import publish_version
from pointframe.sources.las.headers import headers_only
from pointframe.sources.las.writer import (
    DEGREE_SCALE,
    LAYOUT_COLUMNS,
    METRE_SCALE,
    with_wkt,
    write_las_files,
)
from pointframe.sources.tables import read_table


def job_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every submitted request without running it, and flag those whose output would not be overwritten."""
    headers = headers_only(read_delivered_files(spark, data_dir))
    requests = validate_requests(
        read_table(spark, data_dir, "job_requests"),
        headers,
        read_catalog(spark, data_dir),
    )
    return with_request_status(requests).select("request_id", "verdict", "is_final")


def _write_results(
    points: DataFrame,
    requests: DataFrame,
    headers: DataFrame,
    catalog: Catalog,
    output_dir: str,
) -> DataFrame:
    """Write one file per request in its input's format, and return the write report with ``input_count`` added."""
    inputs = headers.selectExpr(
        "file_id", "point_count AS input_count", *LAYOUT_COLUMNS
    )
    is_geographic = one_of_sql(
        "crs", [code for code, crs in catalog.items() if crs.is_geographic]
    )
    horizontal_scale = (
        f"IF(is_geographic, {double_sql(DEGREE_SCALE)}, {double_sql(METRE_SCALE)})"
    )
    targets = skew_safe_join(requests, inputs, "file_id").selectExpr(
        "request_id AS source_id",
        f"{path_sql(output_dir, 'files/%s/result.las', 'request_id')} AS path",
        "try_element_at(filter(steps, step -> step.name = 'reproject'), -1).args[1] AS crs",
        f"{is_geographic} AS is_geographic",
        f"{horizontal_scale} AS scale_x",
        f"{horizontal_scale} AS scale_y",
        "input_count",
        *LAYOUT_COLUMNS,
    )
    targets = materialize(with_wkt(targets, catalog))
    # LAS stores the longitude as x.
    output_points = skew_safe_join(
        points, targets.select("source_id", "is_geographic"), "source_id"
    ).withColumns(
        {"x": expr("IF(is_geographic, y, x)"), "y": expr("IF(is_geographic, x, y)")}
    )
    write_results = write_las_files(output_points, targets, cache=False)
    return write_results.join(targets.select("source_id", "input_count"), "source_id")


def las_stage_list_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every valid request, writing each to its own directory, and return the unrounded output points.

    The ``report`` table lists each request's point counts or failure reason.
    """
    output_dir = output_folder(spark, "requests", out_dir)
    catalog = read_catalog(spark, data_dir)
    files = read_delivered_files(spark, data_dir)
    headers = headers_only(files)
    requests = validate_requests(
        read_table(spark, data_dir, "job_requests"), headers, catalog
    )
    valid_requests = requests.filter("fault IS NULL")
    points = run_requests(valid_requests, files, catalog)
    write_results = _write_results(
        points, valid_requests, headers, catalog, output_dir
    ).withColumnRenamed("source_id", "request_id")
    report = requests.join(write_results, "request_id", "left").selectExpr(
        "request_id",
        "outfile",
        "coalesce(fault, status) AS status",
        "input_count",
        "IF(status = 'written', point_count, NULL) AS output_count",
        "path AS output_path",
    )
    publish_version(report, f"{output_dir}/report")
    return points.selectExpr("source_id AS request_id", "point_index", *XYZ)
