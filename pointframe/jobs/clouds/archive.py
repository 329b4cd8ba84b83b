"""Jobs that transform, summarize or reconcile the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, percentile_approx

from pointframe.cloud import CLOUD_COLUMNS, POINT_KEY, XYZ
from pointframe.functions.crs import Catalog
from pointframe.functions.expressions import BOUNDS_COLUMNS, to_agg_columns, bounds
from pointframe.jobs.inputs import (
    read_archive_clouds,
    read_archive_points,
    read_archive_sources,
    has_projected_crs,
    read_catalog,
    reproject_by_crs_column,
    with_source_crs,
)
from pointframe.operators import compare
from pointframe.operators.edits import (
    apply_edits,
    invalid_edits,
    latest_edits,
    valid_edits,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.plans.standard import (
    STANDARD_CRS,
    STANDARD_POINTS_PER_CHUNK,
    reproject_and_thin,
)
from pointframe.runtime import materialize, output_folder
from pointframe.sources.incremental import BatchTable, publish_version
from pointframe.sources.tables import read_table

POINTS_PER_WAVE = 5_000_000_000
MIN_WAVES = 2

_SAMPLES_PER_WAVE = 1000
_THINNED_SCHEMA = """source_id bigint, point_index bigint, x double, y double, z double,
    intensity int, classification int"""


def _reproject_and_thin(
    points: DataFrame, sources: DataFrame, catalog: Catalog
) -> DataFrame:
    points_with_crs = with_source_crs(
        points.select(*CLOUD_COLUMNS, "intensity", "classification"), sources, catalog
    )
    thinned_points = reproject_and_thin(
        points_with_crs, lambda df: reproject_by_crs_column(df, catalog, STANDARD_CRS)
    )
    return thinned_points.select(*POINT_KEY, *XYZ, "intensity", "classification")


def archive_reproject_thin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard reproject-and-thin pipeline to the archive as one lazy plan, without writing output."""
    points = read_archive_clouds(spark, data_dir, STANDARD_POINTS_PER_CHUNK)
    return _reproject_and_thin(
        points, read_archive_sources(spark, data_dir), read_catalog(spark, data_dir)
    )


def _load_or_create_wave_filters(counts: DataFrame, path: str) -> list[str]:
    """Return ``source_id`` range filters with similar point counts. Boundaries are persisted for reuse on restart."""
    plan_table = BatchTable(counts.sparkSession, path, "cuts array<bigint>")
    if not plan_table.batches():
        total_points = counts.selectExpr("sum(point_count)").first()[0] or 1
        num_waves = max(MIN_WAVES, total_points // POINTS_PER_WAVE)
        # Repeat each source in proportion to its point count, using hash-based stochastic rounding.
        weight = f"int(point_count * {_SAMPLES_PER_WAVE * num_waves / total_points}D + pmod(xxhash64(source_id), 1000) / 1000)"
        samples = counts.selectExpr(
            f"explode(array_repeat(source_id, {weight})) AS source_id"
        )
        quantiles = [wave / num_waves for wave in range(1, num_waves)]
        plan_table.append(
            0,
            samples.agg(
                array_distinct(percentile_approx("source_id", quantiles)).alias("cuts")
            ),
        )
    boundaries = plan_table.read().first().cuts or []
    lower_filters = ["true", *(f"source_id > {boundary}" for boundary in boundaries)]
    upper_filters = [*(f"source_id <= {boundary}" for boundary in boundaries), "true"]
    return [
        f"{lower} AND {upper}" for lower, upper in zip(lower_filters, upper_filters)
    ]


def archive_reproject_thin_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the standard reproject-and-thin pipeline on the archive and write a table and a per-source report.

    Sources are committed in batches (waves). Rerun with the same ``out_dir`` to resume: committed waves are
    skipped, and a partially written one is ignored and reprocessed. Each wave is a ``source_id`` range, so
    it reads only the matching row groups when the table is clustered by source.
    """
    output_path = output_folder(spark, "archive-thinned", out_dir)
    catalog = read_catalog(spark, data_dir)
    sources = read_archive_sources(spark, data_dir)
    points = read_archive_clouds(spark, data_dir, STANDARD_POINTS_PER_CHUNK)
    table = BatchTable(spark, f"{output_path}/points", _THINNED_SCHEMA)
    committed_waves = table.batches()
    counts = materialize(compare.point_counts(points))
    for wave, condition in enumerate(
        _load_or_create_wave_filters(counts, f"{output_path}/waves")
    ):
        if wave not in committed_waves:
            table.append(
                wave,
                _reproject_and_thin(
                    points.filter(condition), sources.filter(condition), catalog
                ),
            )
    output_points = table.read()
    report = (
        sources.select("source_id", "crs", has_projected_crs(catalog).alias("is_known"))
        .join(
            counts.withColumnRenamed("point_count", "input_count"), "source_id", "full"
        )
        .join(
            compare.point_counts(output_points).withColumnRenamed(
                "point_count", "output_count"
            ),
            "source_id",
            "left",
        )
        .selectExpr(
            "source_id",
            "crs",
            "IF(is_known, 'written', 'unknown_crs') AS status",
            "input_count",
            "output_count",
        )
    )
    publish_version(
        report.fillna(0, ["input_count", "output_count"]), f"{output_path}/report"
    )
    return output_points


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's point count, number of 1,000-point chunks and actual bounds."""
    count_aggs = to_agg_columns(
        point_count="count(*)", chunk_count="count(DISTINCT chunk_id)"
    )
    source_stats = (
        read_archive_clouds(spark, data_dir, 1000)
        .groupBy("source_id")
        .agg(*count_aggs, *bounds())
    )
    summary = (
        read_archive_sources(spark, data_dir)
        .join(source_stats, "source_id", "full")
        .fillna(0, ["point_count", "chunk_count"])
    )
    return summary.select(
        "source_id", "file_path", "point_count", "chunk_count", *BOUNDS_COLUMNS
    )


def compare_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file from a second tool with the archive to find missing, extra, duplicate or moved points."""
    rerun_points = read_table(spark, data_dir, "rerun_points")
    archive_points = skew_safe_join(
        read_archive_points(spark, data_dir),
        materialize(rerun_points.select("source_id").distinct()),
        "source_id",
        "semi",
    )
    column_renames = {"expected_count": "archive_count", "actual_count": "rerun_count"}
    return compare.compare_clouds(archive_points, rerun_points).withColumnsRenamed(
        column_renames
    )


def point_edit_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a new version of the point table with all manual corrections merged; quarantine invalid ones."""
    output_path = output_folder(spark, "edited", out_dir)
    edits = read_table(spark, data_dir, "point_edits")
    publish_version(
        invalid_edits(edits).dropDuplicates(["edit_id"]), f"{output_path}/quarantine"
    )
    merged_points = publish_version(
        apply_edits(
            read_archive_points(spark, data_dir), latest_edits(valid_edits(edits))
        ),
        f"{output_path}/points",
    )
    return merged_points.select(
        *POINT_KEY, *XYZ, "classification", "intensity", "edit_id"
    )
