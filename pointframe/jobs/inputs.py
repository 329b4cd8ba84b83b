"""Shared readers and transformations for the archive tables used as job inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pointframe.cloud import DEFAULT_POINTS_PER_CHUNK, with_chunks
from pointframe.functions.crs import (
    Catalog,
    catalog_from_table,
    filter_projected_systems,
)
from pointframe.functions.expressions import is_one_of, normalise_text
from pointframe.functions.rings import HAS_VALID_RING
from pointframe.operators.reproject import PerRow, SystemName, reproject
from pointframe.operators.skew import skew_safe_join
from pointframe.sources.las.headers import describe_files
from pointframe.sources.tables import read_table


def read_archive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived points without assigning chunks."""
    return read_table(spark, data_dir, "points")


def read_archive_clouds(
    spark: SparkSession, data_dir: str, points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK
) -> DataFrame:
    """Read every archived file as a chunked point cloud."""
    return with_chunks(read_archive_points(spark, data_dir), points_per_chunk)


def as_file_table(deliveries: DataFrame) -> DataFrame:
    """Convert ``las_files`` rows to a file table, copying ``file_id`` to ``source_id`` and normalising ``crs``."""
    return describe_files(
        deliveries.withColumns(
            {"source_id": deliveries["file_id"], "crs": normalise_text("crs")}
        )
    )


def deliveries_from_listing(listing: DataFrame) -> DataFrame:
    """Convert a Spark ``binaryFile`` listing to deliveries that reference files by path without loading their content.

    A modified file counts as a new delivery of the same path.
    """
    return listing.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "path AS file_path",
        "string(NULL) AS crs",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND AS delivered_at",
        "path",
    )


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries as a file table, including unreadable files."""
    return as_file_table(read_table(spark, data_dir, "las_files"))


def read_deduplicated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read vehicle sensor frames, deduplicating resent frames by ``frame_id``."""
    return read_table(spark, data_dir, "sensor_frames").dropDuplicates(["frame_id"])


def read_repeat_survey_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (``survey_id``, ``earlier_survey_id``) pairs of surveys that cover the same site."""
    pairs = read_table(spark, data_dir, "sources").select(
        "survey_id", "earlier_survey_id"
    )
    return pairs.filter("earlier_survey_id IS NOT NULL").distinct()


def read_valid_areas(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the areas of the given kind whose ring has at least three vertices, all finite."""
    areas = read_table(spark, data_dir, "areas")
    return areas.filter(areas["area_kind"] == kind).filter(HAS_VALID_RING)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the archive's coordinate reference system (CRS) definitions, keyed by code."""
    return catalog_from_table(read_table(spark, data_dir, "crs_defs"))


def has_projected_crs(catalog: Catalog) -> Column:
    """Return a condition that tests whether the normalised ``crs`` column is a projected CRS. It is never null."""
    return is_one_of("crs", filter_projected_systems(catalog))


def read_archive_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files' headers and normalise ``crs``."""
    return read_table(spark, data_dir, "sources").withColumn(
        "crs", normalise_text("crs")
    )


def with_source_crs(
    points: DataFrame, sources: DataFrame, catalog: Catalog
) -> DataFrame:
    """Join each point to its source's ``crs`` code, dropping points whose source has no projected CRS."""
    return skew_safe_join(
        points,
        sources.filter(has_projected_crs(catalog)).select("source_id", "crs"),
        "source_id",
    )


def reproject_by_crs_column(
    points: DataFrame, catalog: Catalog, to_crs: SystemName
) -> DataFrame:
    """Reproject each point from the CRS in its ``crs`` column, dropping points without a projected CRS."""
    return reproject(
        points,
        PerRow("crs", filter_projected_systems(catalog)),
        to_crs,
        catalog=catalog,
    )


def reproject_sources(
    points: DataFrame, sources: DataFrame, catalog: Catalog, to_crs: SystemName
) -> DataFrame:
    """Reproject each point from its source's CRS, dropping points whose source has no projected CRS."""
    return reproject_by_crs_column(
        with_source_crs(points, sources, catalog), catalog, to_crs
    )
