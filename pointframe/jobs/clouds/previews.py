"""Small, ordered extracts of every archived cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.classes import BUILDING
from pointframe.jobs.inputs import read_archive_clouds, read_archive_sources
from pointframe.operators import thinning
from pointframe.operators.compare import point_counts
from pointframe.operators.pointwise import filter_box
from pointframe.runtime import output_folder, write_table
from pointframe.sources.arrays import to_array_column
from pointframe.sources.outputs import write_per_key

DECIMATION_FACTORS = (20, 400, 8000)
PREVIEW_POINTS = 100


def decimation_ladder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every cloud decimated by 20, 400 and 8,000 from a single ranking, and report each output's point count."""
    output_dir = output_folder(spark, "ladder", out_dir)
    ranked = thinning.with_chunk_rank(read_archive_clouds(spark, data_dir), "rank")
    decimated = ranked.withColumn(
        "factor", expr(f"explode(array{DECIMATION_FACTORS})")
    ).filter("rank % factor = 0")
    written = write_per_key(
        decimated.select("factor", *POINT_KEY, *XYZ),
        f"{output_dir}/points",
        "factor",
        DECIMATION_FACTORS,
    )
    write_table(
        written.groupBy("factor").agg(expr("count(*) AS point_count")),
        f"{output_dir}/report",
    )
    return written


def decimate_whole_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep exactly every third point at or above 3 m in each file, regardless of chunk boundaries."""
    decimated = thinning.decimate_source(
        filter_box(read_archive_clouds(spark, data_dir), min_z=3), 3
    )
    return decimated.select(*POINT_KEY, "out_index", *XYZ)


def collect_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of each file as one array: every 20th point at or above 3 m, in source order."""
    decimated = thinning.decimate(
        filter_box(read_archive_clouds(spark, data_dir), min_z=3), 20
    )
    previews = read_archive_sources(spark, data_dir).join(
        to_array_column(decimated), "source_id", "left"
    )
    previews = previews.withColumn("xyz", expr("coalesce(xyz, array())"))
    return previews.selectExpr("source_id", "bigint(size(xyz)) AS point_count", "xyz")


def take_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building points within the first two 100-point chunks of each file."""
    building_points = thinning.take_chunks(
        read_archive_clouds(spark, data_dir, 100).filter(BUILDING), 2
    )
    return building_points.select(*POINT_KEY, "chunk_id", *XYZ)


def head_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 points of each file."""
    return thinning.head_points(
        read_archive_clouds(spark, data_dir), PREVIEW_POINTS
    ).select(*POINT_KEY, "out_index", *XYZ)


def random_point_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a seeded random sample of 100 points per file, avoiding the scan pattern that decimation preserves."""
    points = read_archive_clouds(spark, data_dir)
    sampled = thinning.sample_points(points, PREVIEW_POINTS, seed).join(
        point_counts(points), "source_id"
    )
    return sampled.selectExpr(
        "source_id", "out_index", "point_count AS source_points", "point_index", *XYZ
    )
