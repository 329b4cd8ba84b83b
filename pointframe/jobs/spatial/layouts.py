"""Rewrite the archive in layouts optimised for spatial queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.expressions import BOUNDS_COLUMNS, bounds, path_sql
from pointframe.jobs.inputs import read_archive_points
from pointframe.operators.layout import (
    TILE_KEY,
    buffered_tiles,
    with_detail_level,
    with_z_order,
)
from pointframe.operators.ranking import with_sort_rank
from pointframe.runtime import output_folder, write_table
from pointframe.sources.las.writer import build_out_of_range_conditions, write_las_files
from pointframe.sources.outputs import write_clustered

TILE_SIZE, TILE_BUFFER = 50.0, 5.0
# LAS 1.4 point format 7 supports GPS time and colour, and has an overlap flag for marking buffer points.
TILE_FORMAT = 7
LAYOUT_BLOCK_POINTS = 1000


def tile_split_buffered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each survey into 50 m LAS tiles with a 5 m buffer, write an index, and return the point-to-tile mapping.

    Attribute values that are out of range for LAS are stored as 0, and the originals are written to ``zeroed``.
    """
    output_path = output_folder(spark, "tiles", out_dir)
    tiled = buffered_tiles(read_archive_points(spark, data_dir), TILE_SIZE, TILE_BUFFER)
    tile_points = with_sort_rank(tiled, TILE_KEY, POINT_KEY, "position")
    out_of_range = build_out_of_range_conditions(tile_points, TILE_FORMAT)
    stack_args = ", ".join(
        f"'{name}', IF({condition}, {name}, NULL)"
        for name, condition in out_of_range.items()
    )
    zeroed = tile_points.filter(
        f"NOT is_buffer AND ({' OR '.join(out_of_range.values())})"
    )
    zeroed = zeroed.selectExpr(
        *POINT_KEY,
        f"stack({len(out_of_range)}, {stack_args}) AS (attribute, true_value)",
    )
    write_table(zeroed.filter("true_value IS NOT NULL"), f"{output_path}/zeroed")
    sanitised = tile_points.withColumns(
        {
            name: expr(f"IF({condition}, 0, {name})")
            for name, condition in out_of_range.items()
        }
    )
    clouds = sanitised.withColumns(
        {
            "source_id": struct(*TILE_KEY),
            "point_index": col("position"),
            "overlap": col("is_buffer"),
        }
    )
    path = path_sql(output_path, "files/%s/%s_%s.las", *TILE_KEY)
    targets = clouds.filter("position = 0").selectExpr(
        "source_id",
        f"{path} AS path",
        "'1.4' AS las_version",
        f"{TILE_FORMAT} AS point_format",
    )
    index = write_las_files(clouds, targets, cache=False).select(
        "source_id.*", "path", "status", "point_count", *BOUNDS_COLUMNS
    )
    write_table(index, f"{output_path}/index")
    return tile_points.select(*TILE_KEY, *POINT_KEY, "is_buffer")


def spatial_order_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each survey in Z-order and index each 1,000-point block's bounds, so box queries can skip data."""
    output_path = output_folder(spark, "z-order", out_dir)
    ordered = with_z_order(read_archive_points(spark, data_dir)).withColumn(
        "block_no", expr(f"out_index div {LAYOUT_BLOCK_POINTS}")
    )
    written = write_table(
        ordered.orderBy("survey_id", "out_index"), f"{output_path}/points"
    )
    write_table(
        written.groupBy("survey_id", "block_no").agg(
            expr("count(*) AS point_count"), *bounds()
        ),
        f"{output_path}/index",
    )
    return written.select(
        *POINT_KEY, "survey_id", "morton_code", "out_index", "block_no"
    )


def octree_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each point a level of detail and partition by survey and level, so viewers can load progressively."""
    display_columns = [
        *POINT_KEY,
        "survey_id",
        *XYZ,
        "intensity",
        "classification",
        "red",
        "green",
        "blue",
    ]
    lod_points = with_detail_level(
        read_archive_points(spark, data_dir).select(*display_columns)
    )
    path = f"{output_folder(spark, 'octree', out_dir)}/points"
    written = write_clustered(
        lod_points, path, ["survey_id", "detail_level", *POINT_KEY], folders=2
    )
    return written.select(*POINT_KEY, "survey_id", "detail_level")
