"""Aggregate each survey's points by voxel or position. All operators partially aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from pointframe.cloud import POSITION_KEY, XYZ
from pointframe.functions.expressions import to_agg_columns, grid_cell_columns

# 2^14 buckets give HyperLogLog a standard error of 0.8 percent.
_SKETCH_BITS = 14


def voxel_means(points: DataFrame, size: float) -> DataFrame:
    """Compute each voxel's point count, mean position and intensity, and most frequent class (lowest on a tie)."""
    sum_columns = (*XYZ, "intensity")
    by_class = points.groupBy(
        "survey_id", *grid_cell_columns(size, "voxel", XYZ), "classification"
    ).agg(
        *to_agg_columns(
            points="count(*)", **{f"sum_{name}": f"sum({name})" for name in sum_columns}
        )
    )
    return by_class.groupBy("survey_id", "voxel_x", "voxel_y", "voxel_z").agg(
        *to_agg_columns(
            point_count="sum(points)",
            **{axis: f"sum(sum_{axis}) / sum(points)" for axis in XYZ},
            mean_intensity="sum(sum_intensity) / sum(points)",
            classification="min_by(classification, struct(-points, classification))",
        )
    )


def estimate_voxels(points: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Estimate the number of occupied voxels per survey and ``voxel_size``, using a single scan for all sizes."""
    hash_exprs = {
        size: f"xxhash64(floor(x / {size}), floor(y / {size}), floor(z / {size}))"
        for size in sizes
    }
    estimates = ", ".join(
        f"{size}, hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS}))"
        for size, expr in hash_exprs.items()
    )
    surveys = points.groupBy("survey_id").agg(
        *to_agg_columns(point_count="count(*)", estimates=f"map({estimates})")
    )
    by_size = surveys.select("*", explode("estimates").alias("voxel_size", "estimate"))
    return by_size.selectExpr(
        "survey_id",
        "voxel_size",
        "point_count",
        "least(estimate, point_count) AS voxel_estimate",
    )


def remove_duplicates(points: DataFrame) -> DataFrame:
    """Deduplicate points by position, keeping the first by ``source_id`` and ``point_index``.

    Adds ``copy_count`` and ``source_count``, the number of points and of distinct sources at each position.
    """
    value_columns = [
        name for name in points.columns if name not in (*POSITION_KEY, "source_id")
    ]
    by_source = points.groupBy(*POSITION_KEY, "source_id").agg(
        *to_agg_columns(
            copies="count(*)",
            **{
                f"first_{name}": f"min_by({name}, point_index)"
                for name in value_columns
            },
        )
    )
    deduplicated = (
        by_source.withColumnRenamed("source_id", "source")
        .groupBy(*POSITION_KEY)
        .agg(
            *to_agg_columns(
                source_id="min(source)",
                **{name: f"min_by(first_{name}, source)" for name in value_columns},
                copy_count="sum(copies)",
                source_count="count(*)",
            )
        )
    )
    return deduplicated.select(*points.columns, "copy_count", "source_count")
