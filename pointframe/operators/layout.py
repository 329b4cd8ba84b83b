"""Spatial layouts for each survey's points: tiling, Z-ordering and level of detail."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from pointframe.cloud import POINT_KEY, XY, XYZ
from pointframe.functions.expressions import (
    to_agg_columns,
    grid_cell_columns,
    cells_within_sql,
    double_sql,
    squared_length_sql,
    with_morton_code,
)
from pointframe.operators.ranking import with_sort_rank
from pointframe.operators.skew import skew_safe_join, find_hot_keys, with_salt
from pointframe.runtime import materialize, task_count

TILE_KEY = ("survey_id", "tile_x", "tile_y")
# Every level of detail re-sorts a task's points, and each sort needs additional memory.
LEVELLED_POINTS_PER_TASK = 250_000

_ROOT_KEY = ("survey_id", "_root_x", "_root_y", "_root_z")
_LAST_MORTON_CELL = (1 << 31) - 1


def buffered_tiles(points: DataFrame, size: float, buffer: float) -> DataFrame:
    """Replicate each point to every tile within ``buffer`` of it, with ``is_buffer`` false in its own tile.

    Tiles that would contain only buffer points are omitted.
    """
    occupied_tiles = materialize(
        points.select("survey_id", *grid_cell_columns(size, "tile")).distinct()
    )
    for axis in XY:
        points = points.selectExpr(
            "*", f"explode({cells_within_sql(axis, buffer, size)}) AS tile_{axis}"
        )
    is_buffer = " OR ".join(
        f"tile_{axis} != floor({axis} / {double_sql(size)})" for axis in XY
    )
    return skew_safe_join(
        points.withColumn("is_buffer", expr(is_buffer)),
        occupied_tiles,
        TILE_KEY,
        "semi",
    )


def with_z_order(points: DataFrame) -> DataFrame:
    """Add ``morton_code``, on a 1 m grid from the survey's south-west corner, and its rank as ``out_index``."""
    origins = materialize(
        points.groupBy("survey_id").agg(
            *to_agg_columns(_west="min(floor(x))", _south="min(floor(y))")
        )
    )
    cell_x = f"least(try_subtract(floor(x), _west), {_LAST_MORTON_CELL})"
    cell_y = f"least(try_subtract(floor(y), _south), {_LAST_MORTON_CELL})"
    encoded = with_morton_code(
        skew_safe_join(points, origins, "survey_id"), cell_x, cell_y
    ).select(*points.columns, "morton_code")
    return with_sort_rank(
        encoded, ["survey_id"], ["morton_code", *POINT_KEY], "out_index"
    ).drop("group_size")


def _rank_in_cube(size: float, partition_cols: Sequence[str]) -> Column:
    """Return a point's 1-based rank in its cube: unassigned points first, ordered by distance to the centre."""
    size_sql = double_sql(size)
    cube = [expr(f"floor({axis} / {size_sql})") for axis in XYZ]
    centre_distance2 = expr(
        squared_length_sql(
            f"{axis} - (floor({axis} / {size_sql}) + 0.5D) * {size_sql}" for axis in XYZ
        )
    )
    window = Window.partitionBy(*cube, *partition_cols).orderBy(
        desc("detail_level"), centre_distance2, *POINT_KEY
    )
    return row_number().over(window)


def _split_lod_candidates(
    df: DataFrame, sizes: Sequence[float], num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Split points into level-of-detail candidates and the rest, salting hot root cubes to prune them in parallel.

    Coarser levels take at most n points from a level-n cube, so only the n + 1 nearest its centre are candidates.
    """
    hot_keys = find_hot_keys(df, _ROOT_KEY)
    if hot_keys.isEmpty():
        return df, df.limit(0)
    salted = with_salt(df, hot_keys, _ROOT_KEY)
    salted_key = [*_ROOT_KEY, "_salt"]
    is_candidate = reduce(
        or_,
        [
            _rank_in_cube(size, salted_key) <= level + 1
            for level, size in enumerate(sizes)
        ],
    )
    hot_rows = salted.filter("_salts > 1").repartition(num_partitions, *salted_key)
    flagged = materialize(hot_rows.select(*df.columns, is_candidate.alias("_can_win")))
    cold_rows = salted.filter("_salts IS NULL").select(*df.columns)
    return cold_rows.union(flagged.filter("_can_win").drop("_can_win")), flagged.filter(
        "NOT _can_win"
    ).drop("_can_win")


def with_detail_level(
    points: DataFrame, root_size: float = 32.0, depth: int = 6
) -> DataFrame:
    """Add ``detail_level``: in each cube of each level, the unassigned point nearest the centre gets that level.

    Cube size starts at ``root_size`` and halves at each level; points left unassigned get level ``depth``. All levels
    are computed within a root cube, so they share one shuffle. Larger inputs increase task count, not task size.
    """
    sizes = [root_size / 2**level for level in range(depth)]
    df = points.select(
        "*",
        *grid_cell_columns(root_size, "_root", XYZ),
        lit(depth).alias("detail_level"),
    )
    num_partitions = task_count(
        points.sparkSession, points.count(), LEVELLED_POINTS_PER_TASK
    )
    df, non_candidates = _split_lod_candidates(df, sizes, num_partitions)
    df = df.repartition(num_partitions, *_ROOT_KEY)
    for level, size in enumerate(sizes):
        is_selected = (_rank_in_cube(size, _ROOT_KEY) == 1) & expr(
            f"detail_level = {depth}"
        )
        df = df.withColumn(
            "detail_level", when(is_selected, level).otherwise(col("detail_level"))
        )
    return df.unionByName(non_candidates).select(*points.columns, "detail_level")
