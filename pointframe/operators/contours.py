"""Marching squares over a raster table, with the segments stitched into polylines of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.operators.graphs import path_positions
from pointframe.operators.ranking import with_row_ids
from pointframe.operators.rasters import CELL, explode_to_neighbours

# A square's corners, counter-clockwise. Edge k runs from corner k to corner k + 1.
_CORNERS = ((0, 0), (1, 0), (1, 1), (0, 1))
_CORNER_STEPS = {
    axis: f"array{tuple(corner[index] for corner in _CORNERS)}"
    for index, axis in enumerate("xy")
}


def _edge_crossing_sql(prefix: str, low: str, high: str) -> list[str]:
    """Build SQL for the interpolated crossing between two corners and an edge key shared by both adjacent squares."""
    fraction = f"(level - heights[{low}]) / (heights[{high}] - heights[{low}])"
    exprs = []
    for axis, offsets in _CORNER_STEPS.items():
        exprs.append(
            f"cell_{axis} + {offsets}[{low}] + ({offsets}[{high}] - {offsets}[{low}]) * {fraction} AS {prefix}_{axis}"
        )
        exprs.append(
            f"2 * cell_{axis} + {offsets}[{low}] + {offsets}[{high}] AS {prefix}_side_{axis}"
        )
    return exprs


def _build_segments(cells: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Build directed segments with higher values on the left, so each crossed edge is entered and exited once."""
    heights_sql = ", ".join(
        f"max(IF((east, north) = {corner}, {value_col}, NULL))" for corner in _CORNERS
    )
    squares = explode_to_neighbours(cells, _CORNERS).groupBy(*keys, *CELL)
    return (
        squares.agg(
            expr(f"array({heights_sql}) AS heights"), expr("count(*) AS corners")
        )
        .filter("corners = 4 AND floor(array_min(heights)) < floor(array_max(heights))")
        .selectExpr(
            "*",
            "explode(sequence(floor(array_min(heights)) + 1, floor(array_max(heights)))) AS level",
        )
        .selectExpr("*", "explode(array(0, 1, 2, 3)) AS side_in")
        .filter("heights[side_in] >= level AND heights[(side_in + 1) % 4] < level")
        .selectExpr(
            "*",
            """(side_in + CASE WHEN heights[(side_in + 3) % 4] < level THEN 3
                WHEN heights[(side_in + 2) % 4] < level THEN 2 ELSE 1 END) % 4 AS side_out""",
        )
        .selectExpr(
            *keys,
            *CELL,
            "level",
            "(side_in + side_out) % 2 = 1 AS is_turn",
            *_edge_crossing_sql("from", low="(side_in + 1) % 4", high="side_in"),
            *_edge_crossing_sql("to", low="side_out", high="(side_out + 1) % 4"),
        )
    )


def trace_contours(
    cells: DataFrame, value_col: str, keys: Sequence[str] = ("survey_id",)
) -> DataFrame:
    """Return the contour line segments at every integer ``level`` of ``value_col``.

    Each row has its square (``cell_x``, ``cell_y``), its endpoints ``from_x`` to ``to_y`` in cell units, its
    ``line_id``, its zero-based ``position`` along the line, and ``has_previous`` (always true on a closed line).
    Squares with a missing corner are skipped. Saddles are resolved by separating the two high corners.
    """
    segments = with_row_ids(_build_segments(cells, value_col, keys), "segment_id")
    join_keys = [*keys, "level", "from_side_x", "from_side_y"]
    predecessors = segments.selectExpr(
        *keys,
        "level",
        "to_side_x AS from_side_x",
        "to_side_y AS from_side_y",
        "segment_id AS b",
    )
    links = segments.join(predecessors, join_keys).selectExpr(
        "segment_id AS a", "b", "1L AS steps", "survey_id", "from_x AS x", "from_y AS y"
    )
    positioned = segments.join(
        path_positions(links).withColumnRenamed("a", "segment_id"), "segment_id", "left"
    )
    return positioned.selectExpr(
        *[
            name
            for name in segments.columns
            if "_side_" not in name and name != "segment_id"
        ],
        "coalesce(b, segment_id) AS line_id",
        "coalesce(steps, 0) AS position",
        "b IS NOT NULL AS has_previous",
    )
