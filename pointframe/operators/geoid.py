"""Interpolate the geoid undulation at each point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.functions.expressions import to_agg_columns, double_sql, is_finite
from pointframe.operators.skew import skew_safe_join

_CORNER_OFFSETS = {
    "south_west": (0, 0),
    "south_east": (0, 1),
    "north_west": (1, 0),
    "north_east": (1, 1),
}


def with_undulation(
    points: DataFrame, grid: DataFrame, spacing: float = 0.25
) -> DataFrame:
    """Add ``undulation``, interpolated bilinearly at each point's ``latitude`` and ``longitude``.

    ``grid`` has those three columns, with nodes at multiples of ``spacing`` degrees. It is first pivoted to one row
    per grid cell, so the points need only one join. The result is null where a corner is missing or not finite.
    """
    step = double_sql(spacing)
    offsets_sql = ", ".join(
        f"{north}, {east}" for north, east in _CORNER_OFFSETS.values()
    )
    nodes = grid.filter(is_finite("undulation")).selectExpr(
        "*", f"stack(4, {offsets_sql}) AS (north, east)"
    )
    corners = {
        name: f"max(IF((north, east) = {offset}, undulation, NULL))"
        for name, offset in _CORNER_OFFSETS.items()
    }
    grid_cells = nodes.groupBy(
        expr(f"bigint(rint(latitude / {step})) - north AS _row"),
        expr(f"bigint(rint(longitude / {step})) - east AS _column"),
    ).agg(*to_agg_columns(**corners))
    keyed_points = points.selectExpr(
        "*",
        f"floor(latitude / {step}) AS _row",
        f"floor(longitude / {step}) AS _column",
        f"latitude / {step} - _row AS _up",
        f"longitude / {step} - _column AS _right",
    )
    undulation = """(1 - _up) * ((1 - _right) * south_west + _right * south_east)
        + _up * ((1 - _right) * north_west + _right * north_east)"""
    return skew_safe_join(
        keyed_points, grid_cells, ["_row", "_column"], "left"
    ).selectExpr(*points.columns, f"{undulation} AS undulation")
