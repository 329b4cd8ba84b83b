"""Rectilinear outlines of point clusters.

A cluster's minimum bounding rectangle defines its main axes. Points are rasterised onto a grid aligned with
that rectangle, small gaps are filled by morphological closing, and the boundary of the occupied cells is
traced and simplified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from pointframe.functions.expressions import to_agg_columns, double_sql
from pointframe.functions.rings import RING_EDGES, RING_SIGNED_AREA, point_in_ring_sql
from pointframe.operators.contours import trace_contours
from pointframe.operators.hulls import convex_hulls
from pointframe.operators.ranking import first_per_key, with_row_ids
from pointframe.operators.rasters import filter_raster, reduce_windows
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import extend_rows

_FRAME_COLUMNS = "cosine double, sine double, start_u double, start_v double, length_u double, length_v double"


def _min_bounding_rectangle(cluster: dict) -> dict:
    """Find the minimum-area bounding rectangle. One side lies on a hull edge; u runs along it, and v across it."""
    corners = np.array(
        [complex(corner["x"], corner["y"]) for corner in cluster["ring"]]
    )
    directions = np.exp(1j * (np.angle(np.roll(corners, -1) - corners) % (np.pi / 2)))
    rotated = (corners - corners[0]) / directions[:, None]
    direction = directions[
        np.argmin(np.ptp(rotated.real, axis=1) * np.ptp(rotated.imag, axis=1))
    ]
    u = (corners / direction).real
    v = (corners / direction).imag
    return {
        "cosine": direction.real,
        "sine": direction.imag,
        "start_u": u.min(),
        "start_v": v.min(),
        "length_u": np.ptp(u),
        "length_v": np.ptp(v),
    }


def _close_gaps(marks: np.ndarray) -> list[np.ndarray]:
    """Apply morphological closing. Return 1 inside the shape, with a border of 0 for contour tracing."""
    dilated = reduce_windows(np.nan_to_num(marks), 1, np.maximum, 0)
    closed = reduce_windows(dilated, 1, np.minimum, 0)
    return [np.where(dilated > 0, closed, np.nan)]


def _simplify_ring(rim: dict, shortest_side: float) -> dict:
    """Collapse the shortest side by aligning its two neighbours, until all reach ``shortest_side`` or four remain."""
    turns = [(turn["cell_x"], turn["cell_y"]) for turn in rim["turns"]]
    cells = np.roll(turns, -turns.index(min(turns)), axis=0)
    # The centre of a traced square is the corner shared by its four cells.
    corners = (cells + 1) * (rim["step_u"], rim["step_v"]) + (
        rim["origin_u"],
        rim["origin_v"],
    )
    while len(corners) > 4:
        sides = np.roll(corners, -1, axis=0) - corners
        lengths = np.abs(sides).sum(axis=1)
        if lengths.min() >= shortest_side:
            break
        corners, sides, lengths = (
            np.roll(values, 1 - lengths.argmin(), axis=0)
            for values in (corners, sides, lengths)
        )
        shift_axis = int(np.abs(sides[1::2, 1]).sum() + np.abs(sides[::2, 0]).sum() > 0)
        is_step = sides[0] @ sides[2] > 0
        weight = (
            lengths[2] / (lengths[0] + lengths[2])
            if is_step
            else float(lengths[2] > lengths[0])
        )
        corners[[0, 3], shift_axis] = (
            corners[1, shift_axis] + weight * sides[1, shift_axis]
        )
        corners = np.delete(corners, [1, 2], axis=0)
    direction = complex(rim["cosine"], rim["sine"])
    ring = [
        {"x": corner.real, "y": corner.imag}
        for corner in (corners @ (1, 1j) * direction).tolist()
    ]
    return {"ring": ring, "orientation": np.angle(direction, deg=True)}


def _with_holes(rings: DataFrame) -> DataFrame:
    """Assign each hole (clockwise ring) to the smallest enclosing ring in its frame, falling back to the largest."""
    outer = rings.filter("area >= 0")
    inner = rings.filter("area < 0").selectExpr(
        "frame",
        "ring_id AS hole_id",
        "ring AS hole",
        "area AS loss",
        "ring[0].x AS x",
        "ring[0].y AS y",
    )
    pairs = inner.join(outer.withColumn("edges", expr(RING_EDGES)), "frame")
    contains_hole = expr(f"area > -loss AND {point_in_ring_sql('edges')}")
    assigned = first_per_key(
        pairs,
        ["hole_id"],
        when(contains_hole, col("area")).asc_nulls_last(),
        desc("area"),
    )
    holes = assigned.groupBy("ring_id").agg(
        *to_agg_columns(holes="sort_array(collect_list(hole))", loss="sum(loss)")
    )
    updated_cols = {
        "holes": expr("coalesce(holes, array())"),
        "area": expr("area + coalesce(loss, 0)"),
    }
    return (
        outer.join(holes, "ring_id", "left")
        .withColumns(updated_cols)
        .drop("ring_id", "loss")
    )


def square_outlines(
    points: DataFrame, key: str, cell_size: float, shortest_side: float, margin: float
) -> DataFrame:
    """Return a counter-clockwise ``ring`` and its ``orientation`` in degrees for each connected part of each cluster.

    Courtyards are returned as clockwise ``holes`` and are excluded from ``area``.
    Sides shorter than ``shortest_side`` are collapsed. ``margin`` pads the shape, since the outermost points
    lie slightly inside the true boundary. Each ``key`` must belong to a single ``survey_id``.
    """
    frames = extend_rows(
        convex_hulls(points, key), _min_bounding_rectangle, _FRAME_COLUMNS, keep=[key]
    )
    margin_sql = double_sql(margin)
    size_sql = double_sql(cell_size)
    for axis in "uv":
        frames = frames.selectExpr(
            "*",
            f"start_{axis} - {margin_sql} AS origin_{axis}",
            f"bigint(greatest(rint((length_{axis} + 2 * {margin_sql}) / {size_sql}), 1)) AS cells_{axis}",
            f"(length_{axis} + 2 * {margin_sql}) / cells_{axis} AS step_{axis}",
        )
    frames = with_row_ids(frames, "frame")
    occupied_cells = skew_safe_join(
        points.select("survey_id", key, "x", "y"), frames, key
    ).selectExpr(
        "survey_id",
        "frame",
        "floor((x * cosine + y * sine - origin_u) / step_u) AS cell_x",
        "floor((y * cosine - x * sine - origin_v) / step_v) AS cell_y",
        "1D AS mark",
    )
    shape_key = ["survey_id", "frame"]
    shapes = filter_raster(
        occupied_cells.distinct(), "mark", _close_gaps, 2, ["mark"], shape_key
    )
    turns = (
        trace_contours(shapes, "mark", shape_key)
        .filter("is_turn")
        .groupBy(*shape_key, "line_id")
    )
    boundaries = turns.agg(
        expr("sort_array(collect_list(struct(position, cell_x, cell_y))) AS turns")
    ).join(frames, "frame")
    simplify = partial(_simplify_ring, shortest_side=shortest_side)
    rings = extend_rows(
        boundaries,
        simplify,
        "ring array<struct<x: double, y: double>>, orientation double",
        [*shape_key, key],
    )
    return _with_holes(
        with_row_ids(rings.withColumn("area", expr(RING_SIGNED_AREA)), "ring_id")
    ).drop("frame")
