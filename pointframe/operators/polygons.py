"""Spatial joins between points and the polygon areas of their survey.

Areas have ``area_id``, ``survey_id`` and a ``ring`` of (x, y) vertices. A point is joined only to areas whose
bounding box overlaps its grid cell, then tested only against the few ring edges in its east-west strip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.cloud import XY
from pointframe.functions.expressions import INFINITY, TOLERANCE_FACTOR, double_sql
from pointframe.functions.rings import (
    HAS_VALID_RING,
    RING_EDGES,
    point_in_ring_sql,
    near_edge_sql,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, repartition_across_cores

CELL_SIZE = 16.0
_MAX_CELLS_PER_AXIS = 64
_MAX_STRIPS, _THINNEST_STRIP = 1024, 0.125


def _with_bounding_box(areas: DataFrame, margin: float) -> DataFrame:
    bounds = (("low", "min", -margin), ("high", "max", margin))
    box = [
        f"array_{agg}(ring.{axis}) + {double_sql(pad)} AS _{name}_{axis}"
        for axis in XY
        for name, agg, pad in bounds
    ]
    return areas.filter(HAS_VALID_RING).selectExpr("*", *box)


def _join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the boxes that contain them. Large boxes use a coarser grid to limit their cell count."""
    half_extent = "greatest(_high_x / 2 - _low_x / 2, _high_y / 2 - _low_y / 2, 1)"
    grid_level = f"greatest(ceil(log({_MAX_CELLS_PER_AXIS}, {half_extent} / {CELL_SIZE / 2})) - 1, 0)"
    cells = boxes.selectExpr(
        "*", f"{CELL_SIZE} * pow({_MAX_CELLS_PER_AXIS}, {grid_level}) AS _size"
    )
    for axis in XY:
        cell_range = (
            f"sequence(floor(_low_{axis} / _size), floor(_high_{axis} / _size))"
        )
        cells = cells.selectExpr("*", f"explode({cell_range}) AS _cell_{axis}")
    cells = materialize(cells)
    cell_sizes = cells.selectExpr("collect_set(_size)").first()[0] or [CELL_SIZE]
    indexed_points = points.selectExpr(
        "*", f"explode(array({', '.join(map(double_sql, cell_sizes))})) AS _size"
    )
    indexed_points = indexed_points.selectExpr(
        "*", *[f"floor({axis} / _size) AS _cell_{axis}" for axis in XY]
    )
    pairs = skew_safe_join(
        indexed_points, cells, ["survey_id", "_size", "_cell_x", "_cell_y"]
    )
    return pairs.filter("x >= _low_x AND x <= _high_x AND y >= _low_y AND y <= _high_y")


def points_in_boxes(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each point with the ``area_id`` of every area whose bounding box and height range contain it.

    Bounds are inclusive. A null ``min_z`` or ``max_z`` is unbounded, and a NaN one makes the box empty.
    """
    z_bounds = [
        f"coalesce(min_z, -{INFINITY}) AS _low_z",
        f"coalesce(max_z, {INFINITY}) AS _high_z",
    ]
    boxes = _with_bounding_box(
        areas.selectExpr("area_id", "survey_id", "ring", *z_bounds), 0
    ).drop("ring")
    pairs = _join_boxes(
        points, boxes.filter("_low_z <= _high_z AND NOT isnan(_high_z)")
    )
    return pairs.filter("z >= _low_z AND z <= _high_z").select(
        "area_id", *points.columns
    )


def _with_nearby_edges(points: DataFrame, areas: DataFrame, margin: float) -> DataFrame:
    """Join points to candidate areas and add ``_edges``, the ring edges within ``margin`` of the point's strip."""
    pad = margin * TOLERANCE_FACTOR
    strip_count = f"least(2 * size(ring), {_MAX_STRIPS})"
    height = f"greatest(_high_y / {strip_count} - _low_y / {strip_count}, {double_sql(max(margin, _THINNEST_STRIP))})"
    rings = _with_bounding_box(
        areas.select("area_id", "survey_id", "ring"), pad
    ).withColumn("_strip_height", expr(height))
    pad_sql = double_sql(pad)
    strip_range = f"sequence(floor((e.ay - {pad_sql}) / _strip_height), floor((e.by + {pad_sql}) / _strip_height))"
    strips = (
        repartition_across_cores(rings, "area_id")
        .selectExpr("area_id", "_strip_height", f"explode({RING_EDGES}) AS e")
        .selectExpr("area_id", "e", f"explode({strip_range}) AS _strip")
        .groupBy("area_id", "_strip")
        .agg(expr("collect_list(e) AS _edges"))
    )
    pairs = _join_boxes(points, rings.drop("ring")).selectExpr(
        "area_id", *points.columns, "floor(y / _strip_height) AS _strip"
    )
    return skew_safe_join(pairs, materialize(strips), ["area_id", "_strip"])


def points_in_rings(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each point with the ``area_id`` of every ring that contains it (even-odd rule, boundary included)."""
    return (
        _with_nearby_edges(points, areas, 0)
        .filter(point_in_ring_sql("_edges"))
        .select("area_id", *points.columns)
    )


def points_around_rings(
    points: DataFrame, areas: DataFrame, distance: float
) -> DataFrame:
    """Join areas to nearby points, adding ``is_inside`` and ``is_near_edge`` (within ``distance`` of the ring)."""
    flags = [
        f"{point_in_ring_sql('_edges')} AS is_inside",
        f"{near_edge_sql('_edges', distance)} AS is_near_edge",
    ]
    return _with_nearby_edges(points, areas, distance).selectExpr(
        "area_id", *points.columns, *flags
    )
