"""Exact fixed-radius joins within each survey, across file boundaries.

Queries and targets have ``survey_id`` and coordinates; in results, target columns are prefixed ``near_``.
The core operation is an equi-join on grid cells of twice the radius. Three safeguards prevent a quadratic
blow-up on large groups: callers deduplicate positions before joining; targets are counted per cell first;
and queries near a hot cell are routed to a ``SearchTree`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.cloud import XYZ
from pointframe.functions.expressions import (
    TOLERANCE_FACTOR,
    cells_within_sql,
    double_sql,
    squared_length_sql,
)
from pointframe.functions.proximity import cluster_by_radius
from pointframe.operators.graphs import LOCATION_COLUMNS, spanning_edges
from pointframe.operators.search_tree import SearchTree, as_targets
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, ship_package

CROWDED_CELL_TARGETS = 4096
LEAF_TARGETS = 256
BASE_CUBE_SIZE = 4.0
LINK_TILE_RADII = 32

# Cell dimensions in radii. Point clouds are vertically thin, so finer cells along z would only add replication.
_CELL_SHAPE = {"x": 2, "y": 2, "z": 32}
_CELL_KEY = ["_cell_x", "_cell_y", "_cell_z", "survey_id"]
_DISTANCE2 = squared_length_sql(f"{axis} - near_{axis}" for axis in XYZ)


def _with_cell_key(df: DataFrame, radius: float) -> DataFrame:
    cell_exprs = [
        f"floor({axis} / {double_sql(radii * radius)}) AS _cell_{axis}"
        for axis, radii in _CELL_SHAPE.items()
    ]
    return df.selectExpr("*", *cell_exprs)


def _grid_join(
    queries: DataFrame, targets: DataFrame, radius: float, how: str, condition: str
) -> DataFrame:
    """Join queries to targets on grid cell, replicating each target to every cell within ``radius`` of it."""
    replicated = as_targets(targets).withColumnRenamed("survey_id", "near_survey_id")
    for axis, radii in _CELL_SHAPE.items():
        cell_range = cells_within_sql(
            f"near_{axis}", radius * TOLERANCE_FACTOR, radii * radius
        )
        replicated = replicated.selectExpr(
            "*", f"explode({cell_range}) AS near__cell_{axis}"
        )
    join_condition = expr(
        " AND ".join([*(f"{key} = near_{key}" for key in _CELL_KEY), condition])
    )
    joined = _with_cell_key(queries, radius).join(
        replicated.hint("merge"), join_condition, how
    )
    return joined.drop(*_CELL_KEY[:-1], *(f"near_{key}" for key in _CELL_KEY))


def drop_near_targets(
    queries: DataFrame, sparse_targets: DataFrame, distance: float
) -> DataFrame:
    """Return the queries with no target strictly closer than ``distance``.

    The caller must ensure that targets are sparse enough for the number per cell to be bounded.
    """
    is_close = f"{_DISTANCE2} < {double_sql(distance * distance)}"
    return _grid_join(queries, sparse_targets, distance, "anti", is_close)


def _find_hot_cells(targets: DataFrame, radius: float) -> DataFrame | None:
    """Return the cells with more than ``CROWDED_CELL_TARGETS`` targets, or ``None`` if there are none."""
    counts = _with_cell_key(targets, radius).groupBy(*_CELL_KEY).count()
    hot_cells = counts.filter(f"count > {CROWDED_CELL_TARGETS}").drop("count")
    return None if hot_cells.isEmpty() else materialize(hot_cells)


def _split_hot_queries(
    queries: DataFrame, hot_cells: DataFrame | None, radius: float
) -> tuple[DataFrame, DataFrame | None]:
    """Split queries into those safe for the grid join and those in or next to a hot cell (``None`` if empty)."""
    if hot_cells is None:
        return queries, None
    for name in _CELL_KEY[:-1]:
        hot_cells = hot_cells.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    hot_cells, keyed_queries = materialize(hot_cells.distinct()), _with_cell_key(
        queries, radius
    )
    cold_queries, hot_queries = (
        skew_safe_join(keyed_queries, hot_cells, _CELL_KEY, how).select(
            *queries.columns
        )
        for how in ("anti", "semi")
    )
    return cold_queries, None if hot_queries.isEmpty() else hot_queries


def _within_radius_sql(radius: float) -> str:
    return f"{_DISTANCE2} <= {double_sql(radius * radius)}"


def neighbours_within(
    queries: DataFrame, targets: DataFrame, radius: float, aggregates: Mapping[str, str]
) -> DataFrame:
    """Pair each query with the targets within ``radius``. Both inputs are read more than once.

    In dense areas, one row may represent a compact group of targets that are all in range. Its columns then come
    from the SQL expressions in ``aggregates``, so reduce the pairs with a compatible function such as sum or min.
    """
    cold_queries, hot_queries = _split_hot_queries(
        queries, _find_hot_cells(targets, radius), radius
    )
    pairs = _grid_join(
        cold_queries, targets, radius, "inner", _within_radius_sql(radius)
    )
    if hot_queries is None:
        return pairs
    tree = SearchTree(
        as_targets(targets), XYZ, BASE_CUBE_SIZE, LEAF_TARGETS, aggregates
    )
    return pairs.unionByName(tree.within(hot_queries, radius))


def _tile_forests(positions: DataFrame, radius: float) -> DataFrame:
    """Build a spanning forest per tile. Tiles overlap on one side, so every pair within ``radius`` shares a tile."""
    ship_package(positions.sparkSession)
    tile_size = double_sql(LINK_TILE_RADII * radius)
    overlap = double_sql(radius * TOLERANCE_FACTOR)
    for axis in XYZ:
        tile_range = f"sequence(floor({axis} / {tile_size}), floor(({axis} + {overlap}) / {tile_size}))"
        positions = positions.selectExpr("*", f"explode({tile_range}) AS _tile_{axis}")

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        roots = cluster_by_radius(
            np.array([tile[axis].to_numpy() for axis in XYZ]), radius
        )
        edges = pa.table(
            {
                "a": tile["node"],
                "b": tile["node"].take(roots),
                **{name: tile[name] for name in LOCATION_COLUMNS},
            }
        )
        return edges.filter(roots != np.arange(len(roots)))

    tiles = positions.groupBy(*(f"_tile_{axis}" for axis in XYZ), "survey_id")
    return tiles.applyInArrow(
        build_spanning_forest,
        "a bigint, b bigint, survey_id bigint, x double, y double",
    )


def linking_edges(positions: DataFrame, radius: float) -> DataFrame:
    """Return about one edge (``a``, ``b``) per ``node``, with the same connectivity as all pairs within ``radius``.

    Hot cells are excluded from tiles to bound tile size. Positions in or next to them are linked via the search tree.
    """
    hot_cells = _find_hot_cells(positions, radius)
    if hot_cells is None:
        return _tile_forests(positions, radius)
    cold_positions = skew_safe_join(
        _with_cell_key(positions, radius), hot_cells, _CELL_KEY, "anti"
    ).select(*positions.columns)
    _, hot_queries = _split_hot_queries(positions, hot_cells, radius)
    tree = SearchTree(
        as_targets(positions),
        XYZ,
        BASE_CUBE_SIZE,
        LEAF_TARGETS,
        {"near_node": "min(near_node)"},
    )
    pairs = tree.within(hot_queries, radius, one_per_clique=True).selectExpr(
        "node AS a", "near_node AS b", *LOCATION_COLUMNS
    )
    return _tile_forests(cold_positions, radius).union(spanning_edges(pairs))
