"""Sparse rasters with one row per occupied (``cell_x``, ``cell_y``), and neighbourhood filters over them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.functions.expressions import (
    to_agg_columns,
    grid_cell_columns,
    cells_within_sql,
)
from pointframe.runtime import ship_package

TILE_CELLS = 256
CELL = ("cell_x", "cell_y")
CELL_KEY = ("survey_id", *CELL)

GridFilter = Callable[[np.ndarray], Sequence[np.ndarray]]


def rasterise(points: DataFrame, size: float, /, **layers: str) -> DataFrame:
    """Aggregate points to one row per survey and occupied cell, with a column per SQL aggregate in ``layers``."""
    return points.groupBy("survey_id", *grid_cell_columns(size)).agg(
        *to_agg_columns(**layers)
    )


def explode_to_neighbours(
    cells: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Replicate each row to its cell minus each (``east``, ``north``) offset, for neighbourhood aggregation."""
    offsets_sql = ", ".join(f"{east}, {north}" for east, north in offsets)
    exploded = cells.selectExpr(
        "*", f"stack({len(offsets)}, {offsets_sql}) AS (east, north)"
    )
    return exploded.withColumns(
        {"cell_x": expr("cell_x - east"), "cell_y": expr("cell_y - north")}
    )


def filter_raster(
    cells: DataFrame,
    value_col: str,
    grid_filter: GridFilter,
    radius: int,
    layers: Sequence[str],
    keys: Sequence[str] = ("survey_id",),
) -> DataFrame:
    """Apply an array filter to a raster of any size, using one shuffle regardless of the number of filter steps.

    ``grid_filter`` maps a dense [x, y] grid of ``value_col``, NaN where empty, to one grid for each of ``layers``.
    A result may depend on cells up to ``radius`` away; tiles overlap by that much to avoid edge artefacts.
    Cells whose first layer is NaN are dropped. ``keys`` are the bigint columns that identify a raster.
    """
    ship_package(cells.sparkSession)
    # Tile 0 is centred on cell 0, so that a small raster around the origin is one tile rather than four.
    tile_size = TILE_CELLS
    tiled = cells.select(*keys, *CELL, value_col)
    for axis in "xy":
        tile_range = cells_within_sql(
            f"cell_{axis} + {tile_size // 2}", radius, tile_size
        )
        tiled = tiled.selectExpr("*", f"explode({tile_range}) AS tile_{axis}")

    def filter_tile(tile: pa.Table) -> pa.Table:
        coords = np.column_stack([tile[name].to_numpy() for name in CELL])
        origin = coords.min(axis=0) - radius
        grid = np.full(coords.max(axis=0) + radius + 1 - origin, np.nan)
        grid[tuple((coords - origin).T)] = tile[value_col].to_numpy()
        results = grid_filter(grid)
        valid_cells = np.argwhere(~np.isnan(results[0]))
        tile_index = [tile[f"tile_{axis}"][0].as_py() for axis in "xy"]
        core_cells = valid_cells[
            ((valid_cells + origin + tile_size // 2) // tile_size == tile_index).all(
                axis=1
            )
        ]
        return pa.table(
            {
                **{name: pa.repeat(tile[name][0], len(core_cells)) for name in keys},
                **{
                    name: core_cells[:, axis] + origin[axis]
                    for axis, name in enumerate(CELL)
                },
                **{
                    name: result[tuple(core_cells.T)]
                    for name, result in zip(layers, results)
                },
            }
        )

    schema = ", ".join(
        [
            *(f"{name} bigint" for name in (*keys, *CELL)),
            *(f"{name} double" for name in layers),
        ]
    )
    return tiled.groupBy(*keys, "tile_x", "tile_y").applyInArrow(filter_tile, schema)


def reduce_windows(
    grid: np.ndarray, radius: int, reducer: np.ufunc, pad_value: float = np.nan
) -> np.ndarray:
    """Reduce the square window of cells within ``radius`` of each cell, one axis at a time."""
    result = np.pad(grid, radius, constant_values=pad_value)
    for axis in (0, 1):
        result = reducer.reduce(
            np.moveaxis(sliding_window_view(result, 2 * radius + 1, axis), -1, 0)
        )
    return result


def _open_progressively(
    surface: np.ndarray, reaches: Sequence[int]
) -> list[np.ndarray]:
    is_empty, surfaces = np.isnan(surface), []
    for radius in reaches:
        for reducer in (np.fmin, np.fmax):
            surface = np.where(
                is_empty, np.nan, reduce_windows(surface, radius, reducer)
            )
        surfaces.append(surface)
    return surfaces


def open_surface(cells: DataFrame, value_col: str, reaches: Sequence[int]) -> DataFrame:
    """Apply successive morphological openings to the occupied cells; ``surface_<i>`` holds the i-th result."""
    layers = [f"surface_{index}" for index in range(len(reaches))]
    return filter_raster(
        cells,
        value_col,
        partial(_open_progressively, reaches=reaches),
        2 * sum(reaches),
        layers,
    )


def _fill_inwards(grid: np.ndarray, passes: int, quorum: int) -> list[np.ndarray]:
    fill_pass = np.zeros(grid.shape)
    for pass_number in range(1, passes + 1):
        is_empty = np.isnan(grid)
        neighbour_counts = reduce_windows(1.0 - is_empty, 1, np.add, 0)
        fillable = is_empty & (neighbour_counts >= quorum)
        if not fillable.any():
            break
        grid[fillable] = (
            reduce_windows(np.where(is_empty, 0, grid), 1, np.add, 0)[fillable]
            / neighbour_counts[fillable]
        )
        fill_pass[fillable] = pass_number
    return [grid, fill_pass]


def fill_voids(
    cells: DataFrame, value_col: str, passes: int, quorum: int = 4
) -> DataFrame:
    """Iteratively fill empty cells with the mean of their non-empty neighbours, if there are at least ``quorum``.

    ``filled_in`` is the number of the pass that filled the cell, or 0 if it already had a value.
    """
    return filter_raster(
        cells,
        value_col,
        partial(_fill_inwards, passes=passes, quorum=quorum),
        passes,
        [value_col, "filled_in"],
    )
