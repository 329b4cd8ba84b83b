"""Fill depressions in a raster and route each cell's flow to its outlet.

Filled elevations, distances across flats and flow accumulation can all depend on arbitrarily distant cells. Each
tile is solved in full from the latest values in its halo (the ring of cells around it), and is recomputed only when
that halo changes. The number of passes therefore follows the number of tile boundaries on the longest path, and
later passes touch few tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from pointframe.functions.expressions import to_agg_columns, cells_within_sql
from pointframe.operators.rasters import CELL, CELL_KEY
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, release, ship_package

TILE_CELLS = 512

_TILE_KEY = ["survey_id", "tile_x", "tile_y"]
# Ordered by x, then y, which determines how ties are broken.
_NEIGHBOURS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=2) if any(offset)]
)
_NONE = -1


class _Tile:
    """A tile's cells and its halo. Value arrays end with a sentinel entry that represents a missing neighbour."""

    def __init__(self, cells: pa.Table, ring: pa.Table):
        self.cells, self._ring = cells, ring
        coords, halo_coords = (
            np.column_stack([rows[name].to_numpy() for name in CELL])
            for rows in (cells, ring)
        )
        origin = coords.min(axis=0) - 1
        index_grid = np.full(coords.max(axis=0) + 2 - origin, _NONE)
        index_grid[*(coords - origin).T] = np.arange(len(coords))
        self.around = np.column_stack(
            [index_grid[*(coords + offset - origin).T] for offset in _NEIGHBOURS]
        )
        self.is_own = np.append(cells["is_own"].to_numpy(), False)
        self.is_outlet = (
            np.append((self.around == _NONE).any(axis=1), False) & self.is_own
        )
        self._ring_cells = index_grid[*(halo_coords - origin).T]

    def given(self, name: str) -> np.ndarray:
        """Return an input column with a NaN sentinel appended."""
        return np.append(self.cells[name].to_numpy(), np.nan)

    def from_ring(self, name: str, default: float) -> np.ndarray:
        """Return the latest halo values from adjacent tiles, with ``default`` for all other cells."""
        values = np.full(len(self.is_own), default)
        values[self._ring_cells] = self._ring[name].to_numpy()
        return values

    def relax(
        self,
        values: np.ndarray,
        candidate_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Lower each owned cell's value to the smallest candidate from its neighbours, until convergence."""
        changed = np.flatnonzero(np.isfinite(values))
        while len(changed):
            neighbours = self.around[changed]
            candidates = candidate_fn(changed[:, None], neighbours)
            is_better = (candidates < values[neighbours]) & self.is_own[neighbours]
            np.minimum.at(values, neighbours[is_better], candidates[is_better])
            changed = np.unique(neighbours[is_better])
        return values


def _fill_depressions(tile: _Tile) -> list[np.ndarray]:
    surface = tile.given("surface_z")
    levels = np.where(tile.is_outlet, surface, tile.from_ring("filled_z", np.inf))
    return [tile.relax(levels, lambda src, dst: np.maximum(levels[src], surface[dst]))]


def _resolve_flats(tile: _Tile) -> list[np.ndarray]:
    levels = tile.given("filled_z")
    has_downslope = np.append(
        (levels[tile.around] < levels[:-1, None]).any(axis=1), False
    )
    steps = np.where(tile.is_outlet | has_downslope, 0, tile.from_ring("steps", np.inf))
    return [
        tile.relax(
            steps,
            lambda src, dst: np.where(
                levels[src] == levels[dst], steps[src] + 1, np.inf
            ),
        )
    ]


def _accumulate_flow(tile: _Tile) -> list[np.ndarray]:
    """Compute each cell's flow direction, then its upstream cell count and outlet by pointer jumping."""
    levels = tile.given("filled_z")
    cells = np.arange(len(tile.around))
    slopes = np.nan_to_num(
        (levels[:-1, None] - levels[tile.around]) / np.hypot(*_NEIGHBOURS.T), nan=-1
    )
    flat_direction = np.where(
        slopes == 0, tile.given("steps")[tile.around], np.inf
    ).argmin(axis=1)
    own_direction = np.select(
        [tile.is_outlet[:-1], slopes.max(axis=1) > 0],
        [_NONE, slopes.argmax(axis=1)],
        flat_direction,
    )
    direction = np.where(
        tile.is_own[:-1], own_direction, tile.from_ring("direction", _NONE)[:-1]
    )
    receiver = np.where(direction == _NONE, _NONE, tile.around[cells, direction])

    upstream = np.where(tile.is_own, 1.0, tile.from_ring("upstream_cells", 0.0))
    jump = np.append(np.where(tile.is_own[receiver], receiver, _NONE), _NONE)
    while len(active := np.flatnonzero(jump != _NONE)):
        upstream = upstream + np.bincount(jump[active], upstream[active], len(jump))
        jump = jump[jump]
    terminal = np.where(tile.is_own[:-1] & (receiver != _NONE), receiver, cells)
    while not np.array_equal(terminal[terminal], terminal):
        terminal = terminal[terminal]
    outlets = (
        np.where(
            tile.is_own,
            tile.given(f"cell_{axis}"),
            tile.from_ring(f"outlet_{axis}", np.inf),
        )[terminal]
        for axis in "xy"
    )
    return [direction, upstream, *outlets]


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Assign each cell to its own tile and to the halo of every tile it borders. Tile 0 is centred on cell 0."""
    shifted = {axis: f"(cell_{axis} + {TILE_CELLS // 2})" for axis in "xy"}
    for axis, value in shifted.items():
        cells = cells.selectExpr(
            "*", f"explode({cells_within_sql(value, 1, TILE_CELLS)}) AS tile_{axis}"
        )
    is_own = " AND ".join(
        f"tile_{axis} = floor({value} / {TILE_CELLS})"
        for axis, value in shifted.items()
    )
    return cells.withColumn("is_own", expr(is_own))


def _update_halos(
    halos: DataFrame, updates: DataFrame, result_cols: tuple[str, ...]
) -> DataFrame:
    """Upsert ``updates`` into the halos. ``is_news`` flags rows that were inserted or changed."""
    combined = updates.withColumn("is_new", lit(True)).unionByName(
        halos, allowMissingColumns=True
    )
    values = f"struct({', '.join(result_cols)})"
    latest = combined.groupBy(*CELL_KEY, *_TILE_KEY[1:]).agg(
        *to_agg_columns(
            new=f"max(IF(is_new, {values}, NULL))",
            old=f"max(IF(is_new, NULL, {values}))",
        )
    )
    current = [f"coalesce(new, old).{name} AS {name}" for name in result_cols]
    return latest.selectExpr(
        *CELL_KEY,
        *_TILE_KEY[1:],
        *current,
        "new IS NOT NULL AND NOT new <=> old AS is_news",
    )


def _solve_until_converged(
    cells: DataFrame, solve: Callable[[_Tile], list[np.ndarray]], *result_cols: str
) -> DataFrame:
    """Add ``result_cols`` to materialized cells by running ``solve`` on each tile until no halo changes."""
    tiled = _assign_tiles(cells)
    input_cols = [*cells.columns, *_TILE_KEY[1:]]
    schema = StructType(
        [
            *tiled.select(*input_cols).schema,
            *(StructField(name, DoubleType()) for name in result_cols),
        ]
    )

    def solve_tile(tile_cells: pa.Table, ring: pa.Table) -> pa.Table:
        results = (
            solve(_Tile(tile_cells, ring))
            if tile_cells.num_rows
            else np.empty((len(result_cols), 0))
        )
        columns = [
            *tile_cells.select(input_cols).columns,
            *(values[: tile_cells.num_rows].astype(float) for values in results),
        ]
        return pa.table(columns, [*input_cols, *result_cols]).filter(
            tile_cells["is_own"]
        )

    def extract_halos(solved: DataFrame) -> DataFrame:
        return _assign_tiles(solved.select(*CELL_KEY, *result_cols)).filter(
            "NOT is_own"
        )

    passes = []
    pending = tiled
    halos = extract_halos(cells.sparkSession.createDataFrame([], schema).limit(0))
    while True:
        tiles = pending.groupBy(*_TILE_KEY).cogroup(halos.groupBy(*_TILE_KEY))
        solved = materialize(tiles.applyInArrow(solve_tile, schema))
        passes.append(solved.withColumn("pass_no", lit(len(passes))))
        previous_halos = halos
        halos = materialize(_update_halos(halos, extract_halos(solved), result_cols))
        release(previous_halos)
        dirty_tiles = halos.filter("is_news").select(*_TILE_KEY)
        if dirty_tiles.isEmpty():
            break
        pending = skew_safe_join(tiled, dirty_tiles.distinct(), _TILE_KEY, "semi")
    if len(passes) == 1:
        return solved.drop(*_TILE_KEY[1:])
    history = reduce(DataFrame.union, passes)
    last_pass = history.groupBy(*_TILE_KEY).agg(F.max("pass_no").alias("pass_no"))
    return materialize(
        skew_safe_join(history, last_pass, [*_TILE_KEY, "pass_no"], "semi").select(
            *cells.columns, *result_cols
        )
    )


def drainage(surface: DataFrame) -> DataFrame:
    """Compute ``filled_z``, ``outlet_x``, ``outlet_y`` and ``upstream_cells`` for cells with a ``surface_z``.

    A cell missing any of its eight neighbours is an outlet. ``filled_z`` is the lowest level at which a cell can
    drain to an outlet. Flow follows the steepest descent in ``filled_z`` (D8), or else the shortest path off a flat;
    ties go to the lowest x, then y. ``upstream_cells`` counts the cells that drain through a cell, including itself.
    """
    ship_package(surface.sparkSession)
    cells = _solve_until_converged(
        materialize(surface.select(*CELL_KEY, "surface_z")),
        _fill_depressions,
        "filled_z",
    )
    cells = _solve_until_converged(
        _solve_until_converged(cells, _resolve_flats, "steps"),
        _accumulate_flow,
        "direction",
        "upstream_cells",
        "outlet_x",
        "outlet_y",
    )
    bigint_casts = [
        f"bigint({name})" for name in ("outlet_x", "outlet_y", "upstream_cells")
    ]
    return cells.selectExpr(*CELL_KEY, "surface_z", "filled_z", *bigint_casts)
