"""Exact neighbour search within each survey, across file boundaries.

Queries and targets are shuffled once into overlapping tiles and matched per tile. Two kinds of query need
a fallback: isolated points, whose neighbours lie beyond the overlap, and those in a tile with too many
targets for one task. These traverse a ``SearchTree`` to a few candidate cubes and are matched in each,
then Spark merges the partial results. Both inputs are evaluated more than once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pointframe.cloud import XY, XYZ
from pointframe.functions.expressions import (
    TOLERANCE_FACTOR,
    to_agg_columns,
    grid_cell_columns,
    cells_within_sql,
    double_sql,
)
from pointframe.functions.proximity import find_k_nearest, compute_neighbourhood_moments
from pointframe.operators import skew
from pointframe.operators.ranking import first_per_key
from pointframe.operators.search_tree import CUBE_KEY, SearchTree, as_targets
from pointframe.runtime import cached, materialize, ship_package

TILE_SIZE = 128.0
TILE_TARGETS = 500_000
MAX_OVERLAP = 12.0

# The neighbour count, the sums of neighbour offsets from the query point, and the sums of their products.
MOMENTS = (
    "neighbour_count",
    "sum_x",
    "sum_y",
    "sum_z",
    "sum_xx",
    "sum_xy",
    "sum_xz",
    "sum_yy",
    "sum_yz",
    "sum_zz",
)

_TILE_KEY = ["survey_id", "_tile_x", "_tile_y"]
_ALL_TARGETS = 1 << 62


class _NeighbourAggregation(ABC):
    """Aggregation over each query's ``k`` nearest targets.

    For each result column, ``types`` holds its SQL type and ``merged`` the aggregate that merges partial results.
    """

    k: int
    axes: Sequence[str]
    types: dict[str, str]
    merged: dict[str, str]

    @abstractmethod
    def answer(
        self, queries: np.ndarray, targets: pa.Table, radius2: float
    ) -> list[pa.Array]:
        """Compute the result columns for one group of targets. Runs on the executors."""

    @abstractmethod
    def without_copies(self, targets: DataFrame) -> DataFrame:
        """Deduplicate targets to a bounded number of rows per position without changing the results."""

    def coordinates(self, table: pa.Table, prefix: str = "near_") -> np.ndarray:
        return np.array([table[prefix + axis].to_numpy() for axis in self.axes])


class _NearestAggregation(_NeighbourAggregation):
    def __init__(self, k: int, axes: Sequence[str], target_types: dict[str, str]):
        self.k, self.axes = k, axes
        self.position = [f"near_{axis}" for axis in axes]
        self.payload = [
            name for name in target_types if name not in ("survey_id", *self.position)
        ]
        self.shown = [*self.payload, *self.position]
        self.types = {
            "distances2": "array<double>",
            **{name: target_types[name] for name in self.shown},
        }
        nearest_expr = f"min(IF(size(distances2) > 0, struct(distances2[0], {', '.join(self.shown)}), NULL))"
        self.merged = {name: f"{nearest_expr}.{name}" for name in self.shown}
        self.merged["distances2"] = (
            f"slice(sort_array(flatten(collect_list(distances2))), 1, {k})"
        )

    def answer(
        self, queries: np.ndarray, targets: pa.Table, radius2: float
    ) -> list[pa.Array]:
        targets = (
            targets.sort_by([(name, "ascending") for name in self.payload])
            if self.payload
            else targets
        )
        distances, nearest_indexes = find_k_nearest(
            queries, self.coordinates(targets), self.k, radius2
        )
        is_found = np.isfinite(distances)
        offsets = np.concatenate([[0], is_found.sum(axis=1).cumsum()]).astype(np.int32)
        matched = targets.select(self.shown).take(
            pa.array(nearest_indexes, mask=~is_found[:, 0])
        )
        return [
            pa.ListArray.from_arrays(offsets, distances[is_found]),
            *matched.columns,
        ]

    def without_copies(self, targets: DataFrame) -> DataFrame:
        return first_per_key(
            targets, [*self.position, "survey_id"], *self.shown, count=self.k
        )


class _MomentsAggregation(_NeighbourAggregation):
    def __init__(self) -> None:
        self.k, self.axes = _ALL_TARGETS, XYZ
        self.types = dict.fromkeys(MOMENTS, "double")
        self.merged = {name: f"coalesce(sum({name}), 0)" for name in MOMENTS}

    def answer(
        self, queries: np.ndarray, targets: pa.Table, radius2: float
    ) -> list[pa.Array]:
        sums = compute_neighbourhood_moments(
            queries,
            self.coordinates(targets),
            targets["near_copies"].to_numpy(),
            radius2,
        )
        return [
            pa.array(sums[:, row, column].copy())
            for row, column in zip(*np.triu_indices(4))
        ]

    def without_copies(self, targets: DataFrame) -> DataFrame:
        return targets.groupBy(*targets.drop("near_copies").columns).agg(
            expr("sum(near_copies) AS near_copies")
        )


def _assign_query_tiles(queries: DataFrame, size: str) -> DataFrame:
    return queries.selectExpr(
        "*", *[f"floor({axis} / {size}) AS _tile_{axis}" for axis in XY]
    )


def _replicate_to_tiles(targets: DataFrame, size: str, overlap: float) -> DataFrame:
    for axis in XY:
        tile_indexes = cells_within_sql(
            f"near_{axis}", overlap * TOLERANCE_FACTOR, size
        )
        targets = targets.selectExpr("*", f"explode({tile_indexes}) AS _tile_{axis}")
    return targets


def _has_hot_tile(queries: DataFrame, targets: DataFrame) -> bool:
    combined = queries.selectExpr(*_TILE_KEY, "true AS asks").union(
        targets.selectExpr(*_TILE_KEY, "false AS asks")
    )
    counts = combined.groupBy(*_TILE_KEY, "asks").count()
    return not counts.filter(
        f"count > IF(asks, {skew.ROWS_PER_SALT}, {TILE_TARGETS})"
    ).isEmpty()


def _tile_sizes_by_density(targets: DataFrame, overlap: float) -> DataFrame:
    """Compute a tile ``_size`` per survey, below the default if its typical target lies in a dense tile."""
    counts = (
        _replicate_to_tiles(targets, double_sql(TILE_SIZE), 0)
        .groupBy(*_TILE_KEY)
        .count()
    )
    weighted_mean = "sum(double(count) * count) / sum(count)"
    size_expr = f"greatest({TILE_SIZE} * sqrt({TILE_TARGETS / 10} / ({weighted_mean})), {double_sql(2 * overlap)})"
    return materialize(counts.groupBy("survey_id").agg(expr(f"{size_expr} AS _size")))


def _search_by_key(
    aggregation: _NeighbourAggregation,
    queries: DataFrame,
    targets: DataFrame,
    keys: list[str],
    radius: float,
    salted: bool,
) -> DataFrame:
    """Cogroup queries and targets by ``keys`` and search each group. With ``salted``, hot keys are split."""
    query_schema = queries.drop(*keys[1:]).schema
    result_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in aggregation.types.items())
    )
    if salted:
        hot_keys = skew.find_hot_keys(queries, keys)
        queries = skew.with_salt(queries, hot_keys, keys)
        targets = skew.replicate_for_salts(targets, hot_keys, keys)
        keys = [*keys, "_salt"]

    def search_group(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        results = aggregation.answer(
            aggregation.coordinates(query_table, ""), target_table, radius * radius
        )
        return pa.table(
            [*query_table.select(query_schema.names).columns, *results],
            query_schema.names + result_schema.names,
        )

    groups = queries.groupBy(*keys[::-1]).cogroup(targets.groupBy(*keys[::-1]))
    return groups.applyInArrow(
        search_group, StructType(query_schema.fields + result_schema.fields)
    )


def _search_with_tree(
    aggregation: _NeighbourAggregation,
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
) -> DataFrame:
    positions = materialize(queries.select("survey_id", *aggregation.axes).distinct())
    tree = SearchTree(targets, aggregation.axes, TILE_SIZE, TILE_TARGETS)
    query_leaves = materialize(
        tree.leaves_with_nearest(positions, aggregation.k, radius)
    )
    candidates = skew.skew_safe_join(
        tree.leaves, query_leaves.select(*CUBE_KEY).distinct(), CUBE_KEY, "semi"
    )
    partial_results = _search_by_key(
        aggregation, query_leaves, candidates, CUBE_KEY, radius, salted=True
    )
    grouped = partial_results.unionByName(positions, allowMissingColumns=True).groupBy(
        *positions.columns
    )
    return skew.skew_safe_join(
        queries,
        materialize(grouped.agg(*to_agg_columns(**aggregation.merged))),
        positions.columns,
    )


class _TiledTargets:
    """Targets partitioned into tiles sized for ``queries``, reusable for similarly distributed queries.

    ``overlap`` may be less than ``radius`` only if the aggregation outputs ``distances2``.
    """

    def __init__(
        self,
        aggregation: _NeighbourAggregation,
        queries: DataFrame,
        targets: DataFrame,
        radius: float,
        overlap: float,
    ):
        ship_package(queries.sparkSession)
        self.question = aggregation
        self.targets = targets
        self.radius = radius
        self.overlap = overlap
        self._sizes = self._crowded = None
        self.offered = self._tiled(targets, _replicate_to_tiles, overlap)
        if _has_hot_tile(self._tiled(queries, _assign_query_tiles), self.offered):
            self.targets = materialize(aggregation.without_copies(targets))
            self._sizes = _tile_sizes_by_density(self.targets, overlap)
            self.offered = self._tiled(self.targets, _replicate_to_tiles, overlap)
            hot_tiles = materialize(
                self.offered.groupBy(*_TILE_KEY)
                .count()
                .filter(f"count > {TILE_TARGETS}")
            )
            if not hot_tiles.isEmpty():
                self._crowded, self.offered = hot_tiles, skew.skew_safe_join(
                    self.offered, hot_tiles, _TILE_KEY, "anti"
                )

    def _tiled(
        self, df: DataFrame, assign_tiles: Callable[..., DataFrame], *args: float
    ) -> DataFrame:
        if self._sizes is None:
            return assign_tiles(df, double_sql(TILE_SIZE), *args)
        with_sizes = skew.skew_safe_join(df, self._sizes, "survey_id", "left")
        return assign_tiles(
            with_sizes, f"least(_size, {double_sql(TILE_SIZE)})", *args
        ).drop("_size")

    def ask(self, queries: DataFrame) -> DataFrame:
        """Search within tiles where the result is exact, and fall back to the search tree for other queries."""
        aggregation = self.question
        tiled_queries = self._tiled(queries, _assign_query_tiles)
        unresolved = []
        if self._crowded is not None:
            unresolved.append(
                skew.skew_safe_join(tiled_queries, self._crowded, _TILE_KEY, "semi")
            )
            tiled_queries = skew.skew_safe_join(
                tiled_queries, self._crowded, _TILE_KEY, "anti"
            )
        results = _search_by_key(
            aggregation,
            tiled_queries,
            self.offered,
            _TILE_KEY,
            self.overlap,
            salted=self._sizes is not None,
        )
        if self.radius > self.overlap:
            results = materialize(results)
            unresolved.append(results.filter(f"size(distances2) < {aggregation.k}"))
            results = results.filter(f"size(distances2) = {aggregation.k}")
        if unresolved:
            fallback_queries = reduce(
                DataFrame.union, [df.select(*queries.columns) for df in unresolved]
            )
            if not fallback_queries.isEmpty():
                results = results.unionByName(
                    _search_with_tree(
                        aggregation, fallback_queries, self.targets, self.radius
                    )
                )
        return results.select(*queries.columns, *aggregation.types)


def _build_nearest_index(
    queries: DataFrame, targets: DataFrame, radius: float, k: int, axes: Sequence[str]
) -> _TiledTargets:
    targets = as_targets(targets)
    return _TiledTargets(
        _NearestAggregation(k, axes, dict(targets.dtypes)),
        queries,
        targets,
        radius,
        min(radius, MAX_OVERLAP),
    )


def with_nearest(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    k: int = 1,
    axes: Sequence[str] = XYZ,
) -> DataFrame:
    """Add ``distances2``, the squared distances to the ``k`` nearest targets within ``radius``, ascending.

    Also adds the nearest target's columns, prefixed with ``near_``. Ties are broken by the columns
    other than ``axes``, in ascending order. ``radius`` may be infinite.
    """
    return _build_nearest_index(queries, targets, radius, k, axes).ask(queries)


@contextmanager
def nearest_finder(
    typical: DataFrame, targets: DataFrame, radius: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable ``with_nearest`` function for queries distributed similarly to ``typical``.

    The targets are counted, tiled, shuffled and sorted once, and stay cached on the executors until the context exits.
    """
    index = _build_nearest_index(typical, targets, radius, 1, XYZ)
    num_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _TILE_KEY[::-1]
    with cached(
        index.offered.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as index.offered:
        yield index.ask


def with_moments(points: DataFrame, radius: float) -> DataFrame:
    """Add ``MOMENTS`` over all points within ``radius``, including the point itself."""
    targets = as_targets(points.selectExpr("survey_id", *XYZ, "1L AS copies"))
    return _TiledTargets(
        _MomentsAggregation(), points, targets, radius, overlap=radius
    ).ask(points)


def prefilter_targets(
    targets: DataFrame, queries: DataFrame, radius: float
) -> DataFrame:
    """Keep the targets in or adjacent to a query's grid cell of side ``radius``.

    Use as a cheap prefilter before ``with_nearest`` when there are few queries.
    """
    cells = queries.select("survey_id", *grid_cell_columns(radius, "_cell"))
    for name in cells.columns[1:]:
        cells = cells.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    gridded_targets = targets.select("*", *grid_cell_columns(radius, "_cell"))
    return skew.skew_safe_join(
        gridded_targets, cells.distinct(), cells.columns, "semi"
    ).select(*targets.columns)
