"""Exact neighbour search for cases a flat grid handles poorly: isolated points and dense regions.

Targets are indexed in a hierarchy of cubes, each with a count and a bounding box, stored as one DataFrame
per level. Queries traverse the tree with one join per level, pruning cubes that cannot affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from pointframe.functions.expressions import (
    INFINITY,
    to_agg_columns,
    with_columns_evaluated_once,
    double_sql,
    squared_length_sql,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, repartition_across_cores

MAX_DEPTH = 12
CUBE_KEY = ["survey_id", "_cube"]


def as_targets(df: DataFrame) -> DataFrame:
    """Prefix every column except ``survey_id`` with ``near_``."""
    return df.toDF(
        *[name if name == "survey_id" else f"near_{name}" for name in df.columns]
    )


class SearchTree:
    """Hierarchical spatial index over the target points.

    Level 0 cubes have side ``base_size``, a power of two, and the side scales by a factor of four per level.
    Cubes with more than ``max_leaf_size`` targets are split. ``leaves`` holds each target with its leaf ``_cube``.
    ``merge`` maps target columns to SQL aggregates that reduce a whole cube to a single row.
    """

    def __init__(
        self,
        targets: DataFrame,
        axes: Sequence[str],
        base_size: float,
        max_leaf_size: int,
        merge: Mapping[str, str] | None = None,
    ):
        self.axes = axes
        self.base_size = base_size
        self.merge = dict(merge or {})
        cube_targets = self._in_cubes(targets, 0)
        cubes = self._summarise(cube_targets)
        self.levels = [*self._coarser_levels(cubes), cubes]
        leaves = []
        has_extent = " OR ".join(f"low_{axis} < high_{axis}" for axis in axes)
        for depth in range(1, MAX_DEPTH + 1):
            oversized = cubes.filter(
                f"size > {max_leaf_size} AND ({has_extent})"
            ).select(*CUBE_KEY)
            if oversized.isEmpty():
                break
            leaves.append(skew_safe_join(cube_targets, oversized, CUBE_KEY, "anti"))
            cube_targets = materialize(
                self._in_cubes(
                    skew_safe_join(cube_targets, oversized, CUBE_KEY, "semi"), -depth
                )
            )
            cubes = self._summarise(cube_targets)
            self.levels.append(cubes)
        self.leaves = reduce(DataFrame.unionByName, leaves, cube_targets)

    def _in_cubes(self, targets: DataFrame, level: int) -> DataFrame:
        cube_size = double_sql(self.base_size * 4.0**level)
        indexes = ", ".join(
            f"floor(near_{axis} / {cube_size}) AS {axis}" for axis in self.axes
        )
        return targets.withColumn("_cube", expr(f"struct({level} AS level, {indexes})"))

    def _ancestor(self, levels_up: int) -> str:
        indexes = ", ".join(
            f"shiftright(_cube.{axis}, {min(2 * levels_up, 63)}) AS {axis}"
            for axis in self.axes
        )
        return f"struct(_cube.level + {levels_up} AS level, {indexes})"

    def _box(self, low_prefix: str, high_prefix: str) -> dict[str, str]:
        return {
            **{f"low_{axis}": f"min({low_prefix}_{axis})" for axis in self.axes},
            **{f"high_{axis}": f"max({high_prefix}_{axis})" for axis in self.axes},
        }

    def _summarise(self, cube_targets: DataFrame) -> DataFrame:
        agg_columns = to_agg_columns(
            size="count(*)", **self._box("near", "near"), **self.merge
        )
        return materialize(cube_targets.groupBy(*CUBE_KEY).agg(*agg_columns))

    def _coarser_levels(self, base: DataFrame) -> list[DataFrame]:
        """Build the levels above ``base``, top first. The top spans the widest survey in at most five cubes per axis."""
        spans = ", ".join(
            f"double(max(_cube.{axis})) - min(_cube.{axis})" for axis in self.axes
        )
        max_span = (
            base.groupBy("survey_id")
            .agg(expr(f"greatest({spans}) AS span"))
            .agg(F.max("span"))
            .first()[0]
        )
        height = math.ceil(math.log(max(max_span or 1, 1), 4)) - 1
        agg_columns = to_agg_columns(size="sum(size)", **self._box("low", "high"))
        rolled_up = [
            base.groupBy(
                "survey_id", expr(f"{self._ancestor(levels_up)} AS _cube")
            ).agg(*agg_columns)
            for levels_up in range(height, 0, -1)
        ]
        return [
            level.unionByName(base.limit(0), allowMissingColumns=True)
            for level in rolled_up
        ]

    def _descend(
        self,
        queries: DataFrame,
        prune: Callable[[DataFrame], DataFrame],
        stop_condition: str,
    ) -> DataFrame:
        """Pair each query with the deepest cubes (``_node``) that ``prune`` retains at every level."""
        min_dist2 = squared_length_sql(
            f"greatest(_node.low_{a} - {a}, {a} - _node.high_{a}, 0)" for a in self.axes
        )
        max_dist2 = squared_length_sql(
            f"greatest({a} - _node.low_{a}, _node.high_{a} - {a})" for a in self.axes
        )
        frontier = None
        for cubes in self.levels:
            node = f"struct({', '.join(name for name in self.levels[-1].columns if name != 'survey_id')})"
            if frontier is None:
                repartitioned = repartition_across_cores(queries, *queries.columns)
                frontier = skew_safe_join(
                    repartitioned,
                    cubes.selectExpr("survey_id", f"{node} AS _node"),
                    "survey_id",
                )
            else:
                children = cubes.selectExpr(
                    "survey_id AS _survey",
                    f"{self._ancestor(1)} AS _parent",
                    f"{node} AS _child",
                )
                join_expr = expr(
                    f"survey_id = _survey AND _node._cube = _parent AND NOT ({stop_condition})"
                )
                frontier = frontier.join(children, join_expr, "left").withColumn(
                    "_node", coalesce("_child", "_node")
                )
            frontier = prune(
                with_columns_evaluated_once(
                    frontier.select(*queries.columns, "_node"),
                    {"_near": min_dist2, "_far": max_dist2},
                )
            )
        return frontier

    def leaves_with_nearest(
        self, queries: DataFrame, k: int, radius: float
    ) -> DataFrame:
        """Pair each distinct query with every candidate leaf ``_cube`` for its ``k`` nearest within ``radius``."""
        window = Window.partitionBy(*queries.columns[::-1])

        def prune(frontier: DataFrame) -> DataFrame:
            # Cubes that together contain k targets give an upper bound on the k-th nearest distance.
            counted = frontier.withColumn(
                "_held", F.sum("_node.size").over(window.orderBy("_far"))
            )
            bounded = counted.withColumn(
                "_limit", expr(f"min(IF(_held >= {k}, _far, {INFINITY}))").over(window)
            )
            return bounded.filter(
                f"_near <= least(_limit, {double_sql(radius * radius)})"
            )

        return self._descend(queries, prune, "false").select(
            *queries.columns, "_node._cube"
        )

    def within(
        self, queries: DataFrame, radius: float, one_per_clique: bool = False
    ) -> DataFrame:
        """Return query-target pairs that cover each target within ``radius`` of a query exactly once.

        A cube that is entirely in range, and no wider than ``radius``, is returned as one aggregated row.
        With ``one_per_clique``, the search of any cube that narrow stops at its first aggregated row. This is
        sufficient to determine connectivity, since all the cube's targets are in range of each other.
        """
        radius2 = double_sql(radius * radius)
        diagonal2 = squared_length_sql(
            f"_node.high_{axis} - _node.low_{axis}" for axis in self.axes
        )
        is_mergeable = (
            f"_node._cube.level <= 0 AND _far <= {radius2} AND {diagonal2} <= {radius2}"
        )
        clique_level = min(
            0,
            math.floor(
                math.log(0.99 * radius / math.sqrt(len(self.axes)) / self.base_size, 4)
            ),
        )
        levels_up = f"greatest({clique_level} - _node._cube.level, 0)"
        clique_key = [
            f"shiftright(_node._cube.{axis}, 2 * {levels_up})" for axis in self.axes
        ]
        clique_window = Window.partitionBy(
            *queries.columns,
            *map(expr, [*clique_key, f"_node._cube.level + {levels_up}"]),
        )

        def prune(frontier: DataFrame) -> DataFrame:
            frontier = frontier.filter(f"_near <= {radius2}")
            if not one_per_clique:
                return frontier
            first_mergeable = expr(f"min(IF({is_mergeable}, _node._cube, NULL))").over(
                clique_window
            )
            return frontier.withColumn("_enough", first_mergeable).filter(
                "coalesce(_enough = _node._cube, true)"
            )

        frontier = self._descend(queries, prune, is_mergeable)
        merged = frontier.filter(is_mergeable).select(
            *queries.columns, *[f"_node.{name}" for name in self.merge]
        )
        candidates = frontier.filter(f"NOT ({is_mergeable})").select(
            *queries.columns, "_node._cube"
        )
        distance2 = squared_length_sql(f"{axis} - near_{axis}" for axis in self.axes)
        point_pairs = (
            candidates.join(self.leaves, CUBE_KEY)
            .filter(f"{distance2} <= {radius2}")
            .drop("_cube")
        )
        return point_pairs.unionByName(merged, allowMissingColumns=True)
