"""Fit the dominant plane of each group of points with RANSAC (Fischler and Bolles, 1981).

Triples are sampled from all of a group's points until the best inlier ratio so far makes it very unlikely that a
clearly better plane was missed. Large groups are randomly split into partitions, which are searched in parallel.
Spark then scores the top candidate planes against all the group's points, so the reported inlier count is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pointframe.cloud import POINT_KEY
from pointframe.functions.expressions import to_agg_columns, double_sql
from pointframe.operators.ranking import first_per_key
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, repartition_across_cores, ship_package

PART_POINTS = 100_000
FINALISTS = 8
# The minimum acceptable fraction of the optimal inlier count, and the allowed probability of falling below it.
GOOD_SHARE, MISS_CHANCE = 0.8, 1e-12
PLANE = ("centre_z", "slope_x", "slope_y")

_TRIALS_AT_ONCE, _POINTS_AT_ONCE = 2048, 512
_MAX_TRIALS = 2_000_000_000


class _RansacSearch:
    """RANSAC plane search over randomly ordered points. ``design`` has one (1, east, north) row per point."""

    def __init__(self, design: np.ndarray, z: np.ndarray, tolerance: float):
        self.design = design
        self.z = z
        self.tolerance = tolerance
        self.plane, self.count = np.zeros(3), 0
        # Start with a horizontal plane at the median z, as a fallback if no three points define a plane.
        self._consider(np.array([[np.sort(z)[len(z) // 2], 0, 0]]))

    def _inliers(
        self, planes: np.ndarray, point_slice: slice = slice(None)
    ) -> np.ndarray:
        return (
            np.abs(planes @ self.design[point_slice].T - self.z[point_slice])
            <= self.tolerance
        )

    def _consider(self, planes: np.ndarray) -> None:
        """Score candidate planes on all points and update the best plane.

        A candidate is pruned once its inlier count falls six standard deviations below the count
        expected of a plane with ``GOOD_SHARE`` of the current best plane's inliers.
        """
        counts = np.zeros(len(planes), np.int64)
        for start in range(0, len(self.z), _POINTS_AT_ONCE):
            expected = GOOD_SHARE * self.count * start / len(self.z)
            is_viable = counts >= expected - 6 * math.sqrt(expected)
            if not len(planes := planes[is_viable]):
                return
            counts = counts[is_viable] + self._inliers(
                planes, slice(start, start + _POINTS_AT_ONCE)
            ).sum(axis=1)
        top_planes = planes[np.argsort(-counts, kind="stable")[:FINALISTS]]
        refitted = [
            np.linalg.lstsq(self.design[mask], self.z[mask])[0]
            for mask in self._inliers(top_planes)
        ]
        for plane in (*refitted, *top_planes):
            if (count := self._inliers(plane).sum()) > self.count:
                self.plane, self.count = plane, int(count)

    def _trials_needed(self) -> float:
        """Return the trial count that limits the probability of missing a clearly better plane to ``MISS_CHANCE``."""
        target_inliers = max(math.floor(self.count / GOOD_SHARE) + 1, 3)
        return (
            -math.log(MISS_CHANCE)
            * math.comb(len(self.z), 3)
            / math.comb(target_inliers, 3)
        )

    def _triples(self) -> Iterator[np.ndarray]:
        """Yield batches of random index triples as needed, switching to exhaustive search once that is cheaper."""
        rng = np.random.default_rng(0)
        num_trials = 0
        num_triples = math.comb(len(self.z), 3)
        while num_trials < self._trials_needed():
            if num_triples <= num_trials + 2 * _TRIALS_AT_ONCE:
                yield from map(
                    np.array,
                    batched(combinations(range(len(self.z)), 3), _TRIALS_AT_ONCE),
                )
                return
            if num_trials > _MAX_TRIALS / 100 and self._trials_needed() > _MAX_TRIALS:
                raise ValueError(
                    f"No plane stands out among {len(self.z)} points; the best found holds {self.count}"
                )
            num_trials += _TRIALS_AT_ONCE
            yield rng.integers(len(self.z), size=(_TRIALS_AT_ONCE, 3))

    def run(self) -> None:
        """Search for the best plane by scoring the planes through sampled triples of points."""
        if np.linalg.matrix_rank(self.design, tol=1e-6) < 3:
            return
        coords = np.column_stack([self.design[:, 1:], self.z])
        for triples in self._triples():
            a, b, c = coords[triples.T]
            normals = np.cross(b - a, c - a)
            is_valid = np.abs(normals[:, 2]) > 1e-9
            planes = np.column_stack([(normals * a).sum(axis=1), -normals[:, :2]])
            self._consider(planes[is_valid] / normals[is_valid, 2:])


def _fit_candidate_planes(partition: pa.Table, tolerance: float) -> pa.Table:
    partition = partition.sort_by("lot")
    design = np.column_stack(
        [
            np.ones(partition.num_rows),
            partition["east"].to_numpy(),
            partition["north"].to_numpy(),
        ]
    )
    search = _RansacSearch(design, partition["z"].to_numpy(), tolerance)
    search.run()
    fit_columns = {
        "share": [search.count / partition.num_rows],
        **dict(zip(PLANE, search.plane[:, None])),
    }
    return pa.table(
        {"key": partition["key"][:1], "part": partition["part"][:1], **fit_columns}
    )


def fit_dominant_planes(
    points: DataFrame, key: str, tolerance: float, min_points: int
) -> DataFrame:
    """Fit the dominant plane for each bigint ``key`` with at least ``min_points`` points.

    The plane is z = centre_z + slope_x (x - mean_x) + slope_y (y - mean_y). ``inlier_count`` of the group's
    ``point_count`` points lie within ``tolerance`` of it, measured vertically. A large group in which no
    plane reaches an inlier ratio of 0.2% would take days to search, so it raises an error instead.
    """
    ship_package(points.sparkSession)
    points = materialize(points.selectExpr(f"{key} AS key", *POINT_KEY, "x", "y", "z"))
    group_stats = points.groupBy("key").agg(
        *to_agg_columns(point_count="count(*)", mean_x="avg(x)", mean_y="avg(y)")
    )
    group_stats = materialize(group_stats.filter(f"point_count >= {min_points}"))
    centred = skew_safe_join(points, group_stats, "key").selectExpr(
        "key",
        f"xxhash64({', '.join(POINT_KEY)}) AS lot",
        f"pmod(lot, ceil(point_count / {PART_POINTS})) AS part",
        "x - mean_x AS east",
        "y - mean_y AS north",
        "z",
    )
    schema = f"key bigint, part bigint, {', '.join(f'{name} double' for name in ('share', *PLANE))}"
    partitions = repartition_across_cores(centred, "key", "part").groupBy("key", "part")
    candidates = partitions.applyInArrow(
        lambda table: _fit_candidate_planes(table, tolerance), schema
    )
    top_candidates = materialize(
        first_per_key(candidates, ["key"], desc("share"), "part", count=FINALISTS)
    )
    is_inlier = f"abs(z - (centre_z + slope_x * east + slope_y * north)) <= {double_sql(tolerance)}"
    scored = (
        skew_safe_join(centred.drop("part"), top_candidates, "key")
        .groupBy("key", "part", *PLANE)
        .agg(expr(f"count_if({is_inlier}) AS inlier_count"))
    )
    best_planes = first_per_key(scored, ["key"], desc("inlier_count"), "part").drop(
        "part"
    )
    return group_stats.join(best_planes, "key").withColumnRenamed("key", key)
