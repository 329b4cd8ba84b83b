"""Density-based clustering and spatial downsampling of points."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from pointframe.cloud import POINT_KEY, POSITION_KEY, XYZ
from pointframe.functions.expressions import grid_cell_columns, double_sql
from pointframe.functions.proximity import select_by_min_spacing
from pointframe.operators.graphs import connected_components
from pointframe.operators.neighbours import (
    linking_edges,
    neighbours_within,
    drop_near_targets,
)
from pointframe.operators.ranking import first_per_key, with_row_ids
from pointframe.operators.skew import skew_safe_join
from pointframe.operators.tiled_search import with_nearest
from pointframe.runtime import materialize, release, ship_package

TILE_SPACINGS = 64
CANDIDATES_PER_CUBE = 4


def _cluster_core_points(core_points: DataFrame, radius: float) -> DataFrame:
    """Assign a ``cluster`` label to each distinct core point position."""
    positions = core_points.groupBy(*POSITION_KEY).agg(
        expr("min(struct(source_id, point_index)) AS name")
    )
    positions = with_row_ids(positions, "node")
    labelled = positions.join(
        connected_components(linking_edges(positions.drop("name"), radius)),
        "node",
        "left",
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    cluster_ids = materialize(
        labelled.groupBy("component").agg(F.min("name").alias("cluster"))
    )
    return skew_safe_join(labelled, cluster_ids, "component").select(
        *POSITION_KEY, "cluster"
    )


def density_clusters(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN within each survey, adding ``point_role`` (core, border or noise) and ``cluster`` (null for noise).

    A point counts as its own neighbour. A cluster's id is the smallest (source_id, point_index) among its
    core points. A border point reachable from several clusters is assigned to the one with the smallest id.
    """
    # Unlike counting all neighbours, a k-nearest-neighbour search costs the same at any density.
    nearest = with_nearest(points, points.select(*POSITION_KEY), radius, min_neighbours)
    flagged = materialize(
        nearest.selectExpr(
            *points.columns, f"size(distances2) = {min_neighbours} AS _is_core"
        )
    )
    core_labels = _cluster_core_points(flagged.filter("_is_core"), radius)
    non_core = flagged.filter("NOT _is_core").select(*POSITION_KEY)
    reachable = neighbours_within(
        non_core, core_labels, radius, {"near_cluster": "min(near_cluster)"}
    )
    border_labels = reachable.groupBy(*POSITION_KEY).agg(
        F.min("near_cluster").alias("cluster")
    )
    role_sql = "CASE WHEN _is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END"
    labelled = skew_safe_join(
        flagged,
        materialize(core_labels.unionByName(border_labels)),
        POSITION_KEY,
        "left",
    )
    return labelled.selectExpr(*points.columns, f"{role_sql} AS point_role", "cluster")


def _sample_tile_interiors(
    remaining: DataFrame, spacing: float, pass_no: int
) -> DataFrame:
    """Sample points at least ``spacing`` apart from the interior of each tile. Each pass shifts the tile grid.

    Candidates are capped per voxel, which bounds the rows per tile regardless of point density or duplicates.
    """
    tile_size = spacing * TILE_SPACINGS
    shift = double_sql(spacing * TILE_SPACINGS * (0.3 + pass_no % 4 / 4))
    hashed = remaining.select(
        "*",
        *grid_cell_columns(spacing / 2, "cube", XYZ),
        xxhash64(*POINT_KEY).alias("lot"),
    )
    candidates = first_per_key(
        hashed,
        ["cube_x", "cube_y", "cube_z", "survey_id"],
        "lot",
        *POINT_KEY,
        count=CANDIDATES_PER_CUBE,
    )

    def tile_sql(axis: str, offset: float) -> str:
        return f"floor(({axis} + {shift} + {double_sql(offset)}) / {double_sql(tile_size)})"

    def sample_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in ("lot", *POINT_KEY)])
        coords = np.array([tile[axis].to_numpy() for axis in XYZ])
        return tile.select([*POINT_KEY, *POSITION_KEY]).filter(
            select_by_min_spacing(coords, spacing)
        )

    interior = candidates.filter(
        " AND ".join(
            f"{tile_sql(axis, 0)} = {tile_sql(axis, 1.01 * spacing)}" for axis in XYZ
        )
    )
    tiled = interior.withColumns(
        {f"tile_{axis}": expr(tile_sql(axis, 0)) for axis in XYZ}
    )
    return tiled.groupBy("tile_x", "tile_y", "tile_z", "survey_id").applyInArrow(
        sample_tile, remaining.schema
    )


def poisson_disk_sample(points: DataFrame, spacing: float) -> DataFrame:
    """Return the keys of sampled points at least ``spacing`` apart; every other point is closer than that to a sample.

    The first pass resolves all tile interiors, so later passes mostly process tile borders. Points are prioritised
    by a hash of their key, so the result is independent of row order.
    """
    ship_package(points.sparkSession)
    remaining = points.select(*POINT_KEY, *POSITION_KEY)
    samples = [remaining.limit(0)]
    while not remaining.isEmpty():
        samples.append(
            materialize(_sample_tile_interiors(remaining, spacing, len(samples)))
        )
        previous = remaining
        remaining = materialize(
            drop_near_targets(remaining, samples[-1].select(*POSITION_KEY), spacing)
        )
        release(previous)
    return reduce(DataFrame.unionByName, samples).select(*POINT_KEY)
