"""Connected components and path ordering for graphs with spatially local edges.

Both use graph contraction: each task resolves the edges of one region, and only cross-region connections pass
to the next, much smaller level. The number of Spark passes therefore doesn't grow with a component's diameter,
and no task holds more than its share of edges, even if one component spans the whole graph.
Rows are partitioned by ``survey_id``, ``x`` and ``y`` when those columns are present, and by node hash otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pointframe.functions.connectivity import label_connected_components
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, release, ship_package, task_count

EDGES_PER_TASK = 4_000_000
SINGLE_TASK_EDGES = 250_000

LOCATION_COLUMNS = ("survey_id", "x", "y")
_MAX_BUFFERED_BATCHES = 100
_STRIP_WIDTHS = (256, 2048, 16384, 131072)


def _place(columns: Sequence[str]) -> tuple[str, ...]:
    return LOCATION_COLUMNS if set(LOCATION_COLUMNS) <= set(columns) else ()


def _resolve_regions(
    edges: DataFrame, level: int, resolve: Callable[[pa.Table], pa.Table], schema: str
) -> tuple[DataFrame, bool]:
    """Run ``resolve`` on each region's edges (``a``, ``b``). Return the result and whether all fit in one region."""
    ship_package(edges.sparkSession)
    edges = materialize(edges)
    num_edges = edges.count()
    num_partitions = task_count(edges.sparkSession, num_edges, EDGES_PER_TASK)
    if num_edges <= SINGLE_TASK_EDGES:
        regions = edges.coalesce(1)
    elif _place(edges.columns) and level < len(_STRIP_WIDTHS):
        regions = edges.repartitionByRange(
            num_partitions,
            "survey_id",
            expr(f"floor(x / {_STRIP_WIDTHS[level]})"),
            "y",
            "a",
        )
    else:
        # Location is unavailable or no longer helps, so partition each edge by the endpoint with the lower hash.
        # Unlike hash partitioning, range partitioning can still split the edges of a high-degree node.
        hashes = f"xxhash64({level}, a), xxhash64({level}, b)"
        regions = edges.repartitionByRange(
            num_partitions, expr(f"least({hashes})"), expr(f"greatest({hashes})")
        )

    def resolve_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if region := list(batches):
            yield from resolve(pa.Table.from_batches(region)).to_batches(
                max_chunksize=100_000
            )

    if _place(edges.columns):
        schema += ", survey_id bigint, x double, y double"
    resolved = materialize(regions.mapInArrow(resolve_region, schema))
    release(edges)
    return resolved, num_edges <= SINGLE_TASK_EDGES


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return nodes, endpoints[: edges.num_rows], endpoints[edges.num_rows :]


def _label_region(edges: pa.Table) -> pa.Table:
    nodes, a, b = _index_nodes(edges)
    incident_edge = np.empty(len(nodes), np.int64)
    incident_edge[a] = incident_edge[b] = np.arange(edges.num_rows)
    location = {
        name: edges[name].take(incident_edge) for name in _place(edges.column_names)
    }
    return pa.table(
        {
            "node": nodes,
            "component": nodes[label_connected_components(a, b, len(nodes))],
            **location,
        }
    )


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Reduce each partition to about one edge per node in a streaming pass, preserving connected components."""
    ship_package(edges.sparkSession)
    edges = edges.select("a", "b", *_place(edges.columns))

    def sparsify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            star_edges = _label_region(pa.Table.from_batches(chunk)).rename_columns(
                chunk[0].schema.names
            )
            yield from star_edges.filter(
                star_edges["a"].to_numpy() != star_edges["b"].to_numpy()
            ).to_batches()

    return edges.mapInArrow(sparsify_partition, ", ".join(map(" ".join, edges.dtypes)))


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` in the bigint edges (``a``, ``b``) with the lowest node ID in its ``component``."""
    location_cols = _place(edges.columns)
    local, is_complete = _resolve_regions(
        edges.select("a", "b", *location_cols),
        level,
        _label_region,
        "node bigint, component bigint",
    )
    if is_complete:
        return local.select("node", "component")
    # A node has one row per region it appears in, and connects the labels assigned by those regions.
    with_min_label = local.withColumn(
        "lowest", F.min("component").over(Window.partitionBy("node"))
    )
    cross_region_edges = (
        with_min_label.filter("component != lowest")
        .selectExpr("component AS a", "lowest AS b", *location_cols)
        .dropDuplicates(["a", "b"])
    )
    merged_labels = connected_components(cross_region_edges, level + 1).selectExpr(
        "node AS lowest", "component"
    )
    labels = materialize(local.groupBy("node").agg(F.min("component").alias("lowest")))
    return skew_safe_join(labels, merged_labels, "lowest", "left").selectExpr(
        "node", "coalesce(component, lowest) AS component"
    )


def _resolve_region_paths(links: pa.Table) -> pa.Table:
    """Follow links back to the earliest predecessor in this region. A cycle is broken at its lowest node."""
    nodes, a, b = _index_nodes(links)
    ancestor = np.arange(len(nodes))
    steps = np.zeros(len(nodes), np.int64)
    ancestor[a], steps[a] = b, links["steps"].to_numpy()
    labels = label_connected_components(a, b, len(nodes))
    node_counts = np.bincount(labels, minlength=len(nodes))
    cycle_roots = np.flatnonzero(
        (node_counts > 0)
        & (node_counts == np.bincount(labels[a], minlength=len(nodes)))
    )
    ancestor[cycle_roots], steps[cycle_roots] = cycle_roots, 0
    while not np.array_equal(ancestor[ancestor], ancestor):
        ancestor, steps = ancestor[ancestor], steps + steps[ancestor]
    return pa.table(
        {
            "a": links["a"],
            "b": nodes[ancestor[a]],
            "steps": steps[a],
            **{name: links[name] for name in LOCATION_COLUMNS},
        }
    )


def path_positions(links: DataFrame, level: int = 0) -> DataFrame:
    """Order the nodes of disjoint paths and cycles. A link means that node ``a`` comes ``steps`` after node ``b``.

    Returns the same links with ``b`` moved back to the start of the path, so that ``steps`` is the position.
    The first node of a path has no link; the first node of a cycle links to itself.
    """
    schema = "a bigint, b bigint, steps bigint"
    local, is_complete = _resolve_regions(
        links.select("a", "b", "steps", *LOCATION_COLUMNS),
        level,
        _resolve_region_paths,
        schema,
    )
    if is_complete:
        return local.select("a", "b", "steps")
    local_roots = local.selectExpr("b AS a").distinct()
    root_positions = materialize(
        path_positions(local.filter("steps > 0").join(local_roots, "a"), level + 1)
    )
    starts = root_positions.selectExpr("a AS b", "b AS start", "steps AS earlier")
    remaining = skew_safe_join(
        local.join(root_positions, "a", "anti"), starts, "b", "left"
    )
    return remaining.selectExpr(
        "a", "coalesce(start, b) AS b", "steps + coalesce(earlier, 0) AS steps"
    ).union(root_positions)
