"""Downsample point clouds based on point order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number, xxhash64

from pointframe.cloud import (
    POINTS_PER_BLOCK,
    chunk_size,
    get_cloud_metadata,
    validate_count,
    with_cloud_metadata,
)
from pointframe.operators.ranking import with_point_rank, with_sort_rank
from pointframe.runtime import materialize

# Maximum chunk size, in points, to rank in a single task.
TASK_CHUNK_POINTS = 1 << 20


def with_chunk_rank(points: DataFrame, rank_column: str) -> DataFrame:
    """Add each point's zero-based rank among the remaining points in its chunk. The input is evaluated once."""
    if (chunk_size(points) or math.inf) <= TASK_CHUNK_POINTS:
        chunk_window = Window.partitionBy("source_id", "chunk_id").orderBy(
            "point_index"
        )
        return points.withColumn(
            rank_column, row_number().over(chunk_window).cast("bigint") - 1
        )
    # Block ranking references its input twice, so materialize between chained calls to avoid doubling the plan.
    source = (
        materialize(points) if get_cloud_metadata(points).get("is_ranked") else points
    )
    return with_cloud_metadata(
        with_point_rank(source, rank_column, per_chunk=True), is_ranked=True
    )


def decimate(points: DataFrame, n: int) -> DataFrame:
    """Keep every ``n``-th point of each chunk, starting with its first.

    Only points that reach this stage are counted, so a chunk with m remaining points keeps ceil(m / n).
    """
    if validate_count("n", n) == 1:
        return points
    return with_chunk_rank(points, "_rank").filter(f"_rank % {n} = 0").drop("_rank")


def decimate_source(points: DataFrame, n: int) -> DataFrame:
    """Keep every ``n``-th point of each cloud, ignoring chunk boundaries, numbered by ``out_index``."""
    n = validate_count("n", n)
    decimated = with_point_rank(points, "out_index").filter(f"out_index % {n} = 0")
    return decimated.withColumn("out_index", expr(f"out_index div {n}"))


def take_chunks(points: DataFrame, n: int = 2) -> DataFrame:
    """Return the first ``n`` chunks of each cloud. Chunks emptied by an upstream filter still count.

    Equivalent predicates on ``point_index`` and ``block_id`` enable data skipping in Parquet and LAS scans.
    """
    filtered = points.filter(f"chunk_id < {validate_count('n', n, least=0)}")
    size = chunk_size(points)
    if size is None:
        return filtered
    filtered = filtered.filter(f"point_index < {n * size}")
    return (
        filtered.filter(f"block_id < {-(-n * size // POINTS_PER_BLOCK)}")
        if "block_id" in points.columns
        else filtered
    )


def _first_per_source(points: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Return the first ``n`` rows of each cloud, sorted by ``order_by``.

    Up to Spark's window group limit threshold, each map task applies the limit before the shuffle.
    """
    n = validate_count("n", n, least=0)
    if n > int(
        points.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_sort_rank(
            points.drop("out_index"), ["source_id"], order_by, "out_index"
        )
        return ranked.filter(f"out_index < {n}").drop("group_size")
    ranked = points.withColumn(
        "out_index",
        row_number().over(Window.partitionBy("source_id").orderBy(*order_by)),
    )
    return ranked.filter(f"out_index <= {n}").withColumn(
        "out_index", expr("bigint(out_index) - 1")
    )


def head_points(points: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` points of each cloud, numbered by ``out_index``."""
    return _first_per_source(points, ["point_index"], n)


def sample_points(points: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``n`` points from each cloud uniformly without replacement, numbered in point order.

    Points are ranked by a hash of their key and the seed, so the sample doesn't depend on row order.
    """
    hashed = points.withColumn("_lot", xxhash64(lit(seed), "source_id", "point_index"))
    sampled = _first_per_source(hashed, ["_lot", "point_index"], n).drop(
        "_lot", "out_index"
    )
    return head_points(sampled, n)
