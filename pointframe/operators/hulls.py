"""Convex hulls per key. Partial hulls can be merged, so each partition is reduced before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.runtime import ship_package

_BUFFER_ROWS = 1_000_000
_FAN_IN = 64


def _lower_chain(xy: np.ndarray) -> list[list[float]]:
    """Compute the lower hull with Andrew's monotone chain, after vectorised passes prune most interior points."""
    while len(xy) > 32:
        incoming = xy[1:-1] - xy[:-2]
        outgoing = xy[2:] - xy[1:-1]
        keep = np.concatenate(
            [
                [True],
                incoming[:, 0] * outgoing[:, 1] > incoming[:, 1] * outgoing[:, 0],
                [True],
            ]
        )
        xy = xy[keep]
        if keep.mean() > 0.75:
            break
    chain = []
    for x, y in xy.tolist():
        while len(chain) > 1:
            (ax, ay), (bx, by) = chain[-2:]
            if (bx - ax) * (y - by) > (by - ay) * (x - bx):
                break
            chain.pop()
        chain.append([x, y])
    return chain


def convex_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the hull vertices counter-clockwise, starting from the lowest by x, then y.

    Collinear points yield two vertices, and a single distinct point yields one.
    """
    unique_points = np.unique(x + 1j * y)
    xy = np.column_stack([unique_points.real, unique_points.imag])
    return (
        xy
        if len(xy) < 3
        else np.array(_lower_chain(xy)[:-1] + _lower_chain(xy[::-1])[:-1])
    )


def _hull_corners(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).sort_by("key")
    key, x, y = (column.to_numpy() for column in rows.columns)
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    hulls = [
        convex_hull(x[start:end], y[start:end])
        for start, end in zip(starts, [*starts[1:], len(key)])
    ]
    corners = np.concatenate(hulls).T.copy()
    keys = (
        rows["key"]
        .take(np.repeat(starts, [len(hull) for hull in hulls]))
        .combine_chunks()
    )
    return pa.record_batch({"key": keys, "x": corners[0], "y": corners[1]})


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BUFFER_ROWS:
            yield _hull_corners(buffer)
            buffer = []
    if buffer:
        yield _hull_corners(buffer)


def _build_hull_ring(corners: pa.Table) -> pa.Table:
    ring = [
        {"x": x, "y": y}
        for x, y in convex_hull(
            corners["x"].to_numpy(), corners["y"].to_numpy()
        ).tolist()
    ]
    return pa.table({"key": corners["key"][:1], "ring": [ring]})


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, with its convex hull as a counter-clockwise ``ring`` of (x, y)."""
    ship_package(points.sparkSession)
    key_ddl = f"key {points.schema[key].dataType.simpleString()}"
    schema = f"{key_ddl}, x double, y double"
    corners = points.selectExpr(f"{key} AS key", "x", "y").mapInArrow(
        _reduce_partition, schema
    )
    # Add a salted intermediate stage so a key spanning many partitions doesn't send all its vertices to one task.
    corners = corners.repartition(
        "key", expr(f"pmod(xxhash64(x, y), {_FAN_IN})")
    ).mapInArrow(_reduce_partition, schema)
    rings = corners.groupBy("key").applyInArrow(
        _build_hull_ring, f"{key_ddl}, ring array<struct<x: double, y: double>>"
    )
    return rings.withColumnRenamed("key", key)
