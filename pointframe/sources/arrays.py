"""Convert point clouds to and from arrays and generic tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pointframe.cloud import (
    DEFAULT_POINTS_PER_CHUNK,
    POINT_KEY,
    XYZ,
    with_block_id,
    with_chunks,
)
from pointframe.functions.expressions import NAN

MAX_ARRAY_POINTS = 20_000_000


def from_numpy(
    spark: SparkSession,
    array: np.ndarray,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
    source_id: int | str = 0,
) -> DataFrame:
    """Create a point cloud from an in-memory array of shape (n, 3)."""
    array = np.asarray(array, dtype=np.float64)
    if array.ndim != 2 or array.shape[1] != 3:
        raise ValueError(f"A cloud needs an array of shape (n, 3), not {array.shape}")
    table = pa.table(
        {
            "point_index": np.arange(len(array)),
            **dict(zip(XYZ, np.ascontiguousarray(array.T))),
        }
    )
    points = spark.createDataFrame(table).select(lit(source_id).alias("source_id"), "*")
    return with_chunks(points, points_per_chunk)


def from_table(
    table: DataFrame,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
    *,
    source: str = "source_id",
    index: str = "point_index",
    x: str = "x",
    y: str = "y",
    z: str = "z",
) -> DataFrame:
    """Create point clouds from any table.

    The keyword-only arguments are SQL expressions. ``index`` must be unique within each source.
    """
    coordinates = {axis: expr(f"double({sql})") for axis, sql in zip(XYZ, (x, y, z))}
    points = table.withColumns(
        {
            "source_id": expr(source),
            "point_index": expr(f"bigint({index})"),
            **coordinates,
        }
    )
    return with_chunks(points.drop("block_id"), points_per_chunk)


def from_array_column(
    table: DataFrame,
    source: str,
    column: str,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
) -> DataFrame:
    """Explode each row's array of (x, y, z) structs into a point cloud. Null elements and coordinates become NaN."""
    other_columns = [
        f"`{name}`" for name in table.columns if name not in (source, column)
    ]
    exploded = table.selectExpr(
        f"{source} AS source_id",
        f"posexplode({column}) AS (_place, _point)",
        *other_columns,
    )
    coordinates = [f"coalesce(_point.{axis}, {NAN}) AS {axis}" for axis in XYZ]
    points = exploded.selectExpr(
        "source_id", "bigint(_place) AS point_index", *coordinates, *other_columns
    )
    return with_chunks(points, points_per_chunk)


def to_array_column(points: DataFrame) -> DataFrame:
    """Return one row per cloud, with an ``xyz`` array of [x, y, z] in point order. For previews: downsample first.

    Blocks are sorted and aggregated in parallel, so the final aggregation only concatenates their arrays.
    """
    blocks = (
        with_block_id(points)
        .groupBy("source_id", "block_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(point_index, array(x, y, z) AS xyz))).xyz AS xyz"
            )
        )
    )
    return blocks.groupBy("source_id").agg(
        expr("flatten(sort_array(collect_list(struct(block_id, xyz))).xyz) AS xyz")
    )


def to_numpy(
    points: DataFrame, columns: Sequence[str] = XYZ, max_points: int = MAX_ARRAY_POINTS
) -> np.ndarray:
    """Collect all points into one NumPy array, ordered by source and point index.

    With the default columns, an empty cloud has shape (0, 3).
    Raises ValueError if there are more than ``max_points``, to avoid exhausting driver memory.
    """
    table = (
        points.select(*dict.fromkeys([*POINT_KEY, *columns]))
        .limit(max_points + 1)
        .toArrow()
    )
    if table.num_rows > max_points:
        raise ValueError(
            f"The cloud has more than {max_points} points; thin it, or raise max_points"
        )
    table = table.sort_by([(name, "ascending") for name in POINT_KEY])
    return np.column_stack(
        [np.asarray(table[name], dtype=np.float64) for name in columns]
    )
