"""Apply user-defined NumPy functions to point clouds, and split clouds by key."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from pointframe.cloud import XYZ
from pointframe.runtime import materialize, ship_package

ArrayFunction = Callable[..., np.ndarray]

_CHUNK_KEY = ("source_id", "chunk_id")
_CHUNK_INDEX_STRIDE = 1 << 32


def _bind(
    function: ArrayFunction, args: Sequence[Any], kwargs: Mapping[str, Any] | None
) -> ArrayFunction:
    return lambda array: function(array, *args, **(kwargs or {}))


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Copy ``columns`` into a writable float64 array, converting nulls to NaN."""
    return np.column_stack(
        [np.asarray(table[name], dtype=np.float64) for name in columns]
    )


def _as_columns(result: Any, num_columns: int) -> np.ndarray:
    array = np.asarray(result, dtype=np.float64)
    if array.size and (array.ndim != 2 or array.shape[1] != num_columns):
        raise ValueError(
            f"The function must return an array of shape (n, {num_columns}), not {array.shape}"
        )
    return np.ascontiguousarray(array.reshape(-1, num_columns).T)


def _nullable_schema(
    schema: StructType, double_columns: Sequence[str] = ()
) -> StructType:
    return StructType(
        [
            StructField(
                f.name,
                DoubleType() if f.name in double_columns else f.dataType,
                True,
                f.metadata,
            )
            for f in schema
        ]
    )


def map_points(
    points: DataFrame,
    function: ArrayFunction,
    args: Sequence[Any] = (),
    kwargs: Mapping[str, Any] | None = None,
    columns: Sequence[str] = XYZ,
) -> DataFrame:
    """Replace ``columns`` with ``function(array, *args, **kwargs)``, preserving keys and attributes.

    The function receives points in arbitrary batches and must return one row per point, which lets it
    run without a shuffle. Use ``map_chunks`` if it depends on other points or changes the row count.
    """
    ship_package(points.sparkSession)
    bound_function = _bind(function, args, kwargs)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = _as_columns(
                bound_function(_to_matrix(batch, columns)), len(columns)
            )
            if result.shape[1] != batch.num_rows:
                raise ValueError(
                    f"A point function turned {batch.num_rows} points into {result.shape[1]}"
                )
            yield pa.record_batch(
                {
                    **dict(zip(batch.schema.names, batch.columns)),
                    **dict(zip(columns, result)),
                }
            )

    return points.mapInArrow(
        transform_batches, _nullable_schema(points.schema, columns)
    )


def map_chunks(
    points: DataFrame,
    function: ArrayFunction,
    args: Sequence[Any] = (),
    kwargs: Mapping[str, Any] | None = None,
    columns: Sequence[str] = XYZ,
    out_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each chunk with ``function(array, *args, **kwargs)``, which may return any number of rows.

    The function receives the whole chunk in point order, so the chunk size bounds its memory use.
    Output rows are new points: other attributes are dropped, ``out_index`` numbers them within the chunk,
    and ``point_index`` is reassigned, with gaps, to preserve the cloud's order.
    """
    ship_package(points.sparkSession)
    bound_function = _bind(function, args, kwargs)
    output_names = list(out_columns or columns)

    def transform_chunk(chunk: pa.Table) -> pa.Table:
        order = np.argsort(chunk["point_index"].to_numpy(), kind="stable")
        result = _as_columns(
            bound_function(_to_matrix(chunk, columns)[order]), len(output_names)
        )
        num_rows = result.shape[1]
        key_columns = {name: pa.repeat(chunk[name][0], num_rows) for name in _CHUNK_KEY}
        return pa.table(
            {
                **key_columns,
                "out_index": np.arange(num_rows),
                **dict(zip(output_names, result)),
            }
        )

    schema = _nullable_schema(points.select(*_CHUNK_KEY).schema).add(
        "out_index", LongType()
    )
    for name in output_names:
        schema = schema.add(name, DoubleType())
    chunks = points.select(
        *dict.fromkeys([*_CHUNK_KEY, "point_index", *columns])
    ).groupBy(*_CHUNK_KEY)
    return chunks.applyInArrow(transform_chunk, schema).withColumn(
        "point_index", expr(f"chunk_id * {_CHUNK_INDEX_STRIDE} + out_index")
    )


def _with_key_position(
    points: DataFrame, key_function: ArrayFunction, keys: Sequence[Hashable]
) -> DataFrame:
    """Add ``_key_position``, the index in ``keys`` of each point's computed key, and drop unmatched points."""
    ship_package(points.sparkSession)

    def assign_key_positions(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("point_index")
        point_keys = np.asarray(key_function(_to_matrix(chunk, XYZ)))
        if point_keys.shape != (chunk.num_rows,):
            raise ValueError(
                f"A key function must give one key per point, not an array of shape {point_keys.shape}"
            )
        position = np.full(chunk.num_rows, -1, np.int32)
        for index, key in enumerate(keys):
            position[point_keys == key] = index
        return chunk.append_column("_key_position", pa.array(position)).filter(
            position >= 0
        )

    schema = _nullable_schema(points.schema).add("_key_position", IntegerType())
    return points.groupBy(*_CHUNK_KEY).applyInArrow(assign_key_positions, schema)


def with_split_key(
    points: DataFrame,
    key: Column | str | ArrayFunction,
    keys: Iterable[Hashable],
    args: Sequence[Any] = (),
    kwargs: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return all outputs of ``split`` in one DataFrame, labelled by ``split_key``. The keys must share a type."""
    declared_keys = list(dict.fromkeys(keys))
    key_values = F.array(*[lit(value) for value in declared_keys])
    keyed = _filter_declared_keys(points, key, declared_keys, args, kwargs)
    return keyed.withColumn("split_key", key_values[col("_key_position")]).drop(
        "_key_position"
    )


def _filter_declared_keys(
    points: DataFrame,
    key: Column | str | ArrayFunction,
    declared_keys: Sequence[Hashable],
    args: Sequence[Any],
    kwargs: Mapping[str, Any] | None,
) -> DataFrame:
    if not isinstance(key, (Column, str)):
        return _with_key_position(points, _bind(key, args, kwargs), declared_keys)
    key_column = expr(key) if isinstance(key, str) else key
    # Spark treats NaN as equal to itself. Skip NaN keys so that they match nothing, as in NumPy.
    matches = [
        when(key_column == value, index)
        for index, value in enumerate(declared_keys)
        if value == value
    ]
    position = coalesce(*matches, lit(None).cast("int"))
    return points.withColumn("_key_position", position).filter(
        "_key_position IS NOT NULL"
    )


def split(
    points: DataFrame,
    key: Column | str | ArrayFunction,
    keys: Iterable[Hashable],
    args: Sequence[Any] = (),
    kwargs: Mapping[str, Any] | None = None,
    store: bool = False,
) -> dict[Hashable, DataFrame]:
    """Split ``points`` into one cloud per declared key, dropping points with any other key.

    ``key`` is a column, a SQL expression, or a function that receives a whole chunk in point order and
    returns a key for each point. The clouds keep their chunks and attributes. They are lazy, so each
    re-evaluates the key, unless ``store`` materializes the keyed points once to the shared directory.
    """
    declared_keys = list(dict.fromkeys(keys))
    keyed = _filter_declared_keys(points, key, declared_keys, args, kwargs)
    keyed = materialize(keyed) if store else keyed
    return {
        value: keyed.filter(f"_key_position = {index}").drop("_key_position")
        for index, value in enumerate(declared_keys)
    }
