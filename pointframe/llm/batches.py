"""Helpers for processing Arrow batches with NumPy inside Spark tasks and aggregating the resulting vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointframe.llm.frames import with_derived_columns
from pointframe.runtime import limit_batches, ship_package

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024
VECTOR_BLOCK_SIZE = 4096
VECTOR_SCHEMA = "block int, numbers binary"

ColumnBatch = Mapping[str, Sequence | np.ndarray | pa.Array]


def _configure_session(spark: SparkSession) -> None:
    ship_package(spark)
    limit_batches(spark)


def iter_text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(row offset, texts)`` slices of about ``SLICE_BYTES`` each, without splitting any text.

    This bounds memory usage regardless of Spark's batch size. Nulls become empty strings, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    raw = column.cast(pa.large_binary()).fill_null(b"")
    cumulative_bytes = np.cumsum(
        np.maximum(pc.binary_length(raw).to_numpy(), SLICE_BYTES // SLICE_ROWS)
    )
    offsets = np.flatnonzero(
        np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in pairwise([*offsets, len(raw)]):
        yield start, [
            text.decode(errors="replace") for text in raw[start:end].to_pylist()
        ]


def with_text_metrics(
    docs: DataFrame, compute_metrics: Callable[[list[str]], ColumnBatch], columns: str
) -> DataFrame:
    """Add or replace the DDL ``columns`` with per-text values from ``compute_metrics``. Only ``text`` leaves the JVM."""
    _configure_session(docs.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(compute_metrics(chunk), arrow_schema)
            for _, chunk in iter_text_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate the call in a downstream filter.
    metrics = metrics_udf.asNondeterministic()(col("text").cast("string"))
    return with_derived_columns(
        docs, metrics, lambda fields: {name: fields[name] for name in schema.names}
    )


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    columns: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields name-to-values mappings matching the DDL ``columns``."""
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(result, arrow_schema)
            for result in function(batches)
        )

    return df.mapInArrow(map_partition, schema)


def explode_texts(
    df: DataFrame,
    extract: Callable[[list[str]], tuple[np.ndarray, ColumnBatch]],
    columns: str,
) -> DataFrame:
    """Replace ``text`` with zero or more rows. ``extract`` returns each row's source text index and ``columns``."""
    passthrough_columns = {name: dtype for name, dtype in df.dtypes if name != "text"}

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                text_indices, extracted = extract(texts)
                yield {
                    **{
                        name: batch[name].take(offset + text_indices)
                        for name in passthrough_columns
                    },
                    **extracted,
                }

    return map_batches(
        df, explode, ", ".join([*map(" ".join, passthrough_columns.items()), columns])
    )


def split_vector_into_blocks(vector: np.ndarray) -> ColumnBatch:
    """Split a task's vector into float32 blocks, one per ``VECTOR_SCHEMA`` row."""
    offsets = range(0, len(vector), VECTOR_BLOCK_SIZE)
    buffers = [
        vector[offset : offset + VECTOR_BLOCK_SIZE].astype(np.float32).tobytes()
        for offset in offsets
    ]
    return {"block": range(len(offsets)), "numbers": buffers}


def sum_vectors(blocks: DataFrame, size: int) -> np.ndarray:
    """Sum the ``split_vector_into_blocks`` output of all tasks in parallel, collecting only the final vector."""

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, buffer in zip(
                batch["block"].to_pylist(), batch["numbers"].to_pylist()
            ):
                sums[block] = sums.get(block, 0) + np.frombuffer(
                    buffer, np.float32
                ).astype(np.float64)
        yield {
            "block": list(sums),
            "numbers": [block_sum.tobytes() for block_sum in sums.values()],
        }

    total = np.zeros(size)
    for block, buffer in map_batches(
        blocks.repartition("block"), sum_blocks, VECTOR_SCHEMA
    ).collect():
        total[block * VECTOR_BLOCK_SIZE : (block + 1) * VECTOR_BLOCK_SIZE] = (
            np.frombuffer(buffer)
        )
    return total
