"""Read point clouds from file tables.

Files are split into blocks of records, which are repartitioned by (source, block) and each decoded with
one NumPy call. Large files are therefore read in parallel, while small files share a few tasks.
Tasks stream points as they decode them, so memory usage is independent of the number of blocks per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr, posexplode_outer

from pointframe import storage
from pointframe.cloud import (
    POINTS_PER_BLOCK,
    DEFAULT_POINTS_PER_CHUNK,
    XYZ,
    validate_count,
    with_chunks,
    with_cloud_metadata,
)
from pointframe.functions.expressions import BOUNDS_COLUMNS
from pointframe.runtime import (
    extend_rows,
    limit_batches,
    materialize,
    scratch_folder,
    ship_package,
    task_count,
)
from pointframe.sources.las import laz, records
from pointframe.sources.las.headers import (
    IS_READABLE,
    OFFSETS,
    SCALES,
    Paths,
    is_inline,
    read_headers,
)
from pointframe.sources.las.layout import (
    ATTRIBUTES,
    FIELDS,
    RECORD_TAIL,
    select_minimal_format,
)

POINTS_PER_TASK = 2_000_000
STORED_COORDINATES = tuple(f"stored_{axis}" for axis in XYZ)

# Attributes required for a lossless round trip. return_number is needed for the header's return counts.
LOSSLESS_ATTRIBUTES = ("return_number", RECORD_TAIL)


def is_decodable() -> str:
    """Return a SQL predicate matching files that can be decoded with the installed packages."""
    return "verdict IN ('readable', 'compressed')" if laz.has_decoder() else IS_READABLE


def _persist_inline_laz(files: DataFrame) -> DataFrame:
    """Write each inline LAZ file to scratch storage and set its ``path``.

    Compressed data can't be sliced, so every block would otherwise hold a copy of the whole file.
    """
    ship_package(files.sparkSession)
    scratch_dir = scratch_folder(files.sparkSession)

    def write_file(content: bytes) -> str:
        path = f"{scratch_dir}/{uuid.uuid4().hex}.laz"
        with storage.open_output(path) as file:
            file.write(content)
        return path

    @arrow_udf("string")
    def write_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            [content and write_file(content) for content in contents.to_pylist()],
            pa.string(),
        )

    return files.withColumn(
        "path",
        write_files.asNondeterministic()(expr("IF(is_compressed, file_bytes, NULL)")),
    )


def split_into_blocks(
    files: DataFrame, carry: Sequence[str] = (), size: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return one row per block of each decodable file. The ``block`` struct holds the records or their location."""
    source_expr = "path"
    if is_inline(files):
        source_expr = "IF(is_compressed, NULL, substring(file_bytes, first_byte + 1, block_points * record_length)) AS data"
        if laz.has_decoder():
            files = _persist_inline_laz(files)
            source_expr = f"{source_expr}, path"
    blocks = (
        files.filter(f"{is_decodable()} AND point_count > 0")
        .selectExpr(
            "*", f"explode(sequence(0, (point_count - 1) div {size})) AS block_id"
        )
        .selectExpr(
            "*",
            f"block_id * {size} AS first_point",
            f"least({size}, point_count - first_point) AS block_points",
            "points_offset + first_point * record_length AS first_byte",
        )
    )
    block_fields = "first_byte, first_point, block_points, is_compressed, point_format, record_length"
    passthrough_cols = dict.fromkeys(
        ["source_id", "block_id", *SCALES, *OFFSETS, *carry]
    )
    return blocks.selectExpr(
        *passthrough_cols, f"struct({source_expr}, {block_fields}) AS block"
    )


def _has_inline_data(blocks: DataFrame) -> bool:
    return "data" in blocks.schema["block"].dataType.names


def _inflate_size_estimate(blocks: DataFrame) -> DataFrame:
    """Scale Spark's size estimate to the point count so downstream joins don't broadcast a large point cloud.

    Spark estimates a join's size as the product of its inputs and assumes a filter removes nothing. Joining
    to a ``POINTS_PER_BLOCK`` range filtered to one row therefore raises the estimate without changing the data.
    """
    single_row = (
        blocks.sparkSession.range(0, POINTS_PER_BLOCK, 1, 1)
        .toDF("_zero")
        .filter("_zero = 0")
    )
    return blocks.join(
        broadcast(single_row), expr("least(block_id, 0) = _zero"), "left"
    ).drop("_zero")


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition by (source, block).

    Rows that reference data by path are too small for Spark to size partitions correctly, so their
    partition count is derived from the number of points.
    """
    if _has_inline_data(blocks):
        limit_batches(blocks.sparkSession)
        return blocks.repartition("source_id", "block_id")
    total_points = blocks.selectExpr("sum(block.block_points)").first()[0] or 0
    return blocks.repartition(
        task_count(blocks.sparkSession, total_points, POINTS_PER_TASK),
        "source_id",
        "block_id",
    )


def load_block(block: dict) -> bytes:
    """Load the uncompressed records for one ``block`` struct. Runs on executors."""
    expected_size = block["block_points"] * block["record_length"]
    if block["is_compressed"]:
        with storage.open_input(block["path"]) as file:
            data = laz.decompress(file, block["first_point"], block["block_points"])
    else:
        data = (
            block["data"]
            if "data" in block
            else storage.read_range(block["path"], block["first_byte"], expected_size)
        )
    if len(data) != expected_size:
        raise OSError(
            f"{block.get('path', 'A file')} has fewer records than its header declares"
        )
    return data


def _decode_in_batches(
    blocks: pa.StructArray, attributes: Sequence[str]
) -> Iterator[pa.ListArray]:
    """Yield each block's decoded records, in batches of fewer than ``2 * POINTS_PER_BLOCK`` points."""
    point_counts = blocks.field("block_points").to_numpy()
    batch_starts = np.flatnonzero(
        np.diff(
            (np.cumsum(point_counts) - point_counts) // POINTS_PER_BLOCK, prepend=-1
        )
    ).tolist()
    for start, end in pairwise([*batch_starts, len(blocks)]):
        decoded = [
            records.decode(
                load_block(block),
                block["point_format"],
                block["record_length"],
                attributes,
            )
            for block in blocks[start:end].to_pylist()
        ]
        yield pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, decoded)], dtype=np.int32),
            pa.concat_arrays(decoded),
        )


def decode_blocks(blocks: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Decode blocks into one row per point, passing other columns through. Does not assign chunks.

    ``attributes`` may include any of ``ATTRIBUTES``, ``RECORD_TAIL`` and the raw integer ``STORED_COORDINATES``.
    """
    ship_package(blocks.sparkSession)
    spark_types = {
        **ATTRIBUTES,
        RECORD_TAIL: "binary",
        **dict.fromkeys(STORED_COORDINATES, "int"),
    }
    if unknown := set(attributes) - set(spark_types):
        raise ValueError(f"LAS records have no attribute {', '.join(sorted(unknown))}")
    extra_attributes = [name for name in attributes if name not in STORED_COORDINATES]

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: {spark_types[name]}' for name in [*STORED_COORDINATES, *extra_attributes])}>>"
    )
    def decode_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _decode_in_batches(batch, extra_attributes)

    passthrough_cols = [
        name
        for name in blocks.columns
        if name not in ("source_id", "block", *SCALES, *OFFSETS)
    ]
    repartitioned = (
        repartition_blocks(blocks)
        if _has_inline_data(blocks)
        else _inflate_size_estimate(repartition_blocks(blocks))
    )
    points = repartitioned.select(
        "*", posexplode_outer(decode_records("block")).alias("_place", "_record")
    )
    return points.selectExpr(
        "source_id",
        f"block_id * {POINTS_PER_BLOCK} + _place AS point_index",
        *[
            f"_record.stored_{axis} * scale_{axis} + offset_{axis} AS {axis}"
            for axis in XYZ
        ],
        *[f"_record.{name}" for name in attributes],
        *passthrough_cols,
    )


def read_points(
    files: DataFrame,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
    attributes: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read each file's declared records as a point cloud, skipping files that aren't decodable.

    File columns listed in ``carry`` are copied to every point to avoid a later join.
    """
    validate_count("points_per_chunk", points_per_chunk)
    return with_chunks(
        decode_blocks(split_into_blocks(files, carry), attributes), points_per_chunk
    )


def _scan_block(row: dict) -> dict:
    block = row["block"]
    try:
        decoded = records.decode(
            load_block(block), block["point_format"], block["record_length"], ()
        )
    except laz.DecodingError as error:
        return {"problem": str(error)}
    return {"points_read": len(decoded), **records.bounds(decoded, row)}


def scan_blocks(files: DataFrame) -> DataFrame:
    """Decode every block and return its ``points_read`` and bounds, or the decoding error in ``problem``."""
    schema = ", ".join(
        [
            "points_read bigint",
            *(f"{name} double" for name in BOUNDS_COLUMNS),
            "problem string",
        ]
    )
    return extend_rows(
        repartition_blocks(split_into_blocks(files)),
        _scan_block,
        schema,
        keep=["source_id", "block_id"],
    )


def open_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the materialized file table for ``paths``. Raises ValueError if any file can't be decoded."""
    files = materialize(read_headers(spark, paths))
    unreadable_file = (
        files.filter(f"NOT ({is_decodable()})").select("path", "verdict").first()
    )
    if unreadable_file:
        hint = (
            f". {laz.MISSING_DECODER_MESSAGE}"
            if unreadable_file.verdict == "compressed"
            else ""
        )
        raise ValueError(
            f"Cannot read {unreadable_file.path}: {unreadable_file.verdict}{hint}"
        )
    return files


def get_written_files(report: DataFrame, key_col: str = "source_id") -> DataFrame:
    """Build a file table for ``read_points`` from a report's written files, using ``key_col`` as ``source_id``."""
    metadata_exprs = [
        "point_format",
        "record_length",
        "point_count",
        *SCALES,
        *OFFSETS,
        "head_size AS points_offset",
    ]
    metadata_exprs += ["'readable' AS verdict", "false AS is_compressed"]
    return report.filter("status = 'written'").selectExpr(
        f"{key_col} AS source_id", "path", *metadata_exprs
    )


def limit_to_first_chunks(
    files: DataFrame, points_per_chunk: int, max_chunks: int
) -> DataFrame:
    """Limit each file to its first ``max_chunks`` chunks. Files truncated after that point become readable."""
    max_points = validate_count("chunks", max_chunks, least=0) * validate_count(
        "points_per_chunk", points_per_chunk
    )
    limited_files = files.withColumn(
        "point_count", expr(f"bigint(least(point_count, {max_points}))")
    )
    is_complete = (
        "point_count <= greatest(byte_count - points_offset, 0) div record_length"
    )
    return limited_files.withColumn(
        "verdict",
        expr(f"IF(verdict = 'truncated' AND {is_complete}, 'readable', verdict)"),
    )


def _build_header_metadata(files: DataFrame) -> dict:
    """Return a single file's path, or a format and scales covering the attributes and precision of multiple files."""
    min_exprs = [f"min({name}) AS {name}" for name in ("path", *SCALES)]
    summary = files.selectExpr(
        "count(*) AS files", "collect_set(point_format) AS formats", *min_exprs
    ).first()
    if summary.files == 1:
        return {"path": summary.path}
    common_format = select_minimal_format(
        name for point_format in summary.formats for name in FIELDS[point_format]
    )
    return common_format | {name: summary[name] for name in SCALES if summary[name]}


def read_las(
    spark: SparkSession,
    paths: Paths,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
    attributes: bool | Sequence[str] = False,
    max_chunks: int | None = None,
) -> DataFrame:
    """Read LAS or LAZ files, directories or glob patterns. Each file is a point cloud identified by its path.

    ``attributes`` is True for all of ``ATTRIBUTES``, or a list of names. ``max_chunks`` reads only the
    start of each file. Unreadable files raise ValueError; to skip them, use ``read_headers`` and ``read_points``.
    Header metadata is attached to the result for ``write_las``.
    """
    files = open_files(spark, paths)
    files_to_read = (
        files
        if max_chunks is None
        else limit_to_first_chunks(files, points_per_chunk, max_chunks)
    )
    points = read_points(
        files_to_read,
        points_per_chunk,
        list(ATTRIBUTES) if attributes is True else attributes or (),
    )
    return with_cloud_metadata(points, header=_build_header_metadata(files))
