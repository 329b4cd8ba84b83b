"""Build file tables: one row per LAS file with its header and validation status, without decoding points.

A file table stores file contents inline in ``file_bytes`` or references them by ``path``. The reader, the
copier and all jobs accept both forms. Malformed content never fails a job; it is reported in ``verdict``.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    expr,
    inline,
    octet_length,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pointframe import storage
from pointframe.cloud import XYZ
from pointframe.functions.expressions import BOUNDS_COLUMNS
from pointframe.runtime import extend_rows, materialize, ship_package
from pointframe.sources.las import layout
from pointframe.sources.las.layout import HEADER

Paths = str | os.PathLike | Iterable[str | os.PathLike]

SCALES = tuple(f"scale_{axis}" for axis in XYZ)
OFFSETS = tuple(f"offset_{axis}" for axis in XYZ)
IS_READABLE = "verdict = 'readable'"
HAS_VALID_HEADER = "verdict NOT IN ('not_las', 'bad_header')"

_LONG_MAX = (1 << 63) - 1
_PASSTHROUGH_FIELDS = (
    "header_size",
    "points_offset",
    "vlr_count",
    "record_length",
    *SCALES,
    *OFFSETS,
    *BOUNDS_COLUMNS,
)
_FILE_METADATA_SCHEMA = f"""
    byte_count bigint, verdict string, lost_count bigint, las_version string, point_format int,
    is_compressed boolean, point_count bigint, return_counts array<bigint>, trailer_start bigint,
    header_size bigint, points_offset bigint, vlr_count bigint, record_length int,
    {", ".join(f"{name} double" for name in (*SCALES, *OFFSETS, *BOUNDS_COLUMNS))}"""


def _is_valid_header(header: dict, byte_count: int) -> bool:
    point_format = header["format_byte"] & 127
    return (
        header["major"] == 1
        and header["minor"] < len(layout.HEADER_SIZES)
        and min(byte_count, header["points_offset"])
        >= layout.HEADER_SIZES[header["minor"]]
        and point_format < len(layout.RECORD_LENGTHS)
        and header["record_length"] >= layout.RECORD_LENGTHS[point_format]
        and all(0 < header[name] < math.inf for name in SCALES)
        and all(math.isfinite(header[name]) for name in OFFSETS)
    )


def _parse_file_metadata(head: bytes, byte_count: int) -> dict:
    """Parse the ``_FILE_METADATA_SCHEMA`` columns from a file's leading bytes and total size."""
    header = dict(
        zip(
            HEADER.names,
            np.frombuffer(head.ljust(HEADER.itemsize, b"\0"), HEADER, 1).item(),
        )
    )
    if header["signature"] != b"LASF":
        return {"byte_count": byte_count, "verdict": "not_las"}
    if not _is_valid_header(header, byte_count):
        return {"byte_count": byte_count, "verdict": "bad_header"}
    minor = header["minor"]
    points_offset = header["points_offset"]
    record_length = header["record_length"]
    declared_count, return_counts = (
        header[name if minor == 4 else f"legacy_{name}"]
        for name in ("count", "returns")
    )
    is_compressed = header["format_byte"] >= 128
    available_count = max(byte_count - points_offset, 0) // record_length
    missing_count = (
        None
        if is_compressed
        else min(max(declared_count - available_count, 0), _LONG_MAX)
    )
    # Waveform data and extended VLRs may follow the point data; any other trailing bytes are ignored.
    trailer_offsets = [
        header["waveform_start"] * (minor >= 3),
        header["evlr_start"] * (minor == 4),
    ]
    points_end = (
        points_offset
        if is_compressed
        else points_offset + declared_count * record_length
    )
    return {
        "byte_count": byte_count,
        "verdict": (
            "compressed"
            if is_compressed
            else "truncated" if missing_count else "readable"
        ),
        "lost_count": missing_count,
        "las_version": f"1.{minor}",
        "point_format": header["format_byte"] & 127,
        "is_compressed": is_compressed,
        "point_count": min(declared_count, _LONG_MAX),
        "return_counts": return_counts.astype(np.int64).tolist(),
        "trailer_start": min(
            (offset for offset in trailer_offsets if points_end <= offset < byte_count),
            default=None,
        ),
        **{name: header[name] for name in _PASSTHROUGH_FIELDS},
    }


def describe_stored(file: dict) -> dict:
    """Read the metadata and preamble of the file at the row's ``path``."""
    with storage.open_input(file["path"]) as stream:
        metadata = _parse_file_metadata(stream.read(HEADER.itemsize), stream.size())
        return {
            **metadata,
            "preamble": stream.read_at(
                min(metadata.get("points_offset", 0), stream.size()), 0
            ),
        }


def is_inline(files: DataFrame) -> bool:
    """Return whether the table stores file contents inline rather than referencing them by path."""
    return "file_bytes" in files.columns


def describe_files(files: DataFrame) -> DataFrame:
    """Build a file table from a DataFrame with a ``file_bytes`` or ``path`` column.

    Adds the header fields (null if the header is invalid), ``preamble`` (the bytes before the point
    data), ``byte_count``, ``lost_count`` (the number of declared records that are missing or incomplete)
    and ``verdict`` (the first that applies of not_las, bad_header, compressed, truncated and readable).
    Counts that would overflow bigint are clamped to its maximum value.
    """
    if not is_inline(files):
        return extend_rows(
            files, describe_stored, f"{_FILE_METADATA_SCHEMA}, preamble binary"
        )
    ship_package(files.sparkSession)
    schema = StructType.fromDDL(_FILE_METADATA_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse_headers(headers: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _parse_file_metadata,
                headers.fill_null(b"").to_pylist(),
                sizes.fill_null(0).to_pylist(),
            ),
            arrow_type,
        )

    # Send only the header bytes to Python. Expanding the struct with a generator stops downstream
    # filters from re-evaluating the UDF.
    metadata = parse_headers(
        substring("file_bytes", 1, HEADER.itemsize), octet_length("file_bytes")
    )
    files_with_metadata = files.select("*", inline(array(metadata)))
    preamble_expr = (
        "substring(file_bytes, 1, least(coalesce(points_offset, 0), byte_count))"
    )
    return files_with_metadata.withColumn("preamble", expr(preamble_expr))


def headers_only(files: DataFrame) -> DataFrame:
    """Materialize the file table without ``file_bytes`` so downstream steps don't rescan file contents."""
    return materialize(files.drop("file_bytes"))


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List ``path`` and ``modificationTime`` for files, directories or glob patterns without opening any file."""
    paths = [paths] if isinstance(paths, (str, os.PathLike)) else paths
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([os.fspath(path) for path in paths]).select(
        "path", "modificationTime"
    )


def read_headers(spark: SparkSession, paths: Paths) -> DataFrame:
    """Build a file table from files, directories or glob patterns, using each path as the ``source_id``."""
    return describe_files(
        list_files(spark, paths).selectExpr("path AS source_id", "path")
    )


def embedded_crs(files: DataFrame) -> Column:
    """Extract the projected CRS (e.g. 'epsg:26911') from each valid file's GeoTIFF keys, or null if absent."""
    bytes_col = "file_bytes" if is_inline(files) else "preamble"

    def uint16_at(data: str, offset: str) -> str:
        return f"int(conv(concat(hex(substring({data}, {offset} + 2, 1)), hex(substring({data}, {offset} + 1, 1))), 16, 10))"

    vlr_header_size = layout.VLR_HEAD_SIZE
    total_size = f"length({bytes_col})"
    body_length = uint16_at(bytes_col, "walk.start + 20")
    user_id = layout.PROJECTION_USER_ID.ljust(16, b"\0").hex()
    # Scan the variable-length records for the GeoKey directory; a null start ends the scan.
    epsg_codes_expr = f"""aggregate(
        array_repeat(0, int(least(vlr_count, {total_size} div {vlr_header_size}))),
        struct(header_size AS start, binary(NULL) AS body),
        (walk, _) -> CASE
            WHEN walk.start IS NULL THEN walk
            WHEN walk.start + {vlr_header_size} > {total_size} OR walk.start + {vlr_header_size} + {body_length} > {total_size}
                THEN struct(bigint(NULL) AS start, binary(NULL) AS body)
            WHEN substring({bytes_col}, walk.start + 3, 16) = X'{user_id}'
                AND {uint16_at(bytes_col, "walk.start + 18")} = {layout.GEO_KEY_RECORD}
                THEN struct(bigint(NULL) AS start, substring({bytes_col}, walk.start + {vlr_header_size + 1}, {body_length}) AS body)
            ELSE struct(walk.start + {vlr_header_size} + {body_length} AS start, binary(NULL) AS body) END,
        walk -> transform(
            filter(
                sequence(0, length(walk.body), 8),
                at -> at > 0 AND at + 8 <= length(walk.body)
                    AND {uint16_at("walk.body", "at")} = {layout.PROJECTED_CODE_KEY} AND {uint16_at("walk.body", "at + 2")} = 0),
            at -> {uint16_at("walk.body", "at + 6")}))"""
    code_to_crs = f"code -> IF(code BETWEEN 1 AND {layout.HIGHEST_EPSG_KEY}, concat('epsg:', code), NULL)"
    return expr(f"get(transform({epsg_codes_expr}, {code_to_crs}), 0)")
