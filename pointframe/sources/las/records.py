"""Convert blocks of binary point records to and from Arrow columns. Runs on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pointframe.cloud import XYZ
from pointframe.sources.las.layout import (
    ATTRIBUTES,
    COORDINATE_BYTES,
    FIELDS,
    RECORD_TAIL,
    Field,
)

_NUMPY_TYPES = {"int": np.int32, "boolean": np.bool_, "double": np.float64}
_COORDINATES = {axis: Field(4 * index, "<i4") for index, axis in enumerate(XYZ)}


def _view_field(records: np.ndarray, field: Field) -> np.ndarray:
    """Return a zero-copy view of one field in a (point count, record length) byte matrix."""
    return records[
        :, field.offset : field.offset + np.dtype(field.dtype).itemsize
    ].view(field.dtype)[:, 0]


def _decode_attribute(records: np.ndarray, point_format: int, name: str) -> pa.Array:
    if name == RECORD_TAIL:
        tails = np.ascontiguousarray(records[:, COORDINATE_BYTES:])
        offsets = np.arange(len(tails) + 1, dtype=np.int32) * tails.shape[1]
        return pa.Array.from_buffers(
            pa.binary(), len(tails), [None, pa.py_buffer(offsets), pa.py_buffer(tails)]
        )
    field = FIELDS[point_format].get(name)
    output_dtype = _NUMPY_TYPES[ATTRIBUTES[name]]
    if field is None:
        return pa.nulls(len(records), pa.from_numpy_dtype(output_dtype))
    values = _view_field(records, field)
    if field.bits:
        values = (values >> field.shift) & field.stored_range[1]
    return pa.array(
        values.astype(output_dtype) if field.unit == 1 else values * field.unit
    )


def decode(
    data: bytes | pa.Buffer,
    point_format: int,
    record_length: int,
    attributes: Sequence[str],
) -> pa.StructArray:
    """Decode the raw integer coordinates and requested attributes. Attributes missing from the format are null."""
    records = np.frombuffer(data, np.uint8).reshape(-1, record_length)
    columns = {
        f"stored_{axis}": pa.array(_view_field(records, field).copy())
        for axis, field in _COORDINATES.items()
    }
    columns.update(
        {name: _decode_attribute(records, point_format, name) for name in attributes}
    )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def bounds(decoded: pa.StructArray, header: dict) -> dict[str, float]:
    """Return the min and max coordinates with the header's scales and offsets applied, or ``{}`` for empty input."""
    coords_by_axis = {
        axis: decoded.field(f"stored_{axis}").to_numpy() for axis in XYZ if len(decoded)
    }
    return {
        f"{agg_func.__name__}_{axis}": agg_func(raw_coords) * header[f"scale_{axis}"]
        + header[f"offset_{axis}"]
        for axis, raw_coords in coords_by_axis.items()
        for agg_func in (np.min, np.max)
    }


def encode(points: pa.Table, header: dict) -> np.ndarray:
    """Encode points as LAS records. Values must already be in range; null or missing attributes become 0."""
    records = np.zeros((points.num_rows, header["record_length"]), np.uint8)
    if RECORD_TAIL in points.column_names:
        tail_size = records.shape[1] - COORDINATE_BYTES
        tails = points[RECORD_TAIL].combine_chunks().cast(pa.binary(tail_size))
        tail_bytes = np.frombuffer(
            tails.buffers()[1],
            np.uint8,
            len(tails) * tail_size,
            tails.offset * tail_size,
        )
        records[:, COORDINATE_BYTES:] = tail_bytes.reshape(-1, tail_size)
    for axis, field in _COORDINATES.items():
        raw_coords = (points[axis].to_numpy() - header[f"offset_{axis}"]) / header[
            f"scale_{axis}"
        ]
        _view_field(records, field)[:] = np.rint(raw_coords)
    for name, field in FIELDS[header["point_format"]].items():
        if name not in points.column_names:
            continue
        column = points[name]
        target = _view_field(records, field)
        values = (
            column.cast(pa.float64()).fill_null(0) if column.null_count else column
        ).to_numpy()
        if target.dtype.kind != "f":
            values = np.rint(values / field.unit).astype(target.dtype)
        if field.bits:
            values = (target & ~np.uint8(field.stored_range[1] << field.shift)) | (
                values << field.shift
            )
        target[:] = values
    return records
