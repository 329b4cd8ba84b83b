"""Serialize and parse LAS files field by field with ``struct``."""

import math
import struct
from types import SimpleNamespace

import numpy as np

RECORD_SIZES = [20, 28, 26, 34, 57, 63, 30, 36, 38, 59, 67]
COLOUR_OFFSETS = {2: 20, 3: 28, 5: 28, 7: 30, 8: 30, 10: 30}


def header_size(minor):
    return {3: 235, 4: 375}.get(minor, 227)


def vlr(user_id, record_id, body, declared_length=None):
    return (
        struct.pack(
            "<H16sHH32s",
            0,
            user_id,
            record_id,
            len(body) if declared_length is None else declared_length,
            b"",
        )
        + body
    )


def geo_keys(*entries):
    return vlr(
        b"LASF_Projection",
        34735,
        b"".join(
            struct.pack("<4H", *entry) for entry in [(1, 1, 0, len(entries)), *entries]
        ),
    )


def pack(
    stored,
    minor=2,
    point_format=0,
    scales=(0.01,) * 3,
    offsets=(0,) * 3,
    vlrs=(),
    extra=0,
    trailer=b"",
    evlr=b"",
):
    """Build a LAS file from stored coordinates, with a consistent header and seeded random attribute bytes."""
    record_length = RECORD_SIZES[point_format] + extra
    rng = np.random.default_rng(len(stored) + point_format)
    records = []
    for index, xyz in enumerate(stored):
        record = bytearray(struct.pack("<3i", *xyz) + rng.bytes(record_length - 12))
        if point_format not in (0, 2):
            struct.pack_into(
                "<d", record, 20 if point_format < 6 else 22, 4e8 + index / 8
            )
        records.append(bytes(record))
    return_numbers = [
        record[14] & (7 if point_format < 6 else 15) for record in records
    ]
    return_counts = [return_numbers.count(number) for number in range(1, 16)]
    coords = (
        np.reshape(stored, (-1, 3)) * np.array(scales) + offsets
        if records
        else np.zeros((1, 3))
    )
    data_offset = header_size(minor) + sum(map(len, vlrs))
    header = bytearray(375)
    header[:4], header[24:26] = b"LASF", bytes([1, minor])
    legacy_counts = [0] * 6 if minor == 4 else [len(records), *return_counts[:5]]
    struct.pack_into(
        "<HIIBH6I",
        header,
        94,
        header_size(minor),
        data_offset,
        len(vlrs),
        point_format,
        record_length,
        *legacy_counts,
    )
    struct.pack_into(
        "<12d",
        header,
        131,
        *scales,
        *offsets,
        *np.column_stack([coords.max(0), coords.min(0)]).ravel(),
    )
    struct.pack_into(
        "<QI16Q",
        header,
        235,
        (data_offset + record_length * len(records)) * bool(evlr),
        bool(evlr),
        len(records),
        *return_counts,
    )
    return (
        bytes(header[: header_size(minor)])
        + b"".join([*vlrs, *records])
        + evlr
        + trailer
    )


def patch_bytes(data, offset, fmt, *values):
    patched = bytearray(data)
    struct.pack_into(fmt, patched, offset, *values)
    return bytes(patched)


def _record(data, las):
    stored = struct.unpack_from("<3i", data)
    x, y, z = (
        value * scale + offset
        for value, scale, offset in zip(stored, las.scales, las.offsets)
    )
    if las.point_format < 6:
        intensity, return_bits, flags, scan_angle, _, flight_line = struct.unpack_from(
            "<HBBbBH", data, 12
        )
        decoded_fields = (
            return_bits & 7,
            return_bits >> 3 & 7,
            flags & 31,
            bool(flags & 128),
            float(scan_angle),
        )
        gps_time = (
            None
            if las.point_format in (0, 2)
            else struct.unpack_from("<d", data, 20)[0]
        )
    else:
        (
            intensity,
            return_bits,
            flags,
            classification,
            _,
            scan_angle,
            flight_line,
            gps_time,
        ) = struct.unpack_from("<HBBBBhHd", data, 12)
        decoded_fields = (
            return_bits & 15,
            return_bits >> 4,
            classification,
            bool(flags & 4),
            scan_angle * 0.006,
        )
    colour = (
        struct.unpack_from("<3H", data, COLOUR_OFFSETS[las.point_format])
        if las.point_format in COLOUR_OFFSETS
        else [None] * 3
    )
    attribute_names = """intensity return_number number_of_returns classification withheld scan_angle
        flight_line gps_time red green blue"""
    attributes = (intensity, *decoded_fields, flight_line, gps_time, *colour)
    return SimpleNamespace(
        raw=data,
        stored=stored,
        xyz=(x, y, z),
        attributes=attributes,
        **dict(zip(attribute_names.split(), attributes)),
    )


def unpack(data):
    """Parse LAS bytes into a status (``verdict``), header fields if valid, and ``points`` if readable."""
    if not data or data[:4] != b"LASF":
        return SimpleNamespace(verdict="not_las")
    if (
        len(data) < 227
        or data[24] != 1
        or data[25] > 4
        or len(data) < header_size(data[25])
    ):
        return SimpleNamespace(verdict="bad_header")
    las = SimpleNamespace(
        version=f"1.{data[25]}",
        point_format=data[104] & 127,
        is_compressed=data[104] > 127,
    )
    (
        las.header_size,
        las.start,
        las.vlr_count,
        _,
        las.length,
        las.count,
        *las.returns,
    ) = struct.unpack_from("<HIIBH6I", data, 94)
    if data[25] == 4:
        las.count, *las.returns = struct.unpack_from("<6Q", data, 247)
    doubles = struct.unpack_from("<12d", data, 131)
    las.scales, las.offsets, las.bounds = (
        doubles[:3],
        doubles[3:6],
        doubles[7::2] + doubles[6::2],
    )
    has_valid_layout = (
        las.start >= header_size(data[25])
        and las.point_format <= 10
        and las.length >= RECORD_SIZES[las.point_format]
    )
    if not (
        has_valid_layout
        and all(map(math.isfinite, doubles[:6]))
        and min(las.scales) > 0
    ):
        return SimpleNamespace(verdict="bad_header")
    las.lost = max(las.count - max(len(data) - las.start, 0) // las.length, 0)
    las.verdict = (
        "compressed" if las.is_compressed else "truncated" if las.lost else "readable"
    )
    if las.verdict == "readable":
        record_offsets = range(
            las.start, las.start + las.count * las.length, las.length
        )
        las.points = [
            _record(data[offset : offset + las.length], las)
            for offset in record_offsets
        ]
        las.xyz = np.array([point.xyz for point in las.points]).reshape(-1, 3)
        las.true_bounds = (
            [*las.xyz.min(0), *las.xyz.max(0)] if las.count else [None] * 6
        )
        las.true_returns = [
            sum(point.return_number == number for point in las.points)
            for number in range(1, 6)
        ]
    return las


def extract_epsg_code(data):
    las = unpack(data)
    offset = las.header_size
    for _ in range(las.vlr_count):
        if offset + 54 > len(data):
            return None
        user_id, record_id, length = struct.unpack_from("<16sHH", data, offset + 2)
        body = data[offset + 54 : offset + 54 + length]
        offset = offset + 54 + length
        if len(body) < length:
            return None
        if (user_id.rstrip(b"\0"), record_id) == (b"LASF_Projection", 34735):
            entries = list(struct.iter_unpack("<4H", body[: length // 8 * 8]))[1:]
            code = next((entry[3] for entry in entries if entry[:2] == (3072, 0)), 0)
            return f"epsg:{code}" if 1 <= code <= 32766 else None
    return None


def read_valid(path):
    """Read a LAS file, asserting that it is complete and that its header matches its point records."""
    las = unpack(path.read_bytes())
    assert las.verdict == "readable"
    assert las.returns == las.true_returns
    assert not las.count or list(las.bounds) == las.true_bounds
    return las
