"""Binary layout of a LAS file, per the ASPRS specification 1.4 R15. All values are little-endian."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# The LAS 1.4 public header block. Earlier versions use a prefix of this layout.
HEADER = np.dtype(
    [
        ("signature", "S4"),
        ("file_source_id", "<u2"),
        ("global_encoding", "<u2"),
        ("project_id", "V16"),
        ("major", "u1"),
        ("minor", "u1"),
        ("system", "S32"),
        ("software", "S32"),
        ("creation_day", "<u2"),
        ("creation_year", "<u2"),
        ("header_size", "<u2"),
        ("points_offset", "<u4"),
        ("vlr_count", "<u4"),
        ("format_byte", "u1"),
        ("record_length", "<u2"),
        ("legacy_count", "<u4"),
        ("legacy_returns", "<u4", (5,)),
        *[
            (f"{prefix}_{axis}", "<f8")
            for prefix in ("scale", "offset")
            for axis in "xyz"
        ],
        *[(f"{bound}_{axis}", "<f8") for axis in "xyz" for bound in ("max", "min")],
        ("waveform_start", "<u8"),
        ("evlr_start", "<u8"),
        ("evlr_count", "<u4"),
        ("count", "<u8"),
        ("returns", "<u8", (15,)),
    ]
)

# Indexed by minor version (0-4).
HEADER_SIZES = (227, 227, 227, 235, 375)
HIGHEST_FORMATS = (1, 1, 3, 5, 10)

# Minimum record length, indexed by point format (0-10). Every record starts with x, y, z as int32.
RECORD_LENGTHS = (20, 28, 26, 34, 57, 63, 30, 36, 38, 59, 67)
COORDINATE_BYTES = 12
FIRST_EXTENDED_FORMAT = 6
RETURN_NUMBERS = range(1, 16)

# Variable-length record (VLR) header: reserved, user ID, record ID, body length, description.
VLR_HEAD = "<H16sHH32s"
VLR_HEAD_SIZE = 54
PROJECTION_USER_ID = b"LASF_Projection"
GEO_KEY_RECORD, WKT_RECORD = 34735, 2112
MODEL_TYPE_KEY = 1024
GEOGRAPHIC_CODE_KEY = 2048
PROJECTED_CODE_KEY = 3072
HIGHEST_EPSG_KEY = 32766


class Field(NamedTuple):
    """An attribute's location in a point record. Bit fields are ``bits`` wide and start at bit ``shift``."""

    offset: int
    dtype: str
    shift: int = 0
    bits: int = 0
    unit: float = 1.0

    @property
    def stored_range(self) -> tuple[int, int]:
        return (
            (0, (1 << self.bits) - 1)
            if self.bits
            else (np.iinfo(self.dtype).min, np.iinfo(self.dtype).max)
        )


# The Spark type of each attribute. flight_line is what the specification calls the point source ID.
ATTRIBUTES = {
    "intensity": "int",
    "return_number": "int",
    "number_of_returns": "int",
    "classification": "int",
    "synthetic": "boolean",
    "key_point": "boolean",
    "withheld": "boolean",
    "overlap": "boolean",
    "scanner_channel": "int",
    "scan_direction": "boolean",
    "edge_of_flight_line": "boolean",
    "scan_angle": "double",
    "user_data": "int",
    "flight_line": "int",
    "gps_time": "double",
    "red": "int",
    "green": "int",
    "blue": "int",
    "near_infrared": "int",
}

# The raw bytes of a record after its coordinates. This is the cheapest way to copy every attribute,
# including extra bytes, between files with the same point format.
RECORD_TAIL = "record_tail"

_LEGACY_FIELDS = {
    "intensity": Field(12, "<u2"),
    "return_number": Field(14, "u1", 0, 3),
    "number_of_returns": Field(14, "u1", 3, 3),
    "scan_direction": Field(14, "u1", 6, 1),
    "edge_of_flight_line": Field(14, "u1", 7, 1),
    "classification": Field(15, "u1", 0, 5),
    "synthetic": Field(15, "u1", 5, 1),
    "key_point": Field(15, "u1", 6, 1),
    "withheld": Field(15, "u1", 7, 1),
    "scan_angle": Field(16, "i1"),
    "user_data": Field(17, "u1"),
    "flight_line": Field(18, "<u2"),
}
_EXTENDED_FIELDS = {
    "intensity": Field(12, "<u2"),
    "return_number": Field(14, "u1", 0, 4),
    "number_of_returns": Field(14, "u1", 4, 4),
    "synthetic": Field(15, "u1", 0, 1),
    "key_point": Field(15, "u1", 1, 1),
    "withheld": Field(15, "u1", 2, 1),
    "overlap": Field(15, "u1", 3, 1),
    "scanner_channel": Field(15, "u1", 4, 2),
    "scan_direction": Field(15, "u1", 6, 1),
    "edge_of_flight_line": Field(15, "u1", 7, 1),
    "classification": Field(16, "u1"),
    "user_data": Field(17, "u1"),
    "scan_angle": Field(18, "<i2", unit=0.006),
    "flight_line": Field(20, "<u2"),
    "gps_time": Field(22, "<f8"),
}
_COLOUR_OFFSETS = {2: 20, 3: 28, 5: 28, 7: 30, 8: 30, 10: 30}


def _build_format_fields(point_format: int) -> dict[str, Field]:
    fields = dict(
        _LEGACY_FIELDS if point_format < FIRST_EXTENDED_FORMAT else _EXTENDED_FIELDS
    )
    if point_format in (1, 3, 4, 5):
        fields["gps_time"] = Field(20, "<f8")
    if point_format in _COLOUR_OFFSETS:
        for index, name in enumerate(("red", "green", "blue")):
            fields[name] = Field(_COLOUR_OFFSETS[point_format] + 2 * index, "<u2")
    if point_format in (8, 10):
        fields["near_infrared"] = Field(36, "<u2")
    return fields


# Available attribute fields, indexed by point format.
FIELDS = tuple(
    _build_format_fields(point_format) for point_format in range(len(RECORD_LENGTHS))
)


def select_minimal_format(attributes: Iterable[str]) -> dict:
    """Return the lowest non-waveform ``point_format`` with these attributes, and a compatible ``las_version``."""
    required = ATTRIBUTES.keys() & attributes
    point_format = next(
        n for n in (0, 1, 2, 3, 6, 7, 8) if required <= FIELDS[n].keys()
    )
    return {
        "point_format": point_format,
        "las_version": "1.2" if point_format < FIRST_EXTENDED_FORMAT else "1.4",
    }
