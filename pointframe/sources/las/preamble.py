"""Build the bytes that precede a file's point data: the header and the variable-length records (VLRs)."""

from __future__ import annotations

import re
import struct
from contextlib import suppress

import numpy as np

from pointframe.functions.crs import (
    BUILT_IN_CATALOG,
    CoordinateSystem,
    require_known_crs,
)
from pointframe.functions.expressions import BOUNDS_COLUMNS
from pointframe.functions.wkt import to_wkt
from pointframe.sources.las import layout
from pointframe.sources.las.layout import HEADER

_U32_MAX = (1 << 32) - 1
_INTERNAL_WAVEFORM_BIT, _WKT_BIT = 1 << 1, 1 << 4


def _pack_projection_record(record_id: int, body: bytes) -> bytes:
    return (
        struct.pack(
            layout.VLR_HEAD, 0, layout.PROJECTION_USER_ID, record_id, len(body), b""
        )
        + body
    )


def _pack_geo_keys(epsg_code: int) -> bytes:
    crs_definition = BUILT_IN_CATALOG[f"epsg:{epsg_code}"]
    model_type = (
        1 if crs_definition.is_projected else 2 if crs_definition.is_geographic else 3
    )
    code_key = (
        layout.PROJECTED_CODE_KEY
        if crs_definition.is_projected
        else layout.GEOGRAPHIC_CODE_KEY
    )
    return struct.pack(
        "<12H",
        1,
        1,
        0,
        2,
        layout.MODEL_TYPE_KEY,
        0,
        1,
        model_type,
        code_key,
        0,
        1,
        epsg_code,
    )


def _lookup_wkt(crs: str) -> str:
    """Return the WKT for a CRS, or an empty string if it is unknown (a RuntimeError in ``pyproj``)."""
    with suppress(ValueError, RuntimeError):
        crs_definition = require_known_crs(crs)
        return (
            to_wkt(crs_definition, crs)
            if isinstance(crs_definition, CoordinateSystem)
            else crs_definition.to_wkt("WKT1_GDAL")
        )
    return ""


class Preamble:
    """A mutable copy of a file's header and VLRs. ``header`` is a NumPy record with the ``HEADER`` dtype."""

    def __init__(self, data: bytes):
        header_size = layout.HEADER_SIZES[data[HEADER.fields["minor"][1]]]
        self.header = np.frombuffer(
            bytearray(data[:header_size].ljust(HEADER.itemsize, b"\0")), HEADER
        )[0]
        self._size = header_size
        self._rest = data[header_size:]

    @classmethod
    def new(cls, las_version: str, point_format: int) -> Preamble:
        header = np.zeros((), HEADER)
        header["signature"], header["software"] = b"LASF", b"pointframe"
        header["major"], header["minor"] = map(int, las_version.split("."))
        header["header_size"] = header_size = layout.HEADER_SIZES[header["minor"]]
        header["global_encoding"] = (
            _WKT_BIT if point_format >= layout.FIRST_EXTENDED_FORMAT else 0
        )
        header["format_byte"], header["record_length"] = (
            point_format,
            layout.RECORD_LENGTHS[point_format],
        )
        return cls(header.tobytes()[:header_size])

    def set_contents(self, stats: dict) -> None:
        """Update the header with the ``point_count``, the 15 ``return_counts`` and the bounds in ``stats``."""
        header = self.header
        point_count = stats["point_count"]
        return_counts = stats["return_counts"]
        header["count"], header["returns"] = point_count, return_counts
        needs_extended_counts = (
            header["format_byte"] & 127 >= layout.FIRST_EXTENDED_FORMAT
            or point_count > _U32_MAX
        )
        header["legacy_count"], header["legacy_returns"] = (
            (0, 0)
            if header["minor"] == 4 and needs_extended_counts
            else (point_count, return_counts[:5])
        )
        for name in BOUNDS_COLUMNS:
            header[name] = stats[name] or 0.0

    def _replace_records(self, user_id: bytes, new_records: list[bytes]) -> None:
        first_vlr_offset = start = max(int(self.header["header_size"]) - self._size, 0)
        retained_records = []
        for _ in range(self.header["vlr_count"]):
            if start + layout.VLR_HEAD_SIZE > len(self._rest):
                break
            _, record_user_id, _, body_length, _ = struct.unpack_from(
                layout.VLR_HEAD, self._rest, start
            )
            end = start + layout.VLR_HEAD_SIZE + body_length
            if end <= len(self._rest) and record_user_id.rstrip(b"\0") != user_id:
                retained_records.append(self._rest[start:end])
            start = end
        self.header["vlr_count"] = len(retained_records) + len(new_records)
        self._rest = b"".join(
            [self._rest[:first_vlr_offset], *retained_records, *new_records]
        )

    def set_crs(self, crs: str, wkt: str | None = None) -> None:
        """Replace the embedded CRS with ``crs``, or remove it if ``crs`` is unknown and no ``wkt`` is given.

        Point formats 0-5 use GeoTIFF keys for built-in EPSG codes. All other cases use WKT.
        """
        epsg_match = re.fullmatch(r"(?:epsg:)?(\d+)", crs.strip().lower())
        new_records = []
        if (
            epsg_match
            and f"epsg:{epsg_match[1]}" in BUILT_IN_CATALOG
            and self.header["format_byte"] & 127 < layout.FIRST_EXTENDED_FORMAT
        ):
            new_records.append(
                _pack_projection_record(
                    layout.GEO_KEY_RECORD, _pack_geo_keys(int(epsg_match[1]))
                )
            )
            self.header["global_encoding"] &= ~np.uint16(_WKT_BIT)
        elif wkt := wkt or _lookup_wkt(crs):
            new_records.append(
                _pack_projection_record(layout.WKT_RECORD, wkt.encode() + b"\0")
            )
            self.header["global_encoding"] |= (
                _WKT_BIT if self.header["minor"] == 4 else 0
            )
        self._replace_records(layout.PROJECTION_USER_ID, new_records)

    def move_trailer(self, old_start: int | None, point_data_size: int) -> None:
        """Rebase the waveform and extended VLR offsets to follow the point data, or clear them if absent."""
        new_start = self._size + len(self._rest) + point_data_size
        for name in ("waveform_start", "evlr_start"):
            old_offset = int(self.header[name])
            self.header[name] = (
                old_offset - old_start + new_start
                if old_start and old_offset >= old_start
                else 0
            )
        if not self.header["evlr_start"]:
            self.header["evlr_count"] = 0
        if not self.header["waveform_start"]:
            self.header["global_encoding"] &= ~np.uint16(_INTERNAL_WAVEFORM_BIT)

    def mark_uncompressed(self) -> None:
        if self.header["format_byte"] >= 128:
            self.header["format_byte"] &= 127
            self._replace_records(b"laszip encoded", [])

    def to_bytes(self) -> bytes:
        self.header["points_offset"] = self._size + len(self._rest)
        return self.header.tobytes()[: self._size] + self._rest
