"""Coordinate reference system (CRS) definitions and lookup by code or PROJ string."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from importlib import import_module
from importlib.util import find_spec
from typing import Any

from pyspark.sql import DataFrame

MAP_PROJECTIONS = ("transverse_mercator", "web_mercator", "lambert_conic", "albers")
PROJECTIONS = ("geographic", "geocentric", *MAP_PROJECTIONS)

# Catalogs are small enough to treat as configuration: the whole EPSG registry has under 10,000 systems.
MAX_CATALOG_SIZE = 50_000

# Semi-major axis in metres and inverse flattening, keyed by PROJ ellipsoid name.
ELLIPSOIDS = {
    "wgs84": (6378137.0, 298.257223563),
    "grs80": (6378137.0, 298.257222101),
    "wgs72": (6378135.0, 298.26),
    "clrk66": (6378206.4, 294.9786982),
    "airy": (6377563.396, 299.3249646),
    "bessel": (6377397.155, 299.1528128),
    "intl": (6378388.0, 297.0),
}
METRES_PER_UNIT = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "us-ft": 1200 / 3937}


class UnknownCRSError(ValueError):
    """Raised when a CRS is neither a known code nor a definition supported by the built-in formulas."""


@dataclass(frozen=True)
class Helmert:
    """Datum shift parameters (position vector convention), in metres, arc seconds and parts per million."""

    shift_x: float = 0.0
    shift_y: float = 0.0
    shift_z: float = 0.0
    rotation_x: float = 0.0
    rotation_y: float = 0.0
    rotation_z: float = 0.0
    scale_ppm: float = 0.0


@dataclass(frozen=True)
class CoordinateSystem:
    """CRS parameters. Angles are in degrees; false easting and northing are in the CRS's own unit.

    Systems with equal ``to_wgs84`` share a datum, so latitude and longitude are unchanged between them.
    By default this includes NAD83, ETRS89 and WGS 84, although they actually differ by a metre or two.
    """

    projection: str
    semi_major: float = ELLIPSOIDS["wgs84"][0]
    inv_flattening: float = ELLIPSOIDS["wgs84"][1]
    lat_origin: float = 0.0
    lon_origin: float = 0.0
    parallel_1: float = 0.0
    parallel_2: float = 0.0
    scale_factor: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit_metres: float = 1.0
    to_wgs84: Helmert = field(default_factory=Helmert)

    def __post_init__(self) -> None:
        if self.projection not in PROJECTIONS:
            raise UnknownCRSError(
                f"No built-in formulas for the projection {self.projection!r}"
            )
        if (
            self.projection in ("lambert_conic", "albers")
            and self.parallel_1 == -self.parallel_2
        ):
            raise ValueError(
                "The standard parallels of a conic must not mirror each other about the equator"
            )

    @property
    def is_geographic(self) -> bool:
        return self.projection == "geographic"

    @property
    def is_projected(self) -> bool:
        return self.projection in MAP_PROJECTIONS


Catalog = Mapping[str, CoordinateSystem]


def catalog_from_table(definitions_df: DataFrame) -> dict[str, CoordinateSystem]:
    """Build a catalog from a table with a ``crs`` code and the numeric fields of ``CoordinateSystem``."""
    field_names = [
        item.name
        for item in fields(CoordinateSystem)
        if item.name in definitions_df.columns
    ]
    rows = definitions_df.select("crs", *field_names).take(MAX_CATALOG_SIZE + 1)
    if len(rows) > MAX_CATALOG_SIZE:
        raise ValueError(
            f"A catalog holds at most {MAX_CATALOG_SIZE} coordinate systems"
        )
    return {
        row.crs: CoordinateSystem(**{name: row[name] for name in field_names})
        for row in rows
    }


def filter_projected_systems(catalog: Catalog) -> dict[str, CoordinateSystem]:
    """Return the catalog's projected systems, whose coordinates are eastings and northings."""
    return {code: crs for code, crs in catalog.items() if crs.is_projected}


def utm(zone: int, south: bool = False, ellipsoid: str = "wgs84") -> CoordinateSystem:
    """Return the CRS for a Universal Transverse Mercator zone."""
    if not 1 <= zone <= 60:
        raise ValueError(f"UTM zones run from 1 to 60, not {zone}")
    return CoordinateSystem(
        "transverse_mercator",
        *ELLIPSOIDS[ellipsoid],
        lon_origin=6.0 * zone - 183,
        scale_factor=0.9996,
        false_easting=500_000.0,
        false_northing=10_000_000.0 if south else 0.0,
    )


_GRS80 = ELLIPSOIDS["grs80"]

# EPSG codes available without a custom catalog.
BUILT_IN_CATALOG: Catalog = {
    "epsg:4326": CoordinateSystem("geographic"),
    "epsg:4979": CoordinateSystem("geographic"),
    "epsg:4978": CoordinateSystem("geocentric"),
    "epsg:3857": CoordinateSystem("web_mercator"),
    "epsg:4269": CoordinateSystem("geographic", *_GRS80),
    "epsg:4258": CoordinateSystem("geographic", *_GRS80),
    "epsg:5070": CoordinateSystem("albers", *_GRS80, 23.0, -96.0, 29.5, 45.5),
    "epsg:2154": CoordinateSystem(
        "lambert_conic", *_GRS80, 46.5, 3.0, 49.0, 44.0, 1.0, 700_000.0, 6_600_000.0
    ),
    "epsg:2227": CoordinateSystem(
        "lambert_conic",
        *_GRS80,
        36.5,
        -120.5,
        38 + 26 / 60,
        37 + 4 / 60,
        1.0,
        6561666.667,
        1640416.667,
        1200 / 3937,
    ),
    "epsg:27700": CoordinateSystem(
        "transverse_mercator",
        *ELLIPSOIDS["airy"],
        lat_origin=49.0,
        lon_origin=-2.0,
        scale_factor=0.9996012717,
        false_easting=400_000.0,
        false_northing=-100_000.0,
        to_wgs84=Helmert(446.448, -125.157, 542.06, 0.15, 0.247, 0.842, -20.489),
    ),
    **{f"epsg:{6329 + zone}": utm(zone, ellipsoid="grs80") for zone in range(1, 20)},
    **{f"epsg:{25800 + zone}": utm(zone, ellipsoid="grs80") for zone in range(28, 39)},
    **{f"epsg:{26900 + zone}": utm(zone, ellipsoid="grs80") for zone in range(1, 24)},
    **{f"epsg:{32600 + zone}": utm(zone) for zone in range(1, 61)},
    **{f"epsg:{32700 + zone}": utm(zone, south=True) for zone in range(1, 61)},
}

# Lookup tables for parsing PROJ strings, such as "+proj=utm +zone=11 +ellps=GRS80".
_PROJ_PROJECTIONS = {
    "longlat": "geographic",
    "latlong": "geographic",
    "geocent": "geocentric",
    "utm": "transverse_mercator",
    "tmerc": "transverse_mercator",
    "webmerc": "web_mercator",
    "lcc": "lambert_conic",
    "aea": "albers",
}
_PROJ_PARAMETERS = {
    "lat_0": "lat_origin",
    "lon_0": "lon_origin",
    "lat_1": "parallel_1",
    "lat_2": "parallel_2",
    "k": "scale_factor",
    "k_0": "scale_factor",
    "x_0": "false_easting",
    "y_0": "false_northing",
    "a": "semi_major",
    "rf": "inv_flattening",
    "to_meter": "unit_metres",
}
# Each datum's ellipsoid and shift to WGS 84. NAD27 uses the mean shift for the contiguous US.
_PROJ_DATUMS = {
    "wgs84": ("wgs84", Helmert()),
    "nad83": ("grs80", Helmert()),
    "nad27": ("clrk66", Helmert(-8, 160, 176)),
}
_PROJ_OTHER_KEYS = {
    "proj",
    "zone",
    "south",
    "ellps",
    "datum",
    "b",
    "units",
    "towgs84",
    "no_defs",
    "type",
}


def _from_proj_options(options: Mapping[str, str]) -> CoordinateSystem:
    """Build a CRS from parsed PROJ options. Unsupported options raise KeyError rather than being ignored."""
    params = {}
    if options["proj"] == "utm":
        params.update(vars(utm(int(options["zone"]), "south" in options)))
    params["projection"] = _PROJ_PROJECTIONS[options["proj"]]
    ellipsoid, params["to_wgs84"] = _PROJ_DATUMS[options.get("datum", "wgs84")]
    params["semi_major"], params["inv_flattening"] = ELLIPSOIDS[
        options.get("ellps", ellipsoid)
    ]
    params["unit_metres"] = METRES_PER_UNIT[options.get("units", "m")]
    params.update(
        {
            _PROJ_PARAMETERS[key]: float(options[key])
            for key in options
            if key not in _PROJ_OTHER_KEYS
        }
    )
    if options.keys() & {"a", "b"} and "rf" not in options:
        axis_diff = params["semi_major"] - float(options.get("b", params["semi_major"]))
        params["inv_flattening"] = (
            params["semi_major"] / axis_diff if axis_diff else math.inf
        )
    if options["proj"] == "lcc" and "lat_2" not in options:
        params["parallel_2"] = params["parallel_1"]
        params.setdefault("lat_origin", params["parallel_1"])
    if "towgs84" in options:
        if len(shift := options["towgs84"].split(",")) not in (3, 7):
            raise KeyError("towgs84")
        params["to_wgs84"] = Helmert(*map(float, shift))
    crs = CoordinateSystem(**params)
    # PROJ strings give the false origin in metres, regardless of the CRS unit.
    return replace(
        crs,
        false_easting=crs.false_easting / crs.unit_metres,
        false_northing=crs.false_northing / crs.unit_metres,
    )


def is_proj_string(crs: object) -> bool:
    """Return whether ``crs`` is a PROJ definition string rather than a code."""
    return isinstance(crs, str) and crs.lstrip().startswith("+")


def resolve_crs(
    crs: str | int | CoordinateSystem, catalog: Catalog | None = None
) -> CoordinateSystem:
    """Resolve a ``catalog`` code, a built-in EPSG code or number, or a PROJ string to a ``CoordinateSystem``."""
    if isinstance(crs, CoordinateSystem):
        return crs
    text = str(crs).strip().lower()
    code = f"epsg:{text}" if text.isdigit() else text
    try:
        if is_proj_string(text):
            return _from_proj_options(dict(re.findall(r"\+?(\w+)=?(\S*)", text)))
        return (catalog or {}).get(code) or BUILT_IN_CATALOG[code]
    except KeyError as error:
        raise UnknownCRSError(
            f"Unknown coordinate system {crs!r}: cannot handle {error}"
        ) from None


def is_built_in(
    crs: str | int | CoordinateSystem, catalog: Catalog | None = None
) -> bool:
    """Return whether ``crs`` resolves without ``pyproj``.

    Raises UnknownCRSError if ``pyproj`` is required but not installed.
    """
    try:
        resolve_crs(crs, catalog)
    except UnknownCRSError:
        if find_spec("pyproj") is None:
            raise
        return False
    return True


def require_known_crs(crs: str | int | CoordinateSystem) -> Any:
    """Resolve ``crs`` to a ``CoordinateSystem`` or a ``pyproj.CRS``. Both expose ``is_geographic``."""
    return resolve_crs(crs) if is_built_in(crs) else import_module("pyproj").CRS(crs)
