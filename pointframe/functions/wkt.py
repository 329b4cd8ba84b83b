"""Serialize a coordinate system as OGC well-known text (WKT, 01-009), the format required by LAS 1.4."""

from __future__ import annotations

import math
import re
from dataclasses import astuple

from pointframe.functions.crs import CoordinateSystem, Helmert

# WKT names for each projection and its parameters.
_ORIGIN = {"lat_origin": "latitude_of_origin", "lon_origin": "central_meridian"}
_CENTRE = {"lat_origin": "latitude_of_center", "lon_origin": "longitude_of_center"}
_PARALLELS = {"parallel_1": "standard_parallel_1", "parallel_2": "standard_parallel_2"}
_SCALE = {"scale_factor": "scale_factor"}
_FALSE_ORIGIN = {"false_easting": "false_easting", "false_northing": "false_northing"}
_METHODS = {
    "transverse_mercator": ("Transverse_Mercator", _ORIGIN | _SCALE),
    "web_mercator": ("Popular_Visualisation_Pseudo_Mercator", _ORIGIN),
    "lambert_conic": ("Lambert_Conformal_Conic_2SP", _ORIGIN | _PARALLELS),
    "albers": ("Albers_Conic_Equal_Area", _CENTRE | _PARALLELS),
}
_TANGENT_LAMBERT = ("Lambert_Conformal_Conic_1SP", _ORIGIN | _SCALE)
_UNITS = {1.0: "metre", 0.3048: "foot", 1200 / 3937: "US survey foot"}


def _node(keyword: str, name: str, *children: object) -> str:
    return f'{keyword}["{name}"{"".join(f",{child}" for child in children)}]'


def to_wkt(system: CoordinateSystem, name: str = "unnamed") -> str:
    """Return the WKT for a coordinate system, with an AUTHORITY node if ``name`` is an EPSG code."""
    name = name.strip().replace('"', "'")
    authority = [
        _node("AUTHORITY", "EPSG", f'"{code}"')
        for code in re.findall(r"(?i)^(?:epsg:)?(\d+)$", name)
    ]
    inv_flattening = (
        system.inv_flattening if math.isfinite(system.inv_flattening) else 0
    )
    datum_shift = (
        [f"TOWGS84[{','.join(map(str, astuple(system.to_wgs84)))}]"]
        if system.to_wgs84 != Helmert()
        else []
    )
    spheroid = _node("SPHEROID", "unnamed", system.semi_major, inv_flattening)
    reference_frame = [
        _node("DATUM", "unnamed", spheroid, *datum_shift),
        _node("PRIMEM", "Greenwich", 0),
    ]
    angular_unit = _node("UNIT", "degree", math.pi / 180)
    linear_unit = _node(
        "UNIT", _UNITS.get(system.unit_metres, "unnamed"), system.unit_metres
    )
    if not system.is_projected:
        keyword, unit = (
            ("GEOGCS", angular_unit)
            if system.is_geographic
            else ("GEOCCS", linear_unit)
        )
        return _node(keyword, name, *reference_frame, unit, *authority)
    method, fields = _METHODS[system.projection]
    if system.projection == "lambert_conic" and system.scale_factor != 1:
        is_tangent = system.parallel_1 == system.parallel_2 == system.lat_origin
        method, fields = _TANGENT_LAMBERT if is_tangent else (method, fields | _SCALE)
    fields = fields | _FALSE_ORIGIN
    parameters = [
        _node("PARAMETER", wkt_name, getattr(system, field))
        for field, wkt_name in fields.items()
    ]
    base_crs = _node("GEOGCS", "unnamed", *reference_frame, angular_unit)
    return _node(
        "PROJCS",
        name,
        base_crs,
        _node("PROJECTION", method),
        *parameters,
        linear_unit,
        *authority,
    )
