"""Map projections as Spark SQL formulas.

A formula is a list of steps. Each step maps column names to expressions over the columns of earlier
steps, so no intermediate value is computed twice. ``{name}`` is a placeholder for a key of
``constants(system)`` and is replaced with a literal, or with a column when the system varies by row.
Points outside a projection's domain become NaN; no step can raise under ANSI mode.

Every projection uses an auxiliary latitude (conformal or authalic), so one shared series handles
the ellipsoid correction. References: Snyder, *Map Projections: A Working Manual* (1987); Karney,
"Transverse Mercator with an accuracy of a few nanometers" (2011); IOGP Guidance Note 7-2.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import lru_cache
from itertools import zip_longest

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial

from pointframe.functions.crs import PROJECTIONS, CoordinateSystem, Helmert
from pointframe.functions.expressions import NAN, double_sql
from pointframe.functions.far_mercator import SERIES_LIMIT, far_field, polynomial_sql

ProjectionStep = dict[str, str]

SERIES_ORDER = 6
# The only non-double column: the complex result of the far-field polynomial, or null where the series suffices.
FAR_FIELD_COLUMN = "_far"

# Krueger series coefficients: row k is the coefficient of sin(2kz), given as the factors of n, n^2, ... n^6.
_KRUEGER_FORWARD = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (0, 0, 0, 49561 / 161280, -179 / 168, 6601661 / 7257600),
    (0, 0, 0, 0, 34729 / 80640, -3418889 / 1995840),
    (0, 0, 0, 0, 0, 212378941 / 319334400),
)
_KRUEGER_INVERSE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512, 96199 / 604800),
    (0, 1 / 48, 1 / 15, -437 / 1440, 46 / 105, -1118711 / 3870720),
    (0, 0, 17 / 480, -37 / 840, -209 / 4480, 5569 / 90720),
    (0, 0, 0, 4397 / 161280, -11 / 504, -830251 / 7257600),
    (0, 0, 0, 0, 4583 / 161280, -108847 / 3991680),
    (0, 0, 0, 0, 0, 20648693 / 638668800),
)
# The series is exact on a sphere, so this limit only guards against overflow.
_SPHERE_SERIES_LIMIT = 40.0
# Pi, plus a tolerance for rounding error in points on the map boundary.
_MAP_EDGE = double_sql(math.pi + 1e-10)


def _eccentricity(inv_flattening: float) -> float:
    flattening = 1 / inv_flattening if inv_flattening else 0.0
    return math.sqrt(flattening * (2 - flattening))


def _conformal_latitude(latitude: np.ndarray, e: float) -> np.ndarray:
    return np.arctan(
        np.sinh(np.arcsinh(np.tan(latitude)) - e * np.arctanh(e * np.sin(latitude)))
    )


def _zone_area(latitude: np.ndarray, e: float) -> np.ndarray:
    """Return Snyder's q: the area between the equator and a parallel, in units of pi a^2."""
    sin_lat = np.sin(latitude)
    return (1 - e * e) * (
        sin_lat / (1 - (e * sin_lat) ** 2)
        + (np.arctanh(e * sin_lat) / e if e else sin_lat)
    )


def _authalic_latitude(latitude: np.ndarray, e: float) -> np.ndarray:
    return np.arcsin(_zone_area(latitude, e) / _zone_area(math.pi / 2, e))


def _parallel_radius(latitude: np.ndarray, e: float) -> np.ndarray:
    return np.cos(latitude) / np.sqrt(1 - (e * np.sin(latitude)) ** 2)


def _series_constants(prefix: str, sine_coeffs: Sequence[float]) -> dict[str, float]:
    """Rewrite sum(w_k sin 2kz) as sin(2z) P(cos 2z), which needs only one sine and one cosine."""
    integral = Chebyshev([0.0, *(coeff / k for k, coeff in enumerate(sine_coeffs, 1))])
    poly_coeffs = integral.deriv().convert(kind=Polynomial).coef
    return {
        f"{prefix}_{k}": poly_coeffs[k] if k < len(poly_coeffs) else 0.0
        for k in range(SERIES_ORDER)
    }


@lru_cache
def _fit_latitude_series(auxiliary: Callable, e: float) -> dict[str, float]:
    """Fit forward and inverse sine series to the closed form of an auxiliary latitude."""
    latitude = np.linspace(0.05, 1.5, 64)
    aux_latitude = auxiliary(latitude, e)
    series = {}
    for prefix, source, target in (
        ("to_aux", latitude, aux_latitude),
        ("from_aux", aux_latitude, latitude),
    ):
        harmonics = np.sin(2 * np.outer(source, np.arange(1, SERIES_ORDER + 1)))
        series.update(
            _series_constants(prefix, np.linalg.lstsq(harmonics, target - source)[0])
        )
    return series


@lru_cache
def _mercator_series(e: float, lat_origin: float) -> tuple[float, dict[str, float]]:
    """Return the rectifying radius, in units of the semi-major axis, and the constants shared by all zones."""
    n = (1 - math.sqrt(1 - e * e)) / (1 + math.sqrt(1 - e * e))
    orders = np.arange(1, SERIES_ORDER + 1)
    forward = np.dot(_KRUEGER_FORWARD, n**orders)
    inverse = -np.dot(_KRUEGER_INVERSE, n**orders)
    origin = _conformal_latitude(math.radians(lat_origin), e)
    return (1 + n**2 / 4 + n**4 / 64 + n**6 / 256) / (1 + n), {
        "origin": origin + np.dot(forward, np.sin(2 * orders * origin)),
        **_series_constants("to_grid", forward),
        **_series_constants("from_grid", inverse),
        **_fit_latitude_series(_conformal_latitude, e),
    }


def _mercator_constants(system: CoordinateSystem, e: float) -> dict[str, float]:
    rectifying_radius, series = _mercator_series(e, system.lat_origin)
    params = {
        "radius": system.semi_major * system.scale_factor * rectifying_radius,
        "series_reach": _SPHERE_SERIES_LIMIT,
        **series,
    }
    if e:
        far_params = far_field(e)._asdict()
        params.update(
            {
                name: far_params[name]
                for name in ("branch_longitude", "branch_easting", "widest_easting")
            }
        )
        params["series_reach"] = SERIES_LIMIT
    return params


def _lambert_constants(system: CoordinateSystem, e: float) -> dict[str, float]:
    latitudes = np.radians([system.parallel_1, system.parallel_2, system.lat_origin])
    m = _parallel_radius(latitudes, e)
    t = np.tan(math.pi / 4 - _conformal_latitude(latitudes, e) / 2)
    is_tangent = system.parallel_1 == system.parallel_2
    cone = (
        math.sin(latitudes[0])
        if is_tangent
        else math.log(m[0] / m[1]) / math.log(t[0] / t[1])
    )
    return {
        "radius": system.semi_major
        * system.scale_factor
        * m[0]
        / (cone * t[0] ** cone),
        "cone": cone,
        "origin": t[2] ** cone,
        **_fit_latitude_series(_conformal_latitude, e),
    }


def _albers_constants(system: CoordinateSystem, e: float) -> dict[str, float]:
    latitudes = np.radians(
        [system.parallel_1, system.parallel_2, system.lat_origin, 90]
    )
    m = _parallel_radius(latitudes, e)
    q = _zone_area(latitudes, e)
    is_tangent = system.parallel_1 == system.parallel_2
    cone = (
        math.sin(latitudes[0])
        if is_tangent
        else (m[0] ** 2 - m[1] ** 2) / (q[1] - q[0])
    )
    equator_area = m[0] ** 2 + cone * q[0]
    return {
        "radius": system.semi_major / cone,
        "cone": cone,
        "origin": math.sqrt(equator_area - cone * q[2]),
        "equator_area": equator_area,
        "polar_area": cone * q[3],
        **_fit_latitude_series(_authalic_latitude, e),
    }


_CONSTANT_BUILDERS = {
    "transverse_mercator": _mercator_constants,
    "lambert_conic": _lambert_constants,
    "albers": _albers_constants,
}


def constants(system: CoordinateSystem) -> dict[str, float]:
    """Return the placeholder values for a coordinate system. Omitted placeholders default to zero."""
    e = _eccentricity(system.inv_flattening)
    params = (
        _CONSTANT_BUILDERS[system.projection](system, e)
        if system.projection in _CONSTANT_BUILDERS
        else {}
    )
    return {
        **params,
        "family": float(PROJECTIONS.index(system.projection)),
        "radius": params.get("radius", system.semi_major) / system.unit_metres,
        "meridian": math.radians(system.lon_origin),
        "false_easting": system.false_easting,
        "false_northing": system.false_northing,
        "unit_metres": system.unit_metres,
        "semi_major": system.semi_major,
        "e2": e * e,
    }


def _wrap_angle_sql(angle: str) -> str:
    return f"{angle} - 2 * pi() * rint(({angle}) / (2 * pi()))"


def _latitude_steps(given: str, output_col: str, series: str) -> list[ProjectionStep]:
    polynomial = f"{{{series}_{SERIES_ORDER - 1}}}"
    for power in reversed(range(SERIES_ORDER - 1)):
        polynomial = f"({{{series}_{power}}} + _cos2 * {polynomial})"
    return [
        {"_cos2": f"cos(2 * {given})"},
        {output_col: f"{given} + sin(2 * {given}) * {polynomial}"},
    ]


def _krueger_steps(series: str) -> list[ProjectionStep]:
    """Build steps that add sin(2z) P(w) to the complex number z = _v + i _u, where w = cos(2z)."""
    c0, c1, c2, c3, c4, c5 = (f"{{{series}_{power}}}" for power in range(SERIES_ORDER))
    cosh = "(0.5D * (_exp + 1 / _exp))"
    b4 = f"({c4} + 2 * _re * {c5})"
    b3 = f"({c3} + 2 * _re * {b4} - _norm * {c5})"
    b1 = f"({c1} + 2 * _re * _b2 - _norm * _b3)"
    return [
        {
            "_sin": "sin(2 * _v)",
            "_cos": "cos(2 * _v)",
            "_exp": f"IF(abs(_u) < {{series_reach}}, exp(2 * _u), {NAN})",
        },
        {
            "_cosh": cosh,
            "_re": f"_cos * {cosh}",
            "_norm": f"{cosh} * {cosh} - _sin * _sin",
        },
        # Dividing P by the real quadratic that has w as a root leaves P(w) = b1 w + (c0 - |w|^2 b2).
        {"_b3": b3, "_b2": f"{c2} + 2 * _re * {b3} - _norm * {b4}"},
        {
            "_re": f"{c0} + _re * {b1} - _norm * _b2",
            "_im": f"_sin * (_cosh - _exp) * {b1}",
        },
        {
            "_v": "_v + _sin * _cosh * _re - _cos * (_exp - _cosh) * _im",
            "_u": "_u + _sin * _cosh * _im + _cos * (_exp - _cosh) * _re",
        },
    ]


# Conversions between the plane (_u east and _v north, in units of {radius}) and the sphere (_aux and _dlon).
_INVERSE_STEPS: dict[str, list[ProjectionStep]] = {
    "geographic": [
        {
            "_aux": f"IF(abs(x) <= 90, radians(x), {NAN})",
            "_dlon": _wrap_angle_sql("radians(y)"),
        }
    ],
    "web_mercator": [{"_aux": "atan(sinh(_v))", "_dlon": "_u"}],
    "transverse_mercator": [
        {
            "_east": "_u",
            "_north": f"IF(abs(_v + {{origin}}) <= {_MAP_EDGE}, _v + {{origin}}, {NAN})",
        },
        {"_v": "_north"},
        *_krueger_steps("from_grid"),
        {"_u": "sinh(_u)", "_cos": "cos(_v)"},
        {
            "_aux": "atan2(sin(_v), sqrt(_u * _u + _cos * _cos))",
            "_dlon": "atan2(_u, _cos)",
        },
    ],
    "lambert_conic": [
        {"_v": "{origin} - _v"},
        {
            "_aux": "pi() / 2 - 2 * atan(pow(_u * _u + _v * _v, 0.5D / {cone}))",
            "_dlon": "atan2(_u, _v) / {cone}",
        },
    ],
    "albers": [
        {"_v": "{origin} - _v"},
        {
            "_aux": "asin(({equator_area} - _u * _u - _v * _v) / {polar_area})",
            "_dlon": "atan2(_u, _v) / {cone}",
        },
    ],
}
_CONIC_FORWARD_STEP = {
    "_u": "_rho * sin({cone} * _dlon)",
    "_v": "{origin} - _rho * cos({cone} * _dlon)",
}
_FORWARD_STEPS: dict[str, list[ProjectionStep]] = {
    "geographic": [{"_u": "_aux", "_v": "_dlon"}],
    "web_mercator": [
        {
            "_u": "_dlon",
            "_v": f"IF(abs(_aux) < pi() / 2, ln(tan(pi() / 4 + 0.5D * _aux)), {NAN})",
        }
    ],
    "transverse_mercator": [
        {"_cos": "cos(_aux)"},
        {"_u": "atanh(_cos * sin(_dlon))", "_v": "atan2(sin(_aux), _cos * cos(_dlon))"},
        *_krueger_steps("to_grid"),
        {"_v": "_v - {origin}"},
    ],
    "lambert_conic": [
        {
            "_rho": f"IF(_aux * sign({{cone}}) > -pi() / 2, pow(tan(pi() / 4 - 0.5D * _aux), {{cone}}), {NAN})"
        },
        _CONIC_FORWARD_STEP,
    ],
    "albers": [
        {"_rho": "sqrt({equator_area} - {polar_area} * sin(_aux))"},
        _CONIC_FORWARD_STEP,
    ],
}


def _get_far_field_polynomials(
    systems: Collection[CoordinateSystem], direction: str
) -> dict[str, np.ndarray]:
    """Return the far-field polynomial for each ellipsoid that needs one, keyed by the SQL predicate for its rows."""
    eccentricities = {
        _eccentricity(system.inv_flattening)
        for system in systems
        if system.projection == "transverse_mercator"
    }
    return {
        f"{{e2}} = {double_sql(e * e)}": getattr(far_field(e), direction)
        for e in sorted(eccentricities - {0})
    }


def _fold_angle_sql(angle: str) -> str:
    """Return SQL for the absolute angle from the central meridian or its antimeridian, whichever is closer."""
    return f"least(abs({angle}), pi() - abs({angle}))"


def _far_field_steps(
    polynomials: dict[str, np.ndarray],
    condition: str,
    offset: tuple[str, str],
    outputs: ProjectionStep,
) -> list[ProjectionStep]:
    """Beyond the transverse Mercator series limit, evaluate the polynomial once and derive ``outputs`` from it."""
    if not polynomials:
        return []
    condition = (
        f"{{family}} = {PROJECTIONS.index('transverse_mercator')} AND {condition}"
    )
    return [
        {
            FAR_FIELD_COLUMN: f"IF({condition}, {polynomial_sql(polynomials, *offset)}, NULL)"
        },
        {
            name: f"IF({FAR_FIELD_COLUMN} IS NULL, {name}, {sql})"
            for name, sql in outputs.items()
        },
    ]


def _far_field_inverse_steps(
    systems: Collection[CoordinateSystem],
) -> list[ProjectionStep]:
    """Build the inverse far-field steps. The map gap beyond the branch point yields southern latitudes, set to NaN."""
    outputs = {
        "_aux": f"IF(_far.re < -5e-11, {NAN}, IF(_north < 0, -1, 1) * atan(sinh(abs(_far.re))))",
        "_dlon": "sign(_east) * IF(abs(_north) > pi() / 2, pi() - _far.im, _far.im)",
    }
    condition = "abs(_east) >= {series_reach} AND abs(_east) <= {widest_easting}"
    offset = _fold_angle_sql("_north"), "abs(_east) - {branch_easting}"
    return _far_field_steps(
        _get_far_field_polynomials(systems, "from_grid"), condition, offset, outputs
    )


def _far_field_forward_steps(
    systems: Collection[CoordinateSystem],
) -> list[ProjectionStep]:
    outputs = {
        "_u": "sign(_dlon) * _far.im",
        "_v": "IF(_aux < 0, -1, 1) * IF(abs(_dlon) > pi() / 2, pi() - _far.re, _far.re) - {origin}",
    }
    offset = (
        "asinh(tan(abs(_aux)))",
        f"{_fold_angle_sql('_dlon')} - {{branch_longitude}}",
    )
    return _far_field_steps(
        _get_far_field_polynomials(systems, "to_grid"),
        "isnan(_u) AND NOT isnan(_aux + _dlon)",
        offset,
        outputs,
    )


def _merge_projection_steps(
    formulas: dict[str, list[ProjectionStep]],
    systems: Collection[CoordinateSystem],
    given: set,
) -> list[ProjectionStep]:
    """Merge the systems' steps into CASE expressions so that each row evaluates only its own projection."""
    projections = {system.projection for system in systems}
    steps_by_family = {
        family: formulas[name]
        for family, name in enumerate(PROJECTIONS)
        if name in projections
    }
    if len(steps_by_family) == 1:
        return next(iter(steps_by_family.values()))
    merged, defined_cols = [], set(given)
    for steps in zip_longest(*steps_by_family.values(), fillvalue={}):
        branches = defaultdict(str)
        for family, step in zip(steps_by_family, steps):
            for name, sql in step.items():
                branches[name] += f"WHEN {family} THEN {sql} "
        merged.append(
            {
                name: f"CASE {{family}} {sql} ELSE {name if name in defined_cols else NAN} END"
                for name, sql in branches.items()
            }
        )
        defined_cols.update(branches)
    return merged


def unproject(systems: Collection[CoordinateSystem]) -> list[ProjectionStep]:
    """Convert ``x`` and ``y`` in any of the systems to ``_lat`` and ``_lon`` in radians (NaN outside the domain)."""
    return [
        {
            "_u": "(x - {false_easting}) / {radius}",
            "_v": "(y - {false_northing}) / {radius}",
        },
        *_merge_projection_steps(_INVERSE_STEPS, systems, given={"_u", "_v"}),
        *_far_field_inverse_steps(systems),
        *_latitude_steps("_aux", "_lat", "from_aux"),
        {
            "_lon": f"IF(abs(_dlon) <= {_MAP_EDGE}, {_wrap_angle_sql('_dlon + {meridian}')}, {NAN})"
        },
    ]


def project(systems: Collection[CoordinateSystem]) -> list[ProjectionStep]:
    """Convert ``_lat`` and ``_lon`` to ``_x`` and ``_y``. In a geographic system, x is the latitude."""
    is_geographic = f"{{family}} = {PROJECTIONS.index('geographic')}"
    return [
        {"_dlon": _wrap_angle_sql("_lon - {meridian}")},
        *_latitude_steps("_lat", "_aux", "to_aux"),
        *_merge_projection_steps(_FORWARD_STEPS, systems, given={"_aux", "_dlon"}),
        *_far_field_forward_steps(systems),
        {
            "_x": f"IF({is_geographic}, degrees(_u), {{false_easting}} + {{radius}} * _u)",
            "_y": f"IF({is_geographic}, degrees(_v), {{false_northing}} + {{radius}} * _v)",
        },
    ]


# Convert between a geocentric system's native unit and earth-centred _x, _y, _z in metres.
READ_GEOCENTRIC: list[ProjectionStep] = [
    {f"_{axis}": f"{axis} * {{unit_metres}}" for axis in "xyz"}
]
WRITE_GEOCENTRIC: list[ProjectionStep] = [
    {f"_{axis}": f"_{axis} / {{unit_metres}}" for axis in "xyz"}
]

# Convert _lat, _lon and the ellipsoidal height z to earth-centred _x, _y, _z in metres.
TO_GEOCENTRIC: list[ProjectionStep] = [
    {"_sin": "sin(_lat)", "_cos": "cos(_lat)"},
    {"_normal": "{semi_major} / sqrt(1 - {e2} * _sin * _sin)"},
    {
        "_x": "(_normal + z) * _cos * cos(_lon)",
        "_y": "(_normal + z) * _cos * sin(_lon)",
        "_z": "(_normal * (1 - {e2}) + z) * _sin",
    },
]

# Convert back to _lat, _lon and the height _z using Bowring's formula, accurate to micrometres near the surface.
FROM_GEOCENTRIC: list[ProjectionStep] = [
    {"_axial": "sqrt(_x * _x + _y * _y)", "_lon": "atan2(_y, _x)"},
    {"_aux": "atan2(_z, _axial * sqrt(1 - {e2}))"},
    {
        "_lat": "atan2(_z + {e2} * {semi_major} / sqrt(1 - {e2}) * pow(sin(_aux), 3),"
        " _axial - {e2} * {semi_major} * pow(cos(_aux), 3))"
    },
    {"_sin": "sin(_lat)"},
    {
        "_z": "_axial * cos(_lat) + _z * _sin - {semi_major} * sqrt(1 - {e2} * _sin * _sin)"
    },
]


def _helmert_matrix(helmert: Helmert) -> np.ndarray:
    rx, ry, rz = (
        np.radians([helmert.rotation_x, helmert.rotation_y, helmert.rotation_z]) / 3600
    )
    matrix = np.eye(4)
    matrix[:3, :3] = (1 + helmert.scale_ppm * 1e-6) * np.array(
        [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
    )
    matrix[:3, 3] = helmert.shift_x, helmert.shift_y, helmert.shift_z
    return matrix


def datum_shift(source: Helmert, target: Helmert) -> ProjectionStep:
    """Apply the ``source`` Helmert transform, then the inverse of ``target``, to earth-centred ``_x, _y, _z``."""
    matrix = np.linalg.solve(_helmert_matrix(target), _helmert_matrix(source))
    return {
        name: "{} * _x + {} * _y + {} * _z + {}".format(*map(double_sql, row))
        for name, row in zip(("_x", "_y", "_z"), matrix)
    }
