"""Transverse Mercator projection far from the central meridian, where the Krueger series stops converging.

The exact projection (Lee, *Conformal Projections Based on Elliptic Functions*, 1976) maps
w = isometric latitude + i * longitude to z = northing + i * easting. It has a branch point on the equator about
83 degrees from the central meridian, around which each variable is analytic in the cube root of the other.
One polynomial per direction, fitted once per ellipsoid to exact values, therefore covers the rest of the globe.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Easting in earth radii (62 degrees from the central meridian) beyond which the polynomials replace the series.
SERIES_LIMIT = 1.4

_TOLERANCE = 1e-12
_MAX_TERMS = 200


class FarField(NamedTuple):
    """Branch point, maximum easting, and the forward and inverse Newton polynomials as (node, coefficient) rows."""

    branch_longitude: float
    branch_easting: float
    widest_easting: float
    to_grid: np.ndarray
    from_grid: np.ndarray


def _fit_newton_polynomial(sin_lat: np.ndarray, e: float) -> np.ndarray:
    """Compute the meridian arc from the complex sine of the latitude, using Carlson's duplication algorithm."""
    x = 1 - sin_lat**2
    y = np.ones_like(sin_lat)
    z = 1 - (e * sin_lat) ** 2
    partial_sum = 0
    for step in range(20):
        sqrt_x, sqrt_y, sqrt_z = np.sqrt([x, y, z])
        shift = sqrt_x * sqrt_y + sqrt_y * sqrt_z + sqrt_z * sqrt_x
        partial_sum += 4.0**-step / (sqrt_z * (z + shift))
        x = (x + shift) / 4
        y = (y + shift) / 4
        z = (z + shift) / 4
    return sin_lat * ((x + y + z) / 3) ** -0.5 + e * e * sin_lat**3 * (
        partial_sum + 4.0**-20 / 3 * z**-1.5
    )


def _interpolate(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fit a Newton polynomial, adding nodes in Leja order until all residuals are within tolerance.

    Terms are returned highest degree first, for Horner's rule.
    """
    cube_roots = offsets ** (1 / 3)
    basis = np.ones_like(values)
    terms = []
    while np.abs(values).max() > _TOLERANCE:
        if len(terms) == _MAX_TERMS:
            raise ValueError(
                "Transverse Mercator can't be fitted to an ellipsoid so unlike the earth"
            )
        node = np.abs(basis).argmax()
        terms.append((cube_roots[node], values[node] / basis[node]))
        values = values - terms[-1][1] * basis
        basis = basis * (cube_roots - cube_roots[node])
    return np.array(terms[::-1])


@lru_cache
def far_field(e: float) -> FarField:
    """Fit the north-east quadrant for an ellipsoid of eccentricity ``e``. Lengths are in mean radii."""
    sin_lat = (
        1
        / np.outer(
            np.geomspace(e / 8, 0.6, 90),
            np.exp(-1j * np.linspace(1e-12, math.pi / 2, 33)),
        ).ravel()
    )
    geo = np.arctanh(sin_lat) - e * np.arctanh(e * sin_lat)
    quarter_meridian, branch = _fit_newton_polynomial(np.array([1, 1e8j]), e)
    grid, branch = (
        math.pi / 2 * arc / quarter_meridian.real
        for arc in (_fit_newton_polynomial(sin_lat, e), branch)
    )
    longitude = (1 - e) * math.pi / 2
    easting = branch.imag
    # The samples wrap around the branch point into the southern hemisphere, where only a small margin is needed.
    geo_offsets = geo - 1j * longitude
    grid_offsets = grid - 1j * easting
    geo_mask, grid_mask = np.abs(np.angle([geo_offsets, grid_offsets])) < 0.55 * math.pi
    max_easting = grid.imag[geo_mask].max()
    grid_mask &= grid.imag <= max_easting + 0.1
    fits = _interpolate(geo_offsets[geo_mask], grid[geo_mask]), _interpolate(
        grid_offsets[grid_mask], geo[grid_mask]
    )
    return FarField(longitude, easting, max_easting, *fits)


def _terms_sql(terms: np.ndarray) -> str:
    columns = (" ".join(map(repr, column)) for column in terms.view(float).T.tolist())
    array_exprs = (
        f"CAST(split('{numbers}', ' ') AS array<double>)" for numbers in columns
    )
    return f"arrays_zip({', '.join(array_exprs)})"


def polynomial_sql(terms: Mapping[str, np.ndarray], real: str, imaginary: str) -> str:
    """Build SQL that evaluates a fitted polynomial at an offset from the branch point.

    ``terms`` maps SQL conditions to polynomials, and the first match is used. The result is a struct with
    fields ``re`` and ``im``, or null if no condition matches.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_terms_sql(rows)}" for condition, rows in terms.items()
    )
    modulus = f"cbrt(hypot({real}, {imaginary}))"
    angle = f"atan2({imaginary}, {real}) / 3"
    return f"""aggregate(
        CASE {when_clauses} END,
        struct(0D AS re, 0D AS im, {modulus} * cos({angle}) AS a, {modulus} * sin({angle}) AS b),
        (p, t) -> struct(
            p.re * (p.a - t.`0`) - p.im * (p.b - t.`1`) + t.`2` AS re,
            p.re * (p.b - t.`1`) + p.im * (p.a - t.`0`) + t.`3` AS im,
            p.a AS a,
            p.b AS b))"""
