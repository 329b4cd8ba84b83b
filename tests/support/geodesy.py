"""Reference map projections computed from their definitions, without series expansions. Inverses use Newton's method."""

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _isometric_latitude(latitude, e):
    return np.arctanh(np.sin(latitude)) - e * np.arctanh(e * np.sin(latitude))


def _meridian_arc(latitude, e):
    samples = np.multiply.outer(latitude, (_NODES + 1) / 2)
    return (
        (1 - e * e)
        * latitude
        / 2
        * ((1 - (e * np.sin(samples)) ** 2) ** -1.5 @ _WEIGHTS)
    )


def _transverse_mercator(lat, dlon, e, origin, _):
    """Evaluate the meridian arc at the complex latitude whose isometric latitude is psi + i * dlon."""
    complex_psi = _isometric_latitude(lat, e) + 1j * dlon
    latitude = np.arcsin(np.tanh(complex_psi))
    for _ in range(12):
        latitude = np.arcsin(
            np.tanh(complex_psi + e * np.arctanh(e * np.sin(latitude)))
        )
    reflected_lat = np.where(np.round(lat, 15) < 0, -np.pi, np.pi) - latitude
    arc = _meridian_arc(
        np.where(np.abs(dlon) > np.pi / 2, reflected_lat, latitude), e
    ) - _meridian_arc(origin, e)
    return arc.imag, arc.real


def _lambert_conic(lat, dlon, e, origin, parallels):
    m = np.cos(parallels) / np.sqrt(1 - (e * np.sin(parallels)) ** 2)
    psi = _isometric_latitude(parallels, e)
    n = np.log(m[0] / m[1]) / (psi[1] - psi[0])
    rho, rho0 = (
        m[0] / n * np.exp(n * (psi[0] - _isometric_latitude(value, e)))
        for value in (lat, origin)
    )
    return rho * np.sin(n * dlon), rho0 - rho * np.cos(n * dlon)


def _albers(lat, dlon, e, origin, parallels):
    def q(value):
        s = np.sin(value)
        return (1 - e * e) * (
            s / (1 - e * e * s * s) - np.log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    m2 = np.cos(parallels) ** 2 / (1 - (e * np.sin(parallels)) ** 2)
    n = (m2[0] - m2[1]) / (q(parallels[1]) - q(parallels[0]))
    rho, rho0 = (
        np.sqrt(m2[0] + n * (q(parallels[0]) - q(value))) / n for value in (lat, origin)
    )
    return rho * np.sin(n * dlon), rho0 - rho * np.cos(n * dlon)


def _web_mercator(lat, dlon, *_):
    return dlon, _isometric_latitude(lat, 0)


_FORMULAS = {
    f.__name__[1:]: f
    for f in (_transverse_mercator, _lambert_conic, _albers, _web_mercator)
}


def _eccentricity(crs):
    return np.sqrt(2 / crs["inv_flattening"] - 1 / crs["inv_flattening"] ** 2)


def forward(crs, latitude, longitude):
    if crs["projection"] == "geographic":
        return np.array([latitude, longitude])
    dlon = np.radians((longitude - crs["lon_origin"] + 180) % 360 - 180)
    origin, *parallels = np.radians(
        [crs[name] for name in ("lat_origin", "parallel_1", "parallel_2")]
    )
    u, v = _FORMULAS[crs["projection"]](
        np.radians(latitude), dlon, _eccentricity(crs), origin, np.array(parallels)
    )
    scale = crs["semi_major"] * crs["scale_factor"] / crs["unit_metres"]
    return np.array(
        [crs["false_easting"] + scale * u, crs["false_northing"] + scale * v]
    )


def inverse(crs, x, y):
    if crs["projection"] == "geographic":
        return np.array([x, y])
    estimate, step = (
        np.array([np.full(len(x), 35.0), np.full(len(x), crs["lon_origin"])]),
        1e-6,
    )
    for _ in range(8):
        projected = forward(crs, *estimate)
        jacobian = [
            (forward(crs, *(estimate + step * axis[:, None])) - projected) / step
            for axis in np.eye(2)
        ]
        estimate += np.linalg.solve(
            np.transpose(jacobian, (2, 1, 0)),
            (np.array([x, y]) - projected).T[..., None],
        )[..., 0].T
    return estimate


def transform(source_crs, target_crs, xyz):
    return np.column_stack(
        [*forward(target_crs, *inverse(source_crs, xyz[:, 0], xyz[:, 1])), xyz[:, 2]]
    )


def geocentric(crs, latitude, longitude, height):
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    e = _eccentricity(crs)
    normal_radius = crs["semi_major"] / np.sqrt(1 - (e * np.sin(lat)) ** 2)
    xy_radius = (normal_radius + height) * np.cos(lat)
    return np.array(
        [
            xy_radius * np.cos(lon),
            xy_radius * np.sin(lon),
            (normal_radius * (1 - e * e) + height) * np.sin(lat),
        ]
    )


def to_geodetic(crs, x, y, z):
    e = _eccentricity(crs)
    lat = np.arctan2(z, np.hypot(x, y))
    for _ in range(10):
        lat = np.arctan2(
            z
            + e
            * e
            * crs["semi_major"]
            * np.sin(lat)
            / np.sqrt(1 - (e * np.sin(lat)) ** 2),
            np.hypot(x, y),
        )
    return np.degrees([lat, np.arctan2(y, x)])


def load_crs_definitions(archive):
    return {row["crs"]: row for row in archive.rows("crs_defs")}


def get_projected_crs(crs_definitions, raw_code):
    crs = crs_definitions.get((raw_code or "").strip(" ").lower())
    return crs if crs and crs["projection"] != "geographic" else None
