"""Reproject points between coordinate systems using generated JVM code, with no shuffle or Python worker."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pointframe.cloud import XY, XYZ, with_cloud_metadata
from pointframe.functions import projections
from pointframe.functions.crs import (
    MAX_CATALOG_SIZE,
    Catalog,
    CoordinateSystem,
    Helmert,
    is_built_in,
    is_proj_string,
    require_known_crs,
    resolve_crs,
)
from pointframe.functions.expressions import (
    INFINITY,
    NAN,
    with_columns_evaluated_once,
    double_sql,
    finite_sql,
    one_of_sql,
)
from pointframe.functions.projections import FAR_FIELD_COLUMN, ProjectionStep
from pointframe.functions.wkt import to_wkt
from pointframe.operators.pointwise import swap_xy
from pointframe.operators.user_functions import map_points

_INTERMEDIATE_CRS = "+proj=longlat +datum=WGS84"


@dataclass(frozen=True)
class PerRow:
    """A CRS that varies by row: ``column`` holds a CRS code from ``catalog``.

    Rows with any other code are dropped. The systems must be two-dimensional and share one datum.
    """

    column: str
    catalog: Catalog


SystemName = str | int | CoordinateSystem | PerRow


class _TransformEndpoint:
    """The source or target CRS of a transformation, with its projections and their constants."""

    def __init__(
        self, name: SystemName, role: str, catalog: Catalog | None, always_xy: bool
    ):
        self.role = role
        self.column = name.column if isinstance(name, PerRow) else None
        self.systems = (
            dict(name.catalog)
            if isinstance(name, PerRow)
            else {"": resolve_crs(name, catalog)}
        )
        self.projections = {system.projection for system in self.systems.values()}
        self.geocentric = "geocentric" in self.projections
        datums = {system.to_wgs84 for system in self.systems.values()}
        if self.column and (
            len(datums) != 1 or self.geocentric or len(self.systems) > MAX_CATALOG_SIZE
        ):
            raise ValueError(
                f"PerRow needs 1 to {MAX_CATALOG_SIZE} two-dimensional systems on one datum"
            )
        self.datum = datums.pop()
        self.longitude_first = "geographic" in self.projections and (
            always_xy or is_proj_string(name)
        )
        if self.longitude_first and len(self.projections) > 1:
            raise ValueError(
                "always_xy needs a PerRow catalog to be all geographic or all projected"
            )
        self.constants = [
            defaultdict(float, projections.constants(system))
            for system in self.systems.values()
        ]

    def _is_fixed(self, name: str) -> bool:
        return len({values[name] for values in self.constants}) == 1

    def evaluate(self, df: DataFrame, steps: Sequence[ProjectionStep]) -> DataFrame:
        """Apply the steps. Constants that vary by row are broadcast-joined from the catalog, whose size is bounded."""
        names = sorted(
            {
                name
                for step in steps
                for sql in step.values()
                for name in re.findall(r"{(\w+)}", sql)
            }
        )
        varying = {
            name: f"_{self.role}_{name}" for name in names if not self._is_fixed(name)
        }
        if self.column:
            table = {
                column: [values[name] for values in self.constants]
                for name, column in varying.items()
            }
            schema = ", ".join(
                [
                    f"{self.column} string",
                    *(f"{column} double NOT NULL" for column in table),
                ]
            )
            lookup = df.sparkSession.createDataFrame(
                pa.table({self.column: list(self.systems), **table}), schema
            )
            df = df.join(broadcast(lookup), self.column)
        values = {
            name: varying.get(name) or double_sql(self.constants[0][name])
            for name in names
        }
        rendered_steps = [
            {name: sql.format(**values) for name, sql in step.items()} for step in steps
        ]
        return _evaluate(df, rendered_steps).drop(*varying.values())


def _evaluate(df: DataFrame, steps: Sequence[ProjectionStep]) -> DataFrame:
    """Apply each step as one select. Nulls are replaced with NaN so the generated code needs no null checks."""
    existing_columns = set(df.columns)
    for step in steps:
        replaced = ", ".join(name for name in step if name in existing_columns)
        exprs = [
            f"{sql if name == FAR_FIELD_COLUMN else f'coalesce({sql}, {NAN})'} AS {name}"
            for name, sql in step.items()
        ]
        df = df.selectExpr(f"* EXCEPT ({replaced})" if replaced else "*", *exprs)
        existing_columns |= step.keys()
    return df


def _same_crs_sql(source: _TransformEndpoint, target: _TransformEndpoint) -> str:
    """Return a SQL predicate that matches rows already in the target CRS."""
    if source.column and target.column:
        catalogs_agree = all(
            target.systems.get(code, system) == system
            for code, system in source.systems.items()
        )
        return f"{source.column} = {target.column}" if catalogs_agree else "false"
    varying, fixed = (source, target) if source.column else (target, source)
    codes = [
        code for code, system in varying.systems.items() if system == fixed.systems[""]
    ]
    return one_of_sql(varying.column, codes) if varying.column else str(bool(codes))


def _finalize_stage(df: DataFrame, outputs: ProjectionStep) -> DataFrame:
    """Evaluate ``outputs`` once. Split the generated code unless a far-field polynomial's lambda already has."""
    return with_columns_evaluated_once(
        df.drop(FAR_FIELD_COLUMN),
        outputs,
        split_code=FAR_FIELD_COLUMN not in df.columns,
    )


def _assign_output_columns(
    df: DataFrame, axes: Sequence[str], is_same_crs: str, columns: Sequence[str]
) -> DataFrame:
    """Write the results to the coordinate columns, using +infinity where the input or result is not finite."""
    is_valid = finite_sql(" + ".join(f"{axis} + _{axis}" for axis in axes))
    outputs = {
        axis: f"IF({is_valid}, IF({is_same_crs}, {axis}, _{axis}), {INFINITY})"
        for axis in axes
    }
    return _finalize_stage(df, outputs).select(*columns)


def _transform(
    points: DataFrame, source: _TransformEndpoint, target: _TransformEndpoint
) -> DataFrame:
    """Unproject and then project, via geocentric coordinates if the datums differ or either CRS is geocentric."""
    needs_datum_shift = source.datum != target.datum
    needs_geocentric = source.geocentric or target.geocentric or needs_datum_shift
    # Within one datum, latitude and longitude are unchanged, so only the geocentric CRS's ellipsoid matters.
    to_geocentric_endpoint, from_geocentric_endpoint = (
        (source, target) if needs_datum_shift else (target, source)
    )

    df = swap_xy(points) if source.longitude_first else points
    if source.geocentric:
        df = source.evaluate(df, projections.READ_GEOCENTRIC)
    else:
        df = source.evaluate(df, projections.unproject(source.systems.values()))
        if needs_geocentric or source.column or target.column:
            df = _finalize_stage(df, {"_lat": "_lat", "_lon": "_lon"})
        if needs_geocentric:
            df = to_geocentric_endpoint.evaluate(df, projections.TO_GEOCENTRIC)
    if needs_datum_shift:
        df = _evaluate(df, [projections.datum_shift(source.datum, target.datum)])
    if target.geocentric:
        df = target.evaluate(df, projections.WRITE_GEOCENTRIC)
    else:
        if needs_geocentric:
            df = from_geocentric_endpoint.evaluate(df, projections.FROM_GEOCENTRIC)
        df = target.evaluate(df, projections.project(target.systems.values()))

    axes = XYZ if source.geocentric or target.geocentric else XY
    df = _assign_output_columns(df, axes, _same_crs_sql(source, target), points.columns)
    return swap_xy(df) if target.longitude_first else df


def reproject(
    points: DataFrame,
    from_crs: SystemName,
    to_crs: SystemName,
    *,
    always_xy: bool = False,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Reproject ``x`` and ``y``; ``z`` changes only when converting to or from a geocentric CRS.

    A CRS is a code (``"epsg:26911"``, or one in ``catalog``), a PROJ string, a ``CoordinateSystem``
    or a ``PerRow``. Geographic codes use their official axis order, latitude as x, unless
    ``always_xy`` is set; PROJ strings always put longitude first. A point that cannot be
    transformed becomes +infinity instead of raising an error. Systems that the built-in formulas don't
    cover, such as WKT or grid-based datums, fall back to ``pyproj`` if it is installed. The new CRS is
    recorded in the cloud metadata for ``write_las`` to use.
    """
    names = (from_crs, to_crs)
    if all(isinstance(name, PerRow) or is_built_in(name, catalog) for name in names):
        source, target = (
            _TransformEndpoint(name, role, catalog, always_xy)
            for name, role in zip(names, ("from", "to"))
        )
        is_fixed = target.column is None
        name = str(to_crs) if isinstance(to_crs, (str, int)) else ""
        latitude_axis = (
            ("y" if target.longitude_first else "x")
            if target.projections == {"geographic"}
            else ""
        )
        wkt = to_wkt(target.systems[""], name or "unnamed") if is_fixed else ""
        return with_cloud_metadata(
            _transform(points, source, target),
            crs=name,
            wkt=wkt,
            latitude_axis=latitude_axis,
        )
    if any(
        not isinstance(name, (str, int)) or str(name).strip().lower() in (catalog or {})
        for name in names
    ):
        # One CRS needs the built-in formulas and the other needs pyproj, so convert via WGS84 longitude/latitude.
        intermediate = reproject(
            points, from_crs, _INTERMEDIATE_CRS, always_xy=always_xy, catalog=catalog
        )
        return reproject(
            intermediate,
            _INTERMEDIATE_CRS,
            to_crs,
            always_xy=always_xy,
            catalog=catalog,
        )
    # Build the transformer on the driver so that an invalid CRS fails before any task runs.
    _pyproj_transformer(from_crs, to_crs, always_xy)
    transformed = map_points(
        points, _transform_with_pyproj, args=(from_crs, to_crs, always_xy)
    )
    return with_cloud_metadata(
        transformed,
        crs=str(to_crs),
        wkt="",
        latitude_axis=_pyproj_latitude_axis(to_crs, always_xy),
    )


def helmert_shift(points: DataFrame, shift: Helmert) -> DataFrame:
    """Apply a Helmert datum shift to geocentric coordinates. Non-finite points become +infinity."""
    df = _evaluate(
        points,
        [{f"_{axis}": axis for axis in XYZ}, projections.datum_shift(shift, Helmert())],
    )
    return _assign_output_columns(df, XYZ, "false", points.columns)


@lru_cache(maxsize=16)
def _pyproj_transformer(from_crs: str | int, to_crs: str | int, always_xy: bool):
    import pyproj

    return pyproj.Transformer.from_crs(from_crs, to_crs, always_xy=always_xy)


def _pyproj_latitude_axis(crs: str | int, always_xy: bool) -> str:
    return (
        ("y" if always_xy or is_proj_string(crs) else "x")
        if require_known_crs(crs).is_geographic
        else ""
    )


def _transform_with_pyproj(
    xyz: np.ndarray, from_crs: str | int, to_crs: str | int, always_xy: bool
) -> np.ndarray:
    return np.column_stack(
        _pyproj_transformer(from_crs, to_crs, always_xy).transform(*xyz.T)
    )
