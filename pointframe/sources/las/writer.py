"""Write point DataFrames to LAS files.

Per-block aggregates provide each file's point count, bounds and value ranges, which determine its header,
its validation result and the byte offset of every block. Blocks are then encoded and written in parallel,
so one large cloud gets the same parallelism as many small ones.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from pointframe import storage
from pointframe.cloud import XYZ, get_cloud_metadata, with_block_id
from pointframe.functions.crs import Catalog, require_known_crs
from pointframe.functions.expressions import (
    BOUNDS_COLUMNS,
    NAN,
    to_agg_columns,
    double_sql,
    finite_sql,
)
from pointframe.functions.wkt import to_wkt
from pointframe.operators.pointwise import swap_xy
from pointframe.runtime import cached, materialize, repartition_across_cores, release
from pointframe.sources import staging
from pointframe.sources.las import layout, records
from pointframe.sources.las.headers import OFFSETS, SCALES, describe_stored
from pointframe.sources.las.preamble import Preamble

METRE_SCALE = 0.001
DEGREE_SCALE = 1e-7
INT32_RANGE = "-2147483648 AND 2147483647"

# Optional target settings and their SQL defaults. Null offsets are derived from the point bounds.
_TARGET_DEFAULTS = {
    "las_version": "'1.2'",
    "point_format": "0",
    "record_length": f"get(array{layout.RECORD_LENGTHS}, point_format)",
    **dict.fromkeys(SCALES, double_sql(METRE_SCALE)),
    **dict.fromkeys(OFFSETS, "double(NULL)"),
    "may_move_offsets": "false",
    "preamble": "binary(NULL)",
    "crs": "string(NULL)",
    "wkt": "string(NULL)",
}
# File table columns to copy so that a new file has the same layout as an existing one.
LAYOUT_COLUMNS = ("las_version", "point_format", "record_length", "preamble")

_BLOCK_KEY = ("source_id", "block_id")
_ENCODING_COLUMNS = ("point_format", "record_length", *SCALES, *OFFSETS)
_VERSIONS = tuple(f"1.{minor}" for minor in range(len(layout.HEADER_SIZES)))


def _get_range_checked_columns(points: DataFrame) -> list[str]:
    """Return the columns whose values may be out of range for a LAS record."""
    numeric = [
        name
        for name, dtype in layout.ATTRIBUTES.items()
        if dtype != "boolean" and name != "gps_time"
    ]
    return [*XYZ, *(name for name in numeric if name in points.columns)]


def _summarise_blocks(points: DataFrame, checked_columns: list[str]) -> DataFrame:
    values = {
        name: f"coalesce({name}, {NAN if name in XYZ else 0})"
        for name in checked_columns
    }
    return_number = "return_number" if "return_number" in points.columns else "0"
    return points.groupBy("_file", *_BLOCK_KEY).agg(
        *to_agg_columns(
            point_count="count(*)",
            **{
                f"{agg}_{name}": f"{agg}({sql})"
                for name, sql in values.items()
                for agg in ("min", "max")
            },
            **{
                f"return_{n}": f"count_if({return_number} = {n})"
                for n in layout.RETURN_NUMBERS
            },
        )
    )


def _attribute_fits(name: str) -> str:
    """Build a SQL condition that is true if the attribute fits the file's point format or is not stored by it."""
    branches = [
        f"WHEN {point_format} THEN rint(min_{name} / {double_sql(field.unit)}) >= {field.stored_range[0]}"
        f" AND rint(max_{name} / {double_sql(field.unit)}) <= {field.stored_range[1]}"
        for point_format, fields in enumerate(layout.FIELDS)
        if (field := fields.get(name))
    ]
    return f"CASE point_format {' '.join(branches)} ELSE true END"


def _stored_bound_sql(bound: str) -> str:
    """Build SQL to quantize one of ``BOUNDS_COLUMNS``. Rounding is monotonic, so this is the stored min or max."""
    axis = bound[-1]
    return f"rint(try_divide({bound} - offset_{axis}, scale_{axis}))"


def _offset_sql(axis: str) -> str:
    in_range = " AND ".join(
        f"{_stored_bound_sql(f'{agg}_{axis}')} BETWEEN {INT32_RANGE}"
        for agg in ("min", "max")
    )
    requested_offset = f"IF(may_move_offsets AND NOT ({in_range}), NULL, offset_{axis})"
    return f"coalesce({requested_offset}, rint(min_{axis} / 2 + max_{axis} / 2), 0D)"


def _rejection_reason_sql(checked_columns: list[str]) -> str:
    """Build SQL for the reason a file cannot be stored as LAS, or null if it is valid."""
    highest_format = f"get(array{layout.HIGHEST_FORMATS}, int(array_position(array{_VERSIONS}, las_version)) - 1)"
    header_valid = f"""(preamble IS NOT NULL OR point_format BETWEEN 0 AND {highest_format})
        AND {finite_sql(*SCALES)} AND least({", ".join(SCALES)}) > 0"""
    values_in_range = " AND ".join(
        [f"{_stored_bound_sql(name)} BETWEEN {INT32_RANGE}" for name in BOUNDS_COLUMNS]
        + [_attribute_fits(name) for name in checked_columns if name not in XYZ]
        + [f"(las_version = '1.4' OR point_count < {1 << 32})"]
    )
    return f"""CASE WHEN NOT coalesce({header_valid}, false) THEN 'bad_header'
        WHEN point_count > 0 AND NOT ({values_in_range}) THEN 'unstorable'
        WHEN NOT {finite_sql(*OFFSETS)} THEN 'bad_header' END"""


def _plan_files(
    targets: DataFrame, block_stats: DataFrame, checked_columns: list[str]
) -> DataFrame:
    """Compute each target's final header values and its rejection reason (``refusal``)."""
    file_stats = block_stats.groupBy("_file").agg(
        *to_agg_columns(
            point_count="sum(point_count)",
            return_counts=f"array({', '.join(f'sum(return_{n})' for n in layout.RETURN_NUMBERS)})",
            **{
                f"{agg}_{name}": f"{agg}({agg}_{name})"
                for name in checked_columns
                for agg in ("min", "max")
            },
        )
    )
    settings = [
        name if name in targets.columns else f"{sql} AS {name}"
        for name, sql in _TARGET_DEFAULTS.items()
    ]
    files = targets.selectExpr("_file", "path", *settings).join(
        file_stats, "_file", "left"
    )
    files = files.withColumns(
        {
            "point_count": expr("coalesce(point_count, 0)"),
            "return_counts": expr(
                f"coalesce(return_counts, array_repeat(0L, {len(layout.RETURN_NUMBERS)}))"
            ),
            **{f"offset_{axis}": expr(_offset_sql(axis)) for axis in XYZ},
        }
    )
    return files.selectExpr(
        "_file",
        "path",
        *_TARGET_DEFAULTS,
        "point_count",
        "return_counts",
        *[
            f"{_stored_bound_sql(name)} * scale_{name[-1]} + offset_{name[-1]} AS {name}"
            for name in BOUNDS_COLUMNS
        ],
        f"{_rejection_reason_sql(checked_columns)} AS refusal",
    )


def _stage_file(file: dict, overwrite: bool) -> dict:
    if file["refusal"]:
        return {"status": file["refusal"]}
    template = file["preamble"]
    preamble = (
        Preamble(template)
        if template
        else Preamble.new(file["las_version"], file["point_format"])
    )
    preamble.mark_uncompressed()
    if file["crs"] is not None:
        preamble.set_crs(file["crs"], file["wkt"])
    for name in (*SCALES, *OFFSETS, "record_length"):
        preamble.header[name] = file[name]
    preamble.set_contents(file)
    body_size = file["point_count"] * file["record_length"]
    preamble.move_trailer(None, body_size)
    return staging.open_file(file, preamble.to_bytes(), body_size, overwrite)


def _assign_block_offsets(block_stats: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Return each block's byte range in its staged file, along with the file's encoding settings."""
    running_count = F.sum("point_count").over(
        Window.partitionBy("_file").orderBy(*_BLOCK_KEY)
    )
    ranges = block_stats.select(
        "_file", *_BLOCK_KEY, expr("point_count AS size"), running_count.alias("end")
    )
    return ranges.join(staged_files.filter("status = 'staged'"), "_file").selectExpr(
        *_BLOCK_KEY,
        *_ENCODING_COLUMNS,
        "path",
        "staged_path",
        "head_size + (end - size) * record_length AS piece_offset",
        "size * record_length AS piece_size",
    )


def _write_block(points: pa.Table, slots: pa.Table) -> pa.Table:
    byte_counts = []
    for slot in slots.to_pylist():
        data = records.encode(points.sort_by("point_index"), slot)
        if data.nbytes != slot["piece_size"]:
            raise RuntimeError(
                "The points changed while they were being written; materialize them first"
            )
        byte_counts.append(
            staging.write_piece(
                slot["staged_path"], slot["piece_offset"], data.reshape(-1).data
            )
        )
    return pa.table(
        {"path": slots["path"], "piece_size": pa.array(byte_counts, pa.int64())}
    )


def with_wkt(targets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``wkt`` so a target can use a ``crs`` defined only in the catalog. Catalogs are small enough to broadcast."""
    wkt_table = pa.table(
        {
            "crs": list(catalog),
            "wkt": [to_wkt(crs, code) for code, crs in catalog.items()],
        }
    )
    lookup = targets.sparkSession.createDataFrame(wkt_table, "crs string, wkt string")
    return targets.join(broadcast(lookup), "crs", "left")


def build_out_of_range_conditions(
    points: DataFrame, point_format: int
) -> dict[str, str]:
    """Build a SQL condition matching out-of-range values for each attribute the format stores as an integer."""
    fields = {
        name: layout.FIELDS[point_format].get(name)
        for name in _get_range_checked_columns(points)
    }
    return {
        name: "rint({} / {}) NOT BETWEEN {} AND {}".format(
            name, double_sql(field.unit), *field.stored_range
        )
        for name, field in fields.items()
        if field
    }


def write_las_files(
    points: DataFrame,
    targets: DataFrame,
    key: str = "source_id",
    overwrite: bool = False,
    cache: bool = True,
) -> DataFrame:
    """Write one uncompressed LAS file per row of ``targets`` and return a report with one row per file.

    Each target has a unique ``path`` and a ``key`` value. It receives the clouds whose points all have
    that value, in source and point order. It may set ``las_version``, ``point_format``,
    ``scale_x`` to ``offset_z``, a ``crs`` (and its ``wkt``), and the other ``LAYOUT_COLUMNS`` of an existing file.
    The default is LAS 1.2, format 0, millimetre precision, and integer offsets at the cloud's centre. With
    ``may_move_offsets``, the default offsets also replace any that would overflow the stored coordinates.
    Columns named after LAS attributes are written, and a target without points produces a valid empty file.

    The report has each file's ``point_count``, bounds and ``status``: 'written'; 'exists', unless
    ``overwrite`` is set; 'bad_header'; or 'unstorable' if any value is out of range. A rejected file is left
    untouched and does not block the others, and an existing file is replaced only once the new one is complete.

    The points are scanned twice. Disable ``cache`` if they are read directly from a stored table.
    """
    attributes = [
        name
        for name in (*layout.ATTRIBUTES, layout.RECORD_TAIL)
        if name in points.columns
    ]
    points = with_block_id(points).selectExpr(
        f"{key} AS _file", *_BLOCK_KEY, "point_index", *XYZ, *attributes
    )
    with cached(points) if cache else nullcontext():
        checked_columns = _get_range_checked_columns(points)
        block_stats = materialize(_summarise_blocks(points, checked_columns))
        planned_files = _plan_files(
            targets.withColumn("_file", col(key)), block_stats, checked_columns
        )
        report_columns = [
            "_file",
            "path",
            "las_version",
            *_ENCODING_COLUMNS,
            "point_count",
            *BOUNDS_COLUMNS,
        ]
        staged_files = staging.stage_files(
            planned_files, partial(_stage_file, overwrite=overwrite), report_columns
        )
        slots = repartition_across_cores(
            _assign_block_offsets(block_stats, staged_files), *_BLOCK_KEY
        )
        cogroups = (
            points.drop("_file")
            .groupBy(*_BLOCK_KEY)
            .cogroup(slots.groupBy(*_BLOCK_KEY))
        )
        report = staging.publish_files(
            staged_files,
            cogroups.applyInArrow(_write_block, staging.WRITTEN_PIECE_SCHEMA),
        )
    release(block_stats, staged_files)
    return report.withColumnRenamed("_file", key)


def require_written(report: DataFrame) -> Row:
    """Return the single row of a write report. Raise FileExistsError or ValueError if the file was rejected."""
    file = report.first()
    if file.status == "exists":
        raise FileExistsError(f"{file.path} exists; allow overwriting to replace it")
    if file.status != "written":
        raise ValueError(f"Cannot write {file.path}: {file.status}")
    return file


def require_writable_target(
    spark: SparkSession, path: str | os.PathLike, overwrite: bool
) -> str:
    """Validate ``path`` as the destination of an uncompressed LAS file and return its qualified form."""
    path = storage.qualify(spark, path)
    if path.lower().endswith(".laz"):
        raise ValueError(
            f"Output is never compressed, so {path} would be misnamed; use .las"
        )
    if not overwrite and storage.exists(path):
        raise FileExistsError(f"{path} exists; allow overwriting to replace it")
    return path


def _resolve_header(points: DataFrame) -> dict:
    """Return the header from the cloud's metadata, falling back to the minimal format for its attribute columns."""
    header = get_cloud_metadata(points).get("header") or layout.select_minimal_format(
        points.columns
    )
    return {
        **(describe_stored(header) if "path" in header else header),
        "may_move_offsets": True,
    }


def write_las(
    points: DataFrame,
    path: str | os.PathLike,
    header: Row | Mapping | None = None,
    crs: str | None = None,
    overwrite: bool = False,
) -> Row:
    """Write all ``points`` as one LAS file, in source and point order, and return its report row.

    ``header`` is a row from ``read_headers``, or a mapping with any target setting of ``write_las_files``.
    It defaults to the header recorded by ``read_las``, or else one that supports all attribute columns.
    ``crs`` defaults to the CRS the cloud was last reprojected to, and overrides the header's CRS, scales
    and offsets. Points reprojected to a geographic CRS are stored longitude first, as LAS requires.
    """
    path = require_writable_target(points.sparkSession, path, overwrite)
    header_fields = (
        header.asDict()
        if isinstance(header, Row)
        else dict(header or _resolve_header(points))
    )
    settings = {
        name: header_fields[name]
        for name in _TARGET_DEFAULTS
        if header_fields.get(name) is not None
    }
    metadata = get_cloud_metadata(points)
    if metadata.get("latitude_axis") == "x":
        points = swap_xy(points)
    if crs is not None or "crs" in metadata:
        is_geographic = (
            metadata["latitude_axis"]
            if crs is None
            else require_known_crs(crs).is_geographic
        )
        horizontal_scale = DEGREE_SCALE if is_geographic else METRE_SCALE
        settings = {
            name: value for name, value in settings.items() if name not in OFFSETS
        }
        settings.update(zip(SCALES, (horizontal_scale, horizontal_scale, METRE_SCALE)))
        settings.update(
            {"crs": metadata["crs"], "wkt": metadata["wkt"]}
            if crs is None
            else {"crs": str(crs)}
        )
    target = points.sparkSession.range(1).select(
        *[lit(value).alias(name) for name, value in settings.items()], "id"
    )
    keyed_points = points.withColumn("id", lit(0).cast("bigint"))
    return require_written(
        write_las_files(
            keyed_points, target.withColumn("path", lit(path)), "id", overwrite
        )
    )
