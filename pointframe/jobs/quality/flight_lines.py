"""Measure height differences between overlapping flight lines and correct them by least-squares adjustment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.functions.classes import GROUND
from pointframe.functions.connectivity import label_connected_components
from pointframe.functions.expressions import to_agg_columns, grid_cell_columns
from pointframe.jobs.inputs import read_archive_points
from pointframe.operators.rasters import CELL_KEY
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import output_folder, ship_package, write_table

OVERLAP_CELL_SIZE = 2
LINE_KEY = ("survey_id", "flight_line")

_SOLVER_TOLERANCE = 1e-12


def compute_line_differences(points: DataFrame) -> DataFrame:
    """Compute ground height differences (higher-numbered line minus lower) over each line pair's shared cells.

    Points are first averaged per cell and line, so the self-join only pairs the few lines that cover each cell.
    """
    cells = (
        points.filter(GROUND)
        .groupBy(*LINE_KEY, *grid_cell_columns(OVERLAP_CELL_SIZE))
        .agg(expr("avg(z) AS height"))
    )
    left, right = (
        cells.selectExpr(
            *CELL_KEY, f"flight_line AS line_{side}", f"height AS height_{side}"
        )
        for side in "ab"
    )
    overlaps = (
        left.join(right, list(CELL_KEY))
        .filter("line_a < line_b")
        .withColumn("dz", expr("height_b - height_a"))
    )
    return overlaps.groupBy("survey_id", "line_a", "line_b").agg(
        *to_agg_columns(
            cell_count="count(*)",
            mean_dz="avg(dz)",
            rms_dz="sqrt(avg(dz * dz))",
            max_abs_dz="max(abs(dz))",
        )
    )


def flight_line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ground height differences for each pair of overlapping flight lines."""
    return compute_line_differences(read_archive_points(spark, data_dir))


def _solve_offsets(pairs: pa.Table) -> pa.Table:
    """Solve for one survey's line offsets by weighted least squares, using preconditioned conjugate gradients."""
    lines, line_indices = np.unique(
        np.concatenate([pairs["line_a"], pairs["line_b"]]), return_inverse=True
    )
    (a, b), num_lines = np.split(line_indices, 2), len(lines)
    weight = pairs["cell_count"].to_numpy().astype(float)

    def sum_weighted_differences(differences: np.ndarray) -> np.ndarray:
        return np.bincount(a, weight * differences, num_lines) - np.bincount(
            b, weight * differences, num_lines
        )

    laplacian_diagonal = np.bincount(a, weight, num_lines) + np.bincount(
        b, weight, num_lines
    )
    offset = np.zeros(num_lines)
    direction = np.zeros(num_lines)
    rho_prev = 1.0
    residual = sum_weighted_differences(pairs["mean_dz"].to_numpy())
    for _ in range(10 * num_lines):
        preconditioned_residual = residual / laplacian_diagonal
        if np.abs(preconditioned_residual).max() <= _SOLVER_TOLERANCE * max(
            1, np.abs(offset).max()
        ):
            break
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / rho_prev * direction
        laplacian_product = sum_weighted_differences(direction[a] - direction[b])
        step_size = rho / (direction @ laplacian_product)
        offset = offset + step_size * direction
        residual = residual - step_size * laplacian_product
        rho_prev = rho
    component = label_connected_components(a, b, num_lines)
    offset -= (
        np.bincount(component, offset)[component] / np.bincount(component)[component]
    )
    survey_ids = pa.repeat(pairs["survey_id"][0], num_lines)
    return pa.table(
        {
            "survey_id": survey_ids,
            "flight_line": lines,
            "group_line": lines[component],
            "z_offset": offset,
        }
    )


def flight_line_adjustment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each line's height offset and write the corrected points. Offsets sum to zero per connected component."""
    ship_package(spark)
    output_path = output_folder(spark, "adjusted", out_dir)
    points = read_archive_points(spark, data_dir)
    schema = "survey_id bigint, flight_line int, group_line int, z_offset double"
    solved_offsets = (
        compute_line_differences(points)
        .groupBy("survey_id")
        .applyInArrow(_solve_offsets, schema)
    )
    offsets = (
        points.select(*LINE_KEY).distinct().join(solved_offsets, list(LINE_KEY), "left")
    )
    offsets = offsets.selectExpr(
        *LINE_KEY,
        "coalesce(group_line, flight_line) AS group_line",
        "coalesce(z_offset, 0) AS z_offset",
    )
    offsets = write_table(offsets, f"{output_path}/offsets")
    corrected = skew_safe_join(points, offsets, LINE_KEY).withColumn(
        "z", expr("z + z_offset")
    )
    write_table(corrected.select(*points.columns), f"{output_path}/points")
    return offsets
