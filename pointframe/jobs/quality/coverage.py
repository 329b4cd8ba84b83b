"""Summary statistics and spatial coverage checks for each survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import XYZ
from pointframe.functions.classes import NOT_NOISE
from pointframe.functions.expressions import to_agg_columns, grid_cell_columns
from pointframe.functions.rings import RING_AREA, RING_PERIMETER
from pointframe.jobs.inputs import read_archive_points
from pointframe.operators.compare import point_counts
from pointframe.operators.hulls import convex_hulls
from pointframe.runtime import output_folder, write_table

# The relative rank error of an approximate percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2000

BLOCK_SIZE, PULSE_CELL_SIZE = 10, 2
LEAST_PULSES, MOST_EMPTY_CELLS = 100, 2


def class_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise return counts and elevation ranges per survey and class, per survey, and for the whole archive."""
    is_valid_return = "return_number BETWEEN 1 AND number_of_returns"
    count_aggs = {
        "point_count": "count(*)",
        "bad_return_count": f"count_if(NOT ({is_valid_return}))",
        "first_count": f"count_if({is_valid_return} AND return_number = 1)",
        "last_count": f"count_if({is_valid_return} AND return_number = number_of_returns)",
    }
    # Pre-aggregate by survey and class, since rolling up the raw points would triple the row count.
    class_stats = read_archive_points(spark, data_dir).groupBy(
        "survey_id", "classification"
    )
    class_stats = class_stats.agg(
        *to_agg_columns(
            **count_aggs, min_z="min(z)", max_z="max(z)", intensity="sum(intensity)"
        )
    )
    rollup_aggs = to_agg_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in count_aggs},
        min_z="min(min_z)",
        max_z="max(max_z)",
        mean_intensity="sum(intensity) / sum(point_count)",
    )
    # Use a global aggregate for the grand total: unlike a rollup, it returns a row even if the archive is empty.
    grouped = class_stats.groupingSets(
        [["survey_id", "classification"], ["survey_id"]], "survey_id", "classification"
    )
    return grouped.agg(*rollup_aggs).unionByName(
        class_stats.agg(*rollup_aggs), allowMissingColumns=True
    )


def elevation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate elevation percentiles per survey and class, for choosing noise filter thresholds."""
    percentiles = f"percentile_approx(z, array(0.01, 0.5, 0.99), {PERCENTILE_ACCURACY})"
    percentile_aggs = {
        f"{name}_z": f"{percentiles}[{index}]"
        for index, name in enumerate(("p01", "p50", "p99"))
    }
    grouped = read_archive_points(spark, data_dir).groupBy(
        "survey_id", "classification"
    )
    return grouped.agg(
        *to_agg_columns(
            point_count="count(*)", min_z="min(z)", **percentile_aggs, max_z="max(z)"
        )
    )


def pulse_density_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct first returns and 2 m cells without any per 10 m block, and check both against thresholds."""
    pulse_columns = [
        expr(f"IF(return_number = 1 AND {NOT_NOISE}, {axis}, NULL) AS {axis}")
        for axis in XYZ
    ]
    pulses = (
        read_archive_points(spark, data_dir)
        .select("survey_id", *grid_cell_columns(BLOCK_SIZE, "block"), *pulse_columns)
        .distinct()
    )
    cells_per_side = BLOCK_SIZE // PULSE_CELL_SIZE
    cell_index = f"int({cells_per_side} * pmod(floor(x / {PULSE_CELL_SIZE}), {cells_per_side}) + pmod(floor(y / {PULSE_CELL_SIZE}), {cells_per_side}))"
    blocks = pulses.groupBy("survey_id", "block_x", "block_y").agg(
        *to_agg_columns(
            pulse_count="count(x)",
            pulse_density=f"count(x) / {BLOCK_SIZE**2}",
            empty_cells=f"{cells_per_side**2} - coalesce(bit_count(bit_or(shiftleft(1L, {cell_index}))), 0)",
        )
    )
    return blocks.withColumn(
        "passes",
        expr(f"pulse_count >= {LEAST_PULSES} AND empty_cells <= {MOST_EMPTY_CELLS}"),
    )


def source_footprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each file's convex hull for use as a spatial index, and return its area, perimeter and point density."""
    points = read_archive_points(spark, data_dir)
    footprints = (
        convex_hulls(points, "source_id")
        .join(point_counts(points), "source_id")
        .selectExpr(
            "source_id",
            "point_count",
            f"{RING_AREA} AS hull_area",
            f"{RING_PERIMETER} AS hull_perimeter",
            "IF(hull_area < 0.001, NULL, point_count / hull_area) AS point_density",
            "ring",
        )
    )
    return write_table(
        footprints, f"{output_folder(spark, 'footprints', out_dir)}/footprints"
    ).drop("ring")
