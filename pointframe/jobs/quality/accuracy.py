"""Assess point accuracy against neighbouring points, ground control points and earlier surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointframe.cloud import POINT_KEY, POSITION_KEY, XY, XYZ
from pointframe.functions.classes import BUILDING, GROUND, NOT_NOISE
from pointframe.functions.crs import filter_projected_systems
from pointframe.functions.expressions import to_agg_columns, finite_sql
from pointframe.jobs.coordinates.systems import GEOGRAPHIC_CRS
from pointframe.jobs.inputs import (
    read_archive_points,
    read_archive_sources,
    has_projected_crs,
    read_catalog,
    read_repeat_survey_pairs,
)
from pointframe.operators.local_shape import with_outlier_flag
from pointframe.operators.registration import (
    PAIR_KEY,
    apply_rigid_transforms,
    register_surveys,
)
from pointframe.operators.reproject import PerRow, reproject
from pointframe.operators.skew import skew_safe_join
from pointframe.operators.tiled_search import prefilter_targets, with_nearest
from pointframe.runtime import materialize, output_folder, write_table
from pointframe.sources.tables import read_table

CONTROL_RADIUS = 2.0
CHANGE_SEARCH_RADIUS, CHANGE_DISTANCE = 5.0, 2
MATCH_RADIUS, MATCH_ITERATIONS = 2.0, 10


def statistical_outliers(
    spark: SparkSession, data_dir: str, k: int = 8, deviations: float = 2.0
) -> DataFrame:
    """Flag outliers by mean distance to their ``k`` nearest neighbours, searching across file boundaries."""
    points = read_archive_points(spark, data_dir).select(*POINT_KEY, *POSITION_KEY)
    return with_outlier_flag(points, k, deviations).drop(*POSITION_KEY)


def control_point_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertical error per survey and land cover, comparing each control point with the nearest ground point."""
    catalog = read_catalog(spark, data_dir)
    controls = read_table(spark, data_dir, "control_points").dropDuplicates(
        ["control_id"]
    )
    projected_sources = read_archive_sources(spark, data_dir).filter(
        has_projected_crs(catalog)
    )
    survey_crs = projected_sources.groupBy("survey_id").agg(
        expr("min_by(crs, source_id) AS crs")
    )
    valid_controls = controls.filter(
        f"abs(latitude) <= 90 AND abs(longitude) <= 180 AND {finite_sql('height')}"
    )
    positions = skew_safe_join(
        valid_controls.selectExpr(
            "control_id", "survey_id", "latitude AS x", "longitude AS y"
        ),
        survey_crs,
        "survey_id",
    )
    positions = reproject(
        positions,
        GEOGRAPHIC_CRS,
        PerRow("crs", filter_projected_systems(catalog)),
        catalog=catalog,
    )
    positions = materialize(positions.filter(finite_sql(*XY)).drop("crs"))

    ground = prefilter_targets(
        read_archive_points(spark, data_dir).filter(GROUND).select(*POSITION_KEY),
        positions,
        CONTROL_RADIUS,
    )
    matches = with_nearest(
        positions, materialize(ground), CONTROL_RADIUS, axes=XY
    ).select("control_id", "near_z")
    errors = controls.join(matches, "control_id", "left").selectExpr(
        "survey_id",
        "coalesce(nullif(lower(trim(land_cover)), ''), 'unknown') AS cover",
        "near_z - height AS error",
    )
    return errors.groupBy("survey_id", "cover").agg(
        *to_agg_columns(
            control_count="count(*)",
            matched_count="count(error)",
            mean_error="avg(error)",
            rms_error="sqrt(avg(error * error))",
            max_abs_error="max(abs(error))",
        )
    )


def cloud_to_cloud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between repeat surveys from each later point's distance to the earlier cloud, up to 5 m."""
    pairs = materialize(read_repeat_survey_pairs(spark, data_dir))
    points = (
        read_archive_points(spark, data_dir)
        .filter(NOT_NOISE)
        .select(*POINT_KEY, *POSITION_KEY)
    )
    later_points = skew_safe_join(points, pairs, "survey_id").selectExpr(
        *POINT_KEY, "earlier_survey_id AS survey_id", *XYZ
    )
    earlier_points = skew_safe_join(
        points,
        pairs.selectExpr("earlier_survey_id AS survey_id").distinct(),
        "survey_id",
        "semi",
    )
    return with_nearest(
        later_points, earlier_points.select(*POSITION_KEY), CHANGE_SEARCH_RADIUS
    ).selectExpr(
        *POINT_KEY,
        "survey_id AS earlier_survey_id",
        "sqrt(get(distances2, 0)) AS nearest_distance",
        f"coalesce(get(distances2, 0) > {CHANGE_DISTANCE**2}, true) AS is_changed",
    )


def survey_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each repeat survey to the earlier one using ground and roof points, and write all its aligned points."""
    points = read_archive_points(spark, data_dir)
    stable_points = points.filter(f"{GROUND} OR {BUILDING}").select(
        *POINT_KEY, *POSITION_KEY
    )
    transforms = register_surveys(
        stable_points,
        materialize(read_repeat_survey_pairs(spark, data_dir)),
        MATCH_RADIUS,
        MATCH_ITERATIONS,
    )
    write_table(
        apply_rigid_transforms(points, transforms),
        f"{output_folder(spark, 'aligned', out_dir)}/points",
    )
    twice_sine = "hypot(rotation[7] - rotation[5], hypot(rotation[2] - rotation[6], rotation[3] - rotation[1]))"
    twice_cosine = "rotation[0] + rotation[4] + rotation[8] - 1"
    return transforms.selectExpr(
        *PAIR_KEY,
        *[f"shift[{index}] AS shift_{axis}" for index, axis in enumerate(XYZ)],
        f"degrees(atan2({twice_sine}, {twice_cosine})) AS rotation_degrees",
        "matched_count",
        "rms_distance",
    )
