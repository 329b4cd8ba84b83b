"""Predict forest biomass from field plot measurements and point cloud features."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointframe.cloud import POSITION_KEY
from pointframe.functions.classes import GROUND, HIGH_VEGETATION, NOT_NOISE, VEGETATION
from pointframe.functions.expressions import to_agg_columns, finite_sql
from pointframe.jobs.inputs import read_archive_points, read_valid_areas
from pointframe.jobs.learning.training import (
    repartition_deterministically,
    with_feature_vector,
)
from pointframe.operators.polygons import points_in_rings
from pointframe.runtime import materialize, output_folder, write_table

# Hold out about a quarter of the measured plots, by ID, as a test set for measuring error.
PLOT_SPLIT = f"""CASE WHEN NOT ({finite_sql("biomass")} AND biomass >= 0) THEN 'unmeasured'
    WHEN area_id % 4 = 0 THEN 'test' ELSE 'train' END"""

_GROUND_LEVEL = f"coalesce(avg(IF({GROUND}, z, NULL)), min(z))"
_FEATURES = {
    "mean_height": f"avg(z) - {_GROUND_LEVEL}",
    "surface_height": f"avg(IF(return_number = 1, z, NULL)) - {_GROUND_LEVEL}",
    "vegetation_volume": f"avg(int({VEGETATION})) * (avg(IF({VEGETATION}, z, NULL)) - {_GROUND_LEVEL})",
    "canopy_cover": f"avg(IF(return_number = 1, int({HIGH_VEGETATION}), NULL))",
    "height_spread": "stddev_pop(z)",
    "echo_share": "avg(int(number_of_returns > 1))",
}


def predict_biomass(points: DataFrame, plots: DataFrame) -> DataFrame:
    """Predict biomass by ridge regression on canopy height and cover. Plots without points get the training mean."""
    valid_points = points.filter(NOT_NOISE).select(
        *POSITION_KEY, "classification", "return_number", "number_of_returns"
    )
    # Round to remove floating-point differences caused by partition aggregation order.
    features = to_agg_columns(
        **{name: f"round(coalesce({sql}, 0), 4)" for name, sql in _FEATURES.items()},
        has_points="true",
    )
    dataset = plots.selectExpr("area_id", "biomass", f"{PLOT_SPLIT} AS plot_role")
    dataset = materialize(
        dataset.join(
            points_in_rings(valid_points, plots).groupBy("area_id").agg(*features),
            "area_id",
            "left",
        )
    )
    train = dataset.filter("plot_role = 'train'")
    mean, stddev = train.selectExpr(
        "coalesce(avg(biomass), 0)", "stddev_pop(IF(has_points, biomass, NULL))"
    ).first()
    predictions = dataset.withColumn("prediction", lit(mean))
    if stddev:
        training_data = with_feature_vector(
            repartition_deterministically(train.filter("has_points")), _FEATURES
        )
        model = LinearRegression(
            labelCol="biomass", regParam=0.01 * stddev, solver="normal"
        ).fit(training_data)
        scored = model.transform(
            with_feature_vector(dataset.filter("has_points"), _FEATURES)
        ).drop("features")
        predictions = scored.unionByName(predictions.filter("has_points IS NULL"))
    return predictions.selectExpr(
        "area_id",
        "plot_role",
        "round(greatest(prediction, 0), 2) AS predicted_biomass",
        "biomass",
    )


def biomass_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every plot's biomass in tonnes per hectare, and report the error on training and test plots."""
    output_path = output_folder(spark, "biomass", out_dir)
    plots = write_table(
        predict_biomass(
            read_archive_points(spark, data_dir),
            read_valid_areas(spark, data_dir, "plot"),
        ),
        f"{output_path}/plots",
    )
    error_metrics = to_agg_columns(
        plot_count="count(*)",
        mean_absolute_error="avg(abs(predicted_biomass - biomass))",
    )
    write_table(
        plots.filter("plot_role != 'unmeasured'")
        .groupBy("plot_role")
        .agg(*error_metrics),
        f"{output_path}/errors",
    )
    return plots.drop("biomass")
