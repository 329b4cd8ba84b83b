"""Train a classifier that labels every point as ground, vegetation or building."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pointframe.cloud import POINT_KEY
from pointframe.functions.classes import BUILDING, GROUND, VEGETATION
from pointframe.functions.expressions import to_agg_columns, grid_cell_columns
from pointframe.jobs.inputs import read_archive_points
from pointframe.jobs.learning.training import (
    repartition_deterministically,
    with_feature_vector,
)
from pointframe.operators.rasters import (
    CELL_KEY,
    filter_raster,
    reduce_windows,
    rasterise,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, output_folder, write_table

CLASS_GROUPS = {"ground": GROUND, "vegetation": VEGETATION, "building": BUILDING}
# Hold out every fifth block of 100 points as a test set for measuring accuracy.
IS_HELD_OUT = "(point_index div 100) % 5 = 4"

_CELL_SIZE = 2
_NARROW_REACH, _WIDE_REACH = 1, 8


def _height_bin_sql(height_sql: str) -> str:
    """Return SQL that bins a height in metres. Bins are about 10 cm wide near zero and widen with height."""
    return f"int(rint(4 * asinh(({height_sql}) / 0.4D)))"


# Features are binned to integers so that many points aggregate into one training row. None uses the class label.
_FEATURES = {
    "above_terrain": _height_bin_sql("z - terrain"),
    "above_floor": _height_bin_sql("z - floor"),
    "below_top": _height_bin_sql("top - z"),
    "echo_share": "int(4 * echo_share)",
    "is_last": "int(return_number >= number_of_returns)",
    "is_single": "int(number_of_returns <= 1)",
    "brightness": "int(4 * log2(greatest(intensity, 1)))",
    "greenness": "coalesce(int(try_divide(20D * green, double(red) + green + blue)), -1)",
}


def _estimate_ground_surfaces(lowest: np.ndarray) -> list[np.ndarray]:
    """Return the minimum surface after morphological closing (fills pits), then after opening (removes buildings)."""
    is_empty = np.isnan(lowest)

    def apply_morphology(
        surface: np.ndarray, radius: int, *reducers: np.ufunc
    ) -> np.ndarray:
        for reducer in reducers:
            surface = np.where(
                is_empty, np.nan, reduce_windows(surface, radius, reducer)
            )
        return surface

    closed = apply_morphology(lowest, _NARROW_REACH, np.fmax, np.fmin)
    return [closed, apply_morphology(closed, _WIDE_REACH, np.fmin, np.fmax)]


def extract_point_features(points: DataFrame) -> DataFrame:
    """Return each point's key, ``true_group``, ``is_held_out`` and feature columns."""
    cells = materialize(
        rasterise(
            points,
            _CELL_SIZE,
            lowest="min(z)",
            top="max(z)",
            echo_share="avg(int(number_of_returns > 1))",
        )
    )
    ground = filter_raster(
        cells,
        "lowest",
        _estimate_ground_surfaces,
        2 * (_NARROW_REACH + _WIDE_REACH),
        ["floor", "terrain"],
    )
    cell_features = materialize(cells.join(ground, list(CELL_KEY)).drop("lowest"))
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in CLASS_GROUPS.items()
    )
    return skew_safe_join(
        points.select("*", *grid_cell_columns(_CELL_SIZE)), cell_features, CELL_KEY
    ).selectExpr(
        *POINT_KEY,
        f"CASE {when_clauses} END AS true_group",
        f"{IS_HELD_OUT} AS is_held_out",
        *[f"{sql} AS {name}" for name, sql in _FEATURES.items()],
    )


def classify_points(points: DataFrame) -> DataFrame:
    """Fit a decision tree to the labelled training points and return ``predicted_group`` for every point."""
    group_names_sql = f"array{tuple(CLASS_GROUPS)}"
    dataset = materialize(extract_point_features(points))
    label = expr(f"double(array_position({group_names_sql}, true_group) - 1) AS label")
    training_data = materialize(
        dataset.filter("true_group IS NOT NULL AND NOT is_held_out")
        .groupBy(*_FEATURES, label)
        .count()
    )
    if training_data.isEmpty():
        predictions = dataset.withColumn("prediction", lit(0.0))
    else:
        tree = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=9,
            maxBins=64,
            minWeightFractionPerNode=1e-4,
            seed=0,
        )
        model = tree.fit(
            with_feature_vector(repartition_deterministically(training_data), _FEATURES)
        )
        predictions = (
            model.setProbabilityCol("")
            .setRawPredictionCol("")
            .transform(with_feature_vector(dataset, _FEATURES))
        )
    return predictions.selectExpr(
        *POINT_KEY,
        "true_group",
        "is_held_out",
        f"{group_names_sql}[int(prediction)] AS predicted_group",
    )


def point_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label every archived point as ground, vegetation or building, and report held-out accuracy per group."""
    output_path = output_folder(spark, "classified", out_dir)
    labelled = write_table(
        classify_points(read_archive_points(spark, data_dir)), f"{output_path}/labels"
    )
    held_out = labelled.filter("is_held_out AND true_group IS NOT NULL").groupBy(
        "true_group"
    )
    write_table(
        held_out.agg(
            *to_agg_columns(
                point_count="count(*)",
                accuracy="avg(int(true_group = predicted_group))",
            )
        ),
        f"{output_path}/accuracy",
    )
    return labelled
