"""Per-point neighbourhood features: statistical outlier detection, surface normals and shape descriptors."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from pointframe.cloud import POSITION_KEY, XYZ
from pointframe.functions.expressions import double_sql
from pointframe.operators.skew import skew_safe_join
from pointframe.operators.tiled_search import with_moments, with_nearest
from pointframe.runtime import materialize

SHAPE_COLUMNS = ("planarity", "curvature", "normal_x", "normal_y", "normal_z")

_LEAST_NEIGHBOURS = 4
_LEAST_EIGEN_GAP = 1e-4
_LEAST_COMPONENT = 1e-6


def with_outlier_flag(points: DataFrame, k: int, stddev_multiplier: float) -> DataFrame:
    """Add ``mean_distance`` to the ``k`` nearest other points, and an ``is_outlier`` flag.

    An outlier's ``mean_distance`` is more than ``stddev_multiplier`` standard deviations above the survey mean.
    """
    # Each point's first match is itself, at distance 0.
    nearest = with_nearest(points, points.select(*POSITION_KEY), math.inf, k + 1)
    distance_sum = " + ".join(
        f"coalesce(sqrt(get(distances2, {index})), 0)" for index in range(1, k + 1)
    )
    mean_distances = materialize(
        nearest.selectExpr(
            *points.columns,
            f"try_divide({distance_sum}, size(distances2) - 1) AS mean_distance",
        )
    )
    # The last term prevents rounding errors from flagging outliers when all distances are equal.
    threshold = f"avg(mean_distance) + {double_sql(stddev_multiplier)} * stddev_pop(mean_distance) + 1e-12D * avg(mean_distance)"
    thresholds = materialize(
        mean_distances.groupBy("survey_id").agg(expr(f"{threshold} AS _limit"))
    )
    flag = "coalesce(mean_distance > _limit, false) AS is_outlier"
    return skew_safe_join(mean_distances, thresholds, "survey_id").selectExpr(
        *points.columns, "mean_distance", flag
    )


def _compute_shape_features(count: pa.Array, *covariances: pa.Array) -> pa.Array:
    matrices = np.zeros((len(count), 3, 3))
    matrices[:, *np.triu_indices(3)] = np.column_stack(covariances)
    eigenvalues, eigenvectors = np.linalg.eigh(matrices, UPLO="U")
    eig_min, eig_mid, eig_max = np.maximum(eigenvalues, 0).T
    is_degenerate = (count.to_numpy() < _LEAST_NEIGHBOURS) | (
        eig_mid - eig_min < _LEAST_EIGEN_GAP
    )
    eig_max = np.where(is_degenerate, 1, eig_max)
    normal = eigenvectors[:, :, 0].T
    sign = np.sign(
        np.select(list(np.abs(normal[::-1]) > _LEAST_COMPONENT), list(normal[::-1]))
    )
    columns = [
        (eig_mid - eig_min) / eig_max,
        eig_min / (eig_min + eig_mid + eig_max),
        *(normal * sign),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column.copy(), mask=is_degenerate) for column in columns],
        SHAPE_COLUMNS,
    )


def with_surface_normals(points: DataFrame, radius: float) -> DataFrame:
    """Add ``neighbour_count`` and ``SHAPE_COLUMNS``, from the covariance of the points within ``radius``.

    Normals are oriented upward where possible. Shape features are null if neighbours are too few or nearly collinear.
    Moments are computed relative to the point itself to avoid losing precision with large coordinates.
    """
    covariances = [
        expr(f"(sum_{a}{b} - sum_{a} * sum_{b} / neighbour_count) / neighbour_count")
        for a, b in combinations_with_replacement(XYZ, 2)
    ]
    shape_udf = arrow_udf(
        _compute_shape_features, ", ".join(f"{name} double" for name in SHAPE_COLUMNS)
    )
    features = with_moments(points, radius).withColumn(
        "shape", shape_udf("neighbour_count", *covariances)
    )
    return features.selectExpr(
        *points.columns, "bigint(neighbour_count) AS neighbour_count", "shape.*"
    )
