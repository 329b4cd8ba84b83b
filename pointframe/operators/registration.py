"""Align all survey pairs at once using iterative closest point (ICP) registration (Besl and McKay, 1992).

Spark matches the points and aggregates each survey pair to two means and a 3 x 3 covariance. Only these
aggregates are passed to NumPy, which computes the best-fit rotation (Kabsch, 1976).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointframe.cloud import POINT_KEY, POSITION_KEY, XYZ
from pointframe.functions.expressions import to_agg_columns
from pointframe.operators.ranking import first_per_key
from pointframe.operators.skew import skew_safe_join, fits_broadcast
from pointframe.operators.tiled_search import nearest_finder
from pointframe.runtime import extend_rows, materialize, release

PAIR_KEY = ("survey_id", "earlier_survey_id")

_TRANSFORM_COLUMNS = ("centre", "rotation", "shift")
_RANK_TOLERANCE = 1e-10


def _join_transforms(
    points: DataFrame, transforms: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Join and apply each survey's transforms. Set ``broadcast`` only after checking that they are small enough."""
    offsets = [f"({axis} - centre[{index}])" for index, axis in enumerate(XYZ)]
    rotated = [
        " + ".join(
            f"rotation[{3 * row + col}] * {offset}"
            for col, offset in enumerate(offsets)
        )
        for row in range(3)
    ]
    coords = {
        axis: F.expr(f"{axis} + ({rotated[i]} - {offsets[i]} + shift[{i}])")
        for i, axis in enumerate(XYZ)
    }
    params = transforms.select(*PAIR_KEY, *_TRANSFORM_COLUMNS)
    joined = (
        points.join(F.broadcast(params), "survey_id")
        if broadcast
        else skew_safe_join(points, params, "survey_id")
    )
    return joined.withColumns(coords)


def apply_rigid_transforms(points: DataFrame, transforms: DataFrame) -> DataFrame:
    """Rotate each survey's points about ``centre`` and translate them by ``shift``, once per earlier survey."""
    return _join_transforms(points, transforms).drop(*_TRANSFORM_COLUMNS)


def _build_queries(
    source: DataFrame, transforms: DataFrame, broadcast: bool
) -> DataFrame:
    """Apply the current transforms to the later surveys' points and key them by the earlier survey to search."""
    centres = [f"centre[{index}] AS centre_{axis}" for index, axis in enumerate(XYZ)]
    transformed = _join_transforms(source, transforms, broadcast)
    return transformed.selectExpr(
        "survey_id AS later_id",
        "earlier_survey_id AS survey_id",
        *XYZ,
        *centres,
        "copies",
    )


def _with_moments(transforms: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join each transform to the moments of its matched points, computed about its centre."""
    matches = neighbours.filter("near_x IS NOT NULL")
    source_coords, target_coords = (
        [f"({prefix}{axis} - centre_{axis})" for axis in XYZ]
        for prefix in ("", "near_")
    )

    def weighted_means_sql(exprs: list[str]) -> str:
        return f"array({', '.join(f'sum(copies * {expr}) / sum(copies)' for expr in exprs)})"

    moments = matches.groupBy(
        F.expr("later_id AS survey_id"), F.expr("survey_id AS earlier_survey_id")
    ).agg(
        *to_agg_columns(
            matched_count="sum(copies)",
            rms_distance="sqrt(sum(copies * distances2[0]) / sum(copies))",
            our_mean=weighted_means_sql(source_coords),
            their_mean=weighted_means_sql(target_coords),
            products=weighted_means_sql(
                [f"{a} * {b}" for a in target_coords for b in source_coords]
            ),
        )
    )
    return transforms.join(moments, list(PAIR_KEY), "left")


def _refine_transform(pair: dict) -> dict:
    """Compose the current transform with the best fit to its matches, or keep it if that fit is not unique."""
    if not pair["matched_count"]:
        return pair
    source_mean = np.array(pair["our_mean"])
    target_mean = np.array(pair["their_mean"])
    u, sigma, vt = np.linalg.svd(
        np.reshape(pair["products"], (3, 3)) - np.outer(target_mean, source_mean)
    )
    det_sign = np.sign(np.linalg.det(u @ vt))
    if sigma[1] + det_sign * sigma[2] <= _RANK_TOLERANCE * max(
        1, np.abs(pair["products"]).max()
    ):
        return pair
    delta_rotation = u @ np.diag([1, 1, det_sign]) @ vt
    return {
        "rotation": (delta_rotation @ np.reshape(pair["rotation"], (3, 3)))
        .ravel()
        .tolist(),
        "shift": (
            delta_rotation @ (pair["shift"] - source_mean) + target_mean
        ).tolist(),
    }


def register_surveys(
    points: DataFrame, pairs: DataFrame, radius: float, iterations: int
) -> DataFrame:
    """Estimate the rigid transform that aligns the later survey to the earlier one, for each of ``pairs``.

    A transform consists of the later survey's centroid ``centre``, a row-major ``rotation`` about it and a ``shift``.
    ``matched_count`` and ``rms_distance`` describe the matches within ``radius`` after the last iteration.
    """
    source = skew_safe_join(
        points, pairs.select("survey_id").distinct(), "survey_id", "semi"
    ).groupBy(*POSITION_KEY)
    source = materialize(source.agg(F.expr("count(*) AS copies")))
    target = skew_safe_join(
        points,
        pairs.selectExpr("earlier_survey_id AS survey_id").distinct(),
        "survey_id",
        "semi",
    )
    target = materialize(
        first_per_key(
            target.select(*POINT_KEY, *POSITION_KEY), POSITION_KEY[::-1], *POINT_KEY
        )
    )

    centre = f"array({', '.join(f'sum(copies * {axis}) / sum(copies)' for axis in XYZ)}) AS centre"
    transforms = pairs.join(
        source.groupBy("survey_id").agg(F.expr(centre)), "survey_id", "left"
    ).selectExpr(
        *PAIR_KEY,
        "coalesce(centre, array_repeat(0D, 3)) AS centre",
        "array(1D, 0, 0, 0, 1, 0, 0, 0, 1) AS rotation",
        "array_repeat(0D, 3) AS shift",
    )
    transforms = materialize(transforms)
    # The number of transforms is constant, so check the broadcast size once, using the longest possible values.
    broadcast = fits_broadcast(
        transforms.withColumns(
            dict.fromkeys(_TRANSFORM_COLUMNS, F.expr("array_repeat(-pi() / 1e9, 9)"))
        )
    )
    with nearest_finder(
        _build_queries(source, transforms, broadcast), target, radius
    ) as find_nearest:
        for _ in range(iterations):
            matched = _with_moments(
                transforms, find_nearest(_build_queries(source, transforms, broadcast))
            )
            refined = extend_rows(
                matched,
                _refine_transform,
                "rotation array<double>, shift array<double>",
                transforms.columns,
            )
            previous, transforms = transforms, materialize(refined)
            release(previous)
        final = _with_moments(
            transforms, find_nearest(_build_queries(source, transforms, broadcast))
        ).fillna({"matched_count": 0})
        result = materialize(
            final.select(*transforms.columns, "matched_count", "rms_distance")
        )
    release(source, target, transforms)
    return result
