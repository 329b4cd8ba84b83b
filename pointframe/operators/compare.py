"""Compare two versions of the same point clouds, point by point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.expressions import to_agg_columns, double_sql, finite_sql
from pointframe.operators.skew import skew_safe_join


def point_counts(points: DataFrame) -> DataFrame:
    """Return the ``point_count`` for each ``source_id`` that has points."""
    return points.groupBy("source_id").agg(expr("count(*) AS point_count"))


def compare_clouds(
    expected: DataFrame, actual: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count the missing, extra, duplicate and moved points in ``actual`` for each cloud in either input.

    Keys must be unique in ``expected`` but may be duplicated in ``actual``. A point counts as moved if it deviates
    by more than ``tolerance`` on any axis, or if any of its coordinates is not finite.
    """
    baseline = expected.selectExpr(
        *POINT_KEY, "true AS is_known", *[f"{axis} AS old_{axis}" for axis in XYZ]
    )
    deviation = f"IF({finite_sql(*XYZ)}, greatest(abs(x - old_x), abs(y - old_y), abs(z - old_z)), NULL)"
    joined = skew_safe_join(
        actual.select(*POINT_KEY, *XYZ), baseline, POINT_KEY, "left"
    ).withColumn("gap", expr(deviation))
    key_stats = joined.groupBy(*POINT_KEY, "is_known").agg(
        *to_agg_columns(
            copies="count(*)",
            moved=f"count_if(is_known AND coalesce(gap > {double_sql(tolerance)}, true))",
            gap="max(gap)",
        )
    )
    cloud_stats = key_stats.groupBy("source_id").agg(
        *to_agg_columns(
            actual_count="sum(copies)",
            key_count="count(*)",
            known_count="count(is_known)",
            moved_count="sum(moved)",
            max_deviation="max(gap)",
        )
    )
    summary = cloud_stats.join(point_counts(expected), "source_id", "full")
    return summary.fillna(
        0, [name for name in summary.columns if name.endswith("_count")]
    ).selectExpr(
        "source_id",
        "point_count AS expected_count",
        "actual_count",
        "point_count != actual_count AS counts_differ",
        "point_count - known_count AS missing_count",
        "key_count - known_count AS extra_count",
        "actual_count - key_count AS repeat_count",
        "moved_count",
        "max_deviation",
        "point_count = known_count AND actual_count = known_count AND moved_count = 0 AS clouds_agree",
    )
