"""Unsupervised land cover classification."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pointframe.functions.classes import NOT_NOISE
from pointframe.functions.expressions import double_sql
from pointframe.jobs.inputs import read_archive_points
from pointframe.jobs.learning.training import (
    repartition_deterministically,
    with_feature_vector,
)
from pointframe.operators.rasters import rasterise
from pointframe.runtime import cached, materialize

CELL_SIZE, LEAST_CELL_POINTS = 5, 10
NUM_CLUSTERS = 4
NUM_KMEANS_RUNS = 3

_FEATURES = {
    "z_span": "max(z) - min(z)",
    "multi_share": "avg(int(number_of_returns > 1))",
    "mean_intensity": "avg(intensity)",
}


def land_cover_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster 5 m cells into four types by height range, multi-return ratio and intensity (best of 3 k-means runs)."""
    cells = rasterise(
        read_archive_points(spark, data_dir).filter(NOT_NOISE),
        CELL_SIZE,
        points="count(*)",
        **_FEATURES,
    )
    cells = materialize(cells.filter(f"points >= {LEAST_CELL_POINTS}").drop("points"))
    # Round to single precision to remove differences caused by partition aggregation order.
    stddevs = cells.selectExpr(
        *[f"float(stddev_pop({name}))" for name in _FEATURES]
    ).first()
    scaled_features = {
        f"scaled_{name}": expr(f"{name} / {double_sql(stddev)}")
        for name, stddev in zip(_FEATURES, stddevs)
        if stddev
    }
    if not scaled_features:
        return cells.withColumn("cover_type", lit(0))
    standardised = cells.withColumns(scaled_features)
    with cached(
        with_feature_vector(
            repartition_deterministically(standardised.select(*scaled_features)),
            scaled_features,
        )
    ) as training_data:
        models = [
            KMeans(k=NUM_CLUSTERS, maxIter=50, tol=0.005, seed=seed).fit(training_data)
            for seed in range(NUM_KMEANS_RUNS)
        ]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    return best_model.transform(
        with_feature_vector(standardised, scaled_features)
    ).selectExpr(*cells.columns, "prediction AS cover_type")
