"""Prepare input data for reproducible model training."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def with_feature_vector(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib estimators expect."""
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(df)


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Hash-partition by all columns and sort within partitions, so the layout depends only on the data.

    MLlib seeds its sampling per partition, so a reproducible model needs fixed partitioning and row order
    as well as a fixed seed.
    """
    num_partitions = max(_MIN_TASKS, math.ceil(df.count() / _ROWS_PER_TASK))
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
