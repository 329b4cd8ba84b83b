"""DataFrame helpers for the text operators. These helpers run no Python code on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from pointframe.operators.skew import fits_broadcast


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``value`` once per row, and add or replace the columns that ``derive`` computes from it."""
    temp_column = get_unique_column_name(df, "_value")
    return (
        df.withColumn(temp_column, value)
        .withColumns(derive(col(temp_column)))
        .drop(temp_column)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is small. Otherwise joins shuffle and Spark handles skew."""
    return broadcast(df) if fits_broadcast(df) else df
