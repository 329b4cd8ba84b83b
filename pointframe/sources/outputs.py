"""Write many point clouds to one table, partitioned or clustered so that each can be read independently."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from pointframe import storage
from pointframe.runtime import materialize, task_count, write_table

SORTED_ROWS_PER_TASK = 1_000_000


def write_per_key(
    df: DataFrame, path: str, column: str, keys: Iterable[str | int]
) -> DataFrame:
    """Write ``df`` in one pass, partitioned as ``<path>/<column>=<key>``, and return the table read back.

    Any of ``keys`` without rows gets an empty partition, so every key can be read by its path.
    """
    table = write_table(df, path, column)
    existing_names = {unquote(name) for name in storage.list_names(path)}
    for key in dict.fromkeys(keys):
        if f"{column}={key}" not in existing_names:
            df.drop(column).limit(0).write.parquet(
                f"{path}/{column}={quote(str(key), safe=' ')}"
            )
    return table


def write_clustered(
    df: DataFrame, path: str, sort_by: Sequence[str], folders: int = 0
) -> DataFrame:
    """Write ``df`` globally sorted on ``sort_by`` and return the table read back.

    Filters on the leading columns can then skip row groups using their statistics. Unlike partitioning
    by key, this scales to both millions of small keys and a single huge key. The first ``folders`` sort
    columns also become partition columns, so they should have low cardinality.
    """
    # Range partitioning samples its input, which would otherwise be computed twice.
    input_df = materialize(df)
    ranged = input_df.repartitionByRange(
        task_count(df.sparkSession, input_df.count(), SORTED_ROWS_PER_TASK), *sort_by
    )
    return write_table(ranged.sortWithinPartitions(*sort_by), path, *sort_by[:folders])
