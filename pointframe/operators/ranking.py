"""Rank rows within groups of any size.

A window over a whole group would sort that group in one task. Instead, each group is split into ordered,
bounded partitions. Rows are numbered within their partition, then offset by the cumulative partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from pointframe.cloud import with_block_id
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize

# Spark reuses an exchange only if its consumers read the same rows and columns. This predicate is always true,
# but it blocks predicate pushdown and column pruning.
_EXCHANGE_REUSE_BARRIER = "spark_partition_id() >= 0 OR string(struct(*)) = ''"


def with_point_rank(
    points: DataFrame, rank_col: str, per_chunk: bool = False
) -> DataFrame:
    """Add each point's zero-based rank by ``point_index`` within its cloud or chunk.

    The points are shuffled once, by block, and both the block sizes and the ranks within each block are
    computed from that shuffle. The LAS writer groups by the same key, so it needs no further shuffle.
    """
    run_key = "chunk_id" if per_chunk else "bigint(0)"
    # Adding 0 hides any existing partitioning by block; otherwise Spark would skip the shuffle and decode twice.
    blocks = (
        with_block_id(points)
        .withColumn("block_id", expr("block_id + 0"))
        .repartition("source_id", "block_id")
    )
    blocks = blocks.filter(_EXCHANGE_REUSE_BARRIER).withColumn("_run", expr(run_key))
    preceding = (
        Window.partitionBy("source_id", "_run")
        .orderBy("block_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first run can have started in an earlier block, so there is at most one offset per block.
    offsets = (
        blocks.groupBy("source_id", "block_id", "_run")
        .count()
        .withColumn("_carried", F.sum("count").over(preceding))
        .filter("_carried > 0")
        .selectExpr("source_id", "block_id", "_run AS _carried_run", "_carried")
    )
    local_rank = row_number().over(
        Window.partitionBy("block_id", "source_id", "_run").orderBy("point_index")
    )
    return (
        blocks.join(offsets.hint("shuffle_hash"), ["source_id", "block_id"], "left")
        .withColumn(
            rank_col, expr("IF(_run = _carried_run, _carried, 0) - 1") + local_rank
        )
        .select(*[column for column in points.columns if column != rank_col], rank_col)
    )


def with_sort_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add each row's zero-based rank by ``order_by`` within its ``keys`` group, along with ``group_size``.

    Range partitioning evens out any skew as long as ``order_by`` is unique within a group. The partitions
    are materialized before being counted, which keeps the numbering stable. Keys must not be null.
    """
    numbered = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partitions = numbered.groupBy(*keys, "_part").agg(
        expr("count(*) AS _size"), expr("min(_serial) AS _first")
    )
    group_window = Window.partitionBy(*keys)
    offsets = partitions.select(
        *keys,
        "_part",
        (
            F.sum("_size").over(group_window.orderBy("_part")) - expr("_size + _first")
        ).alias("_shift"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    ranked = skew_safe_join(numbered, materialize(offsets), [*keys, "_part"])
    return ranked.select(
        *df.columns, expr("_serial + _shift").alias(rank_col), "group_size"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key. Spark applies the limit before the shuffle, so hot keys are safe."""
    ranked = df.withColumn(
        "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"_place <= {count}").drop("_place")


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add an arbitrary unique bigint ID to each row, and materialize the result to keep the IDs stable."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))
