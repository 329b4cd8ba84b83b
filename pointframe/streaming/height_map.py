"""Join the frame and pose streams into a live height map.

A pose can arrive long after its frame and supersede the older pose that was used to transform that frame.
A minimum can't be retracted from an aggregate, so the job stores each frame's contribution to each cell. Each batch
transforms its new frames and those affected by its new poses, then re-aggregates only the cells that changed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from pointframe.functions.expressions import to_agg_columns, epoch_micros_sql
from pointframe.operators.poses import (
    MAX_POSE_GAP_MICROS,
    latest_poses,
    transform_to_map_frame,
    valid_poses,
)
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, output_folder
from pointframe.sources.incremental import KeyedTable, PartitionedTable, partition_expr
from pointframe.sources.tables import SCHEMAS, read_table_stream
from pointframe.streaming.job import StreamJob

CELL_SIZE = 5

_MAX_TIME_FILTERS = 32
_CELL_KEY = ["cell_x", "cell_y"]
_CELL_PARTITION = partition_expr("cell_x div 8192", "cell_y div 8192")
_CELL_SCHEMA = """cell_x bigint, cell_y bigint,
    point_count bigint, min_z double, max_z double, last_seen_at timestamp_ntz"""


def _get_time_buckets(df: DataFrame, time_col: str, *offsets: int) -> DataFrame:
    """Return the distinct (sensor_id, tick) buckets at the given offsets. Each spans the maximum pose gap."""
    shifted_sql = ", ".join(
        f"{epoch_micros_sql(time_col)} + {offset * MAX_POSE_GAP_MICROS}"
        for offset in offsets
    )
    instants_df = df.selectExpr(
        "sensor_id", f"explode(array({shifted_sql})) AS instant"
    )
    return instants_df.selectExpr(
        "sensor_id", f"instant div {MAX_POSE_GAP_MICROS} AS tick"
    ).distinct()


def _partition_by_day(time_col: str) -> str:
    return partition_expr(f"date({time_col})")


def _get_affected_time_ranges(batch_df: DataFrame) -> list[Row]:
    """Return each daily partition that a batch can affect, with its ``first`` and ``last`` affected timestamps.

    The margin is twice the maximum pose gap: a new pose can affect a frame whose own pose is one more gap away.
    """
    event_time = "coalesce(captured_at, measured_at)"
    margin = f"INTERVAL {2 * MAX_POSE_GAP_MICROS} MICROSECONDS"
    bounds_df = batch_df.selectExpr(
        f"{event_time} - {margin} AS first", f"{event_time} + {margin} AS last"
    )
    by_day = bounds_df.withColumn("end", explode(array("first", "last"))).groupBy(
        expr(f"{_partition_by_day('end')} AS part")
    )
    return by_day.agg(
        *to_agg_columns(first="string(min(first))", last="string(max(last))")
    ).collect()


def _read_time_ranges(
    table: PartitionedTable, time_col: str, batch_id: int, time_ranges: list[Row]
) -> DataFrame:
    """Read only the ranges' daily partitions, so a late row doesn't trigger a scan of every day in between."""
    predicates = (
        expr(
            f"{time_col} BETWEEN TIMESTAMP_NTZ '{row.first}' AND TIMESTAMP_NTZ '{row.last}'"
        )
        for row in time_ranges
    )
    df = table.read_parts(table.batches(batch_id), {row.part for row in time_ranges})
    return (
        df.filter(reduce(or_, predicates, lit(False)))
        if len(time_ranges) <= _MAX_TIME_FILTERS
        else df
    )


class HeightMap(StreamJob):
    """Incrementally updates ``cells`` from all vehicles, whether a frame or its pose arrives first."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.frames = PartitionedTable(
            spark,
            f"{out_dir}/frames",
            SCHEMAS["sensor_frames"],
            _partition_by_day("captured_at"),
        )
        self.poses = PartitionedTable(
            spark,
            f"{out_dir}/poses",
            SCHEMAS["sensor_poses"],
            _partition_by_day("measured_at"),
        )
        contribution_schema = f"frame_id bigint, {_CELL_SCHEMA}"
        contribution_key = ["frame_id", "last_seen_at", *_CELL_KEY]
        # Store the per-frame contributions twice: partitioned for lookup by location and by frame timestamp.
        self.shares = KeyedTable(
            spark,
            f"{out_dir}/shares",
            contribution_schema,
            contribution_key,
            _CELL_PARTITION,
        )
        self.footprints = KeyedTable(
            spark,
            f"{out_dir}/footprints",
            contribution_schema,
            contribution_key,
            _partition_by_day("last_seen_at"),
        )
        self.cells = KeyedTable(
            spark, f"{out_dir}/cells", _CELL_SCHEMA, _CELL_KEY, _CELL_PARTITION
        )

    def prepare(self, frames_df: DataFrame, poses_df: DataFrame) -> DataFrame:
        return frames_df.dropDuplicates(["frame_id"]).unionByName(
            valid_poses(poses_df), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_frames_df = batch_df.filter("frame_id IS NOT NULL")
        new_poses_df = batch_df.filter("frame_id IS NULL")
        self.frames.append(batch_id, new_frames_df)
        self.poses.append(batch_id, new_poses_df)
        time_ranges = _get_affected_time_ranges(batch_df)
        frames_df = _read_time_ranges(self.frames, "captured_at", batch_id, time_ranges)
        poses_df = _read_time_ranges(self.poses, "measured_at", batch_id, time_ranges)
        affected_buckets_df = materialize(
            _get_time_buckets(new_frames_df, "captured_at", 0).union(
                _get_time_buckets(new_poses_df, "measured_at", 0, 1)
            )
        )
        frames_df = frames_df.withColumn(
            "tick", expr(f"{epoch_micros_sql('captured_at')} div {MAX_POSE_GAP_MICROS}")
        )
        frames_df = skew_safe_join(
            frames_df, affected_buckets_df, ["sensor_id", "tick"], "semi"
        )
        cell_cols = [
            expr(f"floor(map_{axis} / {CELL_SIZE}) AS cell_{axis}") for axis in "xy"
        ]
        map_points_df = transform_to_map_frame(
            frames_df, materialize(latest_poses(frames_df, poses_df))
        )
        contributions_df = map_points_df.groupBy("frame_id", *cell_cols).agg(
            *to_agg_columns(
                point_count="count(*)",
                min_z="min(map_z)",
                max_z="max(map_z)",
                last_seen_at="max(captured_at)",
            )
        )
        contributions_df = materialize(contributions_df)
        affected_frames_df = frames_df.selectExpr(
            "frame_id", "captured_at AS last_seen_at"
        )
        stale_df = self.footprints.read(batch_id - 1, matching=affected_frames_df)
        for table in (self.shares, self.footprints):
            table.upsert(batch_id, contributions_df, replacing=stale_df)

        changed_cells_df = (
            self.shares.changed_keys(batch_id).select(*_CELL_KEY).distinct()
        )
        totals_df = (
            self.shares.read(batch_id, matching=changed_cells_df)
            .groupBy(*_CELL_KEY)
            .agg(
                *to_agg_columns(
                    point_count="sum(point_count)",
                    min_z="min(min_z)",
                    max_z="max(max_z)",
                    last_seen_at="max(last_seen_at)",
                )
            )
        )
        self.cells.upsert(batch_id, totals_df, replacing=changed_cells_df)

    def result(self) -> DataFrame:
        return self.cells.read()


def stream_height_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a 5 m height map from all vehicles, transforming each frame by its sensor's latest pose within a second."""
    job = HeightMap(spark, output_folder(spark, "height-map", out_dir))
    return job.catch_up(
        *(
            read_table_stream(spark, data_dir, name)
            for name in ("sensor_frames", "sensor_poses")
        )
    )
