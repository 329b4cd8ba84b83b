"""Sessionize each sensor's frames into drives as they arrive.

The state table (``stretches``) stores segments rather than frames. A segment holds a drive's time span and one
contiguous range of its frame numbers. Merged segments are themselves segments, so a late frame can merge two
drives or fill a gap in the frame numbers, and the result does not depend on how the frames were batched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pointframe.functions.expressions import to_agg_columns, epoch_micros_sql
from pointframe.runtime import materialize, output_folder
from pointframe.sources.incremental import KeyedTable, partition_expr
from pointframe.sources.tables import read_table_stream
from pointframe.streaming.job import StreamJob

SESSION_GAP = "INTERVAL 30 SECONDS"

_PART_MICROS, _PART_FRAMES = 3_600_000_000, 4096
_SENSOR_PARTITION = partition_expr("sensor_id div 16")
_DRIVE_KEY = ["sensor_id", "started_at"]
_DRIVE_SCHEMA = """sensor_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
    frame_count bigint, point_count bigint"""
_COUNT_AGGREGATES = {
    "frame_count": "sum(frame_count)",
    "point_count": "sum(point_count)",
}


def _with_merged_interval_bounds(
    df: DataFrame, keys: Sequence[str], start: str, end: str, gap: str
) -> DataFrame:
    """Group intervals at most ``gap`` apart and set each row's ``start`` and ``end`` to its group's bounds."""
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = expr(f"IF({start} - _reached <= {gap}, NULL, {start})")
    groups = (
        df.withColumn("_reached", prev_max_end)
        .withColumn(start, F.max(group_start).over(window))
        .drop("_reached")
    )
    return groups.withColumn(end, F.max(end).over(Window.partitionBy(*keys, start)))


def merge_drive_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessionize segments into drives per ``keys``, then merge each drive's contiguous frame number ranges."""
    drives = _with_merged_interval_bounds(
        segments, keys, "started_at", "ended_at", SESSION_GAP
    )
    ranges = _with_merged_interval_bounds(
        drives, [*keys, "started_at"], "first_no", "last_no", "1"
    )
    return ranges.groupBy(*keys, "started_at", "ended_at", "first_no", "last_no").agg(
        *to_agg_columns(**_COUNT_AGGREGATES)
    )


def _aggregate_drives(segments: DataFrame) -> DataFrame:
    missing_sql = "max(last_no) - min(first_no) + 1 - sum(last_no - first_no + 1)"
    return segments.groupBy(*_DRIVE_KEY, "ended_at").agg(
        *to_agg_columns(**_COUNT_AGGREGATES, lost_frames=missing_sql)
    )


class DriveSessions(StreamJob):
    """Incrementally updates ``drives``. A batch rewrites only the drives within the session gap of its time range."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        segment_schema = f"{_DRIVE_SCHEMA}, first_no bigint, last_no bigint"
        self.stretches = KeyedTable(
            spark,
            f"{out_dir}/stretches",
            segment_schema,
            [*_DRIVE_KEY, "first_no"],
            _SENSOR_PARTITION,
        )
        drive_schema = f"{_DRIVE_SCHEMA}, lost_frames bigint"
        self.drives = KeyedTable(
            spark, f"{out_dir}/drives", drive_schema, _DRIVE_KEY, _SENSOR_PARTITION
        )

    def prepare(self, frames: DataFrame) -> DataFrame:
        return frames.selectExpr(
            "frame_id",
            "sensor_id",
            f"xxhash64({epoch_micros_sql('captured_at')} div {_PART_MICROS}, frame_no div {_PART_FRAMES}) AS part",
            "captured_at AS started_at",
            "captured_at AS ended_at",
            "frame_no AS first_no",
            "frame_no AS last_no",
            "1L AS frame_count",
            "coalesce(array_size(xyz), 0L) AS point_count",
        ).dropDuplicates(["frame_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-merge small buckets in parallel to avoid skew, so no task sorts all the frames of a busy sensor.
        new_segments = merge_drive_segments(batch, ["sensor_id", "part"]).drop("part")
        spans = batch.groupBy("sensor_id").agg(
            *to_agg_columns(earliest="min(started_at)", latest="max(ended_at)")
        )
        existing = self.stretches.read(batch_id - 1, matching=spans.select("sensor_id"))
        within_gap = f"earliest - ended_at <= {SESSION_GAP} AND started_at - latest <= {SESSION_GAP}"
        affected = materialize(
            existing.join(spans, "sensor_id")
            .filter(within_gap)
            .select(*existing.columns)
        )
        merged = materialize(
            merge_drive_segments(affected.unionByName(new_segments), ["sensor_id"])
        )
        self.stretches.upsert(batch_id, merged, replacing=affected)
        self.drives.upsert(
            batch_id, _aggregate_drives(merged), replacing=affected.select(*_DRIVE_KEY)
        )

    def result(self) -> DataFrame:
        return self.drives.read()


def stream_drive_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each sensor's drives, split at gaps of over 30 seconds, with the number of missing frames in each."""
    job = DriveSessions(spark, output_folder(spark, "drives", out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "sensor_frames"))
