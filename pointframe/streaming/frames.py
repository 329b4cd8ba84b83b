"""Thin vehicle scans and compute sensor metrics as frames arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.cloud import XYZ
from pointframe.functions.expressions import (
    to_agg_columns,
    finite_sql,
    squared_length_sql,
)
from pointframe.plans.stages import run_stages
from pointframe.runtime import output_folder
from pointframe.sources.arrays import from_array_column
from pointframe.sources.incremental import BatchTable, KeyedTable, partition_expr
from pointframe.sources.tables import SCHEMAS, read_table_stream
from pointframe.streaming.job import StreamJob

POINTS_PER_CHUNK = 100
CROP_AND_THIN_STAGES = (
    "filter=-20,-10,-1.5,20,10,3",
    "decimate=2",
    "translate=0,0,1.8",
)
IS_LATE = "received_at - captured_at > INTERVAL 10 MINUTES"


class FrameThinning(StreamJob):
    """Deduplicates, crops and thins frames, and appends the result to ``points``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = """frame_id bigint, point_index bigint, sensor_id bigint, captured_at timestamp_ntz,
            x double, y double, z double"""
        self.points = BatchTable(spark, f"{out_dir}/points", schema)

    def prepare(self, frames: DataFrame) -> DataFrame:
        return frames.select(
            "frame_id", "sensor_id", "captured_at", "xyz"
        ).dropDuplicates(["frame_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        thinned = run_stages(
            from_array_column(batch, "frame_id", "xyz", POINTS_PER_CHUNK),
            CROP_AND_THIN_STAGES,
        )
        self.points.append(batch_id, thinned.withColumnRenamed("source_id", "frame_id"))

    def result(self) -> DataFrame:
        return self.points.read()


class FrameWindows(StreamJob):
    """Maintains per-sensor, per-minute counts in ``windows`` and routes frames over ten minutes late to ``late``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = """sensor_id bigint, window_start timestamp_ntz,
            frame_count bigint, point_count bigint, valid_count bigint, nearest_range double"""
        day_partition = partition_expr("date(window_start)")
        self.windows = KeyedTable(
            spark,
            f"{out_dir}/windows",
            schema,
            ["sensor_id", "window_start"],
            day_partition,
        )
        self.late = BatchTable(spark, f"{out_dir}/late", SCHEMAS["sensor_frames"])

    def prepare(self, frames: DataFrame) -> DataFrame:
        return frames.dropDuplicates(["frame_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.late.append(batch_id, batch.filter(IS_LATE))
        coords = [f"p.{axis}" for axis in XYZ]
        ranges_sql = f"transform(filter(xyz, p -> {finite_sql(*coords)}), p -> sqrt({squared_length_sql(coords)}))"
        frame_stats = (
            batch.filter(f"NOT ({IS_LATE})")
            .selectExpr("*", f"{ranges_sql} AS ranges")
            .selectExpr(
                "sensor_id",
                "captured_at - make_dt_interval(0, 0, 0, extract(SECOND FROM captured_at)) AS window_start",
                "1L AS frame_count",
                "coalesce(array_size(xyz), 0L) AS point_count",
                "coalesce(array_size(ranges), 0L) AS valid_count",
                "array_min(ranges) AS nearest_range",
            )
        )
        existing = self.windows.read(
            batch_id - 1, matching=frame_stats.select(*self.windows.keys)
        )
        sums = {
            name: f"sum({name})"
            for name in ("frame_count", "point_count", "valid_count")
        }
        grouped = existing.unionByName(frame_stats).groupBy(*self.windows.keys)
        self.windows.upsert(
            batch_id,
            grouped.agg(*to_agg_columns(**sums, nearest_range="min(nearest_range)")),
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_frame_chain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Crop and thin incoming scans into a point table, dropping duplicate frames."""
    job = FrameThinning(spark, output_folder(spark, "frame-points", out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "sensor_frames"))


def stream_frame_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return frame, point and valid point counts and the nearest obstacle range per sensor and one-minute window."""
    job = FrameWindows(spark, output_folder(spark, "frame-windows", out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "sensor_frames"))
