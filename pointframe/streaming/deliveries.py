"""Convert LAS files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.functions.expressions import to_agg_columns
from pointframe.jobs.files.audit import QUARANTINE_SCHEMA, get_unreadable_files
from pointframe.jobs.inputs import as_file_table
from pointframe.plans.standard import reproject_and_thin
from pointframe.runtime import output_folder
from pointframe.sources.incremental import BatchTable
from pointframe.sources.las.headers import IS_READABLE
from pointframe.sources.las.reader import read_points
from pointframe.sources.tables import read_table_stream
from pointframe.streaming.job import StreamJob

POINTS_PER_CHUNK = 1000


class LasConversion(StreamJob):
    """Shifts, filters and thins each readable file into ``points``, and quarantines unreadable files."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.points = BatchTable(
            spark,
            f"{out_dir}/points",
            "file_id bigint, point_index bigint, x double, y double, z double",
        )
        self.quarantine = BatchTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
        self.files = BatchTable(
            spark,
            f"{out_dir}/files",
            "file_id bigint, is_readable boolean, input_count bigint",
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return as_file_table(deliveries)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        thinned = reproject_and_thin(
            read_points(batch.filter(IS_READABLE), POINTS_PER_CHUNK)
        )
        self.points.append(batch_id, thinned.withColumnRenamed("source_id", "file_id"))
        self.quarantine.append(batch_id, get_unreadable_files(batch))
        input_stats = batch.selectExpr(
            "file_id",
            f"{IS_READABLE} AS is_readable",
            "IF(is_readable, point_count, NULL) AS input_count",
        )
        self.files.append(batch_id, input_stats)

    def result(self) -> DataFrame:
        output_stats = (
            self.points.read()
            .groupBy("file_id")
            .agg(
                *to_agg_columns(
                    output_count="count(*)", mean_z="avg(z)", max_z="max(z)"
                )
            )
        )
        return (
            self.files.read()
            .join(output_stats, "file_id", "left")
            .fillna({"output_count": 0})
        )


def stream_las_convert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming file's thinned points to a table and return per-file input and output statistics."""
    job = LasConversion(spark, output_folder(spark, "converted", out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "las_files"))
