"""Maintain an overlay of corrected and deleted points from the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.cloud import POINT_KEY
from pointframe.operators.edits import (
    IS_VALID,
    invalid_edits,
    latest_edits,
    valid_edits,
)
from pointframe.runtime import output_folder
from pointframe.sources.incremental import BatchTable, KeyedTable, partition_expr
from pointframe.sources.tables import SCHEMAS, read_table_stream
from pointframe.streaming.job import StreamJob

_OVERLAY_PARTITION = partition_expr("source_id div 256", "point_index div 100000000")


class EditOverlay(StreamJob):
    """Keeps each point's latest edit in ``overlay``. Deletes remain as tombstones so late upserts can't undo them."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = """source_id bigint, point_index bigint, edit_id bigint, edited_at timestamp_ntz,
            is_deleted boolean, x double, y double, z double, classification int"""
        self.overlay = KeyedTable(
            spark, f"{out_dir}/overlay", schema, POINT_KEY, _OVERLAY_PARTITION
        )
        self.quarantine = BatchTable(
            spark, f"{out_dir}/quarantine", SCHEMAS["point_edits"]
        )

    def prepare(self, edits: DataFrame) -> DataFrame:
        # Valid edits are idempotent, so only the few invalid ones need deduplication state.
        return edits.filter(IS_VALID).union(
            invalid_edits(edits).dropDuplicates(["edit_id"])
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, invalid_edits(batch))
        new_edits = valid_edits(batch)
        existing = self.overlay.read(
            batch_id - 1, matching=new_edits.select(*POINT_KEY)
        )
        self.overlay.upsert(batch_id, latest_edits(existing.unionByName(new_edits)))

    def result(self) -> DataFrame:
        return self.overlay.read()


def stream_point_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest valid edit for each edited point, handling late and duplicate edits."""
    job = EditOverlay(spark, output_folder(spark, "overlay", out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "point_edits"))
