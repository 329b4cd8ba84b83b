"""Load delivered files into point tables. Runs are idempotent and safe to interrupt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from pointframe.cloud import XYZ
from pointframe.functions.expressions import to_agg_columns
from pointframe.jobs.files.audit import (
    QUARANTINE_SCHEMA,
    get_unreadable_files,
    clear_readable_file_bytes,
)
from pointframe.jobs.inputs import as_file_table, deliveries_from_listing
from pointframe.operators.ranking import first_per_key
from pointframe.operators.skew import skew_safe_join
from pointframe.runtime import materialize, output_folder, scratch_scope
from pointframe.sources.incremental import BatchTable, PartitionedTable
from pointframe.sources.las.headers import IS_READABLE, Paths, list_files
from pointframe.sources.las.layout import ATTRIBUTES
from pointframe.sources.las.reader import read_points
from pointframe.sources.tables import read_table

TABLE_POINTS_PER_CHUNK = 1000
POINTS_PER_PART = 50_000_000
TABLE_ATTRIBUTES = (
    "intensity",
    "return_number",
    "number_of_returns",
    "classification",
    "withheld",
    "scan_angle",
    "flight_line",
    "gps_time",
    "red",
    "green",
    "blue",
)

_LEDGER_SCHEMA = "file_id bigint, file_path string, delivered_at timestamp_ntz, verdict string, part bigint"


def _get_latest_per_path(ledger: DataFrame) -> DataFrame:
    return first_per_key(
        ledger.filter(IS_READABLE), ["file_path"], desc("delivered_at"), desc("file_id")
    )


class DeliveryTable:
    """A table of points from delivered files, with a ledger of the files already processed.

    A load writes its points and quarantine first and commits its ledger entries last, and only committed
    loads are visible to readers. This makes loads atomic and ensures no file is ingested twice.
    With ``newest_only``, each path keeps only the points of its latest readable delivery. Files are stored in
    partitions of about ``POINTS_PER_PART`` points, and a load rewrites only those containing a file it supersedes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        newest_only: bool = False,
        attributes: Sequence[str] = TABLE_ATTRIBUTES,
    ):
        self.newest_only = newest_only
        self.attributes = attributes
        columns = [f"{name} bigint" for name in ("file_id", "point_index", "chunk_id")]
        columns += [f"{axis} double" for axis in XYZ] + [
            f"{name} {ATTRIBUTES[name]}" for name in attributes
        ]
        table_args = (spark, f"{path}/points", ", ".join(columns))
        self._points = (
            PartitionedTable(*table_args, "part")
            if newest_only
            else BatchTable(*table_args)
        )
        self._quarantine = BatchTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self._ledger = BatchTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    @scratch_scope()
    def load(self, deliveries: DataFrame) -> None:
        """Ingest a batch of ``las_files`` rows. Batches may arrive in any order and may overlap."""
        batch_id = self._points.next_batch_id()
        existing_entries = self.ledger()
        files = as_file_table(deliveries.join(existing_entries, "file_id", "anti"))
        # Materialize so the ledger and the quarantine share a single scan of the file bytes.
        scanned = materialize(
            clear_readable_file_bytes(files).select(
                *self._quarantine.schema.names, "point_count"
            )
        )
        total_points = (
            scanned.filter(IS_READABLE).selectExpr("sum(point_count)").first()[0]
            if self.newest_only
            else None
        )
        partition_id = expr(
            f"{batch_id << 32}L + pmod(xxhash64(file_id), {(total_points or 0) // POINTS_PER_PART + 1})"
        )
        new_entries = scanned.withColumn("part", partition_id).select(
            *existing_entries.columns
        )
        stale_partitions = set()
        if self.newest_only:
            latest_files = materialize(
                _get_latest_per_path(new_entries.union(existing_entries)).select(
                    "file_id", "part"
                )
            )
            stale_partitions = self._points.parts_of(
                _get_latest_per_path(existing_entries).join(
                    latest_files, "file_id", "anti"
                )
            )
            points = self._decode(files.join(latest_files, "file_id"), carry=["part"])
            if stale_partitions:
                existing_points = self._points.read_parts(
                    self._ledger.batches(), stale_partitions
                )
                points = points.unionByName(
                    skew_safe_join(
                        existing_points,
                        latest_files.filter(col("part").isin(stale_partitions)),
                        "file_id",
                    )
                )
            self._points.append(batch_id, points, replaces=stale_partitions)
        else:
            self._points.append(batch_id, self._decode(files))
        self._quarantine.append(batch_id, get_unreadable_files(scanned))
        self._ledger.append(batch_id, new_entries)
        if stale_partitions:
            self._points.discard_replaced(self._ledger.batches(), stale_partitions)

    def _decode(self, files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        points = read_points(
            files.filter(IS_READABLE), TABLE_POINTS_PER_CHUNK, self.attributes, carry
        )
        return points.withColumnRenamed("source_id", "file_id").drop("block_id")

    def load_paths(self, paths: Paths) -> None:
        """Ingest files, directories or glob patterns. Large files are read in parallel by multiple tasks."""
        self.load(deliveries_from_listing(list_files(self._ledger.spark, paths)))

    def ledger(self) -> DataFrame:
        return self._ledger.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read_batches(self._ledger.batches())

    def points(self) -> DataFrame:
        return self._points.read_batches(self._ledger.batches())


def las_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every readable delivery, with its attributes, into one point table. Reruns add only new files."""
    table = DeliveryTable(spark, output_folder(spark, "delivered", out_dir))
    table.load(read_table(spark, data_dir, "las_files"))
    return table.points()


def summarise_paths(table: DeliveryTable) -> DataFrame:
    """Return each path's latest version, number of readable versions, and stored point count and z range."""
    readable = table.ledger().filter(IS_READABLE)
    versions = readable.groupBy("file_path").agg(
        *to_agg_columns(
            newest="max(struct(delivered_at, file_id))", version_count="count(*)"
        )
    )
    point_stats = (
        table.points()
        .groupBy("file_id")
        .agg(*to_agg_columns(point_count="count(*)", min_z="min(z)", max_z="max(z)"))
    )
    return (
        versions.select("file_path", "newest.*", "version_count")
        .join(point_stats, "file_id", "left")
        .fillna({"point_count": 0})
        .select(
            "file_path",
            "file_id",
            "delivered_at",
            "version_count",
            "point_count",
            "min_z",
            "max_z",
        )
    )


def las_redelivery_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into a point table by path, in two batches split at the median delivery time."""
    table = DeliveryTable(
        spark, output_folder(spark, "current", out_dir), newest_only=True
    )
    deliveries = read_table(spark, data_dir, "las_files")
    median_delivered_at = deliveries.selectExpr(
        "string(percentile_approx(delivered_at, 0.5))"
    ).first()[0]
    is_older = col("delivered_at") <= lit(median_delivered_at).cast("timestamp_ntz")
    table.load(deliveries.filter(is_older))
    table.load(deliveries.filter(~is_older))
    return summarise_paths(table)
