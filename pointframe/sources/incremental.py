"""Incremental Parquet tables, written in batches so that an interrupted job can resume.

Each attempt at a batch writes to its own directory, and is committed only once Spark writes the
``_SUCCESS`` marker there. Batch writes are therefore atomic and idempotent.
Each table supports one writer at a time, and a writer only deletes directories that it wrote itself.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections import defaultdict
from collections.abc import Collection, Container, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from pointframe import storage
from pointframe.operators.ranking import first_per_key
from pointframe.operators.skew import skew_safe_join

MAX_HASH_PARTITIONS = 1024

_PART, _REPLACES = "part", "_replaces.json"


def _batch_ids_through(max_batch_id: int | None) -> range:
    return range(sys.maxsize if max_batch_id is None else max_batch_id + 1)


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = storage.qualify(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._complete: dict[int, str] = {}
        self._written_here: set[int] = set()

    def batches(self, max_batch_id: int | None = None) -> dict[int, str]:
        """Return the directory of each committed batch up to and including ``max_batch_id``.

        The directory listing is skipped if this instance wrote that batch or the previous one.
        """
        if max_batch_id is None or not self._written_here & {
            max_batch_id - 1,
            max_batch_id,
        }:
            for name in storage.list_names(self.path):
                match = re.fullmatch(r"batch-(\d+)-\w+", name)
                if (
                    match
                    and int(match[1]) not in self._complete
                    and storage.exists(f"{self.path}/{name}/_SUCCESS")
                ):
                    self._complete[int(match[1])] = f"{self.path}/{name}"
        return {
            batch_id: batch_dir
            for batch_id, batch_dir in self._complete.items()
            if batch_id in _batch_ids_through(max_batch_id)
        }

    def next_batch_id(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(
        self, batch_id: int, rows: DataFrame, **options: Collection[int]
    ) -> None:
        """Write ``rows`` as the given batch. If it is already committed, return without evaluating ``rows``."""
        if batch_id in self.batches(batch_id):
            return
        batch_dir = f"{self.path}/batch-{batch_id:08d}-{uuid.uuid4().hex}"
        self._write(rows, batch_dir, **options)
        if not storage.exists(f"{batch_dir}/_SUCCESS"):
            raise OSError(
                f"Spark wrote {batch_dir}, but it can't be found there; is that storage shared?"
            )
        self._complete[batch_id] = batch_dir
        self._written_here.add(batch_id)

    def _typed(self) -> list[str]:
        return [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        ]

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        _write_with_marker(rows.selectExpr(*self._typed()), batch_dir)

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_batches(self, batch_ids: Container[int]) -> DataFrame:
        return self._read(
            batch_dir
            for batch_id, batch_dir in self.batches().items()
            if batch_id in batch_ids
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(_batch_ids_through(None))

    def latest(self) -> DataFrame:
        """Read only the latest committed batch, for tables in which each batch is a full snapshot."""
        return self.read_batches([self.next_batch_id() - 1])


def _write_with_marker(rows: DataFrame, path: str, *partition_by: str) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def publish_version(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the next version at ``path`` and read it back. The previous version is current until commit."""
    versions = BatchTable(rows.sparkSession, path, rows.schema)
    versions.append(versions.next_batch_id(), rows)
    return versions.latest()


def partition_expr(*key_exprs: str) -> str:
    """Return SQL that hashes the given SQL expressions, such as a day or a map tile, to a partition id."""
    return f"pmod(xxhash64({', '.join(key_exprs)}), {MAX_HASH_PARTITIONS})"


class PartitionedTable(BatchTable):
    """A table partitioned by the SQL expression ``part``, so that reads can prune partitions.

    A batch adds a segment to each partition that it has rows for. ``append(..., replaces=partitions)`` overwrites
    those partitions: the batch holds their full contents, and their earlier segments are no longer read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, part: str
    ):
        super().__init__(spark, path, schema)
        self.part = part
        self._layouts: dict[int, tuple[set[int], set[int]]] = {}

    def _write(
        self, rows: DataFrame, batch_dir: str, replaces: Collection[int] = ()
    ) -> None:
        with storage.open_output(f"{batch_dir}/{_REPLACES}") as file:
            file.write(json.dumps(sorted(replaces)).encode())
        partitioned = rows.selectExpr(*self._typed(), f"{self.part} AS {_PART}")
        _write_with_marker(partitioned.hint("rebalance", _PART), batch_dir, _PART)

    def layout(self, batch_id: int) -> tuple[set[int], set[int]]:
        """Return the partitions that a committed batch has rows for, and those that it replaces."""
        if batch_id not in self._layouts:
            batch_dir = self._complete[batch_id]
            partition_specs = (
                name.split("=")
                for name in storage.list_names(batch_dir)
                if name.startswith(f"{_PART}=")
            )
            with storage.open_input(f"{batch_dir}/{_REPLACES}") as file:
                self._layouts[batch_id] = {
                    int(partition) for _, partition in partition_specs
                }, set(json.loads(file.read()))
        return self._layouts[batch_id]

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition ids that ``rows`` map to."""
        return {row[0] for row in rows.selectExpr(self.part).distinct().collect()}

    def segments(
        self, batch_ids: Iterable[int], partitions: set[int] | None = None
    ) -> dict[int, list[str]]:
        """Return the live segment paths after the given committed batches, for each of ``partitions`` (default all)."""
        segment_paths, resolved = defaultdict(list), set()
        for batch_id in sorted(batch_ids, reverse=True):
            if partitions is not None and partitions <= resolved:
                break
            present, replaced = self.layout(batch_id)
            for partition in (
                present if partitions is None else present & partitions
            ) - resolved:
                segment_paths[partition].append(self._segment(batch_id, partition))
            resolved |= replaced
        return segment_paths

    def _segment(self, batch_id: int, part: int) -> str:
        return f"{self._complete[batch_id]}/{_PART}={part}"

    def read_parts(
        self, batch_ids: Iterable[int], partitions: set[int] | None = None
    ) -> DataFrame:
        """Read the live segments of the given batches and partitions."""
        return self._read(
            chain.from_iterable(self.segments(batch_ids, partitions).values())
        )

    def read_batches(self, batch_ids: Container[int]) -> DataFrame:
        return self.read_parts(
            batch_id for batch_id in self.batches() if batch_id in batch_ids
        )

    def discard_replaced(
        self, batch_ids: Collection[int], partitions: set[int]
    ) -> None:
        """Delete the segments of ``partitions`` that these batches superseded, but only those this instance wrote."""
        live_segments = self.segments(batch_ids, partitions)
        for batch_id in self._written_here.intersection(batch_ids):
            present, _ = self.layout(batch_id)
            for partition in present & partitions:
                if self._segment(batch_id, partition) not in live_segments[partition]:
                    storage.remove_temp_folder(
                        self.spark, self._segment(batch_id, partition)
                    )
                    present.remove(partition)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts with increasing batch ids.

    An upsert writes only the changed rows, and a read returns the latest row per key. ``part`` is a SQL expression
    over the keys. Key lookups read only the matching partitions, and a partition is compacted once it reaches
    ``max_segments``, so read and write costs do not grow with the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: str = "0",
        max_segments: int = 16,
    ):
        self.keys = list(keys)
        self.max_segments = max_segments
        self._changes = PartitionedTable(
            spark, f"{path}/changes", f"{schema}, _batch bigint, _removed boolean", part
        )

    def _newest(self, changelog: DataFrame) -> DataFrame:
        return first_per_key(changelog, self.keys, desc("_batch"), "_removed").filter(
            "NOT _removed"
        )

    def read(
        self, max_batch_id: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``max_batch_id``, optionally semi-joined with ``matching``.

        The columns of ``matching`` must be key columns that determine the partition.
        """
        batches = self._changes.batches(max_batch_id)
        if matching is None or not batches:
            changelog = self._changes.read_parts(batches)
        else:
            changelog = self._changes.read_parts(
                batches, self._changes.parts_of(matching)
            )
            changelog = skew_safe_join(
                changelog, matching.distinct(), matching.columns, "semi"
            )
        return self._newest(changelog).select(*self._changes.schema.names[:-2])

    def upsert(
        self, batch_id: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key. Keys in ``replacing`` are deleted unless they also appear in ``rows``."""
        changes = rows.withColumn("_removed", lit(False))
        if replacing is not None:
            changes = changes.unionByName(
                replacing.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        changes = changes.withColumn("_batch", lit(batch_id)).select(
            *self._changes.schema.names
        )
        prior_batches = self._changes.batches(batch_id - 1)
        candidates = (
            self._changes.segments(
                prior_batches, self._changes.layout(max(prior_batches))[0]
            )
            if prior_batches
            else {}
        )
        to_compact = {
            partition
            for partition, segments in candidates.items()
            if len(segments) >= self.max_segments
        }
        if to_compact:
            changes = changes.unionByName(
                self._newest(self._changes.read_parts(prior_batches, to_compact))
            )
            # Segments replaced by this compaction are retained until the next one, for in-flight readers.
            self._changes.discard_replaced(prior_batches, to_compact)
        self._changes.append(batch_id, changes, replaces=to_compact)

    def changed_keys(self, batch_id: int) -> DataFrame:
        """Return the keys upserted or deleted by the given batch. May contain duplicates."""
        return (
            self._changes.read_parts([batch_id])
            .filter(f"_batch = {batch_id}")
            .select(*self.keys)
        )
