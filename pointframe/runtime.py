"""What every job needs from its Spark session: a shared folder, and this package on the executors."""

from __future__ import annotations

import atexit
import io
import math
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointframe import storage

BATCH_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package = weakref.WeakSet()
_qualified_folders: dict[str, str] = {}
_scratch_in_scope: ContextVar[list[str]] = ContextVar("scratch_in_scope")
_scratch_sessions: dict[str, SparkSession] = {}
_scratch_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on one machine, may leave that setting unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = sc.getCheckpointDir()
    if configured_dir and os.path.normpath(
        urlsplit(configured_dir).path or "/"
    ) not in (checkpoint_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='pointframe-')}")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir not in _qualified_folders:
        _qualified_folders[checkpoint_dir] = (
            checkpoint_dir
            if storage.is_mounted(checkpoint_dir)
            else storage.qualify(spark, checkpoint_dir)
        )
    return _qualified_folders[checkpoint_dir]


def output_folder(
    spark: SparkSession, prefix: str, path: str | os.PathLike | None = None
) -> str:
    """The folder that the caller chose, or else a new one in the shared folder."""
    if path is not None:
        return storage.qualify(spark, path)
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written.select(*(f"`{name}`" for name in rows.columns))
        if partition_by
        else written
    )


def scratch_folder(spark: SparkSession) -> str:
    """A new path in the shared folder, which is removed with the enclosing ``scratch_scope`` or at exit."""
    path = f"{shared_folder(spark)}/scratch/step-{uuid.uuid4().hex}"
    _scratch_in_scope.get([]).append(path)
    _scratch_sessions[path] = spark
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder.

    This cuts the lineage in a way that survives lost executors, and gives the optimizer a true size.
    """
    path = scratch_folder(rows.sparkSession)
    materialized = write_table(rows, path)
    _scratch_paths[materialized] = path
    return materialized


def _remove_scratch(paths: Iterable[str | None]) -> None:
    for path in paths:
        if spark := _scratch_sessions.pop(path, None):
            storage.remove_temp_folder(spark, path)


def release(*dfs: DataFrame) -> None:
    """Delete results of ``materialize`` that will not be read again. Other DataFrames are ignored."""
    _remove_scratch(_scratch_paths.pop(df, None) for df in dfs)


@atexit.register
def _release_all() -> None:
    with suppress(ConnectionError, Py4JError, PySparkException):
        _remove_scratch(list(_scratch_sessions))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within the block.

    Results must have been written or collected by then. Outside a scope, the tables are retained until the
    process exits, since a lazy DataFrame may still depend on them.
    """
    scoped_paths: list[str] = []
    token = _scratch_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        _remove_scratch(scoped_paths)


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Like ``materialize(step(*args))``, but also delete the step's intermediate tables."""
    with scratch_scope():
        materialized = materialize(step(*args))
        _scratch_in_scope.get().remove(_scratch_paths[materialized])
    _scratch_in_scope.get([]).append(_scratch_paths[materialized])
    return materialized


@contextmanager
def meanwhile(
    step: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> Iterator[Future[DataFrame]]:
    """Run ``step(rows)`` in a background thread, so that executors don't idle while a large plan is being built.

    The step inherits the caller's job group and scratch scope. Exiting the block waits for it to finish.
    """
    # PySpark returns a decorator only in pinned thread mode.
    decorator = inheritable_thread_target(rows.sparkSession)
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            copy_context().run, decorator(step) if callable(decorator) else step, rows
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def task_count(spark: SparkSession, total_size: float, max_per_task: float) -> int:
    """Return the number of tasks needed to stay within ``max_per_task``, and at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, so Spark doesn't coalesce rows that are small but costly to process."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{output_folder(spark, 'scratch/pointframe')}.zip"
    storage.write_small_file(spark, path, buffer.getvalue())
    sc.addPyFile(storage.to_absolute_path(path))
    _contexts_with_package.add(sc)


def limit_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures it.

    A running task holds several copies of a batch off-heap, and rows containing text or
    point records fill Spark's default batch size of 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def extend_rows(
    rows: DataFrame,
    function: Callable[[dict], dict],
    new_columns: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add or replace the columns in the DDL string ``new_columns`` by calling ``function`` on each row.

    Intended for tables with one row per file, block or fitted model, never per point. Unlike a scalar
    UDF, the call is not duplicated or reordered by the optimizer, so it may perform I/O.
    ``keep`` lists the input columns to pass through, and defaults to all of them.
    """
    ship_package(rows.sparkSession)
    added_schema = StructType.fromDDL(new_columns)
    passthrough_fields = [
        rows.schema[name]
        for name in keep or rows.columns
        if name not in added_schema.names
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    added_arrow_schema = to_arrow_schema(added_schema)

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                [function(row) for row in batch.to_pylist()], added_arrow_schema
            )
            columns = batch.select(passthrough_names).columns + results.columns
            yield pa.RecordBatch.from_arrays(
                columns, passthrough_names + added_arrow_schema.names
            )

    return rows.mapInArrow(
        extend_batches, StructType(passthrough_fields + added_schema.fields)
    )
