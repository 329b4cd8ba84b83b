"""Write one file from many tasks with exactly-once semantics, publishing it only when complete.

Every piece of a file has a known byte offset. Tasks write their pieces to a hidden staging file next to the
target, which makes retries idempotent, and a rename publishes the result. On file systems without
random writes (HDFS, object stores), each piece goes to a hidden part file and the parts are concatenated at the end.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointframe import storage
from pointframe.runtime import extend_rows, materialize, repartition_across_cores

STAGED_FILE_SCHEMA = (
    "status string, head_size bigint, byte_count bigint, old_version bigint"
)
WRITTEN_PIECE_SCHEMA = "path string, piece_size bigint"

_COPY_BUFFER_SIZE = 8 << 20


def open_file(file: dict, header: bytes, body_size: int, overwrite: bool) -> dict:
    """Create ``staged_path`` with ``header``. Return ``STAGED_FILE_SCHEMA`` fields with status 'staged' or 'exists'."""
    if not overwrite and storage.exists(file["path"]):
        return {"status": "exists"}
    if storage.is_mounted(file["staged_path"]):
        staged_path = Path(storage.to_absolute_path(file["staged_path"]))
        staged_path.parent.mkdir(parents=True, exist_ok=True)
        staged_path.touch()
    return {
        "status": "staged",
        "head_size": write_piece(file["staged_path"], 0, header),
        "byte_count": len(header) + body_size,
        "old_version": storage.get_modification_time(file["path"]),
    }


def _parts_folder(staged_path: str) -> str:
    return f"{staged_path}-parts"


def _part_path(staged_path: str, offset: int) -> str:
    return f"{_parts_folder(staged_path)}/{offset:020d}"


def write_piece(staged_path: str, offset: int, data: bytes | memoryview) -> int:
    """Write ``data`` at a byte offset of a staged file and return the number of bytes actually written."""
    if not storage.is_mounted(staged_path):
        with storage.open_output(_part_path(staged_path, offset)) as part:
            return part.write(data)
    try:
        with open(storage.resolve_file_system(staged_path)[1], "r+b") as file:
            file.seek(offset)
            return file.write(data)
    except FileNotFoundError:
        # Either the task reran after publication, or this node can't see the file. publish_file detects the latter.
        return 0


def _concatenate_parts(staged_path: str) -> None:
    """Concatenate the part files on a store without random writes, unless an earlier attempt consumed them."""
    part_names = (
        []
        if storage.is_mounted(staged_path)
        else storage.list_names(_parts_folder(staged_path))
    )
    if part_names and int(part_names[0]) == 0:
        with storage.open_output(staged_path) as output:
            for name in part_names:
                with storage.open_input(f"{_parts_folder(staged_path)}/{name}") as part:
                    shutil.copyfileobj(part, output, _COPY_BUFFER_SIZE)


def _discard_staged(file: dict) -> dict:
    """Delete any staged file and part files left over from this run's ``open_file``."""
    staged_path = file["staged_path"]
    file_system, fs_path = storage.resolve_file_system(staged_path)
    if storage.exists(staged_path):
        file_system.delete_file(fs_path)
    if not storage.is_mounted(staged_path) and storage.exists(
        _parts_folder(staged_path)
    ):
        file_system.delete_dir(_parts_folder(fs_path))
    return {}


def publish_file(file: dict) -> dict:
    """Rename a staged file to its final path. Idempotent: a retry only verifies the published file."""
    if file["status"] != "staged":
        return {"status": file["status"]}
    staged_path = file["staged_path"]
    path = file["path"]
    expected_size = file["byte_count"]
    _concatenate_parts(staged_path)
    if storage.exists(staged_path):
        if (
            not file["head_size"] + (file["piece_size"] or 0)
            == storage.file_size(staged_path)
            == expected_size
        ):
            raise OSError(
                f"Some pieces of {path} never reached it; can every node write to that folder?"
            )
        file_system, fs_path = storage.resolve_file_system(staged_path)
        file_system.move(fs_path, storage.resolve_file_system(path)[1])
    elif (
        storage.file_size(path) != expected_size
        or storage.get_modification_time(path) == file["old_version"]
    ):
        raise OSError(
            f"The staged copy of {path} is lost; can every node write to that folder?"
        )
    _discard_staged(file)
    return {"status": "written"}


def stage_files(
    planned_files: DataFrame, opener: Callable[[dict], dict], keep: Sequence[str]
) -> DataFrame:
    """Stage each planned ``path`` with ``opener`` and materialize the ``STAGED_FILE_SCHEMA`` and ``keep`` columns."""
    # The staging path is unique per run but stable across task retries.
    staged_path_sql = f"concat(regexp_replace(path, '[^/]*$', ''), '.staged-{uuid.uuid4().hex}-', md5(path))"
    files = repartition_across_cores(planned_files, "path").withColumn(
        "staged_path", expr(staged_path_sql)
    )
    return materialize(
        extend_rows(files, opener, STAGED_FILE_SCHEMA, [*keep, "staged_path"])
    )


def publish_files(opened: DataFrame, pieces: DataFrame) -> DataFrame:
    """Evaluate ``pieces``, whose tasks write data and emit ``WRITTEN_PIECE_SCHEMA`` rows, then publish each file.

    Returns the output of ``stage_files`` with each file's final status.
    """
    written_sizes = pieces.groupBy("path").agg(expr("sum(piece_size) AS piece_size"))
    files = repartition_across_cores(opened, "path").join(written_sizes, "path", "left")
    report_columns = [
        name for name in opened.columns if name not in ("staged_path", "old_version")
    ]
    try:
        return materialize(
            extend_rows(files, publish_file, "status string", report_columns)
        )
    except Exception:
        extend_rows(
            opened.filter("status = 'staged'"), _discard_staged, "status string"
        ).count()
        raise
