"""Byte-level access to shared storage, usable on both the driver and executors.

A path is either a URI (``hdfs://``, ``s3a://``, ``gs://``, ``file:``) or a plain path on a file
system with the same mount point on every node. Spark resolves plain paths against ``fs.defaultFS``
instead, so every caller-supplied path goes through ``qualify`` first.
"""

from __future__ import annotations

import os
import posixpath
import re
from contextlib import closing
from functools import lru_cache

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_REMOTE_URI_PATTERN = re.compile(r"(?!file:)([a-z][a-z0-9+.-]+):(?://([^/]*)/?|/)(.*)")


@lru_cache(maxsize=32)
def _remote_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and the path within it."""
    uri_match = _REMOTE_URI_PATTERN.match(path)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))
    file_system, root = _remote_file_system(uri_match[1], uri_match[2] or "")
    return file_system, posixpath.join(root, uri_match[3])


def is_mounted(path: str) -> bool:
    """Return whether ``path`` is on a mounted file system, which supports random writes."""
    return not _REMOTE_URI_PATTERN.match(path)


def to_absolute_path(path: str | os.PathLike) -> str:
    """Return the absolute form of ``path``, leaving remote URIs unchanged."""
    path = os.fspath(path)
    return resolve_file_system(path)[1] if is_mounted(path) else path


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system and qualified path that Spark resolves ``path`` to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify ``path`` so that this module and Spark resolve it to the same location, following ViewFS mounts."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, os.fspath(path))
    missing_segments = []
    if file_system.getUri().getScheme() == "viewfs":
        while not file_system.exists(hadoop_path):
            missing_segments = [hadoop_path.getName(), *missing_segments]
            hadoop_path = hadoop_path.getParent()
        hadoop_path = file_system.resolvePath(hadoop_path)
    qualified = posixpath.join(hadoop_path.toString(), *missing_segments)
    return (
        to_absolute_path(qualified)
        if is_mounted(_resolve_hadoop_path(spark, "/")[1].toString())
        else qualified
    )


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file from the driver to any file system that Spark can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary directory named and created by this run, if it still exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def get_modification_time(path: str) -> int | None:
    """Return the file's modification time in nanoseconds, or None if it does not exist."""
    file_system, fs_path = resolve_file_system(path)
    return file_system.get_file_info(fs_path).mtime_ns


def file_size(path: str) -> int | None:
    """Return the file's size in bytes, or None if it does not exist."""
    file_system, fs_path = resolve_file_system(path)
    return file_system.get_file_info(fs_path).size


def exists(path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, fs_path = resolve_file_system(path)
    return file_system.get_file_info(fs_path).type != fs.FileType.NotFound


def list_names(folder: str) -> list[str]:
    """Return the sorted entry names directly inside ``folder``, or an empty list if it does not exist."""
    file_system, fs_path = resolve_file_system(folder)
    entries = file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


def open_input(path: str) -> NativeFile:
    """Open a file for seekable binary reading."""
    file_system, fs_path = resolve_file_system(path)
    return file_system.open_input_file(fs_path)


def open_output(path: str) -> NativeFile:
    """Open a new file for binary writing, creating any missing parent directories."""
    file_system, fs_path = resolve_file_system(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    return file_system.open_output_stream(fs_path, compression=None)


def read_range(path: str, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes from byte offset ``start``."""
    with open_input(path) as file:
        return file.read_at(length, start)
