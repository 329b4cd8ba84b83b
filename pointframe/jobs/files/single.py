"""Jobs with a single input and output file. Reads and writes are distributed across tasks to handle any file size."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointframe.cloud import DEFAULT_POINTS_PER_CHUNK
from pointframe.functions.expressions import text_sql
from pointframe.operators.reproject import reproject
from pointframe.plans.stages import Stage, as_stages, chunks_needed, run_stages
from pointframe.plans.standard import (
    STANDARD_CRS,
    STANDARD_POINTS_PER_CHUNK,
    reproject_and_thin,
)
from pointframe.sources.las.copier import copy_las_files
from pointframe.sources.las.reader import (
    LOSSLESS_ATTRIBUTES,
    limit_to_first_chunks,
    open_files,
    read_points,
)
from pointframe.sources.las.writer import (
    require_writable_target,
    require_written,
    write_las,
)


@dataclass(frozen=True)
class PointCounts:
    """Input and output point counts of a file-to-file job."""

    read: int
    written: int


def open_single_file(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Return the file table for one file. Its ``source_id`` is 0, which is cheaper to store per point than its path."""
    files = open_files(spark, path)
    if files.count() != 1:
        raise ValueError(f"{path} must name exactly one LAS file")
    return files.withColumn("source_id", lit(0))


def transform_file(
    spark: SparkSession,
    infile: str | os.PathLike,
    outfile: str | os.PathLike,
    stages: Iterable[Stage | str],
    overwrite: bool = False,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
) -> PointCounts:
    """Apply stages to one LAS or LAZ file, preserving the input's format and all its attributes.

    Scales are preserved, as are offsets if the coordinates still fit. If a stage reprojects, both are recomputed,
    the header records the new CRS, and geographic coordinates are stored longitude first, as LAS requires.
    With a ``take`` stage, no record beyond its chunks is read.
    """
    stages = as_stages(stages)
    require_writable_target(spark, outfile, overwrite)
    files = open_single_file(spark, infile)
    chunk_limit = chunks_needed(stages)
    files_to_read = (
        files
        if chunk_limit is None
        else limit_to_first_chunks(files, points_per_chunk, chunk_limit)
    )
    points = run_stages(
        read_points(files_to_read, points_per_chunk, LOSSLESS_ATTRIBUTES), stages
    )
    header = {**files.first().asDict(), "may_move_offsets": True}
    return PointCounts(
        header["point_count"],
        write_las(points, outfile, header, overwrite=overwrite).point_count,
    )


def reproject_thin_file(
    spark: SparkSession,
    infile: str | os.PathLike,
    from_crs: str,
    outfile: str | os.PathLike,
) -> PointCounts:
    """Run the standard reproject-and-thin pipeline on one file whose CRS is ``from_crs``."""

    def run_pipeline(points: DataFrame, to_crs: str) -> DataFrame:
        return reproject_and_thin(points, lambda df: reproject(df, from_crs, to_crs))

    stage = Stage("standard", run_pipeline, (STANDARD_CRS,))
    return transform_file(
        spark, infile, outfile, [stage], points_per_chunk=STANDARD_POINTS_PER_CHUNK
    )


def copy_file(
    spark: SparkSession,
    infile: str | os.PathLike,
    outfile: str | os.PathLike,
    points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK,
) -> int:
    """Copy one LAS or LAZ file to uncompressed LAS, overwriting ``outfile``, and return its point count."""
    target_sql = text_sql(require_writable_target(spark, outfile, overwrite=True))
    files = open_single_file(spark, infile)
    report = copy_las_files(
        files, target_sql, overwrite=True, block_points=points_per_chunk
    )
    return require_written(report).point_count
