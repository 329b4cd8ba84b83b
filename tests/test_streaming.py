"""Tests that streaming jobs match batch results despite out-of-order input and a mid-run failure."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from pointframe.jobs.registry import load_equivalent_sql
from pointframe.sources.incremental import BatchTable
from pointframe.streaming.deliveries import stream_las_convert
from pointframe.streaming.drives import stream_drive_sessions
from pointframe.streaming.edits import stream_point_edits
from pointframe.streaming.frames import stream_frame_chain, stream_frame_windows
from pointframe.streaming.height_map import stream_height_map
from tests.support.archives import Archive, assert_same_rows, read_parquet_rows
from tests.support.las_bytes import unpack


@pytest.fixture
def feed(spark, archive, tmp_path, monkeypatch):
    original_append = BatchTable.append

    def append_then_fail(table, batch_id, rows, **options):
        original_append(table, batch_id, rows, **options)
        raise InterruptedError

    def run_incrementally(job, *tables):
        input_archive = Archive(tmp_path / "inbox", archive.sample)
        for batch_index in range(3):
            for table_name in tables:
                rows = archive.rows(table_name)
                input_archive.add(
                    table_name, random.Random(5).sample(rows, len(rows))[batch_index::3]
                )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(BatchTable, "append", append_then_fail)
                    job(spark, input_archive.dir, tmp_path / "out")
            else:
                result = job(spark, input_archive.dir, tmp_path / "out")
        return result

    return run_incrementally


@pytest.mark.parametrize(
    "job, tables",
    [
        (stream_frame_chain, ["sensor_frames"]),
        (stream_drive_sessions, ["sensor_frames"]),
        (stream_height_map, ["sensor_frames", "sensor_poses"]),
        (stream_point_edits, ["point_edits"]),
    ],
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    feed, archive, job, tables
):
    assert_same_rows(feed(job, *tables), archive.query(load_equivalent_sql(job))[1])


def test_frame_windows_write_late_frames_to_side_output_once(feed, archive, tmp_path):
    assert_same_rows(
        feed(stream_frame_windows, "sensor_frames"),
        archive.query(load_equivalent_sql(stream_frame_windows))[1],
    )
    frames = archive.rows("sensor_frames")
    late_ids = {
        row["frame_id"]
        for row in frames
        if row["received_at"] - row["captured_at"] > timedelta(minutes=10)
    }
    assert sorted(
        row["frame_id"] for row in read_parquet_rows(tmp_path / "out" / "late")
    ) == sorted(late_ids)


def test_files_are_converted_exactly_once(feed, archive, tmp_path):
    expected = []
    for row in archive.rows("las_files"):
        las = unpack(row["file_bytes"])
        is_readable = las.verdict == "readable"
        heights = las.xyz[:, 2] + 2 if is_readable else np.empty(0)
        output_z = np.concatenate(
            [
                chunk[chunk >= 3][::3]
                for chunk in np.split(heights, range(0, len(heights), 1000))
            ]
        )
        z_stats = (output_z.mean(), output_z.max()) if len(output_z) else (None, None)
        expected.append(
            (
                row["file_id"],
                is_readable,
                las.count if is_readable else None,
                len(output_z),
                *z_stats,
            )
        )
    assert_same_rows(feed(stream_las_convert, "las_files"), expected)
    assert len(read_parquet_rows(tmp_path / "out" / "quarantine")) == sum(
        not row[1] for row in expected
    )
