"""Test that all readers resolve unqualified paths to the same location when the default file system isn't local."""

import pytest

from pointframe.jobs.clouds.archive import point_edit_merge
from pointframe.jobs.files.ingest import las_to_table
from pointframe.jobs.files.transform import las_copy_job
from pointframe.sources.incremental import BatchTable
from pointframe.streaming.edits import stream_point_edits


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a session whose default file system is a ViewFs that mounts ``tmp_path`` at /lake."""
    session = spark.newSession()
    mount_table = tmp_path.name.replace("_", "-")
    session.conf.set("fs.defaultFS", f"viewfs://{mount_table}/")
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./lake", f"file:{tmp_path}"
    )
    return session


@pytest.mark.parametrize(
    "job", [las_to_table, las_copy_job, point_edit_merge, stream_point_edits]
)
def test_jobs_return_all_written_rows(spark, mounted, archive, tmp_path, job):
    assert (
        job(mounted, f"file:{archive.dir}", "/lake/new/out").count()
        == job(spark, archive.dir).count()
        > 0
    )
    assert list((tmp_path / "new" / "out").rglob("*.parquet"))


def test_append_raises_if_written_batch_is_not_found(mounted, monkeypatch):
    monkeypatch.setattr("pointframe.storage.qualify", lambda spark, path: path)
    with pytest.raises(OSError, match="can't be found"):
        BatchTable(mounted, "/lake/table", "id bigint").append(0, mounted.range(3))
