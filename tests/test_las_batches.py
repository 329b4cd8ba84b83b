"""However many points a task reads, Python holds only a few blocks of them at a time."""

from functools import wraps

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from pointframe.cloud import POINTS_PER_BLOCK
from pointframe.jobs.files.export import las_export
from pointframe.jobs.files.ingest import las_to_table
from pointframe.jobs.files.submitted import las_stage_list_job
from pointframe.jobs.files.transform import las_reproject_thin_job
from pointframe.sources.las.reader import repartition_blocks
from tests.support.archives import Archive
from tests.support.awkward_rows import at
from tests.support.las_bytes import pack

COPIES, FILE_POINTS = 200, 1000


@pytest.fixture
def decoded(spark, monkeypatch):
    """Gathers how many points are in each batch that the decoder hands to Spark. One task gets all inline blocks."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    arrow_udf = F.arrow_udf

    def note(batch):
        sizes.add([len(batch.values)])
        return batch

    def watched(function):
        @wraps(function)
        def noting(batches):
            result = function(batches)
            return note(result) if isinstance(result, pa.Array) else map(note, result)

        return noting if function.__name__ == "decode_records" else function

    monkeypatch.setattr(
        F, "arrow_udf", lambda kind: lambda function: arrow_udf(kind)(watched(function))
    )
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield sizes
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


@pytest.fixture
def tables(archive, tmp_path):
    """Stores the given tables beside the known coordinate systems, and returns their folder."""
    systems = archive.rows("crs_defs")
    return lambda **rows: Archive.build(
        tmp_path, archive.sample, keep_sample=False, crs_defs=systems, **rows
    ).dir


def make_delivery_files(count):
    """Equal files, in which each point is as many metres high as its position."""
    content = pack(
        [(n, n, 100 * n) for n in range(FILE_POINTS)], offsets=(500_000, 3_900_000, 0)
    )
    common = {
        "delivery_id": 1,
        "crs": "epsg:26911",
        "delivered_at": at(0),
        "file_bytes": content,
    }
    return [{"file_id": n, "file_path": f"{n}.las", **common} for n in range(count)]


def count_total_and_matching(points, condition):
    return tuple(points.selectExpr("count(*)", f"count_if({condition})").first())


def test_many_files_are_loaded_in_small_batches(spark, tables, decoded):
    points = las_to_table(spark, tables(las_files=make_delivery_files(COPIES)))
    assert (
        count_total_and_matching(points, "round(z, 6) = point_index")
        == (COPIES * FILE_POINTS,) * 2
    )
    assert max(decoded.value) < 2 * POINTS_PER_BLOCK


def test_inline_records_reach_python_in_small_batches(spark):
    session = spark.newSession()
    blocks = session.range(32).selectExpr(
        "1 AS source_id", "1 AS block_id", "binary(repeat(id % 10, 1 << 20)) AS data"
    )

    def measure(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spread = repartition_blocks(
        blocks.selectExpr("source_id", "block_id", "struct(data) AS block")
    )
    sizes = [row.size for row in spread.mapInArrow(measure, "size bigint").collect()]
    assert sum(sizes) >= 32 << 20 and max(sizes) < 10 << 20


def test_a_large_export_is_read_back_in_small_batches(spark, tables, decoded):
    grid = {
        f"{name}_{axis}": value
        for name, value in (("scale", 1.0), ("offset", 0.0))
        for axis in "xyz"
    }
    source = {
        "source_id": 1,
        "survey_id": 1,
        "file_path": "1.las",
        "las_version": "1.2",
        "point_format": 0,
        **grid,
    }
    folder = tables(sources=[source])
    size = (spark.sparkContext.defaultParallelism + 1) * POINTS_PER_BLOCK
    cloud = spark.range(size).selectExpr(
        "1L AS source_id", "id AS point_index", "id + 0D AS x", "0D AS y", "0D AS z"
    )
    cloud.write.parquet(f"{folder}/points.parquet")
    assert count_total_and_matching(
        las_export(spark, folder), "stored_x = out_index"
    ) == (size, size)
    assert max(decoded.value) < 2 * POINTS_PER_BLOCK


def test_many_requests_for_one_file_are_run_in_small_batches(spark, tables, decoded):
    common = {
        "file_id": 0,
        "may_overwrite": False,
        "stages": ["translate=0,0,5"],
        "submitted_at": at(0),
    }
    requests = [{"request_id": n, **common} for n in range(COPIES)]
    points = las_stage_list_job(
        spark, tables(las_files=make_delivery_files(1), job_requests=requests)
    )
    assert (
        count_total_and_matching(points, "round(z, 6) = point_index + 5")
        == (COPIES * FILE_POINTS,) * 2
    )
    assert max(decoded.value) < 2 * POINTS_PER_BLOCK


def test_many_files_are_thinned_in_small_batches(spark, tables, decoded):
    points = las_reproject_thin_job(
        spark, tables(las_files=make_delivery_files(COPIES))
    )
    assert (
        count_total_and_matching(points, "round(z, 6) = 3 * out_index + 3")
        == (COPIES * (FILE_POINTS // 3),) * 2
    )
    assert max(decoded.value) < 2 * POINTS_PER_BLOCK
