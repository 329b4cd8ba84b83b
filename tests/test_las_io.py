"""Tests for path-based LAS reads and writes, and for the CLI."""

import re

import numpy as np
import pytest
from pyspark.errors import PythonException

import pointframe as pf
from pointframe import storage
from pointframe.cli import main
from pointframe.cloud import POINTS_PER_BLOCK
from pointframe.plans.standard import reproject_and_thin
from pointframe.sources import staging
from pointframe.sources.las import laz
from pointframe.sources.las.layout import ATTRIBUTES
from tests.support.archives import get_query_plan, read_parquet_rows
from tests.support.las_bytes import (
    extract_epsg_code,
    geo_keys,
    pack,
    patch_bytes,
    read_valid,
    unpack,
)

GRID = [(100 * i, 1000 - 100 * i, 100 * (i % 5)) for i in range(10)]


@pytest.fixture
def grid_file(tmp_path):
    path = tmp_path / "grid 谷 100%.las"
    path.write_bytes(
        pack(
            GRID,
            2,
            3,
            offsets=(750_000, 3_900_000, 0),
            vlrs=[geo_keys((3072, 0, 1, 26910))],
            extra=3,
        )
    )
    return path


@pytest.fixture(scope="module")
def large_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("large") / "large.las"
    path.write_bytes(
        pack(
            np.random.default_rng(1)
            .integers(-999, 999, (2 * POINTS_PER_BLOCK + 7, 3))
            .tolist()
        )
    )
    return path


def test_large_file_is_thinned_per_block_with_one_shuffle(spark, large_file, tmp_path):
    thinned_df = pf.decimate(
        pf.filter_box(pf.read_las(spark, large_file, 100_000), min_z=0), 7
    )
    post_decode_plan = get_query_plan(thinned_df).split("ArrowEvalPython")[0]
    assert "Window" in post_decode_plan and post_decode_plan.count("Exchange") == 1
    pf.write_las(
        thinned_df, tmp_path / "out.las", pf.read_headers(spark, large_file).first()
    )
    chunks = np.split(unpack(large_file.read_bytes()).xyz, [100_000])
    expected = np.concatenate([chunk[chunk[:, 2] >= 0][::7] for chunk in chunks])
    np.testing.assert_array_equal(read_valid(tmp_path / "out.las").xyz, expected)


def test_max_chunks_limits_points_read(spark, large_file):
    assert pf.read_las(spark, large_file, 10, max_chunks=3).count() == 30


def test_large_chunk_is_decoded_once_and_ranked_in_parallel(spark, large_file):
    thinned_df = reproject_and_thin(pf.read_las(spark, large_file, 10_000_000)).select(
        "z"
    )
    heights = unpack(large_file.read_bytes()).xyz[:, 2] + 2
    assert sorted(row.z for row in thinned_df.collect()) == sorted(
        heights[heights >= 3][::3]
    )
    plan = get_query_plan(thinned_df).split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == 1 and re.search(
        r"row_number\(\) windowspecdefinition\(block_id", plan
    )


def test_take_chunks_does_not_read_later_blocks(spark, large_file, tmp_path):
    (tmp_path / "in.las").write_bytes(large_file.read_bytes())
    points_df = pf.translate(pf.read_las(spark, tmp_path / "in.las", 1000), 1)
    (tmp_path / "in.las").write_bytes(
        large_file.read_bytes()[: 227 + 20 * POINTS_PER_BLOCK]
    )
    assert len(pf.to_numpy(pf.take_chunks(points_df, 2))) == 2000


@pytest.mark.parametrize(
    "read",
    [pf.read_las, lambda spark, path: pf.read_points(pf.read_headers(spark, path))],
)
def test_join_does_not_auto_broadcast_point_cloud(spark, large_file, read):
    points_df = read(spark, large_file)
    small_df = spark.range(3).toDF("chunk_id")
    for left_df in (points_df, points_df.join(small_df, "chunk_id")):
        plan = get_query_plan(
            left_df.join(spark.range(10**9).toDF("point_index"), "point_index")
        )
        post_decode_plan = plan[: plan.index("decode_records")]
        assert (
            "SortMergeJoin [point_index" in post_decode_plan
            and "BroadcastExchange" not in post_decode_plan
        )


def test_thinned_cloud_is_written_without_extra_shuffle(
    spark, large_file, tmp_path, monkeypatch
):
    plans = []
    original_publish = staging.publish_files
    monkeypatch.setattr(
        staging,
        "publish_files",
        lambda *args: plans.append(get_query_plan(args[1])) or original_publish(*args),
    )
    points_df = pf.read_las(spark, large_file, 10_000_000)
    assert pf.write_las(
        pf.decimate(points_df, 3), tmp_path / "out.las"
    ).point_count == -(-points_df.count() // 3)
    assert "Exchange" not in plans[0][: plans[0].index("InMemoryTableScan")]


def test_header_metadata_propagates_from_reader_to_writer(spark, grid_file, tmp_path):
    points_df = pf.read_las(spark, grid_file, attributes=True)
    pf.write_las(pf.decimate(pf.translate(points_df, 1), 2), tmp_path / "one.las")
    before = unpack(grid_file.read_bytes())
    after = read_valid(tmp_path / "one.las")
    assert (after.point_format, after.scales, after.offsets) == (
        3,
        before.scales,
        before.offsets,
    )
    assert [point.attributes for point in after.points] == [
        point.attributes for point in before.points[::2]
    ]
    assert extract_epsg_code((tmp_path / "one.las").read_bytes()) == "epsg:26910"

    for name, point_format in (("time.las", 1), ("colour.las", 2)):
        (tmp_path / name).write_bytes(pack(GRID, 2, point_format))
    combined_df = pf.read_las(
        spark, [tmp_path / "time.las", tmp_path / "colour.las"], attributes=True
    )
    assert pf.write_las(combined_df, tmp_path / "both.las").point_format == 3


def test_writer_uses_target_crs_after_reprojection(spark, tmp_path):
    points_df = pf.from_numpy(spark, [(750_000, 3_900_000, 5)]).selectExpr(
        "*", "true AS overlap"
    )
    geographic_df = pf.reproject(points_df, 26910, 4326)
    pf.write_las(pf.translate(geographic_df, z=1), tmp_path / "out.las")
    (latitude, longitude, _), las = pf.to_numpy(geographic_df)[0], read_valid(
        tmp_path / "out.las"
    )
    np.testing.assert_allclose(las.xyz, [(longitude, latitude, 6)], rtol=0, atol=1e-7)
    content = (tmp_path / "out.las").read_bytes()
    assert (
        las.point_format == 6
        and content[6] & 16
        and content[375 + 54 :].startswith(b'GEOGCS["4326",DATUM[')
    )


@pytest.mark.parametrize("minor, point_format", [(2, 3), (4, 8)])
def test_attribute_columns_round_trip_losslessly(spark, tmp_path, minor, point_format):
    (tmp_path / "in.las").write_bytes(pack(GRID, minor, point_format))
    points_df = pf.read_las(spark, tmp_path, attributes=True)
    assert set(ATTRIBUTES) < set(points_df.columns)
    pf.write_las(
        points_df,
        tmp_path / "out.las",
        pf.read_headers(spark, tmp_path / "in.las").first(),
    )
    assert (tmp_path / "out.las").read_bytes() == (tmp_path / "in.las").read_bytes()


def test_write_las_orders_by_source_and_handles_empty_input(spark, tmp_path):
    first_df, second_df = (
        pf.from_numpy(spark, np.add(GRID, shift), source_id=name)
        for shift, name in ((0, "a"), (0.5, "b"))
    )
    assert (
        pf.write_las(second_df.union(first_df), tmp_path / "both.las").point_count == 20
    )
    np.testing.assert_allclose(
        read_valid(tmp_path / "both.las").xyz, [*GRID, *np.add(GRID, 0.5)], atol=1e-9
    )
    pf.write_las(pf.filter_box(first_df, min_x=1e9), tmp_path / "none.las")
    assert read_valid(tmp_path / "none.las").count == 0


@pytest.mark.parametrize("value", [np.nan, np.inf, 1e10])
def test_unrepresentable_coordinates_raise_and_preserve_existing_file(
    spark, grid_file, value
):
    before = grid_file.read_bytes()
    with pytest.raises(ValueError, match="unstorable"):
        pf.write_las(
            pf.from_numpy(spark, [(0, 0, 0), (value, 0, 0)]), grid_file, overwrite=True
        )
    assert [path.read_bytes() for path in grid_file.parent.iterdir()] == [before]


def test_unreadable_files_raise_with_reason(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(laz, "has_decoder", lambda: False)
    # These synthetic files are intentionally corrupt.
    for content, reason in [
        (b"nonsense", "not_las"),
        (pack(GRID)[:-1], "truncated"),
        (patch_bytes(pack(GRID), 104, "B", 128), "lazrs"),
    ]:
        (tmp_path / f"{reason}.las").write_bytes(content)
        with pytest.raises(ValueError, match=f": .*{reason}"):
            pf.read_las(spark, tmp_path / f"{reason}.las")


def test_failed_write_leaves_no_partial_files(spark, tmp_path):
    points_df = pf.from_numpy(spark, GRID).selectExpr(
        "*", "binary('the wrong length') AS record_tail"
    )
    with pytest.raises(PythonException):
        pf.write_las(points_df, tmp_path / "out.las")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("is_mounted", [True, False])
def test_retried_tasks_publish_file_exactly_once(tmp_path, monkeypatch, is_mounted):
    monkeypatch.setattr(storage, "is_mounted", lambda path: is_mounted)
    target = tmp_path / "file"
    target.write_bytes(b"old")
    file_spec = {
        "path": str(target),
        "staged_path": str(tmp_path / ".staged"),
        "piece_size": 4,
    }
    assert staging.open_file(file_spec, b"head", 4, overwrite=False) == {
        "status": "exists"
    }
    staged_file = file_spec | staging.open_file(file_spec, b"head", 4, overwrite=True)
    for offset, data in [(6, b"cd"), (4, b"ab"), (6, b"cd")]:
        staging.write_piece(staged_file["staged_path"], offset, data)
    staging.open_file(file_spec, b"head", 4, overwrite=True)
    assert target.read_bytes() == b"old"
    staging.publish_file(staged_file)
    assert list(tmp_path.iterdir()) == [target]
    staging.write_piece(staged_file["staged_path"], 6, b"cd")
    assert staging.publish_file(staged_file) == {"status": "written"}
    assert target.read_bytes() == b"headabcd"


def test_publish_fails_if_task_cannot_access_staged_file(tmp_path):
    (tmp_path / "file").write_bytes(b"old size")
    file_spec = {
        "path": str(tmp_path / "file"),
        "staged_path": str(tmp_path / ".staged"),
    }
    staged_file = file_spec | staging.open_file(file_spec, b"head", 4, overwrite=True)
    missing_path = str(tmp_path / "another node")
    bytes_written = staging.write_piece(missing_path, 4, b"ab") + staging.write_piece(
        file_spec["staged_path"], 6, b"cd"
    )
    for staged_path in (file_spec["staged_path"], missing_path):
        with pytest.raises(OSError, match="every node"):
            staging.publish_file(
                staged_file | {"piece_size": bytes_written, "staged_path": staged_path}
            )
    assert (tmp_path / "file").read_bytes() == b"old size"


def run(*args):
    return main([str(arg) for arg in args])


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_run_replaces_input_file_only_with_overwrite_flag(self, grid_file, capsys):
        before = unpack(grid_file.read_bytes())
        args = [
            "run",
            "-f",
            grid_file,
            "--outfile",
            grid_file,
            "--ppc",
            4,
            "Translate=2,1,4",
            "decimate=3",
        ]
        assert run(*args) == 2
        assert run(*args, "--overwrite") == 0
        assert "wrote 5 points" in capsys.readouterr().out
        after = read_valid(grid_file)
        np.testing.assert_allclose(
            after.xyz, before.xyz[[0, 3, 4, 7, 8]] + (2, 1, 4), rtol=0, atol=1e-9
        )
        assert after.points[1].raw[12:] == before.points[3].raw[12:]
        assert extract_epsg_code(grid_file.read_bytes()) == "epsg:26910"

    def test_offsets_are_adjusted_only_for_overflowing_axes(self, grid_file, tmp_path):
        assert (
            run("run", "-f", grid_file, "--outfile", tmp_path / "out.las", "scale=100")
            == 0
        )
        las = read_valid(tmp_path / "out.las")
        assert las.offsets == (75_000_450, 3_900_000, 0)
        np.testing.assert_array_equal(
            las.xyz, unpack(grid_file.read_bytes()).xyz * (100, 1, 1)
        )

    def test_geographic_output_has_longitude_first(self, grid_file, tmp_path):
        assert (
            run(
                "run",
                "-f",
                grid_file,
                "--outfile",
                tmp_path / "out.las",
                "reproject=epsg:26910,EPSG:4326",
            )
            == 0
        )
        las = read_valid(tmp_path / "out.las")
        assert las.scales[0] == 1e-7
        np.testing.assert_allclose(las.xyz[0], (-120.2535, 35.2119, 0), atol=1e-4)

    def test_thin_copy_compare_and_info(self, grid_file, tmp_path, capsys):
        thinned_path = tmp_path / "thinned.las"
        copied_path = tmp_path / "copied.las"
        copied_path.write_bytes(b"to be replaced")
        assert (
            run(
                "thin",
                "-f",
                grid_file,
                "--crs",
                "epsg:26910",
                "--outfile",
                thinned_path,
            )
            == 0
        )
        assert (
            read_valid(thinned_path).count,
            extract_epsg_code(thinned_path.read_bytes()),
        ) == (3, "epsg:26911")
        assert run("copy", "-f", grid_file, "--outfile", copied_path, "--ppc", 3) == 0
        assert copied_path.read_bytes() == grid_file.read_bytes()
        assert (
            run("compare", grid_file, copied_path),
            run("compare", grid_file, thinned_path),
        ) == (0, 1)
        assert "missing_count: 7" in capsys.readouterr().out
        assert run("info", copied_path) == 0
        assert capsys.readouterr().out.endswith("copied.las\treadable\t1.2\t3\t10\n")

    def test_load_ingests_new_and_changed_files_once(
        self, grid_file, large_file, tmp_path, capsys
    ):
        truncated_path = tmp_path / "broken.las"
        truncated_path.write_bytes(pack(GRID)[:-1])
        args = [
            "load",
            "--table",
            tmp_path / "table",
            grid_file,
            large_file,
            truncated_path,
        ]
        assert run(*args) == 0
        grid_file.write_bytes(pack(GRID[:4]))
        assert run(*args) == 0
        assert capsys.readouterr().out.endswith(
            f"holds {2 * POINTS_PER_BLOCK + 7 + 4} points; 1 files are set aside\n"
        )

    @pytest.mark.parametrize(
        "stage, outfile",
        [("rotate=3", "a.las"), ("decimate=2.5", "a.las"), ("scale", "a.laz")],
    )
    def test_invalid_arguments_are_rejected_before_reading_input(
        self, tmp_path, stage, outfile
    ):
        assert (
            run(
                "run",
                "-f",
                tmp_path / "absent.las",
                "--outfile",
                tmp_path / outfile,
                stage,
            )
            == 2
        )

    def test_jobs_are_listed_and_run_by_name(self, archive, tmp_path, capsys):
        assert run("jobs") == 0
        assert "source_summary: " in capsys.readouterr().out
        assert (
            run("job", "filter_archive_heights", archive.dir, tmp_path, "colour=red")
            == 2
        )
        assert (
            run(
                "job",
                "filter_archive_heights",
                archive.dir,
                tmp_path,
                "min_z=4",
                "max_z=5.5",
            )
            == 0
        )
        assert (
            len(read_parquet_rows(tmp_path / "result"))
            == archive.frame("points").z.between(4, 5.5).sum()
        )
