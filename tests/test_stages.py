"""Tests for the basic stages, using a hand-verified grid and NumPy reference results."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr

import pointframe as pf
from pointframe.jobs.clouds.archive import archive_reproject_thin
from pointframe.jobs.clouds.custom import range_gate, apply_example_stages
from pointframe.jobs.inputs import read_archive_clouds
from pointframe.plans.stages import as_stages, chunks_needed
from tests.support.archives import get_query_plan

GRID = np.array([(i, 10 - i, i % 5) for i in range(10)], float)


@pytest.fixture(scope="module")
def grid(spark):
    return pf.from_numpy(spark, GRID, points_per_chunk=4)


def collect_point_indexes(points):
    return sorted(row.point_index for row in points.collect())


@pytest.mark.parametrize(
    "stages, expected",
    [
        (["filter=2,-inf,-inf,5"], [2, 3, 4, 5]),
        (["filter=5,-inf,-inf,2"], []),
        (["decimate=3"], [0, 3, 4, 7, 8]),
        (["decimate=100"], [0, 4, 8]),
        (["filter=-inf,-inf,1", "decimate=2"], [1, 3, 4, 7, 8]),
        (["take=2"], list(range(8))),
        (["filter=4", "take=1"], []),
    ],
)
def test_stages_select_expected_points(grid, stages, expected):
    assert collect_point_indexes(pf.run_stages(grid, stages)) == expected


def test_coordinate_transforms(grid):
    assert pf.to_numpy(pf.translate(grid, 2, 1, 4))[3].tolist() == [5, 8, 7]
    assert pf.to_numpy(pf.scale(grid, 2, 1, 3))[3].tolist() == [6, 7, 9]
    assert pf.to_numpy(pf.swap_xy(grid))[3].tolist() == [7, 3, 3]


def test_filter_box_drops_nan_and_keeps_infinity(spark):
    points = pf.from_numpy(
        spark, [(0, 0, 0), (math.nan, 0, 0), (0, 0, math.nan), (math.inf, 0, 0)]
    )
    assert collect_point_indexes(pf.filter_box(points)) == [0, 3]
    assert (
        collect_point_indexes(pf.filter_box(points, min_z=3))
        == collect_point_indexes(pf.filter_box(points, max_x=math.nan))
        == []
    )


@pytest.mark.parametrize("n", [5, 1500])
def test_head_points_limits_by_row_count_not_index(spark, n):
    points = pf.from_table(
        spark.range(2000), source="0", index="id * 3", x="id", y="0", z="0"
    )
    assert collect_point_indexes(pf.head_points(points, n)) == list(range(0, 3 * n, 3))


@pytest.mark.parametrize("n", [0, -1, 2.0, True])
def test_decimate_requires_positive_integer(grid, n):
    with pytest.raises(ValueError, match="integer"):
        pf.decimate(grid, n)


def test_stages_handle_empty_point_cloud(spark):
    points = pf.run_stages(
        pf.from_numpy(spark, np.empty((0, 3))),
        ["reproject=26910,4326", "scale=2", "filter", "decimate=2"],
    )
    assert pf.to_numpy(
        pf.map_chunks(pf.map_points(points, np.negative), np.negative)
    ).shape == (0, 3)


def test_to_numpy_raises_when_max_points_exceeded(grid):
    with pytest.raises(ValueError, match="more than 9 points"):
        pf.to_numpy(grid, max_points=9)


def test_each_example_stage_collects_in_point_order(spark):
    array = np.random.default_rng(42).standard_normal((1000, 3))
    decimated = array[::2]
    cropped = decimated[(decimated[:, 0] >= -1) & (decimated[:, 1] <= 2)]
    scaled = (cropped + (-1, 1, 0.5)) * (2, 1, 3)
    expected_outputs = [
        decimated,
        cropped,
        cropped + (-1, 1, 0.5),
        scaled,
        scaled[:, [1, 0, 2]],
    ]
    for result, expected in zip(
        apply_example_stages(pf.from_numpy(spark, array, 100)),
        expected_outputs,
        strict=True,
    ):
        np.testing.assert_array_equal(pf.to_numpy(result), expected)


NUMPY_STAGES = {
    "translate": lambda chunk, n: chunk + (n, 0, 0),
    "scale": lambda chunk, n: chunk * (n, 1, 1),
    "filter": lambda chunk, n: chunk[chunk[:, 0] >= n],
    "decimate": lambda chunk, n: chunk[::n],
}


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stages=st.lists(
        st.tuples(st.sampled_from(list(NUMPY_STAGES)), st.integers(1, 4)),
        min_size=1,
        max_size=4,
    ),
    points_per_chunk=st.sampled_from([5_000, 70_000, 200_000, 10**9]),
    partitions=st.integers(1, 5),
)
def test_stage_chains_match_numpy_per_chunk(
    spark, stages, points_per_chunk, partitions
):
    array = np.random.default_rng(0).uniform(-5, 9, (400, 3))
    sparse_index_df = pf.from_table(
        pf.from_numpy(spark, array), points_per_chunk, index="point_index * 1000"
    )
    chunks = np.split(array, range(0, len(array), points_per_chunk // 1000))
    for name, n in stages:
        chunks = [NUMPY_STAGES[name](chunk, n) for chunk in chunks]
    result = pf.run_stages(
        sparse_index_df.repartition(partitions), [f"{name}={n}" for name, n in stages]
    )
    np.testing.assert_array_equal(pf.to_numpy(result), np.concatenate(chunks))


def test_pointwise_stages_avoid_shuffle_and_push_down_height_filter(spark, archive):
    stages = [
        "reproject=epsg:26910,epsg:4326",
        "reproject=epsg:4326,epsg:26911",
        "swap_xy",
        "filter=0,0,3",
    ]
    plan = get_query_plan(
        pf.run_stages(read_archive_clouds(spark, archive.dir), stages).select(
            "x", "y", "z"
        ),
        "formatted",
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "GreaterThanOrEqual(z,3.0)" in plan
        and "ReadSchema: struct<x:double,y:double,z:double>" in plan
    )
    assert plan.count("SIN(") < 20


@pytest.mark.parametrize("points_per_chunk", [1_000_000, 10**9])
def test_repeated_decimation_uses_single_scan(spark, archive, points_per_chunk):
    points = read_archive_clouds(spark, archive.dir, points_per_chunk)
    single_stage_df, chained_df = (
        pf.run_stages(points, stages)
        for stages in (["decimate=16"], ["decimate=2"] * 4)
    )
    assert collect_point_indexes(chained_df) == collect_point_indexes(single_stage_df)
    assert (
        get_query_plan(chained_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_height_and_chunk_predicates_are_pushed_down(spark, archive):
    assert "GreaterThanOrEqual(z,0.999999999)" in get_query_plan(
        archive_reproject_thin(spark, archive.dir), "formatted"
    )
    assert "LessThan(point_index,200)" in get_query_plan(
        pf.take_chunks(read_archive_clouds(spark, archive.dir, 100)), "formatted"
    )


def test_take_chunks_handles_reindexed_points(grid):
    assert pf.take_chunks(pf.map_chunks(grid, np.negative), 2).count() == 8
    assert (
        pf.take_chunks(
            grid.withColumn("point_index", expr("point_index + 100")), 2
        ).count()
        == 8
    )
    assert chunks_needed(as_stages(["decimate=2", "take=3", "scale", "take"])) == 2
    assert (
        chunks_needed(as_stages([pf.Stage("own", lambda points: points), "take=1"]))
        is None
    )


class TestUserFunctions:
    def test_map_chunks_passes_complete_ordered_chunks_and_can_add_points(self, grid):
        result = pf.map_chunks(
            grid.repartition(5),
            lambda xyz, n, *, axis: xyz.cumsum(axis).repeat(n, axis),
            (2,),
            {"axis": 0},
        )
        expected = np.concatenate(
            [chunk.cumsum(0).repeat(2, 0) for chunk in np.split(GRID, [4, 8])]
        )
        np.testing.assert_array_equal(pf.to_numpy(result), expected)

    def test_map_chunks_supports_custom_columns_and_empty_output(self, grid):
        maxima = pf.map_chunks(
            grid,
            lambda z: [z.max(axis=0)] if len(z) > 2 else [],
            columns=["z"],
            out_columns=["top"],
        )
        assert pf.to_numpy(maxima, ["top"]).tolist() == [[3], [4]]

    def test_map_points_raises_when_point_count_changes(self, grid):
        with pytest.raises(PythonException, match="turned 10 points into 9"):
            pf.map_points(grid.coalesce(1), lambda xyz: xyz[1:]).collect()

    @pytest.mark.parametrize("kind", ["sql", "column", "function"])
    def test_split_returns_one_cloud_per_declared_key(self, grid, kind):
        points = grid.withColumn("z", expr("IF(z = 4, double('nan'), z)"))
        key = {"sql": "z", "column": col("z"), "function": lambda xyz: xyz[:, 2]}[kind]
        clouds = pf.split(points, key, [0, 1, 7, 0, math.nan])
        assert [collect_point_indexes(cloud) for cloud in clouds.values()] == [
            [0, 5],
            [1, 6],
            [],
            [],
        ]


class TestStageLibrary:
    def test_custom_stage_runs_like_builtin_and_is_scoped_to_its_library(self, grid):
        library = pf.StageLibrary()
        library.define("Gate")(range_gate)
        assert collect_point_indexes(
            pf.run_stages(
                grid, ["GATE=0,7.5", library.stage("translate", z=1)], library
            )
        ) == [5, 6]
        with pytest.raises(ValueError, match="Unknown stage"):
            pf.run_stages(grid, ["gate=0,1"])
        with pytest.raises(ValueError, match="already"):
            library.define("scale")(range_gate)

    def test_unknown_kwargs_fail_fast(self):
        with pytest.raises(TypeError, match="unexpected keyword argument 'w'"):
            pf.StageLibrary().stage("translate", w=1)

    def test_inputs_and_outputs_must_be_point_clouds(self, grid):
        with pytest.raises(TypeError, match="input of stage scale"):
            pf.StageLibrary().stage("scale")(GRID)
        with pytest.raises(TypeError, match="output of stage flatten .* lacks z"):
            pf.Stage("flatten", lambda points: points.drop("z"))(grid)

    @pytest.mark.parametrize(
        "text",
        [
            "decimate",
            "decimate=0",
            "scale=1e999",
            "scale=1,,2",
            "reproject=a,b",
            "map_points=f",
        ],
    )
    def test_malformed_text_is_rejected(self, text):
        with pytest.raises(ValueError):
            pf.StageLibrary().from_text(text)
