"""Tests for ties, boundary values and nulls, using small synthetic archives with hand-computed results."""

import math
from itertools import product
from math import inf, nan

import pytest

from pointframe.jobs.clouds import archive as whole_archive
from pointframe.jobs.clouds import basics, custom, previews
from pointframe.jobs.coordinates.vehicles import frame_georeference
from pointframe.jobs.objects.buildings import building_heights
from pointframe.jobs.objects.forests import forest_plot_metrics, tree_crowns
from pointframe.jobs.quality.accuracy import cloud_to_cloud_distance
from pointframe.jobs.quality.coverage import class_return_summary, pulse_density_check
from pointframe.jobs.quality.flight_lines import flight_line_overlap
from pointframe.jobs.spatial.density import duplicate_point_removal, voxel_downsample
from pointframe.jobs.spatial.extracts import clip_to_polygons, crop_to_boxes
from pointframe.jobs.spatial.layouts import (
    octree_levels,
    spatial_order_layout,
    tile_split_buffered,
)
from pointframe.jobs.terrain.grids import (
    cut_fill_volumes,
    surface_model_grid,
    terrain_model_grid,
    terrain_slope_aspect,
)
from pointframe.jobs.terrain.ground import ground_filter, height_above_ground
from pointframe.streaming.drives import stream_drive_sessions
from pointframe.streaming.edits import stream_point_edits
from pointframe.streaming.frames import stream_frame_chain, stream_frame_windows
from pointframe.streaming.height_map import stream_height_map
from tests.support.archives import Archive, assert_same_rows, read_parquet_rows
from tests.support.awkward_rows import at, point
from tests.support.las_bytes import read_valid

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10)]


@pytest.fixture
def tables(archive, tmp_path):
    """Provide a function that writes the given tables and returns their directory. Repeated calls append rows."""
    return lambda **table_rows: Archive.build(
        tmp_path / "in", archive.sample, keep_sample=False, **table_rows
    ).dir


def make_point_cloud(*coords):
    """Build point rows for source 1 and survey 1 from (x, y, z) or (x, y, z, class) tuples, indexed from 0."""
    return [point(1, index, 1, *coord) for index, coord in enumerate(coords)]


def source(source_id, earlier_survey_id=None):
    """Build the header row for a single-file survey whose survey ID equals the source ID."""
    ids = {
        "source_id": source_id,
        "survey_id": source_id,
        "earlier_survey_id": earlier_survey_id,
    }
    scale_and_offset = {
        f"{name}_{axis}": 1.0 for name, axis in product(("scale", "offset"), "xyz")
    }
    return {
        **ids,
        "file_path": f"{source_id}.las",
        "las_version": "1.2",
        "point_format": 0,
        **scale_and_offset,
    }


def area(area_id, vertices, kind=None, **bounds):
    ring = vertices and [{"x": x, "y": y} for x, y in vertices]
    return {
        "area_id": area_id,
        "survey_id": 1,
        "area_kind": kind,
        "ring": ring,
        **bounds,
    }


def frame(frame_id, seconds, *coords, delay=0):
    timestamps = {"captured_at": at(seconds), "received_at": at(seconds + delay)}
    xyz = [coord and dict(zip("xyz", coord)) for coord in coords] or None
    return {
        "frame_id": frame_id,
        "sensor_id": 1,
        "frame_no": frame_id,
        **timestamps,
        "xyz": xyz,
    }


def pose(seconds, x, y, yaw):
    return {
        "sensor_id": 1,
        "measured_at": at(seconds),
        "received_at": at(seconds),
        "x": x,
        "y": y,
        "z": 10,
        "yaw": yaw,
    }


def edit(edit_id, point_index, op, seconds, z=1.0):
    values = {
        "x": 0,
        "y": 0,
        "z": z,
        "classification": 9,
        "edited_at": at(seconds),
        "received_at": at(seconds),
    }
    return {
        "edit_id": edit_id,
        "source_id": 1,
        "point_index": point_index,
        "op": op,
        **values,
    }


EDITS = [
    edit(1, 0, " Upsert", 5, z=7),
    edit(2, 0, "upsert", 5, z=8),
    edit(3, 0, "delete", 4),
    edit(4, 1, "DELETE ", 5, z=None),
    edit(5, 9, "upsert", 5),
    *[edit(6, 2, "upsert", 9, z=nan)] * 2,
    edit(7, 2, None, 9),
]


def test_clip_to_polygons_includes_boundary_and_uses_even_odd_rule(
    spark, tables, tmp_path
):
    points = make_point_cloud(
        (0, 0, 0), (10, 5, 0), (5, 5, 0), (5, 2, 0), (10.001, 5, 0), (-1, 10, 0)
    ) + [point(2, 0, 2, 5, 5, 0)]
    bow_tie = [(0, 0), (10, 10), (10, 0), (0, 10)]
    areas = [
        area(1, SQUARE),
        area(2, bow_tie),
        area(3, SQUARE[:2]),
        area(4, [*SQUARE, (nan, 1)]),
        area(5, None),
    ]
    result = clip_to_polygons(spark, tables(points=points, areas=areas), tmp_path)
    assert_same_rows(
        result.select("area_id", "point_index"),
        [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (2, 1), (2, 2)],
    )
    assert sorted(
        row["area_id"] for row in read_parquet_rows(tmp_path / "unusable_areas")
    ) == [3, 4, 5]


def test_crop_to_boxes_is_inclusive_and_returns_no_rows_for_invalid_bounds(
    spark, tables
):
    points = make_point_cloud((10, 10, 1), (0, 0, 2), (5, 5, 3), (10.001, 5, 1))
    triangle = [(0, 0), (10, 0), (0, 10)]
    z_bounds = [
        {},
        {"min_z": 1, "max_z": 2},
        {"min_z": 3},
        {"min_z": 2, "max_z": 1},
        {"max_z": nan},
    ]
    result = crop_to_boxes(
        spark,
        tables(
            points=points,
            areas=[area(n, triangle, **bounds) for n, bounds in enumerate(z_bounds)],
        ),
    )
    assert_same_rows(
        result.select("area_id", "point_index"),
        [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 2)],
    )


def test_building_heights_use_medians_and_only_ground_points_near_walls(spark, tables):
    roof = [
        (5, 5, 10, 6),
        (10, 10, 12, 6),
        (5, 5, 14, 6),
        (1, 1, 99, 6),
        (11, 5, 50, 6),
    ]
    ground = [
        (13, 5, 1),
        (3, 5, 2),
        (-1, 5, 9),
        (13.001, 5, 70),
        (5, 5, 70),
        (12.5, 12.5, 70),
    ]
    empty_footprint = [(x + 100, y) for x, y in reversed(SQUARE)]
    areas = [
        area(1, SQUARE, "building"),
        area(2, empty_footprint, "building"),
        area(3, SQUARE, "Building"),
    ]
    result = building_heights(
        spark, tables(points=make_point_cloud(*roof, *ground), areas=areas)
    )
    assert_same_rows(
        result,
        [
            (1, 4, 3, 13.0, 2.0, 11.0, 100.0, 1100.0),
            (2, 0, 0, None, None, None, 100.0, None),
        ],
    )


def test_plot_metrics(spark, tables):
    points = make_point_cloud(
        (1, 1, 1),
        (1, 1, 3),
        (6, 6, 3, 3),
        (6, 6, 4, 4),
        (6, 6, 8, 5),
        (10, 10, 13, 5),
        (6, 6, 99, 18),
    )
    points[4]["return_number"] = 2
    no_ground_plot, empty_plot = (
        [(x + offset, y + offset) for x, y in SQUARE] for offset in (5, 50)
    )
    areas = [
        area(1, SQUARE, "plot"),
        area(2, no_ground_plot, "plot"),
        area(3, empty_plot, "plot"),
    ]
    expected = [
        (1, 6, 0.2, 2.0, 5.0, 11.0, 2.0, 11.0),
        (2, 4, 1 / 3, *[None] * 5),
        (3, 0, *[None] * 6),
    ]
    assert_same_rows(
        forest_plot_metrics(spark, tables(points=points, areas=areas)), expected
    )


def test_tree_crowns_follow_pointers_transitively_and_break_ties_by_lowest_cell_index(
    spark, tables
):
    heights = {0: 9, 2: 8, 4: 7, 7: 1, 20: 5, 22: 5}
    points = make_point_cloud(
        *((x + 0.5, -0.5, z, 5) for x, z in heights.items()),
        (4.9, -1, 2, 5),
        (1, -0.5, 99, 4),
    )
    expected = [
        (1, 0, -1, 9.0, 3, 4, 2.0),
        (1, 7, -1, 1.0, 1, 1, 1.0),
        (1, 20, -1, 5.0, 2, 2, 5.0),
    ]
    assert_same_rows(tree_crowns(spark, tables(points=points)), expected)


def test_ground_filter_rejects_spike_and_uses_inclusive_threshold(spark, tables):
    points = make_point_cloud(
        (1, 1, 0), (3, 1, 4), (5, 1, 0), (5, 1, 0.5), (5, 1, 0.51), (1, 1, -9, 7)
    )
    expected = [
        (0, 0.0, True),
        (1, 0.0, False),
        (2, 0.0, True),
        (3, 0.0, True),
        (4, 0.0, False),
        (5, None, False),
    ]
    assert_same_rows(
        ground_filter(spark, tables(points=points)).drop("source_id"), expected
    )


def test_height_above_ground_searches_ten_metres_and_breaks_ties_by_lowest_z(
    spark, tables
):
    points = make_point_cloud(
        (0, 0, 2), (4, 0, 1), (2, 0, 5, 5), (10, 8, 5, 5), (14.001, 0, 5, 5)
    )
    expected = [
        (0, 2.0, 0.0),
        (1, 1.0, 0.0),
        (2, 1.0, 4.0),
        (3, 1.0, 4.0),
        (4, None, None),
    ]
    assert_same_rows(
        height_above_ground(spark, tables(points=points)).drop("source_id"), expected
    )


def test_octree_assigns_duplicate_points_to_successive_levels(spark, tables):
    result = octree_levels(
        spark,
        tables(points=make_point_cloud(*[(1, 1, 1)] * 7, (16, 16, 16), (-0.1, 1, 1))),
    )
    assert_same_rows(
        result.select("point_index", "detail_level"),
        enumerate([1, 2, 3, 4, 5, 6, 6, 0, 0]),
    )


def test_slope_requires_all_neighbours_and_flat_terrain_has_null_aspect(spark, tables):
    rising_east = [(2 * i, 2 * j, 2 * i) for i, j in product(range(3), repeat=2)]
    flat = [
        (100 + 2 * i, 2 * j, 5 + 0.0001 * i) for i, j in product(range(3), repeat=2)
    ]
    hillshade = (math.sqrt(0.5) + 0.5) / math.sqrt(2)
    expected = [
        (1, 1, 1, 45.0, 270.0, hillshade),
        (1, 51, 1, 0.0, None, math.sqrt(0.5)),
    ]
    assert_same_rows(
        terrain_slope_aspect(
            spark, tables(points=make_point_cloud(*rising_east, *flat))
        ),
        expected,
    )


def test_z_order_layout_and_block_index(spark, tables, tmp_path):
    points = make_point_cloud(
        (-4, 8, 3), (-5, 8, 2), (-4, 7, 1), *[(-4.5, 7.5, 0)] * 999
    )
    result = spatial_order_layout(spark, tables(points=points), tmp_path).filter(
        "point_index < 4"
    )
    expected = [(0, 3, 1001, 1), (1, 2, 1000, 1), (2, 1, 999, 0), (3, 0, 0, 0)]
    assert_same_rows(result.drop("source_id", "survey_id"), expected)
    index_rows = sorted(
        tuple(row.values()) for row in read_parquet_rows(tmp_path / "index")
    )
    assert index_rows == [
        (1, 0, 1000, -4.5, 7, 0, -4, 7.5, 1),
        (1, 1, 2, -5, 8, 2, -4, 8, 3),
    ]


def test_tile_buffers_are_half_open_and_out_of_range_return_number_is_zeroed(
    spark, tables, tmp_path
):
    points = make_point_cloud((45, 9, 0), (44.999, 9, 0), (55, 9, 0), (54.999, 1, 0))
    points[0]["return_number"] = 16
    result = tile_split_buffered(spark, tables(points=points), tmp_path).select(
        "tile_x", "point_index", "is_buffer"
    )
    assert_same_rows(
        result,
        [
            (0, 0, False),
            (0, 1, False),
            (0, 3, True),
            (1, 0, True),
            (1, 2, False),
            (1, 3, False),
        ],
    )
    for name in ("0_0.las", "1_0.las"):
        assert [
            record.return_number
            for record in read_valid(tmp_path / "files" / "1" / name).points
        ] == [0, 1, 1]
    assert [tuple(row.values()) for row in read_parquet_rows(tmp_path / "zeroed")] == [
        (1, 0, "return_number", 16)
    ]


def test_order_based_extracts_use_row_position_not_point_index(spark, tables, tmp_path):
    indexes = [*range(0, 210, 10), 1_000_000]
    data_dir = tables(
        points=[
            point(1, index, 1, index, 0, 3 if index else 2.999, 6) for index in indexes
        ]
    )
    decimated = previews.decimation_ladder(spark, data_dir, tmp_path).select(
        "factor", "point_index"
    )
    assert_same_rows(decimated, [(20, 200), *product((20, 400, 8000), (0, 1_000_000))])
    assert sorted(
        tuple(row.values()) for row in read_parquet_rows(tmp_path / "report")
    ) == [(20, 3), (400, 2), (8000, 2)]
    for job, expected in [
        (basics.decimate_archive, [0, 30, 60, 90, 120, 150, 180, 1_000_000]),
        (previews.decimate_whole_source, [10, 40, 70, 100, 130, 160, 190]),
        (previews.take_chunks, range(0, 200, 10)),
        (previews.head_points, indexes),
    ]:
        assert_same_rows(job(spark, data_dir).select("point_index"), zip(expected))


def test_return_summary_includes_grand_total_even_for_empty_input(spark, tables):
    assert_same_rows(
        class_return_summary(spark, tables(points=[])),
        [(None, None, 0, 0, 0, 0, None, None, None)],
    )
    points = make_point_cloud((0, 0, 1), (0, 0, 2), (0, 0, 6, 5))
    points[1]["return_number"], points[2]["number_of_returns"] = 2, 3
    totals = (3, 1, 2, 1, 1.0, 6.0, 1.0)
    class_rows = [(1, 2, 2, 1, 1, 1, 1.0, 2.0, 0.5), (1, 5, 1, 0, 1, 0, 6.0, 6.0, 2.0)]
    expected = [*class_rows, (1, None, *totals), (None, None, *totals)]
    assert_same_rows(class_return_summary(spark, tables(points=points)), expected)


def test_pulse_density_check_passes_at_exact_density_and_coverage_thresholds(
    spark, tables
):
    at_threshold = [(2 * (n % 23 % 5), 2 * (n % 23 // 5), n) for n in range(100)]
    below_threshold = [(x + 10, y, z) for x, y, z in at_threshold[:99]] * 2
    result = pulse_density_check(
        spark,
        tables(points=make_point_cloud(*at_threshold, *below_threshold, (-1, 0, 0, 7))),
    )
    expected = [
        (1, 0, 0, 100, 1.0, 2, True),
        (1, 1, 0, 99, 0.99, 2, False),
        (1, -1, 0, 0, 0.0, 25, False),
    ]
    assert_same_rows(result, expected)


def test_pointwise_jobs(spark, tables):
    data_dir = tables(
        points=make_point_cloud(
            (5, 10, 3), (0, 0, 2.999), (0, 0, 1500), (0, 0, 1500.001)
        )
    )
    for job, expected in [
        (basics.translate_archive, (7.0, 11.0, 7.0)),
        (basics.scale_archive, (10.0, 10.0, 9.0)),
        (basics.swap_archive_axes, (10.0, 5.0, 3.0)),
        (custom.point_function_affine, (0.0, 12.0, 7.0)),
    ]:
        assert_same_rows(
            job(spark, data_dir).filter("point_index = 0").select("x", "y", "z"),
            [expected],
        )
    assert_same_rows(
        basics.filter_archive_heights(spark, data_dir).select("point_index"),
        [(0,), (2,)],
    )


def test_chunk_functions_process_chunks_independently(spark, tables):
    first_chunk = make_point_cloud(
        (0, 0, 0, 2), (0, 0, 30, 3), (0, 0, 0, 5), (0, 0, 0, 6), (0, 0, 35, 9)
    )
    data_dir = tables(points=[*first_chunk, point(1, 1000, 1, 0, 0, 99, 17)])
    centred = custom.chunk_function_centre(spark, data_dir).select("out_index", "z")
    assert_same_rows(centred, [*enumerate([-13.0, 17.0, -13.0, -13.0, 22.0]), (0, 0.0)])
    despiked = custom.chunk_function_despike(spark, data_dir).select("out_index", "z")
    assert_same_rows(despiked, [*enumerate([0.0, 30.0, 0.0, 0.0]), (0, 99.0)])
    by_height = custom.split_by_chunk_function(spark, data_dir).select(
        "point_index", "split_key"
    )
    assert_same_rows(by_height, [(0, "low"), (4, "high"), (1000, "low")])
    by_class = custom.split_by_class(spark, data_dir).select("point_index", "split_key")
    assert_same_rows(
        by_class,
        [
            *enumerate(["ground", "vegetation", "vegetation", "building"]),
            (1000, "bridge"),
        ],
    )


def test_stage_chains_over_frames(spark, tables):
    coords = [
        (-1, 2, 0),
        (0, 0, 1.999),
        None,
        (0, 0, 2),
        (inf, 0, 0),
        (0, 30, 0),
        (-1.001, 0, 0),
    ]
    data_dir = tables(
        sensor_frames=[frame(1, 0, *coords), frame(1, 0, *coords), frame(2, 0)]
    )
    assert_same_rows(
        custom.custom_stage_chain(spark, data_dir),
        [(1, 0, -1.0, 2.0, 1.8), (1, 5, 0.0, 30.0, 1.8)],
    )
    stage_outputs = custom.array_stage_chain_job(spark, data_dir)
    assert_same_rows(
        stage_outputs.filter("stage_no = 1").select("point_index"), zip([0, 2, 4, 6])
    )
    assert_same_rows(
        stage_outputs.filter("stage_no = 5"),
        [(1, 5, 0, 3.0, -4.0, 1.5), (1, 5, 4, 1.0, inf, 1.5)],
    )


def test_handles_empty_sources_and_orphan_points(spark, tables):
    points = [
        *make_point_cloud((1, 2, 2.999), (3, 4, 3)),
        point(1, 1_000_000, 1, 5, 6, 7),
        point(3, 0, 3, 9, 9, 9),
    ]
    data_dir = tables(points=points, sources=[source(1), source(2)])
    summary = whole_archive.source_summary(spark, data_dir).drop(
        "min_x", "min_y", "max_y", "max_z"
    )
    expected = [
        (1, "1.las", 3, 2, 2.999, 5.0),
        (2, "2.las", 0, 0, None, None),
        (3, None, 1, 1, 9.0, 9.0),
    ]
    assert_same_rows(summary, expected)
    assert_same_rows(
        previews.collect_in_order(spark, data_dir),
        [(1, 2, [[3, 4, 3], [5, 6, 7]]), (2, 0, [])],
    )


def test_compare_clouds_detects_missing_extra_duplicate_and_moved_points(spark, tables):
    heights = [(0, 0.001), (0, 0.001), (1, 0.002), (2, nan), (9, 0.0), (9, None)]
    rerun = [
        {"source_id": 1, "point_index": index, "x": 0, "y": 0, "z": z}
        for index, z in heights
    ]
    result = whole_archive.compare_clouds(
        spark, tables(points=make_point_cloud(*[(0, 0, 0)] * 4), rerun_points=rerun)
    )
    assert_same_rows(result, [(1, 4, 6, True, 1, 1, 2, 2, 0.002, False)])


def test_change_detection_between_surveys_at_thresholds(spark, tables):
    later = make_point_cloud(
        (0, 0, 0.25), (20, 0, 2), (40, 0, -5), (60, 0, 5.5), (80, 0, 0)
    )
    earlier = [point(2, n, 2, 20 * n, 0, 0, 2 if n < 4 else 7) for n in range(5)]
    data_dir = tables(
        points=later + earlier, sources=[source(1, 2), source(2), source(3, 2)]
    )
    distances = cloud_to_cloud_distance(spark, data_dir).drop(
        "source_id", "earlier_survey_id"
    )
    assert_same_rows(
        distances,
        [
            (0, 0.25, False),
            (1, 2.0, False),
            (2, 5.0, True),
            (3, None, True),
            (4, None, True),
        ],
    )
    expected_volumes = [
        (1, 2, 4, 1, 2, 20.0, 30.0, 0.6875),
        (3, 2, 0, 0, 0, 0.0, 0.0, None),
    ]
    assert_same_rows(cut_fill_volumes(spark, data_dir), expected_volumes)


def test_cell_shared_by_three_flight_lines_contributes_to_every_pair(spark, tables):
    samples = [
        (0, 0, 1),
        (0, 2, 1),
        (0, 4, 2),
        (0, 1, 3),
        (2, 4, 1),
        (2, 0, 2),
        (4, 0, 4),
    ]
    points = [
        point(1, n, 1, x, 0, z, flight_line=line)
        for n, (x, z, line) in enumerate(samples)
    ]
    expected = [
        (1, 1, 2, 2, -0.5, math.sqrt(12.5), 4.0),
        (1, 1, 3, 1, 0.0, 0.0, 0.0),
        (1, 2, 3, 1, -3.0, 3.0, 3.0),
    ]
    assert_same_rows(flight_line_overlap(spark, tables(points=points)), expected)


def test_deduplication_and_gridding_handle_signed_zero_and_negative_coordinates(
    spark, tables
):
    data_dir = tables(
        points=make_point_cloud(
            (0.0, 1, 1, 5), (-0.0, 1, 1, 3), (-1, 1, 1), (-1, 1, 0, 4), (0, 1, 1.5, 7)
        )
    )
    deduplicated = duplicate_point_removal(spark, data_dir).select(
        "point_index", "classification", "copy_count"
    )
    assert_same_rows(deduplicated, [(0, 5, 2), (2, 2, 1), (3, 4, 1), (4, 7, 1)])
    voxels = voxel_downsample(spark, data_dir).select(
        "voxel_x", "point_count", "z", "classification"
    )
    assert_same_rows(voxels, [(0, 2, 1.0, 3), (-1, 2, 0.5, 2)])
    expected_surface = [
        (1, 0, 0, 2, 1.0, 1.0, 1.0, 0.5, None),
        (1, -1, 0, 2, 0.0, 1.0, 0.5, 2.5, 0.0),
    ]
    assert_same_rows(surface_model_grid(spark, data_dir), expected_surface)


def test_terrain_model_weights_neighbours_within_three_metres_inclusive(spark, tables):
    result = terrain_model_grid(
        spark, tables(points=make_point_cloud((0, 1, 0), (4, 1, 10)))
    ).filter("cell_y = 0")
    expected = [
        (-2, 1, 0.0),
        (-1, 1, 0.0),
        (0, 2, 1.0),
        (1, 2, 9.0),
        (2, 1, 10.0),
        (3, 1, 10.0),
    ]
    assert_same_rows(result.drop("survey_id", "cell_y"), expected)


def test_merge_applies_latest_valid_edit_and_quarantines_invalid_edits_once(
    spark, tables, tmp_path
):
    data_dir = tables(
        points=make_point_cloud((0, 0, 0), (0, 0, 0), (0, 0, 2)), point_edits=EDITS
    )
    result = whole_archive.point_edit_merge(spark, data_dir, tmp_path).drop(
        "source_id", "x", "y"
    )
    assert_same_rows(
        result, [(0, 8.0, 9, 0, 2), (2, 2.0, 2, 2, None), (9, 1.0, 9, None, 5)]
    )
    assert sorted(
        row["edit_id"] for row in read_parquet_rows(tmp_path / "quarantine")
    ) == [6, 7]


def test_stale_upsert_does_not_undo_delete_and_redelivered_invalid_edits_are_quarantined_once(
    spark, tables, tmp_path
):
    stream_point_edits(spark, tables(point_edits=EDITS), tmp_path)
    result = stream_point_edits(
        spark, tables(point_edits=[*EDITS, edit(8, 1, "upsert", 4)]), tmp_path
    )
    expected = [(0, 2, False, 8.0), (1, 4, True, None), (9, 5, False, 1.0)]
    assert_same_rows(
        result.select("point_index", "edit_id", "is_deleted", "z"), expected
    )
    assert sorted(
        row["edit_id"] for row in read_parquet_rows(tmp_path / "quarantine")
    ) == [6, 7]
    assert "RocksDB" in (tmp_path / "position" / "offsets" / "0").read_text()


def test_pose_interpolation_uses_shortest_arc_and_one_second_tolerance(
    spark, tables, tmp_path
):
    poses = [
        pose(0, 0, 0, 350),
        pose(2, 4, 8, 10),
        pose(2.5, 9, 9, None),
        pose(5, 1, 1, 90),
    ]
    frames = [
        *[frame(1, 1, (1, 2, 3), None, (inf, 0, 0))] * 2,
        frame(2, 5, (1, 2, 3)),
        frame(3, 2.4, (0, 0, 0)),
    ]
    result = frame_georeference(
        spark,
        tables(sensor_frames=[*frames, frame(4, 0.999)], sensor_poses=poses),
        tmp_path,
    )
    assert_same_rows(result, [(1, 0, 3.0, 6.0, 13.0), (2, 0, -1.0, 2.0, 13.0)])
    assert sorted(
        row["frame_id"] for row in read_parquet_rows(tmp_path / "without_pose")
    ) == [3, 4]


def test_frames_are_cropped_inclusively_and_decimated_per_chunk(spark, tables):
    coords = [
        (20, -10, 3),
        (20.001, 0, 0),
        None,
        (nan, 0, 0),
        (0, 0, 0),
        (0, 0, -1.5),
        *[(0, 0, 9)] * 94,
        (1, 1, 1),
    ]
    result = stream_frame_chain(
        spark,
        tables(sensor_frames=[frame(1, 0, *coords), frame(1, 0, *coords), frame(2, 0)]),
    )
    assert_same_rows(
        result.select("point_index", "z"), [(0, 4.8), (5, 0.3), (100, 2.8)]
    )


def test_frame_windows_include_frames_exactly_ten_minutes_late(spark, tables):
    on_time = [
        frame(1, 0, (3, 4, 12), (nan, 0, 0), None),
        frame(2, 59.999, (0, 3, 4), delay=600),
        frame(3, 60),
    ]
    result = stream_frame_windows(
        spark,
        tables(sensor_frames=[*on_time * 2, frame(4, 1, (0, 0, 1), delay=600.001)]),
    )
    assert_same_rows(result, [(1, at(0), 2, 4, 2, 5.0), (1, at(60), 1, 0, 0, None)])


def test_late_frame_merges_sessions_across_gaps_of_exactly_thirty_seconds(
    spark, tables, tmp_path
):
    data_dir = tables(
        sensor_frames=[frame(1, 0, (0, 0, 0)), frame(6, 60), frame(7, 90.001)]
    )
    assert stream_drive_sessions(spark, data_dir, tmp_path).count() == 3
    result = stream_drive_sessions(
        spark, tables(sensor_frames=[frame(3, 30, None), frame(6, 60)]), tmp_path
    )
    assert_same_rows(
        result, [(1, at(0), at(60), 3, 2, 3), (1, at(90.001), at(90.001), 1, 0, 0)]
    )


def test_late_pose_repositions_frame_without_scanning_unaffected_date_partitions(
    spark, tables, tmp_path
):
    seconds_per_day = 86_400
    frames = [
        frame(1, 1, (1, 0, 1), (2, 0, 3)),
        frame(2, 3, (0, 0, 0)),
        frame(3, 2 * seconds_per_day, (0, 0, 0)),
    ]
    result = stream_height_map(
        spark, tables(sensor_frames=frames, sensor_poses=[pose(0, 0, 0, 0)]), tmp_path
    )
    assert_same_rows(result, [(0, 0, 2, 11.0, 13.0, at(1))])
    for file in (tmp_path / "frames").rglob("*.parquet"):
        if read_parquet_rows(file.parent)[0]["frame_id"] == 3:
            file.write_bytes(b"corrupted on purpose, so that reading it fails")
    late_poses = [
        pose(0.5, 51, -3, 90),
        pose(1.999, 7, 7, 0),
        pose(4 * seconds_per_day, 0, 0, 0),
    ]
    assert_same_rows(
        stream_height_map(spark, tables(sensor_poses=late_poses), tmp_path),
        [(10, -1, 2, 11.0, 13.0, at(1))],
    )
