"""Tests comparing meshes, contours and filled grids with reference implementations."""

import heapq
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointframe.functions.delaunay import GHOST_VERTEX, triangulate
from pointframe.jobs.objects.forests import tree_crowns
from pointframe.jobs.registry import load_equivalent_sql
from pointframe.jobs.terrain.grids import terrain_void_fill
from pointframe.jobs.terrain.ground import (
    contour_lines,
    ground_filter,
    terrain_drainage,
    terrain_triangulation,
)
from pointframe.operators.triangulation import delaunay_mesh
from tests.support.archives import Archive, assert_same_rows, read_parquet_rows
from tests.support.awkward_rows import point


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def in_circle_determinant(a, b, c, d):
    """Return a positive value if d lies inside the circumcircle of a, b and c."""
    sq_dists = [(p[0] - d[0]) ** 2 + (p[1] - d[1]) ** 2 for p in (a, b, c)]
    return (
        sq_dists[0] * cross(d, b, c)
        + sq_dists[1] * cross(d, c, a)
        + sq_dists[2] * cross(d, a, b)
    ) * cross(a, b, c)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=11),
    st.sampled_from([1, 0.1]),
)
def test_triangulate_matches_brute_force_delaunay(coords, spacing):
    xy = np.array(sorted(coords), float).reshape(-1, 2) * spacing + 500_000
    exact_xy = [tuple(map(Fraction, coord)) for coord in xy]
    expected = []
    for triangle in combinations(range(len(exact_xy)), 3):
        a, b, c = (exact_xy[index] for index in triangle)
        dets = [in_circle_determinant(a, b, c, d) for d in exact_xy]
        in_fan = all(
            d >= a and cross(b, c, d) * cross(b, c, a) >= 0
            for d, det in zip(exact_xy, dets)
            if det == 0
        )
        if cross(a, b, c) and max(dets) <= 0 and in_fan:
            expected.append(triangle)
    assert (
        sorted(tuple(row) for row in triangulate(*xy.T) if row[0] != GHOST_VERTEX)
        == expected
    )


def build_reference_meshes(archive):
    ground = archive.frame("points").query("classification == 2")
    triangles = []
    for survey_id, survey in (
        ground.groupby(["survey_id", "x", "y"], as_index=False)
        .z.min()
        .groupby("survey_id")
    ):
        xyz = survey[["x", "y", "z"]].to_numpy()
        triangles += [
            (survey_id, *xyz[row].ravel())
            for row in triangulate(xyz[:, 0], xyz[:, 1])
            if row[0] != GHOST_VERTEX
        ]
    return triangles


def test_mesh_matches_untiled_triangulation_per_survey(spark, archive):
    assert_same_rows(
        terrain_triangulation(spark, archive.dir),
        build_reference_meshes(archive),
        tolerance=0,
    )


@pytest.mark.usefixtures("low_limits")
def test_mesh_has_no_boundary_artifacts_with_mixed_tile_sizes(spark, archive, tmp_path):
    rng = np.random.default_rng(2)
    uniform_xy = rng.uniform(-150, 150, (2500, 2))
    point_sets = [
        uniform_xy[np.hypot(*(uniform_xy - 60).T) > 50],
        rng.normal(0, 1.5, (900, 2)),
        rng.normal((-128, 40), 8, (900, 2)),
        np.array(list(product(range(115, 140), range(-12, 12)))),
        [(5000, -3000)],
    ]
    rows = [
        point(1, n, 1, x, y, n % 7)
        for n, (x, y) in enumerate(np.concatenate(point_sets).round(2))
    ]
    input_archive = Archive.build(
        tmp_path, archive.sample, keep_sample=False, points=rows
    )
    assert_same_rows(
        terrain_triangulation(spark, input_archive.dir),
        build_reference_meshes(input_archive),
        tolerance=0,
    )


def test_triangulation_terminates_when_all_points_are_on_convex_hull(spark):
    line = spark.range(50_001).selectExpr(
        "1L AS survey_id", "id / 256 AS x", "id / 512 AS y", "0D AS z"
    )
    corridor = spark.range(2 * 25_001).selectExpr(
        "2L", "(id div 2) / 128", "double(id % 2)", "0D"
    )
    triangles = delaunay_mesh(line.union(corridor)).selectExpr(
        "survey_id", "x3 - x1 AS width"
    )
    assert_same_rows(
        triangles.groupBy("survey_id", "width").count(), [(2, 1 / 128, 50_000)]
    )


def compute_expected_drainage(surface):
    def get_neighbours(cell):
        candidates = [
            (cell[0], cell[1] + i, cell[2] + j)
            for i, j in product((-1, 0, 1), repeat=2)
            if i or j
        ]
        return [other for other in candidates if other in surface]

    outlets = {cell for cell in surface if len(get_neighbours(cell)) < 8}
    filled = {}
    frontier = sorted((surface[cell], cell) for cell in outlets)
    while frontier:
        level, cell = heapq.heappop(frontier)
        if cell not in filled:
            filled[cell] = level
            for other in get_neighbours(cell):
                heapq.heappush(frontier, (max(level, surface[other]), other))
    queue = [
        cell
        for cell in surface
        if cell in outlets or min(map(filled.get, get_neighbours(cell))) < filled[cell]
    ]
    exit_dist = dict.fromkeys(queue, 0)
    for cell in queue:
        unvisited = [
            other
            for other in get_neighbours(cell)
            if other not in exit_dist and filled[other] == filled[cell]
        ]
        exit_dist |= dict.fromkeys(unvisited, exit_dist[cell] + 1)
        queue += unvisited

    def get_downstream_cell(cell):
        slopes = {
            other: (filled[cell] - filled[other]) / math.dist(cell, other)
            for other in get_neighbours(cell)
        }
        return min(
            slopes,
            key=lambda other: (
                -slopes[other],
                0 if slopes[other] else exit_dist[other],
                other,
            ),
        )

    flow_accumulation, outlet_by_cell = Counter(), {}
    for start in surface:
        flow_path = [start]
        while flow_path[-1] not in outlets:
            flow_path.append(get_downstream_cell(flow_path[-1]))
        flow_accumulation.update(flow_path)
        outlet_by_cell[start] = flow_path[-1][1:]
    return [
        (
            *cell,
            surface[cell],
            filled[cell],
            *outlet_by_cell[cell],
            flow_accumulation[cell],
        )
        for cell in surface
    ]


@pytest.mark.parametrize("tile_cells", [512, 16])
def test_drainage_handles_depressions_flats_and_tile_boundaries(
    spark, archive, tmp_path, monkeypatch, tile_cells
):
    monkeypatch.setattr("pointframe.operators.drainage.TILE_CELLS", tile_cells)
    rng = np.random.default_rng(4)
    cells = [
        (i, j) for i, j in product(range(-14, 15), repeat=2) if (i, j) != (11, -11)
    ]
    basin = [
        (2 * i, 2 * j, round(math.hypot(i, j) / 3) + rng.integers(3)) for i, j in cells
    ]
    rows = [point(-1, n, -1, *xyz) for n, xyz in enumerate(basin)] + [
        point(-1, 9999, -1, 0, 0, -50, 7)
    ]
    input_archive = Archive.build(
        tmp_path, archive.sample, keep_sample=tile_cells == 512, points=rows
    )
    valid = input_archive.frame("points").query("classification not in (7, 18)")
    surface = (
        valid.groupby(
            [valid.survey_id, (valid.x // 2).astype(int), (valid.y // 2).astype(int)]
        )
        .z.min()
        .to_dict()
    )
    assert_same_rows(
        terrain_drainage(spark, input_archive.dir),
        compute_expected_drainage(surface),
        tolerance=0,
    )


def aggregate_ground_cells(archive, agg_func):
    ground = archive.frame("points").query("classification == 2")
    return (
        ground.groupby(
            [ground.survey_id, (ground.x // 2).astype(int), (ground.y // 2).astype(int)]
        )
        .z.agg(agg_func)
        .to_dict()
    )


@pytest.mark.usefixtures("any_limits")
def test_void_fill(spark, archive):
    cells = {
        cell: (z, 0) for cell, z in aggregate_ground_cells(archive, "mean").items()
    }
    for iteration in range(1, 11):
        neighbour_z = defaultdict(list)
        for ((survey_id, i, j), (z, _)), (di, dj) in product(
            cells.items(), product((-1, 0, 1), repeat=2)
        ):
            neighbour_z[survey_id, i + di, j + dj].append(z)
        cells |= {
            cell: (np.mean(zs), iteration)
            for cell, zs in neighbour_z.items()
            if cell not in cells and len(zs) >= 4
        }
    assert_same_rows(
        terrain_void_fill(spark, archive.dir),
        [(*cell, *value) for cell, value in cells.items()],
    )


def contour_segments(nodes):
    """Return the contour crossing on each grid edge and an adjacency list of edges connected by segments."""
    crossings, adjacency = {}, defaultdict(list)
    for survey_id, i, j in nodes:
        corners = [
            (survey_id, i, j),
            (survey_id, i + 1, j),
            (survey_id, i + 1, j + 1),
            (survey_id, i, j + 1),
        ]
        if not all(corner in nodes for corner in corners):
            continue
        heights = [nodes[corner] for corner in corners]
        for level in range(math.floor(min(heights)), math.ceil(max(heights)) + 1):
            corner_pairs = [
                (corners[k], corners[(k + step) % 4])
                for k in range(4)
                for step in (-1, 1)
            ]
            crossed_edges = [
                (level, high, low)
                for high, low in corner_pairs
                if nodes[high] >= level > nodes[low]
            ]
            for edge in crossed_edges:
                _, high, low = edge
                fraction = (level - nodes[low]) / (nodes[high] - nodes[low])
                crossings[edge] = [
                    2 * (low[axis] + fraction * (high[axis] - low[axis])) + 1
                    for axis in (1, 2)
                ]
            for edge_a, edge_b in zip(crossed_edges[::2], crossed_edges[1::2]):
                adjacency[edge_a].append(edge_b)
                adjacency[edge_b].append(edge_a)
    return crossings, adjacency


@pytest.mark.usefixtures("any_limits")
def test_contours(spark, archive, tmp_path):
    crossings, adjacency = contour_segments(aggregate_ground_cells(archive, "min"))
    expected, unvisited = [], set(adjacency)
    while unvisited:
        line = [unvisited.pop()]
        for edge in line:
            line += [other for other in adjacency[edge] if other in unvisited]
            unvisited -= set(adjacency[edge])
        lengths = [
            math.dist(crossings[edge], crossings[other])
            for edge in line
            for other in adjacency[edge]
        ]
        level, (survey_id, *_), _ = line[0]
        min_xy = np.min([crossings[edge] for edge in line], axis=0)
        expected.append(
            (
                survey_id,
                level,
                len(lengths) // 2,
                sum(lengths) / 2,
                len(lengths) == 2 * len(line),
                *min_xy,
            )
        )
    assert_same_rows(contour_lines(spark, archive.dir, tmp_path), expected)

    lines = {row["line_id"]: row for row in read_parquet_rows(tmp_path / "lines")}
    vertices = pd.DataFrame(read_parquet_rows(tmp_path / "vertices")).sort_values(
        "vertex_no"
    )
    assert Counter(vertices.line_id) == {
        line_id: line["segment_count"] + 1 for line_id, line in lines.items()
    }
    for line_id, path in vertices.groupby("line_id"):
        assert np.hypot(np.diff(path.x), np.diff(path.y)).sum() == pytest.approx(
            lines[line_id]["line_length"]
        )


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("job", [ground_filter, tree_crowns])
def test_small_tiles_cause_no_boundary_artifacts(spark, archive, job):
    assert_same_rows(
        job(spark, archive.dir), archive.query(load_equivalent_sql(job))[1]
    )
