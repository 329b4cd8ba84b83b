"""Test estimates, fits and outlines against exact reference results."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

import pointframe as pf
from pointframe.jobs.clouds.previews import random_point_sample
from pointframe.jobs.objects.buildings import building_outlines, roof_plane_fit
from pointframe.jobs.quality.coverage import elevation_percentiles, source_footprints
from pointframe.jobs.quality.flight_lines import flight_line_adjustment
from pointframe.jobs.registry import load_equivalent_sql
from pointframe.jobs.spatial.density import occupied_voxel_estimate
from pointframe.jobs.spatial.extracts import clip_to_polygons
from pointframe.operators.planes import fit_dominant_planes
from tests.support.archives import Archive, assert_same_rows, read_parquet_rows
from tests.support.awkward_rows import LINE, LONELY, point


@pytest.fixture(scope="module")
def points(archive):
    return archive.frame("points")


def test_percentile_rank_error_is_within_half_a_percent(spark, archive, points):
    groups = points.groupby(["survey_id", "classification"]).z
    rows = elevation_percentiles(spark, archive.dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        z = groups.get_group((row.survey_id, row.classification))
        assert (row.point_count, row.min_z, row.max_z) == (len(z), z.min(), z.max())
        for quantile, value in ((0.01, row.p01_z), (0.5, row.p50_z), (0.99, row.p99_z)):
            assert (z < value).mean() - 0.005 <= quantile <= (z <= value).mean() + 0.005


def test_voxel_estimates_are_within_five_percent(spark, archive, points):
    rows = occupied_voxel_estimate(spark, archive.dir).collect()
    assert len(rows) == 5 * points.survey_id.nunique()
    for row in rows:
        survey = points[points.survey_id == row.survey_id]
        exact_count = len((survey[["x", "y", "z"]] // row.voxel_size).drop_duplicates())
        assert (row.point_count, row.voxel_estimate) == (
            len(survey),
            pytest.approx(exact_count, rel=0.05, abs=2),
        )


def test_sample_is_ordered_subset_of_input(spark, archive, points):
    sampled = (
        random_point_sample(spark, archive.dir)
        .toPandas()
        .merge(points)
        .sort_values(["source_id", "point_index"])
    )
    sizes = points.groupby("source_id").size()
    assert sampled.groupby("source_id").size().equals(sizes.clip(upper=100))
    assert (sampled.out_index == sampled.groupby("source_id").cumcount()).all()
    assert (sampled.source_points == sampled.source_id.map(sizes)).all()


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    clouds = pf.from_table(
        spark.range(40_000), source="id div 400", index="id % 400", x="0", y="0", z="0"
    )
    baseline, repartitioned, reseeded = (
        set(pf.sample_points(df, seed=seed).collect())
        for df, seed in [(clouds, 1), (clouds.repartition(3), 1), (clouds, 2)]
    )
    assert baseline == repartitioned != reseeded
    np.testing.assert_allclose(
        np.bincount([row.point_index // 100 for row in baseline]) / len(baseline),
        0.25,
        atol=0.02,
    )


def test_footprints_are_convex_hulls(spark, archive, points, tmp_path):
    rows = {
        row.source_id: row
        for row in source_footprints(spark, archive.dir, tmp_path).collect()
    }
    assert rows.keys() == set(points.source_id)
    assert (rows[LINE][1:], rows[LONELY][1:]) == ((5, 0, 40, None), (1, 0, 0, None))
    for footprint in read_parquet_rows(tmp_path):
        source_points = points[points.source_id == footprint["source_id"]]
        coords = (source_points.x + 1j * source_points.y).to_numpy()
        ring = np.array([complex(v["x"], v["y"]) for v in footprint["ring"]])
        edges = np.roll(ring, -1) - ring
        assert (
            set(ring) <= set(coords)
            and ((coords[:, None] - ring) * np.sign(edges).conj()).imag.min() > -1e-6
        )
        area = ((ring - ring[0]).conj() * edges).imag.sum() / 2
        assert rows[footprint["source_id"]][1:4] == pytest.approx(
            (len(source_points), area, np.abs(edges).sum())
        )


def test_flight_line_offsets_match_least_squares_solution(
    spark, archive, points, tmp_path
):
    expected = []
    for survey_id, survey in points.groupby("survey_id"):
        lines = sorted(set(survey.flight_line))
        ground = survey[survey.classification == 2]
        basis = dict(zip(lines, np.eye(len(lines))))
        equations, z_diffs = [np.zeros(len(lines))], [0]
        for _, cell in ground.groupby([ground.x // 2, ground.y // 2]):
            for (a, height_a), (b, height_b) in combinations(
                cell.groupby("flight_line").z.mean().items(), 2
            ):
                equations.append(basis[a] - basis[b])
                z_diffs.append(height_b - height_a)
        adjacency = np.abs(equations).T @ np.abs(equations) + np.eye(len(lines))
        components = np.linalg.matrix_power(adjacency > 0, len(lines)).argmax(axis=1)
        expected += zip(
            [survey_id] * len(lines),
            lines,
            np.take(lines, components),
            np.linalg.lstsq(equations, z_diffs)[0],
        )
    assert_same_rows(flight_line_adjustment(spark, archive.dir, tmp_path), expected)
    corrected = points.merge(
        pd.DataFrame(expected, columns=["survey_id", "flight_line", "group", "offset"])
    )
    written = pd.DataFrame(read_parquet_rows(tmp_path / "points"))[
        ["source_id", "point_index", "z"]
    ]
    assert_same_rows(
        written.itertuples(index=False),
        corrected.assign(z=corrected.z + corrected.offset)[written.columns],
    )


def test_roof_plane_inlier_count_is_near_optimal(spark, archive):
    columns, clipped = archive.query(load_equivalent_sql(clip_to_polygons))
    building_points = pd.DataFrame(clipped, columns=columns).merge(
        archive.frame("areas").query("area_kind == 'building'")
    )
    roofs = {
        key: roof
        for key, roof in building_points.query("classification == 6").groupby("area_id")
        if len(roof) >= 10
    }
    rows = roof_plane_fit(spark, archive.dir).collect()
    assert sorted(row.area_id for row in rows) == sorted(roofs)
    for row in rows:
        roof = roofs[row.area_id]
        assert row[1:4] == pytest.approx(
            (len(roof), roof.x.mean(), roof.y.mean()), abs=1e-6, rel=0
        )
        design = np.column_stack(
            [np.ones(len(roof)), roof.x - row.mean_x, roof.y - row.mean_y]
        )
        z = roof.z.to_numpy()
        residuals = np.abs(design @ row[4:7] - z)
        assert (
            (residuals <= 0.15 - 1e-9).sum()
            == row.inlier_count
            == (residuals <= 0.15 + 1e-9).sum()
        )
        triples = np.random.default_rng(1).integers(len(roof), size=(30_000, 3))
        triples = triples[np.abs(np.linalg.det(design[triples])) > 1e-9]
        planes = np.linalg.solve(design[triples], z[triples, None])[..., 0]
        assert (
            row.inlier_count
            >= 0.9 * (np.abs(planes @ design.T - z) <= 0.15).sum(axis=1).max()
        )


@pytest.mark.parametrize("part_points", [100_000, 1500])
def test_finds_plane_with_five_percent_inliers(spark, monkeypatch, part_points):
    monkeypatch.setattr("pointframe.operators.planes.PART_POINTS", part_points)
    rng = np.random.default_rng(0)
    index = np.arange(30_000 if part_points > 3000 else 6000)
    x, y, outlier_z = rng.uniform(0, 60, (3, len(index)))
    z = np.where(
        index % 3000 < 150,
        20 + 0.3 * x - 0.2 * y + rng.uniform(-0.1, 0.1, len(index)),
        outlier_z,
    )
    roofs = pd.DataFrame(
        {"source_id": index // 3000, "point_index": index, "x": x, "y": y, "z": z}
    )
    inlier_counts = [
        row.inlier_count
        for row in fit_dominant_planes(
            spark.createDataFrame(roofs), "source_id", 0.15, 10
        ).collect()
    ]
    assert len(inlier_counts) == len(index) // 3000 and min(inlier_counts) >= 150


def test_outlines_preserve_holes_and_small_polygons(spark, archive, tmp_path):
    x, y = np.mgrid[0:40:81j, 0:40:81j].reshape(2, -1)
    courtyard_roof = np.column_stack([x, y])[np.maximum(abs(x - 20), abs(y - 20)) >= 12]
    small_roof = np.column_stack([x, y])[np.maximum(x, y) <= 1.5] + 100
    rows = [
        point(1, n, 1, *xy, 8, 6) for n, xy in enumerate([*courtyard_roof, *small_roof])
    ]
    buildings_archive = Archive.build(
        tmp_path, archive.sample, keep_sample=False, points=rows
    )
    small, large = (
        building_outlines(spark, buildings_archive.dir)
        .orderBy("outline_area")
        .collect()
    )
    assert (small.is_speck, small.holes, small.roof_count) == (True, [], 16)
    assert (large.is_speck, list(map(len, large.holes))) == (False, [4])
    assert large.outline_area == pytest.approx(40**2 - 24**2, rel=0.1)


def test_outlines_recover_rotated_rectangle_and_l_shape(spark, archive, tmp_path):
    rng = np.random.default_rng(3)
    rotation = np.exp(1j * math.radians(25))
    shapes = [
        np.array([0, 18, 18 + 9j, 9j]),
        40 + np.array([0, 24, 24 + 9j, 9 + 9j, 9 + 21j, 21j]),
    ]
    u = rng.uniform(0, 64, 4000)
    v = rng.uniform(0, 21, 4000)
    on_roof = ((u < 18) & (v < 9)) | ((u > 40) & ((v < 9) | (u < 49)))
    has_building_label = on_roof | (rng.random(4000) < 0.01)
    coords = (u + 1j * v) * rotation + (500_000 + 4_000_000j)
    rows = [
        point(
            1, n, 1, p.real, p.imag, 8 * on_roof[n], 6 if has_building_label[n] else 2
        )
        for n, p in enumerate(coords)
    ]
    buildings_archive = Archive.build(
        tmp_path, archive.sample, keep_sample=False, points=rows
    )
    outlines = (
        building_outlines(spark, buildings_archive.dir)
        .orderBy("outline_area")
        .collect()
    )
    assert [outline.corner_count for outline in outlines] == [4, 6]
    for outline, shape in zip(outlines, shapes):
        ring = (
            np.array([complex(*corner) for corner in outline.ring])
            - (500_000 + 4_000_000j)
        ) / rotation
        edges = np.roll(ring, -1) - ring
        np.testing.assert_allclose(
            (edges * np.roll(edges, 1).conj()).real, 0, atol=1e-6
        )
        assert np.abs(ring[:, None] - shape).min(axis=0).max() < 1.6
        assert outline.orientation_degrees == pytest.approx(25, abs=1)
