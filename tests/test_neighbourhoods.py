"""Test neighbour-based jobs against brute-force distance matrices.

Tests using ``any_limits`` run twice: with the default thresholds, and with thresholds low enough to trigger
the tree search, salted joins and multi-level graph contraction on this small dataset.
"""

import numpy as np
import pyarrow as pa
import pytest

from pointframe.functions.proximity import cluster_by_radius
from pointframe.jobs.objects.shapes import object_clusters, surface_normals
from pointframe.jobs.quality.accuracy import statistical_outliers, survey_registration
from pointframe.jobs.registry import load_equivalent_sql
from pointframe.jobs.spatial.density import min_spacing_thinning
from pointframe.jobs.terrain.ground import height_above_ground
from pointframe.operators.graphs import connected_components
from pointframe.operators.neighbours import linking_edges
from tests.support.archives import assert_same_rows, read_parquet_rows
from tests.support.awkward_rows import HILL, HILL_AGAIN

XYZ = ["x", "y", "z"]


def squared_distances(a, b):
    return sum((a[:, None, axis] - b[None, :, axis]) ** 2 for axis in range(3))


def group_by_survey(points):
    """Yield each survey's sorted point keys, coordinates and pairwise squared distances."""
    for _, survey in points.sort_values(["source_id", "point_index"]).groupby(
        "survey_id"
    ):
        xyz = survey[XYZ].to_numpy()
        yield list(zip(survey.source_id, survey.point_index)), xyz, squared_distances(
            xyz, xyz
        )


@pytest.mark.usefixtures("any_limits")
def test_outliers(spark, archive):
    expected = []
    for keys, _, distances in group_by_survey(archive.frame("points")):
        if len(keys) == 1:
            expected.append((*keys[0], None, False))
            continue
        means = np.sqrt(np.sort(distances)[:, 1:9]).mean(axis=1)
        expected += [
            (*key, mean, mean > means.mean() + 2 * means.std())
            for key, mean in zip(keys, means)
        ]
    assert_same_rows(statistical_outliers(spark, archive.dir), expected)


@pytest.mark.usefixtures("any_limits")
def test_normals(spark, archive):
    expected = []
    for keys, xyz, distances in group_by_survey(archive.frame("points")):
        for key, query_point, row in zip(keys, xyz, distances):
            neighbours = xyz[row <= 2.25] - query_point
            (c, b, a), eigenvectors = np.linalg.eigh(np.cov(neighbours.T, bias=True))
            normal = eigenvectors[:, 0] * np.sign(
                next(value for value in eigenvectors[::-1, 0] if abs(value) > 1e-6)
            )
            features = (
                [None] * 5
                if len(neighbours) < 4 or b - c < 1e-4
                else [(b - c) / a, c / (a + b + c), *normal]
            )
            expected.append((*key, len(neighbours), *features))
    assert_same_rows(surface_normals(spark, archive.dir), expected, tolerance=1e-6)


@pytest.mark.usefixtures("any_limits")
def test_density_clusters(spark, archive):
    expected = []
    for keys, _, distances in group_by_survey(
        archive.frame("points").query("3 <= classification <= 6")
    ):
        is_core = (distances <= 4).sum(axis=1) >= 6
        is_core_neighbour = (distances <= 4) & is_core
        labels = np.arange(len(keys))
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            prev_labels = labels
            labels = np.where(is_core_neighbour, labels, len(keys)).min(axis=1)
        for key, core, label in zip(keys, is_core, labels):
            expected.append(
                (*key, "noise", None, None)
                if label == len(keys)
                else (*key, "core" if core else "border", *keys[label])
            )
    assert_same_rows(object_clusters(spark, archive.dir), expected)


@pytest.mark.usefixtures("low_limits")
def test_bounded_tree_search_matches_reference_sql(spark, archive):
    assert_same_rows(
        height_above_ground(spark, archive.dir),
        archive.query(load_equivalent_sql(height_above_ground))[1],
    )


def test_thinning_enforces_min_spacing_and_preserves_coverage(spark, archive):
    result = min_spacing_thinning(spark, archive.dir).toPandas()
    assert len(result) == len(archive.frame("points"))
    for _, survey in result.groupby("survey_id"):
        kept_neighbour_counts = (
            squared_distances(
                survey[XYZ].to_numpy(), survey[survey.is_kept][XYZ].to_numpy()
            )
            < 1
        ).sum(axis=1)
        assert (kept_neighbour_counts[survey.is_kept] == 1).all() and (
            kept_neighbour_counts >= 1
        ).all()


def fit_reference_icp(source, target):
    """Align source to target with ten ICP iterations, each solved by Horn's quaternion method."""
    if not len(source) or not len(target):
        return 0.0, 0.0, 0.0, 0.0, 0, None
    aligned = source - source[0]
    target = target - source[0]
    total_rotation = np.eye(3)
    for iteration in range(11):
        distances = squared_distances(aligned, target)
        matched = distances.min(axis=1) <= 4
        if iteration == 10 or not matched.any():
            break
        source_matches = aligned[matched]
        target_matches = target[distances.argmin(axis=1)[matched]]
        cov = (source_matches - source_matches.mean(0)).T @ (
            target_matches - target_matches.mean(0)
        )
        skew = (cov - cov.T)[[1, 2, 0], [2, 0, 1]]
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.block(
                [
                    [cov.trace(), skew],
                    [skew[:, None], cov + cov.T - cov.trace() * np.eye(3)],
                ]
            )
        )
        if eigenvalues[3] - eigenvalues[2] > 1e-6:
            w, v = eigenvectors[0, 3], eigenvectors[1:, 3]
            rotation = (
                (w * w - v @ v) * np.eye(3)
                + 2 * np.outer(v, v)
                + 2 * w * np.cross(np.eye(3), v)
            )
            aligned = (
                aligned - source_matches.mean(0)
            ) @ rotation.T + target_matches.mean(0)
            total_rotation = rotation @ total_rotation
    angle = np.degrees(
        2 * np.arcsin(np.linalg.norm(total_rotation - np.eye(3)) / np.sqrt(8))
    )
    rms = np.sqrt(distances.min(axis=1)[matched].mean()) if matched.any() else None
    return *(aligned.mean(0) - (source - source[0]).mean(0)), angle, matched.sum(), rms


def test_registration(spark, archive, tmp_path):
    points = archive.frame("points").sort_values(["source_id", "point_index"])
    stable = points[points.classification.isin([2, 6])]
    pairs = {
        (row["survey_id"], row["earlier_survey_id"])
        for row in archive.rows("sources")
        if row["earlier_survey_id"]
    }
    fits = {
        pair: fit_reference_icp(
            *(stable[stable.survey_id == key][XYZ].to_numpy() for key in pair)
        )
        for pair in pairs
    }
    assert_same_rows(
        survey_registration(spark, archive.dir, tmp_path),
        [(*pair, *fit) for pair, fit in fits.items()],
        1e-6,
    )
    assert fits[HILL_AGAIN, HILL][:3] == pytest.approx((-0.1, 0.05, -0.3), abs=1e-3)
    assert len(read_parquet_rows(tmp_path / "points")) == sum(
        (points.survey_id == later_id).sum() for later_id, _ in pairs
    )


def test_cluster_by_radius_matches_brute_force_components():
    rng = np.random.default_rng(0)
    for extent in rng.uniform(0, 24, (60, 3)) * rng.integers(0, 4, (60, 3)).clip(max=1):
        uniform_points = rng.uniform(0, extent, (rng.integers(1, 90), 3))
        centres = uniform_points[:12].repeat(15, axis=0)
        # Integer coordinates put many pairs exactly on the radius boundary.
        for points in (
            uniform_points,
            uniform_points.round(),
            centres + rng.normal(0, 0.2, centres.shape),
        ):
            is_neighbour = squared_distances(points, points) <= 4
            labels = np.arange(len(points))
            prev_labels = None
            while not np.array_equal(labels, prev_labels):
                prev_labels = labels
                labels = np.where(is_neighbour, labels, len(points)).min(axis=1)
            roots = cluster_by_radius(points.T, 2.0)
            assert np.array_equal(roots[:, None] == roots, labels[:, None] == labels)
            assert np.array_equal(labels[roots], labels)


def test_dense_planes_connect_across_tiles_with_about_one_edge_per_point(spark):
    x, y = np.random.default_rng(0).uniform(-20, 20, (2, 60_000))
    node = np.arange(len(x))
    planes = pa.table(
        {"survey_id": 0 * node, "x": x, "y": y, "z": 1 + node % 2 * 2.001, "node": node}
    )
    edges = linking_edges(spark.createDataFrame(planes), 2.0)
    assert edges.count() < 1.2 * len(node)
    assert connected_components(edges).where("component = node % 2").count() == len(
        node
    )
