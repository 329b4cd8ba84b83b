"""Tests for reprojection against published examples and reference implementations of the projection definitions."""

import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

import pointframe as pf
from pointframe.functions.crs import BUILT_IN_CATALOG, resolve_crs
from pointframe.jobs.clouds.archive import (
    archive_reproject_thin,
    archive_reproject_thin_job,
)
from pointframe.jobs.quality.accuracy import control_point_accuracy
from pointframe.sources.incremental import BatchTable
from tests.support import geodesy
from tests.support.archives import assert_same_rows, get_query_plan, read_parquet_rows
from tests.support.awkward_rows import LATTICE

POINT_KEY = ["source_id", "point_index"]
JIT_LIMIT_BYTES = 8000


def dms_to_degrees(degrees, minutes=0, seconds=0):
    return math.copysign(abs(degrees) + minutes / 60 + seconds / 3600, degrees)


def reproject_rows(spark, rows, *systems, **options):
    return pf.to_numpy(pf.reproject(pf.from_numpy(spark, rows), *systems, **options))


def get_max_codegen_method_size(df):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


# Worked examples from IOGP Guidance Note 7-2 and, for Albers, from Snyder (1987).
@pytest.mark.parametrize(
    "system, position, expected, tolerance",
    [
        (
            "+proj=tmerc +ellps=airy +lat_0=49 +lon_0=-2 +k=0.9996012717 +x_0=400000 +y_0=-100000",
            (50.5, 0.5, 7),
            (577274.99, 69740.50, 7),
            0.01,
        ),
        (
            "epsg:3857",
            (dms_to_degrees(24, 22, 54.433), dms_to_degrees(-100, 20), 7),
            (-11169055.58, 2800000.00, 7),
            0.01,
        ),
        (
            f"+proj=lcc +ellps=clrk66 +lat_1={dms_to_degrees(28, 23)} +lat_2={dms_to_degrees(30, 17)} +lat_0={dms_to_degrees(27, 50)}"
            " +lon_0=-99 +x_0=609601.2192024384 +units=us-ft",
            (28.5, -96, 7),
            (2963503.91, 254759.80, 7),
            0.01,
        ),
        (
            "+proj=lcc +ellps=clrk66 +lat_1=18 +lon_0=-77 +x_0=250000 +y_0=150000",
            (dms_to_degrees(17, 55, 55.8), dms_to_degrees(-76, 56, 37.26), 7),
            (255966.58, 142493.51, 7),
            0.01,
        ),
        (
            "+proj=aea +ellps=clrk66 +lat_1=29.5 +lat_2=45.5 +lat_0=23 +lon_0=-96",
            (35, -75, 7),
            (1885472.7, 1535925, 7),
            0.1,
        ),
        (
            "epsg:4978",
            (dms_to_degrees(53, 48, 33.82), dms_to_degrees(2, 7, 46.38), 73),
            (3771793.968, 140253.342, 5124304.349),
            0.001,
        ),
    ],
)
def test_published_examples_round_trip(spark, system, position, expected, tolerance):
    projected = reproject_rows(spark, [position], "epsg:4326", system)
    np.testing.assert_allclose(projected, [expected], rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        reproject_rows(spark, projected, system, 4326), [position], rtol=0, atol=1e-8
    )


def test_published_helmert_example(spark):
    shift = pf.Helmert(shift_z=4.5, rotation_z=0.554, scale_ppm=0.219)
    shifted_df = pf.helmert_shift(
        pf.from_numpy(spark, [(3657660.66, 255768.55, 5201382.11), (math.inf, 0, 0)]),
        shift,
    )
    np.testing.assert_allclose(
        pf.to_numpy(shifted_df),
        [(3657660.78, 255778.43, 5201387.75), [math.inf] * 3],
        rtol=0,
        atol=0.01,
    )


@pytest.mark.parametrize(
    "projection", ["transverse_mercator", "lambert_conic", "albers"]
)
def test_southern_crs_far_from_central_meridian_and_across_antimeridian(
    spark, projection
):
    crs = pf.CoordinateSystem(
        projection,
        lat_origin=-30,
        lon_origin=170,
        parallel_1=-20,
        parallel_2=-40,
        unit_metres=0.3,
    )
    coords = np.array(
        [
            (latitude, longitude, 0)
            for latitude in (-80, -30, 0, 20)
            for longitude in (130, 170, -160)
        ],
        float,
    )
    projected = reproject_rows(spark, coords, 4326, crs)
    np.testing.assert_allclose(
        projected[:, :2].T, geodesy.forward(vars(crs), *coords.T[:2]), rtol=0, atol=1e-5
    )
    np.testing.assert_allclose(
        reproject_rows(spark, projected, crs, 4326), coords, rtol=0, atol=1e-10
    )


def test_transverse_mercator_has_millimetre_accuracy_globally(spark):
    latitudes = (0.5, -2.7, 0, 10, -30)
    coords = np.array(
        [
            (latitude, lon_offset - 117.25, 0)
            for latitude in latitudes
            for lon_offset in range(-62, 180)
        ]
    )
    projected = reproject_rows(spark, coords, 4326, 26911)
    # The reference implementation does not converge further from the central meridian.
    in_range = np.abs(coords[:, 1] + 117) < 73
    expected = geodesy.forward(
        vars(BUILT_IN_CATALOG["epsg:26911"]), *coords[in_range].T[:2]
    )
    np.testing.assert_allclose(projected[in_range, :2].T, expected, rtol=0, atol=1e-3)
    np.testing.assert_allclose(
        reproject_rows(spark, projected, 26911, 4326), coords, rtol=0, atol=5e-9
    )


def test_transverse_mercator_extreme_point_matches_published_value(spark):
    # From Karney (2011), for WGS 84.
    projected = reproject_rows(spark, [(0, 90, 0)], 4326, "+proj=tmerc +ellps=WGS84")
    np.testing.assert_allclose(
        projected, [(25963978.4, 10001965.7, 0)], rtol=0, atol=0.1
    )


def test_point_from_distant_utm_zone_stays_finite(spark):
    projected = reproject_rows(spark, [(500_000, 9_700_000, 0)], 32723, 26911)
    expected = geodesy.transform(
        vars(BUILT_IN_CATALOG["epsg:32723"]),
        vars(BUILT_IN_CATALOG["epsg:26911"]),
        np.array([(5e5, 9.7e6, 0)]),
    )
    np.testing.assert_allclose(projected, expected, rtol=0, atol=1e-3)


def test_each_projection_step_has_one_far_range_polynomial_and_fits_jit_limit(spark):
    points_df = spark.range(1).selectExpr(
        "id + 5e5D AS x", "id + 4e6D AS y", "double(id) AS z"
    )
    for target_crs in ("epsg:26911", "epsg:27700"):
        projected_df = pf.reproject(points_df, "epsg:26910", target_crs)
        assert get_query_plan(projected_df, "formatted").count(
            "aggregate("
        ) == 2 and "forall" not in get_query_plan(projected_df)
        assert get_max_codegen_method_size(projected_df) < JIT_LIMIT_BYTES


def test_axis_order(spark):
    origin = [(500_000, 0, 7)]
    np.testing.assert_allclose(
        reproject_rows(spark, origin, " EPSG:26911", 4326), [(0, -117, 7)], atol=1e-12
    )
    np.testing.assert_allclose(
        reproject_rows(spark, origin, 26911, 4326, always_xy=True),
        [(-117, 0, 7)],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        reproject_rows(spark, [(-117, 0, 7)], "+proj=longlat", 26911), origin, atol=1e-8
    )


def test_invalid_coordinates_become_infinite_without_raising(spark):
    invalid_coords = [(91, 0, 1), (math.nan, 0, 1), (0, math.inf, 1)]
    for rows, systems in [
        (invalid_coords, (4326, 26911)),
        ([*invalid_coords, (90, 0, 1), (-90, 0, 1)], (4326, 3857)),
        ([(-90, 0, 1)], (4326, 2154)),
        (
            [(1e8, 0, 1), (1e300, 0, 1), (500_000, 39e6, 1), (24e6, 1e6, 1)],
            (26911, 4326),
        ),
        ([(2.1e7, 0, 1)], (3857, 4326)),
        ([(700_000, 2e7, 1)], (2154, 4326)),
        ([(1e8, 0, 1)], (5070, 26911)),
    ]:
        assert reproject_rows(spark, rows, *systems).tolist() == [
            [math.inf, math.inf, 1]
        ] * len(rows)


def test_reprojecting_to_same_crs_preserves_exact_values(spark):
    assert reproject_rows(spark, [(0.1, 0.7, 0.3)], 5070, "epsg:5070").tolist() == [
        [0.1, 0.7, 0.3]
    ]


def test_national_grids_by_epsg_code(spark):
    # The Ordnance Survey's worked example, which the published Helmert shift reproduces to a few metres.
    caister = [(dms_to_degrees(52, 39, 28.8282), dms_to_degrees(1, 42, 57.8663), 0)]
    np.testing.assert_allclose(
        reproject_rows(spark, caister, 4326, 27700),
        [(651409.8, 313177.4, 0)],
        rtol=0,
        atol=4,
    )
    origin = reproject_rows(spark, [(36.5, -120.5, 0)], 4326, 2227) * 1200 / 3937
    np.testing.assert_allclose(origin, [(2_000_000, 500_000, 0)], rtol=0, atol=1e-3)


@pytest.fixture(scope="module")
def systems(archive):
    return geodesy.load_crs_definitions(archive)


@pytest.fixture(scope="module")
def located(archive, systems):
    """Return the points that have a projected CRS, adding latitude and longitude (NaN if out of range)."""
    frames, points = [], archive.frame("points")
    for source in archive.rows("sources"):
        if crs := geodesy.get_projected_crs(systems, source["crs"]):
            source_points = points[points.source_id == source["source_id"]]
            valid_points = source_points[source_points.x.abs() < 1e8]
            latitude, longitude = geodesy.inverse(
                crs, valid_points.x.to_numpy(), valid_points.y.to_numpy()
            )
            frames.append(
                source_points.join(
                    pd.DataFrame(
                        {"latitude": latitude, "longitude": longitude},
                        valid_points.index,
                    )
                )
            )
    return pd.concat(frames).sort_values(POINT_KEY)


def project_to_crs(points, crs):
    with np.errstate(invalid="ignore"):
        x, y = np.nan_to_num(
            geodesy.forward(
                crs, points.latitude.to_numpy(), points.longitude.to_numpy()
            ),
            nan=np.inf,
        )
    return points.assign(x=x, y=y)


def test_standard_pipeline_resumes_after_interruption(
    spark, archive, systems, located, tmp_path, monkeypatch
):
    projected = project_to_crs(located, systems["epsg:26911"])[
        [*POINT_KEY, "x", "y", "z", "intensity", "classification"]
    ]
    filtered = projected.assign(
        x=projected.x + 2, y=projected.y + 0.5, z=projected.z + 2
    ).query("z >= 3")
    expected = filtered[
        filtered.groupby(
            [filtered.source_id, filtered.point_index // 10_000_000]
        ).cumcount()
        % 3
        == 0
    ]

    def assert_matches_expected(result_df):
        # The lattice is 9,000 km from the central meridian, where accuracy is only guaranteed to a millimetre.
        for condition, tolerance in (
            (f"source_id != {LATTICE}", 1e-6),
            (f"source_id == {LATTICE}", 1e-3),
        ):
            assert_same_rows(
                result_df.where(condition), expected.query(condition), tolerance
            )

    assert_matches_expected(archive_reproject_thin(spark, archive.dir))

    original_append = BatchTable.append

    def fail_on_second_batch(table, batch_id, df):
        if batch_id == 1:
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(f"{table.path}/batch-1-cut")
            raise InterruptedError
        original_append(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", fail_on_second_batch)
        archive_reproject_thin_job(spark, archive.dir, tmp_path)
    assert_matches_expected(archive_reproject_thin_job(spark, archive.dir, tmp_path))
    assert len(list((tmp_path / "points").glob("batch-00000000-*"))) == 1
    report = pd.DataFrame(read_parquet_rows(tmp_path / "report"))
    assert (report.input_count.sum(), report.output_count.sum()) == (
        len(archive.frame("points")),
        len(expected),
    )
    assert set(report.source_id[report.status == "unknown_crs"]).isdisjoint(
        located.source_id
    )


def test_control_point_accuracy(spark, archive, systems):
    ground_points = archive.frame("points").query("classification == 2")
    errors = defaultdict(list)
    sources = sorted(archive.rows("sources"), key=lambda row: -row["source_id"])
    crs_by_survey = {
        row["survey_id"]: crs
        for row in sources
        if (crs := geodesy.get_projected_crs(systems, row["crs"]))
    }
    for control in (
        archive.frame("control_points").drop_duplicates("control_id").itertuples()
    ):
        error = math.nan
        if (
            control.survey_id in crs_by_survey
            and abs(control.latitude) < 90
            and abs(control.longitude) <= 180
        ):
            x, y = geodesy.forward(
                crs_by_survey[control.survey_id], control.latitude, control.longitude
            )
            survey_points = ground_points[ground_points.survey_id == control.survey_id]
            distance, z = min(
                zip(
                    np.hypot(survey_points.x - x, survey_points.y - y), survey_points.z
                ),
                default=(9, 0),
            )
            error = z - control.height if distance <= 2 else math.nan
        errors[
            control.survey_id,
            (control.land_cover or "").strip(" ").lower() or "unknown",
        ].append(error)
    expected = []
    for key, values in errors.items():
        residuals = np.array([value for value in values if math.isfinite(value)])
        metrics = (
            (residuals.mean(), np.sqrt((residuals**2).mean()), np.abs(residuals).max())
            if len(residuals)
            else [None] * 3
        )
        expected.append((*key, len(values), len(residuals), *metrics))
    assert_same_rows(control_point_accuracy(spark, archive.dir), expected)
