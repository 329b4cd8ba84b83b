"""Test the LAS jobs against reference files parsed record by record."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from pointframe.jobs.files import audit, export, ingest, preview, submitted, transform
from pointframe.jobs.spatial.layouts import tile_split_buffered
from pointframe.sources.incremental import BatchTable
from pointframe.sources.tables import read_table
from tests.support import geodesy
from tests.support.archives import Archive, assert_same_rows, read_parquet_rows
from tests.support.las_bytes import (
    COLOUR_OFFSETS,
    extract_epsg_code,
    pack,
    patch_bytes,
    read_valid,
    unpack,
)


@pytest.fixture(scope="module")
def files(archive):
    unpacked = {}
    for row in archive.rows("las_files"):
        unpacked[row["file_id"]] = file = unpack(row["file_bytes"])
        vars(file).update(row)
    return dict(sorted(unpacked.items()))


@pytest.fixture(scope="module")
def readable(files):
    return {key: file for key, file in files.items() if file.verdict == "readable"}


@pytest.fixture(scope="module")
def sound(files):
    return {
        key: file
        for key, file in files.items()
        if file.verdict not in ("not_las", "bad_header")
    }


@pytest.fixture(scope="module")
def systems(archive):
    return geodesy.load_crs_definitions(archive)


def fits_int32(values):
    return bool(((values >= -(2**31)) & (values < 2**31)).all())


def read_statuses(report_dir, key="file_id"):
    return {row[key]: row["status"] for row in read_parquet_rows(report_dir)}


def test_header_catalog_matches_file_headers(spark, archive, sound):
    expected = [
        (
            key,
            f.file_path,
            f.version,
            f.point_format,
            f.is_compressed,
            f.length,
            f.count,
            *f.scales,
            *f.offsets,
            *f.bounds,
        )
        for key, f in sound.items()
    ]
    assert_same_rows(
        audit.las_header_catalog(spark, archive.dir), expected, tolerance=0
    )


def test_validation_reports_verdicts_and_quarantines_unreadable_files(
    spark, archive, files, readable, tmp_path
):
    expected = [
        (key, len(f.file_bytes or b""), f.verdict, getattr(f, "count", None))
        + (f.lost if f.verdict in ("readable", "truncated") else None,)
        for key, f in files.items()
    ]
    assert_same_rows(audit.las_validation(spark, archive.dir, tmp_path), expected)
    quarantined = {
        row["file_id"]: row["file_bytes"]
        for row in read_parquet_rows(tmp_path / "quarantine")
    }
    assert quarantined == {
        key: f.file_bytes for key, f in files.items() if key not in readable
    }


def test_crs_audit_compares_stated_crs_with_vlrs(spark, archive, sound, systems):
    expected = []
    for key, file in sound.items():
        stated = (file.crs or "").strip(" ").lower()
        embedded = extract_epsg_code(file.file_bytes)
        stated = stated if stated in systems else None
        comparison = "agree" if stated == embedded else "conflict"
        expected.append(
            (
                key,
                stated,
                embedded,
                [["none", "embedded_only"], ["stated_only", comparison]][bool(stated)][
                    bool(embedded)
                ],
            )
        )
    assert_same_rows(audit.las_crs_audit(spark, archive.dir), expected)


def test_header_audit_corrects_only_stale_files(spark, archive, readable, tmp_path):
    expected = []
    for key, f in readable.items():
        bounds_ok = not f.count or bool(
            (np.abs(np.subtract(f.bounds, f.true_bounds)) <= f.scales * 2).all()
        )
        expected.append(
            (key, f.count, *f.true_bounds, bounds_ok, f.returns == f.true_returns)
        )
    assert_same_rows(
        audit.las_header_audit(spark, archive.dir, tmp_path), expected, tolerance=0
    )
    corrected = {
        int(path.stem): read_valid(path) for path in (tmp_path / "corrected").iterdir()
    }
    assert corrected.keys() == {row[0] for row in expected if not all(row[-2:])}
    assert all(copy.points == readable[key].points for key, copy in corrected.items())


def test_scan_reads_uncompressed_files_and_reports_missing_decoder(
    spark, archive, sound, readable, monkeypatch
):
    monkeypatch.setattr("pointframe.sources.las.laz.has_decoder", lambda: False)
    result = audit.laz_scan(spark, archive.dir).select(
        "file_id", "status", "points_read", "min_x", "max_z"
    )
    expected = [
        (key, "read", f.count, f.true_bounds[0], f.true_bounds[5])
        for key, f in readable.items()
    ]
    assert_same_rows(
        result,
        expected
        + [
            (key, "no_decoder", 0, None, None)
            for key, f in sound.items()
            if f.is_compressed
        ],
    )


def test_copy_preserves_content_and_drops_trailing_bytes(
    spark, archive, files, readable, tmp_path
):
    expected = [
        (
            key,
            f.version,
            f.point_format,
            f.length,
            f.vlr_count,
            f.scales[0],
            f.offsets[0],
            f.count,
        )
        + (hashlib.sha256(b"".join(point.raw for point in f.points)).hexdigest(),)
        for key, f in readable.items()
    ]
    assert_same_rows(
        transform.las_copy_job(spark, archive.dir, tmp_path, points_per_chunk=64),
        expected,
    )
    for key, file in readable.items():
        expected_bytes = file.file_bytes[: file.start + file.count * file.length]
        if file.version == "1.4" and (
            evlr_offset := int.from_bytes(expected_bytes[235:243], "little")
        ):
            expected_bytes = (
                patch_bytes(expected_bytes, 235, "<Q", len(expected_bytes))
                + file.file_bytes[evlr_offset:]
            )
        assert (tmp_path / "files" / f"{key}.las").read_bytes() == patch_bytes(
            expected_bytes, 96, "<I", min(file.start, len(expected_bytes))
        )
    assert read_statuses(tmp_path / "report") == {
        key: f.verdict.replace("readable", "written") for key, f in files.items()
    }


def test_translate_preserves_header_and_attributes_and_rejects_overflow(
    spark, archive, readable, tmp_path
):
    result = transform.las_translate_job(spark, archive.dir, tmp_path)
    report = read_statuses(tmp_path / "report")
    expected = []
    for key, file in readable.items():
        quantised = np.rint((file.xyz + (2, 1, 4) - file.offsets) / file.scales)
        assert report[key] == ("written" if fits_int32(quantised) else "unstorable")
        if fits_int32(quantised):
            expected += [
                (key, index, *xyz)
                for index, xyz in enumerate(quantised * file.scales + file.offsets)
            ]
            output = read_valid(tmp_path / "files" / f"{key}.las")
            assert all(
                getattr(output, name) == getattr(file, name)
                for name in ("version", "point_format", "scales", "offsets")
            )
            assert [point.raw[12:] for point in output.points] == [
                point.raw[12:] for point in file.points
            ]
    assert "unstorable" in report.values()
    assert len(list((tmp_path / "files").iterdir())) == list(report.values()).count(
        "written"
    )
    assert_same_rows(result, expected, tolerance=0)


def test_reproject_and_thin(spark, archive, readable, systems, tmp_path):
    result = transform.las_reproject_thin_job(spark, archive.dir, tmp_path)
    report = read_statuses(tmp_path / "report")
    expected = []
    for key, file in readable.items():
        if not (crs := geodesy.get_projected_crs(systems, file.crs)):
            assert report[key] == "unknown_crs"
            continue
        transformed = geodesy.transform(crs, systems["epsg:26911"], file.xyz) + (
            2,
            0.5,
            2,
        )
        thinned = transformed[transformed[:, 2] >= 3][::3]
        if not len(thinned) or np.ptp(thinned, axis=0).max() < 4e6:
            expected += [(key, index, *xyz) for index, xyz in enumerate(thinned)]
            path = tmp_path / "files" / f"{key}.las"
            assert read_valid(path).scales == (0.001,) * 3
            assert extract_epsg_code(path.read_bytes()) == (
                "epsg:26911" if file.point_format < 6 else None
            )
            assert (b'AUTHORITY["EPSG","26911"]]\0' in path.read_bytes()) == (
                file.point_format >= 6
            )
    assert_same_rows(result, expected, tolerance=0.00051)


def test_units_to_metres(spark, archive, readable, systems, tmp_path):
    result = transform.las_units_to_metres(spark, archive.dir, tmp_path)
    expected = []
    for key, file in readable.items():
        if crs := geodesy.get_projected_crs(systems, file.crs):
            xyz_metres = file.xyz * crs["unit_metres"]
            expected += [(key, index, *xyz) for index, xyz in enumerate(xyz_metres)]
            if not file.count or np.ptp(xyz_metres, axis=0).max() < 4e6:
                np.testing.assert_allclose(
                    read_valid(tmp_path / "files" / f"{key}.las").xyz,
                    xyz_metres,
                    rtol=0,
                    atol=0.00051,
                )
    assert_same_rows(result, expected, tolerance=0)


def parse_stage(text, systems):
    """Return the stage's name and arguments, or None if the arguments are malformed."""
    name, separator, raw_args = text.lower().partition("=")
    tokens = raw_args.split(",") if separator else []
    if name == "reproject":
        return (
            (name, tokens)
            if len(tokens) == 2 and set(tokens) <= systems.keys()
            else None
        )
    if name == "decimate":
        return (
            (name, int(raw_args))
            if re.fullmatch("[0-9]{1,18}", raw_args) and int(raw_args)
            else None
        )
    defaults = {
        "translate": [0] * 3,
        "scale": [1] * 3,
        "filter": [-math.inf] * 3 + [math.inf] * 3,
    }[name]
    try:
        for token in tokens:
            is_number = set(token) <= set("0123456789+-.e") and math.isfinite(
                float(token)
            )
            if not (is_number or (name == "filter" and token in ("inf", "-inf"))):
                return None
    except ValueError:
        return None
    return (
        (name, [*map(float, tokens), *defaults[len(tokens) :]])
        if len(tokens) <= len(defaults)
        else None
    )


def get_request_error(request, readable, systems):
    stage_names = {
        (text or "").lower().partition("=")[0] for text in request["stages"] or []
    }
    if not stage_names:
        return "no_stages"
    if not stage_names <= {"translate", "scale", "filter", "decimate", "reproject"}:
        return "unknown_stage"
    if not all(parse_stage(text, systems) for text in request["stages"]):
        return "bad_arguments"
    if request["points_per_chunk"] is not None and request["points_per_chunk"] < 1:
        return "bad_chunk_size"
    return None if request["file_id"] in readable else "bad_input"


def test_request_check_matches_sequential_execution(spark, archive, readable, systems):
    verdicts, last_writer = {}, {}
    for request in sorted(
        archive.rows("job_requests"),
        key=lambda row: (row["submitted_at"], row["request_id"]),
    ):
        is_blocked = request["outfile"] in last_writer and not request["may_overwrite"]
        verdict = get_request_error(request, readable, systems) or (
            "exists" if is_blocked else "ok"
        )
        verdicts[request["request_id"]] = verdict
        if verdict == "ok":
            last_writer[request["outfile"]] = request["request_id"]
    expected = [
        (key, verdict, key in last_writer.values()) for key, verdict in verdicts.items()
    ]
    assert_same_rows(submitted.job_request_check(spark, archive.dir), expected)


def run_request(request, xyz, systems):
    index = np.arange(len(xyz))
    for name, arguments in (parse_stage(text, systems) for text in request["stages"]):
        mask = np.ones(len(xyz), bool)
        if name == "filter":
            mask = ((xyz >= arguments[:3]) & (xyz <= arguments[3:])).all(axis=1)
        elif name == "decimate":
            chunk_ids = index // (request["points_per_chunk"] or 1_000_000)
            mask = (
                np.arange(len(xyz)) - np.searchsorted(chunk_ids, chunk_ids)
            ) % arguments == 0
        elif name == "reproject":
            invalid_latitude = (np.abs(xyz[:, 0]) > 90) & (
                systems[arguments[0]]["projection"] == "geographic"
            )
            xyz = geodesy.transform(systems[arguments[0]], systems[arguments[1]], xyz)
            xyz[invalid_latitude, :2] = np.inf
        else:
            xyz = xyz + arguments if name == "translate" else xyz * arguments
        index, xyz = index[mask], xyz[mask]
    return index, xyz


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_stage_list_job_matches_sequential_execution(
    spark, archive, readable, systems, tmp_path
):
    result = submitted.las_stage_list_job(spark, archive.dir, tmp_path)
    report = read_statuses(tmp_path / "report", "request_id")
    expected = []
    for request in archive.rows("job_requests"):
        key = request["request_id"]
        if error := get_request_error(request, readable, systems):
            assert report[key] == error
            continue
        file = readable[request["file_id"]]
        indexes, xyz = run_request(request, file.xyz, systems)
        expected += [(key, index, *point) for index, point in zip(indexes, xyz)]
        assert report[key] == ("written" if np.isfinite(xyz).all() else "unstorable")
        if report[key] == "written":
            output = read_valid(tmp_path / "files" / str(key) / "result.las")
            assert [point.raw[12:] for point in output.points] == [
                file.points[index].raw[12:] for index in indexes
            ]
            axes = [1, 0, 2] if output.scales[0] < 1e-6 else [0, 1, 2]
            assert (
                np.abs(output.xyz - xyz[:, axes]) <= 0.51 * np.array(output.scales)
            ).all()
    assert_same_rows(result, expected, tolerance=1e-6)


def test_table_load_is_idempotent_and_recovers_from_interruption(
    spark, archive, files, readable, tmp_path, monkeypatch
):
    original_append = BatchTable.append

    def fail_on_ledger_append(table, batch_id, rows, **options):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_append(table, batch_id, rows, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", fail_on_ledger_append)
        ingest.las_to_table(spark, archive.dir, tmp_path)
    ingest.las_to_table(spark, archive.dir, tmp_path)
    expected = [
        (key, index, index // 1000, *point.xyz, *point.attributes)
        for key, file in readable.items()
        for index, point in enumerate(file.points)
    ]
    assert_same_rows(
        ingest.las_to_table(spark, archive.dir, tmp_path), expected, tolerance=0
    )
    quarantine = (
        ingest.DeliveryTable(spark, str(tmp_path))
        .quarantine()
        .select("file_id", "verdict")
    )
    assert_same_rows(
        quarantine,
        [(key, file.verdict) for key, file in files.items() if key not in readable],
    )


def test_redelivery_upsert_is_independent_of_batching(
    spark, archive, readable, tmp_path
):
    versions = defaultdict(list)
    for file in sorted(
        readable.values(), key=lambda file: (file.delivered_at, file.file_id)
    ):
        versions[file.file_path].append(file)
    expected = [
        (
            path,
            latest.file_id,
            latest.delivered_at,
            1 + len(earlier),
            latest.count,
            *latest.true_bounds[2::3],
        )
        for path, (*earlier, latest) in versions.items()
    ]
    assert_same_rows(
        ingest.las_redelivery_upsert(spark, archive.dir, tmp_path / "halves"), expected
    )
    assert len(read_parquet_rows(tmp_path / "halves" / "points")) == sum(
        row[4] for row in expected
    )
    table = ingest.DeliveryTable(spark, str(tmp_path), newest_only=True)
    deliveries = read_table(spark, archive.dir, "las_files")
    for batch_filter in ("file_id % 2 = 1", "true"):
        table.load(deliveries.where(batch_filter))
    assert_same_rows(ingest.summarise_paths(table), expected)
    assert (
        table.points().count()
        == len(read_parquet_rows(tmp_path / "points"))
        == sum(row[4] for row in expected)
    )


def test_merge_concatenates_latest_tiles_in_order(spark, archive, readable, tmp_path):
    oldest_first = sorted(
        readable.values(), key=lambda file: (file.delivered_at, file.file_id)
    )
    latest_ids = {
        file.file_id
        for file in {
            (file.delivery_id, file.file_path): file for file in oldest_first
        }.values()
    }
    deliveries = defaultdict(list)
    for key in sorted(latest_ids):
        deliveries[readable[key].delivery_id] += readable[key].points
    expected = [
        (
            delivery,
            index,
            *(round(1000 * value) for value in p.xyz),
            p.intensity,
            p.return_number,
            p.classification,
        )
        for delivery, points in deliveries.items()
        if points and np.ptp([p.xyz for p in points], axis=0).max() < 4e6
        for index, p in enumerate(points)
    ]
    assert_same_rows(export.las_merge(spark, archive.dir, tmp_path), expected)
    assert {
        (file.version, file.point_format)
        for file in map(read_valid, (tmp_path / "files").iterdir())
    } == {("1.4", 6)}
    assert {
        key
        for key, status in read_statuses(tmp_path / "inputs").items()
        if status == "superseded"
    } == readable.keys() - latest_ids


def test_export_writes_only_sources_representable_in_las(spark, archive, tmp_path):
    result = export.las_export(spark, archive.dir, tmp_path)
    report = read_statuses(tmp_path / "report", "source_id")
    expected = []
    points = archive.frame("points").sort_values("point_index").fillna(0)
    for source in archive.rows("sources"):
        key = source["source_id"]
        point_format = source["point_format"]
        scales, offsets = (
            [source[f"{kind}_{axis}"] for axis in "xyz"] for kind in ("scale", "offset")
        )
        max_format = {"1.0": 1, "1.1": 1, "1.2": 3, "1.3": 5, "1.4": 10}.get(
            source["las_version"], -1
        )
        if point_format > max_format or min(scales) <= 0:
            assert report[key] == "bad_header"
            continue
        source_points = points[points.source_id == key]
        quantised = np.rint(
            (source_points[["x", "y", "z"]].to_numpy() - offsets) / scales
        )
        if not fits_int32(quantised) or (source_points.intensity > 65535).any():
            assert report[key] == "unstorable"
            continue
        file = read_valid(tmp_path / "files" / f"{key}.las")
        assert [
            round(p.scan_angle) for p in file.points
        ] == source_points.scan_angle.tolist()
        assert [(p.flight_line, p.number_of_returns) for p in file.points] == list(
            zip(source_points.flight_line, source_points.number_of_returns)
        )
        for index, (xyz, p) in enumerate(
            zip(quantised.astype(int), source_points.itertuples())
        ):
            optional_fields = None if point_format in (0, 2) else p.gps_time, (
                int(p.red) if point_format in COLOUR_OFFSETS else None
            )
            expected.append(
                (
                    key,
                    index,
                    *xyz,
                    p.intensity,
                    p.return_number,
                    p.classification,
                    *optional_fields,
                )
            )
    assert_same_rows(result, expected)


def test_array_to_las_writes_one_file_per_sensor(spark, archive, tmp_path):
    frames = {row["frame_id"]: row for row in archive.rows("sensor_frames")}.values()
    clouds, rejected_count = defaultdict(list), 0
    for frame in sorted(frames, key=lambda row: (row["captured_at"], row["frame_id"])):
        xyz = np.array(
            [
                [(point or {}).get(axis) for axis in "xyz"]
                for point in frame["xyz"] or []
            ],
            float,
        )
        valid_points = [
            quantised.astype(int)
            for quantised in np.rint(xyz / 0.001)
            if fits_int32(quantised)
        ]
        clouds[frame["sensor_id"]] += valid_points
        rejected_count += len(xyz) - len(valid_points)
    expected = [
        (sensor, index, *quantised)
        for sensor, cloud in clouds.items()
        for index, quantised in enumerate(cloud)
    ]
    assert_same_rows(export.array_to_las(spark, archive.dir, tmp_path), expected)
    assert all(
        read_valid(tmp_path / "files" / f"{sensor}.las").count == len(cloud)
        for sensor, cloud in clouds.items()
    )
    assert len(read_parquet_rows(tmp_path / "quarantine")) == rejected_count


def test_tile_files_contain_their_points_in_order(spark, archive, tmp_path):
    tiled_points = (
        tile_split_buffered(spark, archive.dir, tmp_path)
        .toPandas()
        .merge(archive.frame("points"))
    )
    index = {
        (row["survey_id"], row["tile_x"], row["tile_y"]): row
        for row in read_parquet_rows(tmp_path / "index")
    }
    tiles = tiled_points.sort_values(["source_id", "point_index"]).groupby(
        ["survey_id", "tile_x", "tile_y"]
    )
    assert {
        key: row["point_count"] for key, row in index.items()
    } == tiles.size().to_dict()
    for (survey, i, j), tile in tiles:
        file = read_valid(tmp_path / "files" / str(survey) / f"{i}_{j}.las")
        np.testing.assert_allclose(
            file.xyz, tile[["x", "y", "z"]], rtol=0, atol=0.00051
        )
        assert [
            bool(point.raw[15] & 8) for point in file.points
        ] == tile.is_buffer.tolist()
        assert [point.intensity for point in file.points] == tile.intensity.where(
            tile.intensity <= 65535, 0
        ).tolist()
    intensity_overflows = archive.frame("points").query("intensity > 65535")
    zeroed = [
        (p.source_id, p.point_index, "intensity", p.intensity)
        for p in intensity_overflows.itertuples()
    ]
    assert zeroed and sorted(
        tuple(row.values()) for row in read_parquet_rows(tmp_path / "zeroed")
    ) == sorted(zeroed)


def test_clean_preserves_remaining_records_and_metadata(
    spark, archive, files, readable, tmp_path
):
    result = transform.las_clean_job(spark, archive.dir, tmp_path, points_per_chunk=7)
    expected = []
    counts = {
        row["file_id"]: (row["input_count"], row["output_count"])
        for row in read_parquet_rows(tmp_path / "report")
    }
    for key, file in readable.items():
        clean_points = [
            point
            for point in file.points
            if not point.withheld and point.classification not in (7, 18)
        ]
        path = tmp_path / "files" / f"{key}.las"
        output = read_valid(path)
        content = path.read_bytes()
        assert output.points == clean_points and counts[key] == (
            file.count,
            len(clean_points),
        )
        assert extract_epsg_code(content) == extract_epsg_code(file.file_bytes)
        if file.version == "1.4" and (
            evlr_offset := int.from_bytes(file.file_bytes[235:243], "little")
        ):
            assert (
                content[int.from_bytes(content[235:243], "little") :]
                == file.file_bytes[evlr_offset:]
            )
        expected += [
            (
                key,
                index,
                file.version,
                file.point_format,
                *p.stored,
                *p.attributes[:4],
                *p.attributes[6:],
            )
            for index, p in enumerate(clean_points)
        ]
    assert_same_rows(result, expected, tolerance=0)
    assert read_statuses(tmp_path / "report") == {
        key: f.verdict.replace("readable", "written") for key, f in files.items()
    }
    assert transform.las_clean_job(spark, archive.dir, tmp_path).isEmpty()


def test_previews_of_readable_files(spark, archive, readable, systems):
    expected = []
    for key, file in readable.items():
        xyz, crs = file.xyz[:1000], geodesy.get_projected_crs(systems, file.crs)
        if np.abs(xyz[:, :2]).max(initial=0) < 9e6:
            lat_lons = (
                geodesy.inverse(crs, *xyz.T[:2]).T if crs else [(None, None)] * len(xyz)
            )
            expected += [
                (key, index, *point, *lat_lon)
                for index, (point, lat_lon) in enumerate(zip(xyz, lat_lons))
            ]
    result = preview.las_preview_job(spark, archive.dir)
    assert_same_rows(
        result.where(result.file_id.isin({row[0] for row in expected})),
        expected,
        tolerance=1e-9,
    )


def test_preview_ignores_truncation_after_previewed_chunks(spark, archive, tmp_path):
    # Synthetic files, deliberately truncated.
    file_bytes = pack(
        [(0, 0, 0)] * 5 + [(0, 2 * 10**9, 0)] * 5,
        scales=(0.02,) * 3,
        offsets=(500_000, 0, 0),
    )
    (tmp_path / "in").mkdir()
    for name, bytes_to_drop in (("later.las", 4 * 20), ("within.las", 4 * 20 + 1)):
        (tmp_path / "in" / name).write_bytes(file_bytes[:-bytes_to_drop])
    result = preview.las_preview_job(
        spark, archive.dir, tmp_path / "out", 3, 2, tmp_path / "in", " EPSG:26911"
    )
    expected = [*((index, 0.0, -117.0) for index in range(5)), (5, math.inf, math.inf)]
    assert_same_rows(result.select("point_index", "latitude", "longitude"), expected)
    assert sorted(read_statuses(tmp_path / "out" / "report").values()) == [
        "previewed",
        "truncated",
    ]


def test_validation_clamps_counts_to_bigint_max(spark, archive, tmp_path):
    # Synthetic headers, deliberately corrupted.
    template = archive.rows("las_files")[0]
    file = pack([(0, 0, 0)] * 3, 4, 6)
    counts = [2**64 - 1, 2**63 + 1]
    rows = [
        {**template, "file_id": n, "file_bytes": patch_bytes(file, 247, "<Q", count)}
        for n, count in enumerate(counts)
    ]
    result = audit.las_validation(
        spark,
        Archive.build(tmp_path, archive.sample, keep_sample=False, las_files=rows).dir,
    )
    assert_same_rows(
        result.select("declared_count", "lost_count"),
        [(2**63 - 1, 2**63 - 1), (2**63 - 1, 2**63 - 2)],
    )
