"""Test the optional LAZ decoder and ``pyproj`` integrations using stubs."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

import pointframe as pf
from pointframe.cloud import POINTS_PER_BLOCK
from pointframe.jobs.files.audit import laz_scan
from pointframe.jobs.files.single import copy_file, transform_file
from tests.support.archives import Archive
from tests.support.las_bytes import geo_keys, pack, patch_bytes, unpack, vlr


@pytest.fixture(scope="module")
def twins(spark):
    """Return the same two-block file uncompressed and in the stub decoder's fake compression format."""
    spark.sparkContext.addPyFile(
        str(Path(__file__).parent / "support" / "stand_ins" / "laspy.py")
    )
    quantised = [(n, -n, n % 7) for n in range(POINTS_PER_BLOCK + 5)]
    crs_vlr = geo_keys((3072, 0, 1, 26910))
    flagged_as_laz = patch_bytes(
        pack(quantised, vlrs=[vlr(b"laszip encoded", 22204, b"made up"), crs_vlr]),
        104,
        "B",
        128,
    )
    data_offset = unpack(flagged_as_laz).start
    return (
        pack(quantised, vlrs=[crs_vlr]),
        flagged_as_laz[:data_offset]
        + (~np.frombuffer(flagged_as_laz[data_offset:], np.uint8)).tobytes(),
    )


@pytest.fixture
def decoder(monkeypatch):
    monkeypatch.setattr("pointframe.sources.las.laz.has_decoder", lambda: True)


@pytest.mark.usefixtures("decoder")
def test_copy_and_transform_decompress_laz_to_equivalent_las(spark, twins, tmp_path):
    uncompressed, compressed = twins
    (tmp_path / "in.laz").write_bytes(compressed)
    copy_file(
        spark, tmp_path / "in.laz", tmp_path / "copy.las", points_per_chunk=20_000
    )
    transform_file(spark, tmp_path / "in.laz", tmp_path / "moved.las", ["translate"])
    assert (
        (tmp_path / "copy.las").read_bytes()
        == (tmp_path / "moved.las").read_bytes()
        == uncompressed
    )


@pytest.mark.usefixtures("decoder")
def test_scan_matches_for_las_and_laz_and_reports_damaged_file(
    spark, archive, twins, tmp_path
):
    delivery = {
        "delivery_id": 1,
        "file_path": "made-up.laz",
        "delivered_at": datetime(2025, 1, 1),
    }
    rows = [
        {**delivery, "file_id": n, "file_bytes": data}
        for n, data in enumerate([*twins, twins[1][:-9]])
    ]
    input_archive = Archive.build(
        tmp_path, archive.sample, keep_sample=False, las_files=rows
    )
    uncompressed, compressed, damaged = (
        laz_scan(spark, input_archive.dir)
        .orderBy("file_id")
        .drop("file_id", "is_compressed")
        .collect()
    )
    assert uncompressed == compressed and uncompressed.status == "read"
    assert (damaged.status, damaged.points_read) == ("damaged", POINTS_PER_BLOCK)


def test_custom_crs_is_converted_to_lon_lat_before_pyproj_transform(spark, monkeypatch):
    monkeypatch.setattr("pointframe.functions.crs.find_spec", lambda name: object())
    monkeypatch.setattr(
        "pointframe.operators.reproject._pyproj_transformer", lambda *crs_names: None
    )
    monkeypatch.setattr(
        "pointframe.operators.reproject._transform_with_pyproj",
        lambda xyz, *crs_names: 2 * xyz,
    )
    monkeypatch.setattr(
        "pointframe.operators.reproject._pyproj_latitude_axis", lambda *crs_names: ""
    )
    catalog = {
        "site:1": pf.CoordinateSystem(
            "transverse_mercator", lat_origin=40, lon_origin=-100
        )
    }
    result = pf.reproject(
        pf.from_numpy(spark, [(0, 0, 3)]), "SITE:1", "epsg:3413", catalog=catalog
    )
    np.testing.assert_allclose(pf.to_numpy(result), [(-200, 80, 6)])
