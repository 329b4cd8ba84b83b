"""Edge-case rows for all jobs: ties, gaps, duplicates, orphans, outliers, nulls and malformed input.

All data is synthetic, including the deliberately corrupted files. IDs start at 100,000.
"""

from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

import numpy as np

from tests.support.las_bytes import geo_keys, pack, patch_bytes, vlr

LATTICE, HILL, HILL_AGAIN, LONELY, LINE, FAR, LATTICE_AGAIN, UNLISTED, EMPTY = range(
    100_000, 100_009
)
# Timestamps span a daylight saving time transition in the test session's time zone.
START = datetime(2025, 3, 9, 1, 59)


def at(seconds):
    return START + timedelta(seconds=seconds)


def point(source_id, point_index, survey_id, x, y, z, classification=2, **overrides):
    attributes = {
        "intensity": point_index % 900,
        "return_number": 1,
        "number_of_returns": 1,
        "scan_angle": -3,
        "flight_line": 1,
    }
    position = {
        "x": float(x),
        "y": float(y),
        "z": float(z),
        "classification": int(classification),
    }
    return {
        "source_id": source_id,
        "point_index": point_index,
        "survey_id": survey_id,
        **position,
        **attributes,
        **overrides,
    }


def _points(rng):
    rows = []
    start_indices = [0, 65_500, 999_950, 9_999_980]
    for n, (i, j) in enumerate(product(range(-10, 11), repeat=2)):
        label = rng.choice([2, 2, 2, 2, 3, 5, 5, 6, 6, 7, 9, 0])
        z = (i // 2 + j // 2) % 2 + 2 + {5: 2, 6: 1}.get(label, 0)
        attributes = {
            "return_number": n % 4,
            "number_of_returns": 1 + n % 3,
            "flight_line": 1 + n % 3,
        }
        rows.append(
            point(
                LATTICE,
                start_indices[n % 4] + n // 4,
                LATTICE,
                i,
                j,
                z,
                label,
                **attributes,
            )
        )
        if n % 5 == 0:
            rows.append(
                point(LATTICE_AGAIN, n, LATTICE_AGAIN, i, j, z + [0, 2, 5, 9][n % 4], 3)
            )
    rows += [
        point(UNLISTED, n, LATTICE, *xyz)
        for n, xyz in enumerate([(-0.0, 0, 2), (0, -0.0, 2), (45, 0, 3), (55, 50, 3)])
    ]
    rows += [
        point(UNLISTED, 9, LATTICE, 35, 0, 9, 1),
        point(UNLISTED, 10, LATTICE, 50, 45, 9, 1, flight_line=9),
    ]

    xy = rng.uniform(0, 18, (500, 2)).round(2)
    hill = np.column_stack(
        [xy + (500_120, 4_000_250), (6 * np.exp(-((xy - 9) ** 2).sum(1) / 30)).round(2)]
    )
    rotation = np.array([[1, -0.004, 0], [0.004, 1, 0], [0, 0, 1]])
    transformed = (
        (hill - hill.mean(0)) @ rotation.T + hill.mean(0) + (0.1, -0.05, 0.3)
    ).round(3)
    for n in range(len(hill)):
        rows.append(
            point(
                HILL,
                n,
                HILL,
                *hill[n],
                flight_line=int(xy[n, 0] // 5) + 10 * int(xy[n, 1] >= 10),
            )
        )
        rows.append(point(HILL_AGAIN, n, HILL_AGAIN, *transformed[n]))
    rows += [
        point(HILL if n % 2 else UNLISTED, 1000 + n, HILL, *hill[0], n % 5 + 2)
        for n in range(300)
    ]
    rows.append(point(HILL, 5000, HILL, 503_000, 4_002_000, 70))

    rows.append(point(LONELY, 7, LONELY, 1, 1, 5, 18, intensity=70_000))
    rows += [point(LINE, n, LINE, 3 * n, 4 * n, 10) for n in range(5)]
    rows += [
        point(FAR, 0, FAR, 0, 0, 4),
        point(FAR, 1, FAR, 1, 3, 4),
        point(FAR, 10_000_000, FAR, 3e9, 1, 4),
    ]
    return rows


def source(source_id, survey_id, **overrides):
    header = {
        f"{field}_{axis}": value
        for field, value in (("scale", 0.001), ("offset", 0.0))
        for axis in "xyz"
    }
    metadata = {
        "file_path": f"made-up/{source_id}.las",
        "crs": "epsg:26911",
        "las_version": "1.4",
        "point_format": 7,
    }
    return {
        "source_id": source_id,
        "survey_id": survey_id,
        **metadata,
        **header,
        **overrides,
    }


def _sources():
    return [
        source(
            LATTICE,
            LATTICE,
            crs=" EPSG:3857 ",
            las_version="1.2",
            point_format=3,
            scale_x=2.0,
        ),
        source(
            LATTICE_AGAIN,
            LATTICE_AGAIN,
            earlier_survey_id=LATTICE,
            crs="epsg:4326",
            las_version="1.2",
        ),
        source(HILL, HILL, offset_y=4e6, point_format=10),
        source(HILL_AGAIN, HILL_AGAIN, earlier_survey_id=HILL, crs="local:1002"),
        source(LONELY, LONELY, earlier_survey_id=EMPTY, crs=None),
        source(
            LINE,
            LINE,
            earlier_survey_id=LINE,
            las_version="1.0",
            point_format=0,
            crs="\tepsg:26911",
        ),
        source(FAR, FAR),
        source(EMPTY, EMPTY, earlier_survey_id=HILL),
        source(EMPTY + 1, HILL_AGAIN, earlier_survey_id=LATTICE, scale_z=0.0),
        source(EMPTY + 2, EMPTY, las_version="2.0"),
    ]


def _las_files(rng):
    def make_points(size):
        return rng.integers(-900, 900, (size, 3)).tolist()

    options = {"offsets": (500_000, 4_000_000, 0)}
    base_las = pack(make_points(9), **options)
    las_1_4 = pack(make_points(9), 4, 6, **options)
    contents = [
        *[
            pack(
                make_points(20 + f),
                4 if f > 5 else 3 if f > 3 else f,
                f,
                extra=f % 3,
                trailer=b"junk" * f,
                **options,
            )
            for f in range(11)
        ],
        pack(
            make_points(2500),
            vlrs=[
                vlr(b"other", 34735, b"12345"),
                geo_keys((1024, 0, 1, 1), (3072, 0, 1, 26910)),
            ],
            **options,
        ),
        pack(
            make_points(3),
            4,
            7,
            vlrs=[geo_keys((3072, 34737, 1, 5), (3072, 0, 1, 26911))],
            evlr=b"\1" * 70,
            **options,
        ),
        pack(
            make_points(3),
            vlrs=[
                geo_keys((3072, 0, 1, 32767), (3072, 0, 1, 26910)),
                geo_keys((3072, 0, 1, 5070)),
            ],
            **options,
        ),
        pack(
            make_points(3),
            vlrs=[vlr(b"overruns", 1, b"", 60_000), geo_keys((3072, 0, 1, 5070))],
            **options,
        ),
        pack(make_points(4), 2, 6, **options),
        pack([], **options),
        patch_bytes(pack([], **options), 96, "<II", 4_000_000_000, 4_000_000_000),
        pack(
            [(2**31 - 100, 0, 500), (-(2**31), 0, 500)],
            scales=(1e-5, 0.01, 0.01),
            **options,
        ),
        pack([(0, 0, 2**31 - 1), (0, 0, 400), (0, 0, 400), (0, 0, 400)], **options),
        patch_bytes(base_las, 179, "<d", nan),
        patch_bytes(base_las, 111, "<I", 77),
        None,
        b"",
        b"LAS",
        b"LASF",
        base_las[:226],
        las_1_4[:300],
        base_las[:-1],
        patch_bytes(base_las, 24, "<B", 2),
        patch_bytes(base_las, 25, "<B", 5),
        patch_bytes(base_las, 96, "<I", 100),
        patch_bytes(base_las, 96, "<I", 4_000_000_000),
        patch_bytes(base_las, 104, "<B", 11),
        patch_bytes(base_las, 104, "<B", 128),
        patch_bytes(base_las, 105, "<H", 0),
        patch_bytes(base_las, 131, "<d", 0.0),
        patch_bytes(base_las, 139, "<d", nan),
        patch_bytes(base_las, 155, "<d", -inf),
        patch_bytes(las_1_4, 247, "<Q", 2**62),
        patch_bytes(
            pack(make_points(9), 4, 6, evlr=b"\2" * 70, **options), 247, "<Q", 5
        ),
    ]
    rows = [
        {
            "delivery_id": 100_000 + (n == 19),
            "file_path": f"made-up/{n}.las",
            "delivered_at": at(n),
            "file_bytes": content,
        }
        for n, content in enumerate(contents)
    ]
    versions = [
        ("a", 5, base_las),
        ("a", 5, las_1_4),
        ("a", 1, base_las),
        ("a", 9, base_las[:-5]),
        ("b", 1, base_las),
        ("b", 1e7, pack([])),
    ]
    rows += [
        {
            "delivery_id": 100_002,
            "file_path": f"made-up/{name}.las",
            "delivered_at": at(time),
            "file_bytes": content,
        }
        for name, time, content in versions
    ]
    crs_overrides = {3: "epsg:4326", 4: None, 5: "utm 11", 12: "nothing"}
    return [
        {"file_id": 100_000 + n, "crs": crs_overrides.get(n, " Epsg:26910"), **row}
        for n, row in enumerate(rows)
    ]


def _job_requests():
    stage_lists = [
        None,
        [],
        [None],
        [" translate"],
        ["translate=x", "swap_xy"],
        *[
            [f"translate={text}"]
            for text in (
                "",
                "1,2,3,4",
                "1 ",
                "1\n",
                "1e999",
                "inf",
                "nan",
                "1d",
                "0x1p3",
                ".",
                "١",
            )
        ],
        *[[f"decimate={text}"] for text in ("0", "00", "+3", "3.0", "1" * 19)],
        ["filter=+inf"],
        ["reproject=epsg:26910,epsg:2154"],
        ["Translate=2.,.5,+1E2", "SCALE=-0.5", "filter=-INF"],
        [
            "decimate=002",
            "decimate=3",
            "filter=-inf,-inf,0",
            "decimate=2",
            "decimate=" + "9" * 18,
        ],
        ["scale=1e308,1,1", "scale=0", "decimate=2"],
        ["scale=1e308,1,1", "scale=0", "filter"],
        ["filter=inf"],
        ["reproject=epsg:4326,epsg:26911", "filter"],
        [
            "translate=1",
            "reproject=epsg:26910,epsg:4326",
            "decimate=7",
            "reproject=epsg:4326,local:1002",
            "scale=1,1,2",
        ],
        ["reproject=epsg:26910,epsg:4269"],
    ]
    rows = [
        {"file_id": 100_011, "points_per_chunk": 64, "stages": stages}
        for stages in stage_lists
    ]
    rows += [
        {"file_id": file_id, "stages": ["scale"]}
        for file_id in (None, 999_999, 100_016, 100_022, 100_034, 100_000, 100_010)
    ]
    rows += [
        {"file_id": 100_001, "points_per_chunk": size, "stages": ["decimate=2"]}
        for size in (0, -1, 1, 2**62)
    ]
    outfiles = [None, "default", "same.las", "Same.las"]
    return [
        {
            "request_id": 100_000 + n,
            "outfile": outfiles[n % 4],
            "may_overwrite": n % 3 == 0,
            "submitted_at": at(n % 2),
            **row,
        }
        for n, row in enumerate(rows)
    ]


def _rerun_points(points):
    rows = [
        {name: row[name] for name in ("source_id", "point_index", "x", "y", "z")}
        for row in points
    ]
    line, hill = (
        [row for row in rows if row["source_id"] == source_id]
        for source_id in (LINE, HILL)
    )
    modified = [
        {**hill[0], "x": value}
        for value in (None, nan, inf, hill[0]["x"] + 0.0005, hill[0]["x"] + 1)
    ]
    return [
        *line,
        *hill[5:],
        *modified,
        *[{**hill[0], "point_index": 99_999}] * 2,
        {**hill[0], "source_id": EMPTY},
    ]


def _point_edits():
    edits = [
        (0, " Upsert", 1.0, 5),
        (0, "DELETE ", None, 5),
        (0, "upsert", nan, 9),
        (1, "delete", 2.0, 9),
        (1, "upsert", 3.0, 1),
        (2, "delete", None, 1),
        (2, "upsert", 4.0, 2),
        (3, None, 1.0, 1),
        (3, "upsert", None, 1),
        (77, "upsert", 5.0, 1),
        (78, "delete", None, 1),
    ]
    rows = [
        {
            "edit_id": 100_000 + n,
            "source_id": LINE,
            "point_index": index,
            "op": op,
            "x": x,
            "y": 1.0,
            "z": 1.0,
        }
        | {"classification": 6, "edited_at": at(time), "received_at": at(100 - n)}
        for n, (index, op, x, time) in enumerate(edits)
    ]
    return rows + rows[:3]


def _sensor_frames(rng):
    edge_case_points = [
        None,
        *(
            {"x": x, "y": 1.0, "z": 1.0}
            for x in (None, nan, inf, -inf, 3e6, 0.0025, 20.0)
        ),
        {"x": 2.0, "y": 0.0, "z": 0.0},
    ]
    times = [
        0,
        0,
        1.5,
        3,
        29.75,
        30.25,
        60.25,
        90.250001,
        100,
        110,
        3700,
        3690,
        3659,
        3661,
    ]
    rows = []
    for n, time in enumerate(times):
        scan = [
            dict(zip("xyz", xyz))
            for xyz in rng.uniform(-9, 9, (230, 3)).round(3).tolist()
        ]
        xyz = {8: None, 9: []}.get(n, edge_case_points[n % 2 :] + scan)
        frame = {
            "frame_id": 100_100 - n,
            "sensor_id": 100_000,
            "frame_no": [1, 1, 2, 5, 4, 9, 3][n % 7],
            "xyz": xyz,
        }
        rows.append(
            {
                **frame,
                "captured_at": at(time),
                "received_at": at(time + [1, 600, 600.000001][n % 3]),
            }
        )
    return [*rows, *rows[:4], {**rows[8], "frame_id": 100_200, "sensor_id": 100_001}]


def _sensor_poses():
    trajectory = [
        (0, 350.0),
        (0.5, 359.0),
        (2.5, 179.0),
        (2.75, None),
        (4.000001, 5.0),
        (29.5, 355.0),
        (30.5, 3.0),
        (59.5, 9.0),
        (61, 9.0),
    ]
    rows = [
        {
            "sensor_id": 100_000,
            "measured_at": at(time),
            "received_at": at(time),
            "x": -time,
            "y": 7.3,
            "z": 1.0,
            "yaw": yaw,
        }
        for time, yaw in trajectory
    ]
    return rows + rows[:2]


def _areas():
    square = [(-4, -4), (4, -4), (4, 4), (-4, 4)]
    rings = [
        square,
        [*square[::-1], square[-1]],
        [(-6, -6), (6, 6), (6, -6), (-6, 6)],
        [(0, 0), (8, 0), (8, 8), (4, 2), (4, 2), (0, 8)],
        square * 2,
        [(-3, 1), (3, 1), (0, 1)],
        [(2, 2)] * 3,
        [(-3e7, -3e7), (3e7, -3e7), (0, 5e7)],
        [(900, 900), (901, 900), (900, 901)],
        None,
        [],
        square[:2],
        [*square, (nan, 0)],
        [*square, (None, 0)],
        [*square, None],
    ]
    z_ranges = [
        (None, None),
        (3.0, 3.0),
        (4.0, 2.0),
        (nan, None),
        (None, nan),
        (-inf, inf),
        (None, None),
    ]
    return [
        {
            "area_id": 100_000 + n,
            "survey_id": LATTICE,
            "area_kind": kind,
            "biomass": [None, -1.0, nan, inf][n % 4],
        }
        | dict(zip(("min_z", "max_z"), z_ranges[n % 7]))
        | {"ring": ring and [vertex and dict(zip("xy", vertex)) for vertex in ring]}
        for n, (kind, ring) in enumerate(product(["plot", "building", "Plot"], rings))
    ]


def _control_points():
    hill_lat_lon = (36.14705, -116.99857)
    coordinates = [
        hill_lat_lon,
        hill_lat_lon,
        hill_lat_lon[::-1],
        (nan, -117),
        (None, -117),
        (90, -117),
        (90.01, -117),
        (0, -147),
        (5, -86.99),
        (36, inf),
    ]
    rows = [
        {
            "control_id": 100_000 + n,
            "survey_id": HILL,
            "latitude": latitude,
            "longitude": longitude,
        }
        | {
            "height": [1.0, nan, None][n % 3],
            "land_cover": [" Forest", "", None, "  "][n % 4],
        }
        for n, (latitude, longitude) in enumerate(coordinates)
    ]
    return [*rows, rows[0], {**rows[0], "control_id": 100_050, "survey_id": LONELY}]


def build_edge_case_tables():
    rng = np.random.default_rng(7)
    points = _points(rng)
    return {
        "points": points,
        "sources": _sources(),
        "las_files": _las_files(rng),
        "job_requests": _job_requests(),
        "rerun_points": _rerun_points(points),
        "point_edits": _point_edits(),
        "sensor_frames": _sensor_frames(rng),
        "sensor_poses": _sensor_poses(),
        "areas": _areas(),
        "control_points": _control_points(),
        "crs_defs": [],
        "geoid_grid": [],
    }
