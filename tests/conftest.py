import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that the job tests start from",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so use one with daylight saving time and a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared folder")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_root, pytestconfig, tmp_path_factory):
    """Build an archive of the sample tables, with edge-case rows added to each."""
    from tests.support.archives import Archive
    from tests.support.awkward_rows import build_edge_case_tables

    return Archive.build(
        tmp_path_factory.mktemp("archive"),
        data_root / pytestconfig.getoption("scale"),
        **build_edge_case_tables(),
    )


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the thresholds so a few thousand points exercise the large-table, hot-key and dense-cell code paths."""
    for name, value in {
        "skew.BROADCAST_BYTES": 0,
        "skew.ROWS_PER_SALT": 100,
        "neighbours.CROWDED_CELL_TARGETS": 12,
        "neighbours.LEAF_TARGETS": 6,
        "tiled_search.TILE_TARGETS": 40,
        "graphs.SINGLE_TASK_EDGES": 10,
        "rasters.TILE_CELLS": 8,
        "triangulation.TILE_VERTICES": 200,
    }.items():
        monkeypatch.setattr(f"pointframe.operators.{name}", value)


@pytest.fixture(params=["usual_limits", "low_limits"])
def any_limits(request):
    if request.param == "low_limits":
        request.getfixturevalue("low_limits")
