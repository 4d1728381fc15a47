"""Fixtures for the shared Spark session and the datasets that every job is tested against."""

import os
from pathlib import Path

import pytest

from lexmill.operators import graph, pairs, skew
from lexmill.session import get_session
from lexmill.sources import pruning
from tests.support import awkward

# The synthetic edge-case tables. Any other name refers to a folder in TEST_DATA_DIR.
EDGE_CASE_TABLE_SET = "awkward"
TABLE_SETS = os.environ.get("TEST_TABLES", f"{EDGE_CASE_TABLE_SET},sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        # This zone has a DST transition within the test data's date range, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("lexmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp(EDGE_CASE_TABLE_SET)
    awkward.write_tables(folder)
    return str(folder)


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(params=TABLE_SETS)
def data_dir(request):
    if request.param == EDGE_CASE_TABLE_SET:
        return request.getfixturevalue("awkward_dir")
    return get_sample_folder(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: range pruning, salting and tiling, with auto-broadcast off."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(pairs, "TILE_SIZE", 2)
    monkeypatch.setattr(graph, "LINKS_PER_SLICE", 2)
    monkeypatch.setattr(pruning, "PUSHED_VALUES", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
