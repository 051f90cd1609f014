from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, get_sample_data_dir, write_data_dir
from tillhouse.session import build_session

_BASE_SESSION_KEY = pytest.StashKey[SparkSession]()


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory) -> SparkSession:
    """The base session, cached across test directories because one with other settings may become active later."""
    if _BASE_SESSION_KEY not in pytestconfig.stash:
        pytestconfig.stash[_BASE_SESSION_KEY] = _create_base_session(tmp_path_factory)
    return pytestconfig.stash[_BASE_SESSION_KEY]


def _create_base_session(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.getActiveSession() or build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def huge_spark(spark) -> SparkSession:
    """A session configured so that small tables exercise the large-scale code paths."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    return get_sample_data_dir()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
